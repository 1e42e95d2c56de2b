"""Main text of pages that are set up in different ways. All pages are made up for the test."""

import pytest

from leadflow.llm.htmltext import page_text

PARAGRAPHS = [f"Paragraph {k} tells at some length how the old mill by the river was mended, and who paid for it." for k in range(6)]
TITLE = "The mill"
BODY = "".join(f"<p>{p}</p>" for p in PARAGRAPHS)
WANTED = "\n".join([TITLE, *PARAGRAPHS])
ARTICLE = f"<article><h1>{TITLE}</h1>{BODY}</article>"
MENU = "<nav><ul>" + "".join(f'<li><a href="/{k}">Topic {k}</a></li>' for k in range(8)) + "</ul></nav>"
COMMENTS = '<div class="comments">' + "".join(f"<article><p>Reader {k} says that this is a very long and detailed remark on mills.</p></article>" for k in range(20)) + "</div>"
SIDE = '<div class="site-footer">Imprint</div><div class="sidebar"><p>Weather today</p></div><div id="cookie-banner">We use cookies</div>'


@pytest.mark.parametrize("page", [
    f"{MENU}{ARTICLE}{COMMENTS}{SIDE}",
    f'<div class="layout no-sidebar">{MENU}{ARTICLE}{SIDE}</div>',
    f'<div class="has-banner">{MENU}{ARTICLE}{COMMENTS}</div>',
    f'<div class="post comments-open">{ARTICLE}</div>{SIDE}',
    f'<form action="/">{MENU}{ARTICLE}<input name="q"><button>Go</button></form>',
    f'<article><h1>{TITLE}</h1><div class="entry-content social-share-on">{BODY}</div></article>',
    f'<div id="banner-page">{ARTICLE}</div>',
    f"{MENU}<div><h1>{TITLE}</h1>{BODY}</div>{SIDE}",
    f'{MENU}<form><div class="widget"><article><h2>{TITLE}</h2>{BODY}</article></div></form>',
])
def test_article_is_found_whatever_is_around_it(page):
    assert page_text(f"<html><body>{page}</body></html>") == WANTED


def test_two_articles_and_long_sections_are_kept_whole():
    second = BODY.replace("mill", "barn")
    both = page_text(f"<body>{MENU}<main><article><h2>{TITLE}</h2>{BODY}</article><article><h2>The barn</h2>{second}</article></main></body>")
    assert both == WANTED + "\n" + WANTED.replace("mill", "barn")


def test_pages_without_text():
    assert [page_text(html) for html in (None, "", "<html></html>", "<script>var a = '<p>x</p>'</script>", "</p></div>")] == [""] * 5
    assert page_text("just  text") == "just text"
