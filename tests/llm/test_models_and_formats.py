"""Packing, chat formatting, page text and language-model scores: exact round trips and held-out accuracy."""

import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from leadflow.llm.chat import conversation_digests, escape, format_turn, format_turns, read_turns, text_part, unescape
from leadflow.llm.gru import END, HIDDEN, WINDOW, Model, Trainer, class_edges, full_windows, initial_weights, score
from leadflow.llm.htmltext import page_text
from leadflow.llm.likelihood import score_documents
from leadflow.llm.packing import SequenceLimits, pack_documents


def test_packed_pieces_hold_every_id_once(spark):
    definition = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(encoding="utf-8")
    tokenizer, rnd = Tokenizer.from_str(definition), random.Random(3)
    texts = ["Don't stop, at 3.14!", None, "", "\x01 a\x01b <|endoftext|>x", "ÉCOLE E\u0301cole", "word " * 9000]
    texts += [" ".join(rnd.choice(["alpha,", "Beta", "gamma.", "d3lta"]) for _ in range(rnd.randint(0, 900))) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(2)
    limits = SequenceLimits(tokens=1024, segments=8, loss_tokens=900, waiting=16)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in pack_documents(docs, definition, 2, limits, prompt_tokens=F.lit(5)).collect():
        pieces[row.doc_id].append(row)
        sequences[row.sequence_id].append(row)
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        own = sorted(pieces[i], key=lambda p: p.start)
        assert b"".join(p.ids for p in own) == np.array(ids, "<u4").tobytes()
        assert [p.start for p in own] == [sum(q.length for q in own[:k]) for k in range(len(own))]
    for rows in sequences.values():
        rows.sort(key=lambda p: p.offset)
        size = sum(p.length for p in rows)
        assert [p.offset for p in rows] == [sum(q.length for q in rows[:k]) for k in range(len(rows))]
        assert len(rows) <= 8 and sum(p.loss_tokens for p in rows) <= 900 and size & (size - 1) == 0 and size <= 1024


@given(st.text(alphabet="\\#</turn>|: a\n"), st.text(alphabet="\\#</turn>|: a\n"))
def test_any_turn_can_be_read_back(role, text):
    assert unescape(escape(text)) == text
    one = format_turn(role, [{"type": "text", "text": text}])
    assert list(read_turns(one["content"] * 2)) == [(role, text)] * 2


def test_attachments_become_ordered_placeholders():
    turn = format_turn("assistant", [{"type": "text", "text": "see <|image 1|>"}, {"type": "image", "ref": "a.png", "tokens": 576},
                                     {"type": "document", "ref": "b.pdf", "tokens": None}])
    assert turn["refs"] == ["a.png", "b.pdf"] and turn["expanded_tokens"] == 576
    assert turn["content"][turn["loss_start"]:turn["loss_end"]] == "see \\<|image 1|><|image 1|><|document 2|>"


def test_conversation_digests_follow_turn_order(spark):
    rows = [(1, 1, "assistant", "b</turn>"), (1, 0, "user", "a"), (2, None, None, None), (None, 0, "assistant", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    found = {r.conv_id: r for r in conversation_digests(format_turns(turns, text_part(F.col("text")))).collect()}
    import hashlib
    assert found[1].turns_sha256 == hashlib.sha256(b"user\na\nassistant\nb</turn>\n").hexdigest()
    assert found[1].loss_chars == 8 and found[2].n_turns == 1 and found[None].loss_chars == 1


def test_page_text():
    page = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body class="has-sidebar"><header><h1>Site</h1></header>
    <nav><a href=/a>menu</a></nav><div class="cookie-notice">We use cookies</div><article><h1>Title</h1><p><b>First &amp;
    best<br><p>Second   <a href=x>link</a> text<script>var t="</p>";</script></p><div id="comments"><p>Nice post, thank you all</p></div>
    <ul><li>one<li>two</ul></article><form><p>Subscribe</p></form><footer>&copy; us</footer>"""
    assert page_text(page) == "Title\nFirst & best\nSecond link text\none\ntwo"
    assert [page_text(x) for x in (None, "", "<nav>menu</nav>", "plain text")] == ["", "", "", "plain text"]


def test_scores_match_counts_and_beat_word_frequencies_on_held_out_documents(spark):
    rnd = random.Random(2)
    tongues = [[f"{letter}{k}" for k in range(60)] for letter in "abc"]
    texts = [" ".join(rnd.choice(tongues[i % 3]) for _ in range(rnd.randint(5, 120))) for i in range(300)] + [None, "", "NEW words A1"]
    rows = {r.doc_id: r for r in score_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    held = lambda i: zlib.crc32(str(i).encode()) % 5 == 1
    tokens = lambda t: [*re.findall(r"\S+", (t or "").lower()), None]
    counts = Counter(w for i, t in enumerate(texts) if not held(i) for w in tokens(t))
    total = sum(counts.values())
    for i, text in enumerate(texts):
        own = tokens(text)
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in own)
        assert math.isclose(rows[i].base_score, base, rel_tol=1e-9)
        assert (rows[i].held_out, rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (held(i), len(own), sum(counts[w] > 0 for w in own), total)
    unseen = [r for r in rows.values() if r.held_out]
    assert sum(r.score for r in unseen) > 0.9 * sum(r.base_score for r in unseen)


def small_model(seed=1):
    """A model with random output weights, so that every gradient differs from zero."""
    counts, random_ = np.arange(60, 10, -1), np.random.default_rng(seed)
    edges = class_edges(counts, 5)
    weights = initial_weights(counts, edges)
    return Model({k: (w + random_.normal(0, 0.3, w.shape)).astype(np.float64) for k, w in weights.items()}, edges), random_


def plain_score(model, text):
    """Log-probability of one text, word by word, with a full softmax over classes and over each class."""
    w, size, state, total = model.weights, HIDDEN, np.zeros(HIDDEN), 0.0
    sigmoid = lambda x: 1 / (1 + np.exp(-x))
    share = lambda x, k: x[k] - np.log(np.exp(x).sum())
    for before, word in zip([END, *text], text):
        given, own = w["inputs"][before], state @ w["hidden"]
        reset, keep = sigmoid(given[:size] + own[:size]), sigmoid(given[size:2 * size] + own[size:2 * size])
        new = np.tanh(given[2 * size:] + reset * own[2 * size:])
        state = keep * state + (1 - keep) * new
        k = int(np.searchsorted(model.edges, word, side="right")) - 1
        inside = slice(model.edges[k], model.edges[k + 1])
        total += share(state @ w["classes"] + w["class_bias"], k)
        total += share(state @ w["words"][:, inside] + w["word_bias"][inside], word - inside.start)
    return total


def test_whole_texts_score_as_word_by_word():
    model, random_ = small_model()
    texts = [np.append(random_.integers(2, 50, n), END) for n in (0, 1, WINDOW - 1, WINDOW, 400)]
    assert np.allclose(score(model, texts), [plain_score(model, t) for t in texts], rtol=1e-4)


def test_gradients_match_small_changes_of_the_weights():
    model, random_ = small_model()
    words = random_.integers(0, 50, (3, 9))
    words[:, 0], words[1, 4] = END, END  # one text ends within the window
    before, wanted = words[:, :-1], words[:, 1:]

    def loss():
        states, _ = model.read(np.zeros((3, HIDDEN)), before)
        return -model.log_likelihood(states.transpose(1, 0, 2).reshape(-1, HIDDEN).astype(np.float64), wanted.ravel())[0].sum()

    steps, gradients = [], {k: np.zeros_like(w) for k, w in model.weights.items()}
    states, _ = model.read(np.zeros((3, HIDDEN)), before, steps)
    _, back = model.log_likelihood(states.transpose(1, 0, 2).reshape(-1, HIDDEN), wanted.ravel(), gradients)
    model.backward(steps, before, back.reshape(3, 8, HIDDEN).transpose(1, 0, 2), gradients)
    for name, w in model.weights.items():
        direction = random_.normal(0, 1, w.shape)
        w += 1e-3 * direction
        above = loss()
        w -= 2e-3 * direction
        below = loss()
        w += 1e-3 * direction
        assert np.isclose((above - below) / 2e-3, (gradients[name] * direction).sum(), rtol=0.01, atol=0.02), name


def test_windows_hold_every_text_once_and_stay_full():
    random_ = np.random.default_rng(1)
    texts = [np.append(random_.integers(2, 50, n), END) for n in (0, 1, 23, 24, 25, 47, 48, 49, 700, 3000, *[90] * 200)]
    streams, at, sizes = [[END] for _ in range(4)], np.arange(4), []
    for live, words, before, real in full_windows(texts, 4):
        at = at[live]
        for k, row, previous, kept in zip(at, words, before, real):
            assert streams[k][-1] == previous[0]
            streams[k] += row[kept].tolist()
        sizes.append(int(real.sum()))
    assert sum(sizes) == sum(map(len, texts))
    ends = lambda words: [tuple(t) for t in np.split(np.array(words), np.flatnonzero(np.array(words) == END) + 1)[:-1]]
    assert sorted(t for s in streams for t in ends(s[1:])) == sorted(tuple(t) for t in texts)
    assert sizes[:80] == [4 * WINDOW] * 80


def test_every_word_is_learned_from():
    counts = np.full(50, 10)
    edges, random_ = class_edges(counts, 5), np.random.default_rng(1)
    trainer = Trainer(Model(initial_weights(counts, edges), edges))
    texts = [random_.integers(1, 50, n) for n in (1, 24, 25, 700, 3000)]
    trainer.learn(texts)
    assert trainer.learned == sum(map(len, texts))


def test_page_without_article_keeps_all_sections_but_no_link_lists():
    section = lambda name: "<section>" + "".join(f"<p>{name}{k} {'word ' * 60}</p>" for k in range(8)) + "</section>"
    links = "<div><ul>" + "".join(f"<li><a href=/{k}>Other page {k}</a></li>" for k in range(9)) + "</ul></div>"
    text = page_text(f"<body><div>{links}<main>{section('a')}{section('b')}</main></div><div>Imprint</div></body>")
    assert [line.split()[0] for line in text.split("\n")] == [f"{name}{k}" for name in "ab" for k in range(8)]
