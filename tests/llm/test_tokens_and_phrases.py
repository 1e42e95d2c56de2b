"""Token counts, alignment of tokenizers and phrases against plain Python versions."""

import hashlib
import os
import re
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from leadflow.llm import phrases, queries, tokencounts
from leadflow.llm.phrases import PhraseRules, mine_phrases
from leadflow.llm.tokenalign import align_tokens, weigh_links
from leadflow.llm.tokencounts import count_tokens

SCHEMA = "doc_id long, text string, lang string"
#: Odd texts made up for the test, among them strings that tokenizers know as special tokens.
ODD = ["", None, " ", "a", "a ", "  two  blanks ", "tab\tand\nline\r\nends;\r", "<s> <unk> <|endoftext|> <0x41>", "naïve 漢字 😀 \x00",
       "x ▁ y", "▁", "wide  space　 here  ", "don't we'll", "1234 5678", "long " * 30_000, "x" * 5000, "same text", "same text"]


@pytest.fixture(scope="module")
def model() -> bytes:
    return queries.piece_model()


def _rows(texts, first_id=0):
    return [(k, t, "en") for k, t in enumerate(texts, first_id)]


@pytest.fixture(scope="module")
def documents(spark, data_dir):
    """Stored documents with odd texts, a null key and a repeated key among them."""
    stored = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("doc_id", "text", "lang")
    odd = _rows(ODD, 10**9) + [(None, "no key", None), (10**9, "key again", "en")]
    return stored.union(spark.createDataFrame(odd, SCHEMA)).repartition(3)


def test_counts_equal_whole_text_tokenization(documents, model):
    processor = SentencePieceProcessor(model_proto=model)
    want = Counter((r.doc_id, len((r.text or "").encode()), len(processor.encode(r.text or ""))) for r in documents.collect())
    assert Counter(map(tuple, count_tokens(documents, model).collect())) == want


def test_counts_do_not_depend_on_the_frequent_table(documents, model, monkeypatch):
    want = Counter(map(tuple, count_tokens(documents, model).collect()))
    monkeypatch.setattr(tokencounts, "frequent_chunks", lambda docs, text: tokencounts.ChunkSummary.empty())
    assert Counter(map(tuple, count_tokens(documents, model).collect())) == want


def test_summary_keeps_every_frequent_chunk(spark, monkeypatch):
    monkeypatch.setattr(tokencounts, "FREQUENT_CHUNKS", 4)
    total = tokencounts.ChunkSummary.empty()
    words = ["often"] * 400 + [f"rare{k}" for k in range(600)]
    for start in range(0, 1000, 10):  # 'often' makes up 40 % of all
        part = Counter(words[start:start + 10] + words[-start - 10:][:10])
        hashes = np.array([int.from_bytes(hashlib.sha256(w.encode()).digest()[:8], "big") for w in part], np.uint64)
        total = total.plus(hashes, np.array(list(part.values())), lambda k, names=list(part): names[k].encode())
    assert b"often" in total.chunks and len(total.chunks) <= 4


def test_alignment_equals_brute_force(documents, model):
    definition = queries.tokenizer_definition(file=queries.BYTE_TOKENIZER_FILE)
    first, second = Tokenizer.from_str(definition), SentencePieceProcessor(model_proto=model)
    first.encode_special_tokens = True
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    code = {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in visible)}

    def spans(pieces):
        at, found = 0, []
        for number, data in pieces:
            found.append((number, at, at + len(data)))
            at += len(data)
        return found

    texts, pairs = [], Counter()
    for row in documents.where("length(text) < 20000 OR text IS NULL").collect():
        text = row.text or ""
        a = [(i, bytes(code[c] for c in first.id_to_token(i))) for i in first.encode(" " + text, add_special_tokens=False).ids]
        b = []
        for i in second.encode(text):
            piece = second.id_to_piece(i)
            b.append((i, bytes([int(piece[1:-1], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode()))
        whole = (" " + text).encode()
        if not text or b"".join(p for _, p in a) != whole or b"".join(p for _, p in b) != whole:
            texts.append((row.doc_id, [], [], []))
            continue
        a, b = spans(a), spans(b)
        links, j = [], 0
        for x, start, end in a:
            while b[j][2] <= start:
                j += 1
            k = j
            while k < len(b) and b[k][1] < end:
                links.append((x, b[k][0]))
                k += 1
        pairs.update(links)
        texts.append((row.doc_id, a, b, links))
    highest = {}
    for (x, y), n in pairs.items():
        highest[y] = max(highest.get(y, 0), n)
    want = Counter()
    for doc_id, a, b, links in texts:
        groups, start = [], 0
        for end in sorted({e for *_, e in a} & {e for *_, e in b}):
            inside = lambda side: ",".join(str(i) for i, s, e in side if start <= s and e <= end)
            groups.append(f"{inside(a)}|{inside(b)}")
            start = end
        want[(doc_id, len(a), len(b), len(groups), len(links), ";".join(groups),
              sum(pairs[p] == highest[p[1]] for p in links), sum(pairs[p] for p in links))] += 1
    got = weigh_links(align_tokens(documents.where("length(text) < 20000 OR text IS NULL"), definition, model))
    assert got.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "n_best", "count_sum"]
    assert Counter(map(tuple, got.collect())) == want


def _phrases(rows, rules):
    """All phrases by the rules, counted in plain Python."""
    counts, total = Counter(), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = [w for w in re.split("[ \t]+", piece) if w]
            total[lang] += len(words)
            for size in range(1, rules.longest + 1):
                counts.update((lang, tuple(words[k:k + size])) for k in range(len(words) - size + 1))
    frequent = {key: n for key, n in counts.items() if len(key[1]) > 1 and n >= rules.min_count}
    inside = Counter()
    for (lang, words), n in frequent.items():
        for size in range(2, len(words)):
            for k in range(len(words) - size + 1):
                inside[lang, words[k:k + size]] = max(inside[lang, words[k:k + size]], n)
    found = {}
    for (lang, words), a in frequent.items():
        if 100 * inside[lang, words] < rules.subsumed_percent * a:
            cuts = [(10**6 * a * a // (counts[lang, words[:k]] * counts[lang, words[k:]]), k) for k in range(1, len(words))]
            score, k = min(cuts)
            found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), counts[lang, words[:k]], counts[lang, words[k:]]))
    return sorted((lang, rank, phrase.decode(), -a, l, r, total[lang], -score) for lang, rows in found.items()
                  for rank, (score, a, phrase, l, r) in enumerate(sorted(rows)[:rules.top], 1))


@pytest.mark.parametrize("rules", [PhraseRules(), PhraseRules(longest=4, min_count=3, top=50)])
def test_phrases_equal_brute_force(spark, documents, rules):
    extra = [(1, "New York, new york; NEW York City! " * 5, "en"), (2, "a b c d " * 20, None), (2, "É a É a " * 10, "fr"),
             (3, "wide space wide space " * 9, "x")]
    docs = documents.union(spark.createDataFrame(extra, SCHEMA))
    want = _phrases([(r.text, r.lang) for r in docs.collect()], rules)
    assert sorted(map(tuple, mine_phrases(docs, rules).collect())) == want


def test_phrases_of_hot_prefixes(spark, documents, monkeypatch):
    """Stripes dealt to several tasks and handed over in several parts give the same counts."""
    monkeypatch.setattr(phrases, "STRIPE_SIZE", 50)
    rules = PhraseRules(min_count=5)
    want = _phrases([(r.text, r.lang) for r in documents.collect()], rules)
    assert sorted(map(tuple, mine_phrases(documents, rules).collect())) == want


def test_score_is_exact_beyond_64_bits(spark):
    a, l, r = 3 * 10**13 + 7, 5 * 10**13 + 1, 7 * 10**13 + 3
    rows = spark.createDataFrame([([1, 2], a, None), ([1], l, "en"), ([2], r, "en")], "words array<long>, n long, lang string")
    assert phrases._scored(rows).first().score == 10**6 * a * a // (l * r)


def test_tables_without_rows(spark, model):
    empty = spark.createDataFrame([], SCHEMA)
    definition = queries.tokenizer_definition(file=queries.BYTE_TOKENIZER_FILE)
    assert count_tokens(empty, model).count() == 0
    assert weigh_links(align_tokens(empty, definition, model)).count() == 0
    assert mine_phrases(empty).count() == 0
    assert mine_phrases(spark.createDataFrame([(1, None, None), (2, "", "en")], SCHEMA)).count() == 0


def test_registered_jobs(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    counts = queries.token_counts(spark, folder)
    assert counts.columns == ["doc_id", "n_bytes", "n_tokens", "over_limit"]
    assert counts.where("over_limit != (n_tokens > 4096)").count() == 0
    aligned = queries.aligned_tokens(spark, folder)
    assert aligned.where("(groups_sha256 = '') != (n_a = 0)").count() == 0
    assert aligned.join(counts, "doc_id").where("n_b != n_tokens AND n_b > 0").count() == 0
    assert queries.common_phrases(spark, folder).columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
