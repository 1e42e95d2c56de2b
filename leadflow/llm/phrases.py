"""Phrases whose words occur together more often than their parts would suggest, mined per language with stripes.

Each prefix keys a stripe: an associative counter of the words that follow it. Tasks
build stripes of their own texts, and stripes of one prefix are merged element by
element. The merged stripes hold all that the scores need: a stripe's entries are the
extensions of its prefix, a phrase's total is its entry in the stripe of its first
words, and a phrase is subsumed by the largest entry of a stripe that contains it.

Longer prefixes only get stripes if they are frequent themselves, as no phrase occurs
more often than its parts. A filter of fixed size tells tasks which prefixes may be.
Stripes of very frequent prefixes are dealt to several tasks by the following word.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadflow.llm.storage import stored
from leadflow.llm.wordhash import FOLD_CASE, TextSlice, mix, text_slices

#: Bits of the filter of frequent phrases: 16 MB. When it fills up it lets more phrases pass, and results stay the same.
FILTER_BITS = 27
_BUCKET_BITS = 15  # of Spark's bitmap functions
#: Prefixes with more occurrences than this share out their stripes, at most HOT_PREFIXES of them.
STRIPE_SIZE = 1 << 17
HOT_PREFIXES = 1 << 16
#: Entries that a task gathers before it hands its stripes over.
GATHERED = 1_000_000
SLICE_BYTES = 1_000_000

_ENDS_PIECE = np.zeros(256, bool)
_ENDS_PIECE[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_GAP = _ENDS_PIECE.copy()
_GAP[[0x20, 0x09]] = True

_STRIPES = "prefix long, part int, following array<long>, counts array<int>"
_EXTENSIONS = "prefix long, following long, key long, n long"


@dataclass(frozen=True)
class PhraseRules:
    """Phrases of 2 to `longest` words that occur `min_count` times; those with `subsumed_percent` of their
    occurrences inside one longer phrase are dropped; the `top` best of each language are returned."""

    longest: int = 3
    min_count: int = 10
    subsumed_percent: int = 50
    top: int = 2000


def _joined(keys: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Keys of phrases that are one word longer."""
    return mix(keys * np.uint64(0x9E3779B97F4A7C15) + words)


def _language_codes(column: pa.Array) -> np.ndarray:
    coded = column.dictionary_encode()
    codes = [int.from_bytes(hashlib.blake2b(v.encode(), digest_size=8).digest(), "little") for v in coded.dictionary.to_pylist()]
    return np.array(codes, np.uint64)[coded.indices.to_numpy()]


@dataclass
class Words:
    """All words of some texts: a number for each that depends on its language, its place, its text and its piece of text."""

    ids: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    texts: np.ndarray
    pieces: np.ndarray

    @staticmethod
    def of(part: TextSlice, languages: np.ndarray) -> Words:
        starts, ends, first = part.words(_GAP)
        texts = np.repeat(np.arange(part.n_rows), np.diff(first))
        breaks = np.cumsum(_ENDS_PIECE[part.data], dtype=np.int32)
        ids = mix(part.hash_spans(starts, ends, True) ^ languages[part.first_row:part.first_row + part.n_rows][texts])
        return Words(ids, starts, ends, texts, breaks[starts])


def count_words(docs: DataFrame, min_count: int) -> DataFrame:
    """Words that occur `min_count` times in a language: word, lang, word_text and n. A row without a text holds a language's total."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages, names = _language_codes(batch.column(1)), batch.column(1)
            for part in text_slices(batch.column(0), SLICE_BYTES):
                words = Words.of(part, languages)
                distinct, first, counts = np.unique(words.ids, return_index=True, return_counts=True)
                lower = FOLD_CASE[part.data].tobytes()
                texts = [lower[a:b] for a, b in zip(words.starts[first].tolist(), words.ends[first].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(distinct.view(np.int64)), names.take(pa.array(part.first_row + words.texts[first])),
                     pa.array(texts, pa.binary()).cast(pa.string()), pa.array(counts)], ["word", "lang", "word_text", "n"])
                totals = np.bincount(words.texts, minlength=part.n_rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.zeros(part.n_rows, np.int64)), names.slice(part.first_row, part.n_rows),
                     pa.nulls(part.n_rows, pa.string()), pa.array(totals)], ["word", "lang", "word_text", "n"])

    rows = docs.mapInArrow(run, "word long, lang string, word_text string, n long")
    return rows.groupBy("word", "lang", "word_text").agg(F.sum("n").alias("n")).where((F.col("n") >= min_count) | F.col("word_text").isNull())


class PrefixFilter:
    """Tells which phrases may be frequent, and how many ways the stripes of very frequent ones are dealt."""

    def __init__(self, phrases: DataFrame, occurrences: int):
        place = F.shiftrightunsigned("key", 64 - FILTER_BITS) + 1
        rows = phrases.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect()  # at most 16 MB together
        self.bits = np.zeros((1 << (FILTER_BITS - _BUCKET_BITS), 1 << (_BUCKET_BITS - 3)), np.uint8)
        for row in rows:
            self.bits[row.bucket - 1] = np.frombuffer(row.bits, np.uint8)
        self.bits = self.bits.ravel()
        most = max(STRIPE_SIZE, occurrences // HOT_PREFIXES)
        hot = phrases.where(F.col("n") > most).select("key", "n").toArrow().sort_by("key")  # fewer than HOT_PREFIXES
        keys = hot["key"].to_numpy().view(np.uint64)
        order = np.argsort(keys)
        self.hot_keys, self.hot_bits = keys[order], np.ceil(np.log2(np.maximum(hot["n"].to_numpy()[order] / most, 1))).astype(np.uint64)

    def passes(self, keys: np.ndarray) -> np.ndarray:
        place = keys >> np.uint64(64 - FILTER_BITS)
        return (self.bits[(place >> np.uint64(3)).astype(np.int64)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1

    def parts(self, prefixes: np.ndarray, following: np.ndarray) -> np.ndarray:
        """The part of its prefix's stripe that each entry belongs to. Only very frequent prefixes have more than part 0."""
        if not len(self.hot_keys):
            return np.zeros(len(prefixes), np.uint64)
        at = np.minimum(np.searchsorted(self.hot_keys, prefixes), len(self.hot_keys) - 1)
        bits = np.where(self.hot_keys[at] == prefixes, self.hot_bits[at], np.uint64(0))
        return np.where(bits > 0, following >> (np.uint64(64) - np.maximum(bits, np.uint64(1))), np.uint64(0))


def _combined(entries: list[np.ndarray]) -> np.ndarray:
    """Entries, as columns of prefix, part, following word and count, in this order and with the counts of equal ones added up."""
    together = np.concatenate(entries, axis=1)
    together = together[:, np.lexsort(together[[2, 0]])]  # a part holds a range of following words, so it needs no sorting
    new = np.ones(together.shape[1], bool)
    new[1:] = (together[[0, 2], 1:] != together[[0, 2], :-1]).any(0)
    first = np.flatnonzero(new)
    result = together[:, first]
    if len(first):
        result[3] = np.add.reduceat(together[3], first)
    return result


def build_stripes(docs: DataFrame, length: int, known: PrefixFilter) -> DataFrame:
    """Each task's stripes for prefixes of `length` words. Entries whose parts can't be frequent are left out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered: list[np.ndarray] = []
        for batch in batches:
            languages = _language_codes(batch.column(1))
            for part in text_slices(batch.column(0), SLICE_BYTES):
                words = Words.of(part, languages)
                ids, n = words.ids, len(words.ids) - length
                if n < 1:
                    continue
                keys = ids[:n + 1]
                for k in range(1, length):
                    keys = _joined(keys, ids[k:n + k + 1])
                passes = known.passes(keys)
                at = np.flatnonzero(passes[:-1] & passes[1:] & (words.pieces[:n] == words.pieces[length:]) & (words.texts[:n] == words.texts[length:]))
                following = ids[at + length]
                gathered.append(_combined([np.array([keys[at], known.parts(keys[at], following), following, np.ones(len(at), np.uint64)])]))
                if sum(g.shape[1] for g in gathered) > GATHERED:
                    yield _stripe_rows(_combined(gathered))
                    gathered = []
        if gathered:
            yield _stripe_rows(_combined(gathered))

    return docs.mapInArrow(run, _STRIPES)


def _stripe_rows(entries: np.ndarray) -> pa.RecordBatch:
    """Entries in order of their stripes, as one row per stripe."""
    stripe = entries[:2]
    first = np.flatnonzero(np.append(True, (stripe[:, 1:] != stripe[:, :-1]).any(0))[:stripe.shape[1]])
    edges = pa.array(np.append(first, stripe.shape[1]).astype(np.int32))
    return pa.RecordBatch.from_arrays(
        [pa.array(stripe[0, first].view(np.int64)), pa.array(stripe[1, first].astype(np.int32)),
         pa.ListArray.from_arrays(edges, pa.array(entries[2].view(np.int64))),
         pa.ListArray.from_arrays(edges, pa.array(entries[3].astype(np.int32)))], ["prefix", "part", "following", "counts"])


def merge_stripes(stripes: DataFrame, min_count: int) -> DataFrame:
    """Merge the stripes of each prefix element by element: prefix, following, key and n of extensions that occur `min_count` times."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_ = np.zeros((4, 0), np.uint64)
        for batch in batches:
            prefix, part, following, counts = batch.columns
            sizes = np.diff(following.offsets.to_numpy())
            entries = np.array([np.repeat(prefix.to_numpy().view(np.uint64), sizes), np.repeat(part.to_numpy().astype(np.uint64), sizes),
                                following.flatten().to_numpy().view(np.uint64), counts.flatten().to_numpy().astype(np.uint64)])
            merged = _combined([open_, entries])
            if merged.shape[1]:  # the last stripe may go on in the next batch
                last = (merged[:2] == np.array([[prefix[-1].as_py() & (2**64 - 1)], [part[-1].as_py()]], np.uint64)).all(0)
                yield _extension_rows(merged[:, ~last], min_count)
                open_ = merged[:, last]
        yield _extension_rows(open_, min_count)

    return stripes.repartition("prefix", "part").sortWithinPartitions("prefix", "part").mapInArrow(run, _EXTENSIONS)


def _extension_rows(entries: np.ndarray, min_count: int) -> pa.RecordBatch:
    prefix, _, following, counts = entries[:, entries[3] >= min_count]
    columns = (prefix, following, _joined(prefix, following), counts)
    return pa.RecordBatch.from_arrays([pa.array(c.view(np.int64)) for c in columns], ["prefix", "following", "key", "n"])


def _scored(phrases: DataFrame) -> DataFrame:
    """The lowest score over all cuts of each phrase of two words or more: words, a, l, r, score and lang."""
    cuts = phrases.where(F.size("words") > 1).select(
        "words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("cut"))
    cuts = cuts.withColumn("head", F.slice("words", F.lit(1), F.col("cut"))).withColumn(
        "tail", F.slice("words", F.col("cut") + 1, F.size("words") - F.col("cut")))
    cuts = (cuts.join(phrases.select(F.col("words").alias("head"), F.col("n").alias("l"), "lang"), "head")
            .join(phrases.select(F.col("words").alias("tail"), F.col("n").alias("r")), "tail"))
    score = F.expr("CAST(1000000 AS DECIMAL(7,0)) * CAST(a AS DECIMAL(15,0)) * CAST(a AS DECIMAL(15,0))"
                   " div (CAST(l AS DECIMAL(19,0)) * CAST(r AS DECIMAL(19,0)))")
    lowest = cuts.groupBy("words", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("lowest"), F.max("lang").alias("lang"))
    return lowest.select("words", "a", "lowest.l", "lowest.r", "lowest.score", "lang")


def _inner_phrases(phrases: DataFrame) -> DataFrame:
    """Phrases of two words or more inside longer ones, with the largest count of a longer one: words and longest."""
    size = F.size("words")
    inside = phrases.where(size > 2).select("n", "words", F.explode(F.sequence(F.lit(2), size - 1)).alias("part"))
    inside = inside.select("n", "words", "part", F.explode(F.sequence(F.lit(1), size - F.col("part") + 1)).alias("start"))
    return inside.groupBy(F.slice("words", F.col("start"), F.col("part")).alias("words")).agg(F.max("n").alias("longest"))


def mine_phrases(docs: DataFrame, rules: PhraseRules = PhraseRules(), text: str = "text", lang: str = "lang") -> DataFrame:
    """The best phrases of each language: lang, rank, phrase, a, l, r, n and score.

    Words are runs of characters other than blanks, tabs and the marks .,;:!? and line ends, which no phrase
    crosses; ASCII case doesn't count. `a` is a phrase's count, `l` and `r` those of its parts at the cut with
    the lowest score, floor(1000000 a a / (l r)), and `n` that of all words of the language; counts below 10**15
    are exact. A null language is `und`. Null and empty texts have no words; repeated rows count each time.
    A table without phrases gives no rows. Words and phrases are told apart by 64-bit hashes.
    """
    docs = docs.select(F.col(text).alias("text"), F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"))
    counted = stored(count_words(docs, rules.min_count))
    totals = counted.where("word_text IS NULL").select("lang", F.col("n").alias("total"))
    words = counted.where("word_text IS NOT NULL")
    occurrences = totals.agg(F.sum("total")).first()[0] or 0
    newest = words.select(F.col("word").alias("key"), F.array("word").alias("words"), "n", "lang")
    phrases = newest
    for length in range(1, rules.longest):
        stripes = build_stripes(docs, length, PrefixFilter(newest, occurrences))
        extensions = merge_stripes(stripes, rules.min_count).join(newest.select(F.col("key").alias("prefix"), "words"), "prefix")
        newest = stored(extensions.select("key", F.array_append("words", F.col("following")).alias("words"), "n",
                                          F.lit(None).cast("string").alias("lang")))
        phrases = phrases.unionByName(newest)
    kept = _scored(phrases).join(_inner_phrases(phrases), "words", "left").where(
        F.coalesce(100 * F.col("longest") < rules.subsumed_percent * F.col("a"), F.lit(True)))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    leading = kept.withColumn("place", F.rank().over(best)).where(F.col("place") <= rules.top)
    spelled = (leading.select("lang", "a", "l", "r", "score", "words", F.posexplode("words").alias("at", "word"))
               .join(words.select("word", "word_text"), "word").groupBy("lang", "words", "a", "l", "r", "score")
               .agg(F.array_sort(F.collect_list(F.struct("at", "word_text"))).alias("spelling")))
    named = spelled.withColumn("phrase", F.array_join("spelling.word_text", " "))
    ranked = named.withColumn("rank", F.row_number().over(best.orderBy(F.desc("score"), F.desc("a"), "phrase"))).where(F.col("rank") <= rules.top)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r",
                                              F.col("total").alias("n"), "score")
