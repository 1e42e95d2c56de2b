"""A modified Kneser-Ney model of character n-grams, counted by Spark and kept in sorted arrays.

Letters of every script stand for themselves, without case; white space, digits,
sentence marks and other symbols are one character each. All n-grams of all texts
are counted. Those found in two different texts, and making up at least a
fixed share of all occurrences, get a probability of their own. The rest of a context's
probability goes to the next shorter n-grams. As shares add up to one, the
model's size has a bound that doesn't depend on the corpus.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.llm.storage import written
from leadflow.llm.wordhash import TextSlice, mix, text_slices

ORDER = 4
CHAR_BITS = 16
#: Numbers of the characters that stand for a whole kind; control characters have no other use here.
MARK, SPACE, DIGIT, SYMBOL = range(4)
KINDS = {"N": DIGIT, "Z": SPACE, "P": MARK}
ASCII_SYMBOLS = "#$%&*+/<=>@[\\]^_`{|}~"
#: N-grams to gather in a task before they are handed on.
GATHERED = 1_000_000


@lru_cache(maxsize=1)
def character_numbers() -> np.ndarray:
    """The number of each character up to U+FFFF."""
    numbers = np.full(1 << CHAR_BITS, SYMBOL, np.uint64)
    for code in range(len(numbers)):
        kind, lower = unicodedata.category(chr(code))[0], chr(code).lower()
        if kind in "LM":
            numbers[code] = ord(lower[0])
        elif chr(code) not in ASCII_SYMBOLS:
            numbers[code] = SPACE if chr(code).isspace() else KINDS.get(kind, SYMBOL)
    return numbers


def _characters(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The number of the character at each start; ideographs beyond U+FFFF share 2048 numbers that no character has."""
    numbers = character_numbers()
    found = numbers[data[starts]]
    wide = np.flatnonzero(data[starts] >= 0xC0)
    if len(wide):
        padded = np.concatenate([data, np.zeros(3, np.uint8)]).astype(np.uint32)
        at = starts[wide]
        first, (a, b, c) = padded[at], (padded[at + k] & 63 for k in (1, 2, 3))
        code = np.where(first < 0xE0, (first & 31) << 6 | a,
                        np.where(first < 0xF0, (first & 15) << 12 | a << 6 | b, (first & 7) << 18 | a << 12 | b << 6 | c))
        beyond = np.where(code >= 0x20000, 0xD800 + code % 2048, SYMBOL).astype(np.uint64)
        found[wide] = np.where(code < len(numbers), numbers[np.minimum(code, len(numbers) - 1)], beyond)
    return found


def ngram_codes(part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram that ends at each character, as one number, and each text's first character (plus the total).

    Texts are preceded by white space.
    """
    starts = np.flatnonzero((part.data & 0xC0) != 0x80)
    first = np.searchsorted(starts, part.offsets)
    characters = _characters(part.data, starts)
    codes = characters.copy()
    for back in range(1, ORDER):
        earlier = np.full(len(codes), SPACE, np.uint64)
        earlier[back:] = characters[:-back]
        for step in range(back):
            earlier[first[:-1][first[:-1] + step < first[1:]] + step] = SPACE
        codes |= earlier << np.uint64(CHAR_BITS * back)
    return codes, first


def equal_together(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order in which equal codes are neighbours, and where each run of equal codes begins in it.

    Sorts hashes that carry their places in the low bits, which is much faster than sorting places by code.
    """
    places = np.uint64((1 << len(codes).bit_length()) - 1)
    keys = (mix(codes) & ~places) | np.arange(len(codes), dtype=np.uint64)
    keys.sort()
    order = (keys & places).astype(np.int64)
    ordered = codes[order]
    return order, np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])[:len(codes)])


def _merged(codes: np.ndarray, n: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, ...]:
    """One entry for each distinct n-gram: its occurrences, and the lowest and highest text hash."""
    order, begin = equal_together(codes)
    return codes[order[begin]], np.add.reduceat(n[order], begin), np.minimum.reduceat(low[order], begin), np.maximum.reduceat(high[order], begin)


def count_ngrams(docs: DataFrame, text: str = "text") -> DataFrame:
    """Every n-gram of all texts: columns code, n (occurrences), low and high (hashes of texts, equal if only one text holds it)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered, size = [], 0

        def hand_on() -> pa.RecordBatch:
            columns = _merged(*map(np.concatenate, zip(*gathered)))
            gathered.clear()
            return pa.RecordBatch.from_arrays([pa.array(c.view(np.int64)) for c in columns], ["code", "n", "low", "high"])

        for batch in batches:
            for part in text_slices(batch.column(0)):
                codes, first = ngram_codes(part)
                if not len(codes):
                    continue
                hashes = np.repeat(part.hash_spans(part.offsets[:-1], part.offsets[1:], False).view(np.int64), np.diff(first))
                gathered.append(_merged(codes, np.ones(len(codes), np.int64), hashes, hashes))
                size += len(gathered[-1][0])
                if size > GATHERED:
                    yield hand_on()
                    size = 0
        if gathered:
            yield hand_on()

    partial = docs.select(F.col(text).alias("text")).mapInArrow(count, "code long, n long, low long, high long")
    return partial.groupBy("code").agg(F.sum("n").alias("n"), F.min("low").alias("low"), F.max("high").alias("high"))


@dataclass(frozen=True)
class Level:
    """N-grams of one length in ascending order with their discounted probability, and
    their contexts in ascending order with the weight left to the next shorter n-grams."""

    ngrams: np.ndarray
    own: np.ndarray
    contexts: np.ndarray
    left: np.ndarray


def discounts(of: list[int]) -> list[float]:
    """Discounts for counts of 1, 2, and 3 or more, from how many n-grams have counts of 1, 2, 3 and 4."""
    one, two, three, four = (max(n, 1) for n in of)
    y = one / (one + 2 * two)
    raw = (1 - 2 * y * two / one, 2 - 3 * y * three / two, 3 - 4 * y * four / three)
    return [min(max(d, 0.0), most) for d, most in zip(raw, (0.9, 1.9, 2.9))]


def _sorted_columns(frame: DataFrame) -> list[np.ndarray]:
    table = frame.toArrow()
    keys = table.column(0).to_numpy().view(np.uint64)
    order = np.argsort(keys)
    return [keys[order], *(table.column(k).to_numpy()[order] for k in range(1, table.num_columns))]


@dataclass(frozen=True)
class CharacterModel:
    """Levels from single characters up to the longest n-grams."""

    levels: tuple[Level, ...]

    @staticmethod
    def fit(docs: DataFrame, text: str = "text", most_ngrams: int = 1 << 22) -> CharacterModel:
        """Learn from all texts. An n-gram needs one in most_ngrams of its length's occurrences, so no level holds more.

        Shorter n-grams are counted by the different characters that precede them. An empty table gives equal chances.
        """
        counts, levels = count_ngrams(docs, text), []
        for length in range(ORDER, 0, -1):
            counts = written(counts)
            total, *of = counts.agg(F.sum("n"), *(F.count_if(F.col("n") == k) for k in (1, 2, 3, 4))).first()
            taken = F.element_at(F.array(*map(F.lit, discounts(of))), F.least("n", F.lit(3)).cast("int"))
            kept = (F.col("low") != F.col("high")) & (F.col("n") >= (total or 0) / most_ngrams)
            counts = counts.withColumn("held", F.when(kept, F.col("n") - taken))
            ngrams, held = _sorted_columns(counts.where(kept).select("code", "held"))
            contexts, seen, all_held = _sorted_columns(
                counts.groupBy(F.shiftrightunsigned("code", CHAR_BITS).alias("context"))
                .agg(F.sum("n").alias("seen"), F.sum("held").alias("held")).where(F.col("held").isNotNull()))
            above = np.searchsorted(contexts, ngrams >> np.uint64(CHAR_BITS))
            levels.append(Level(ngrams, (held / seen[above]).astype(np.float32), contexts, (1 - all_held / seen).astype(np.float32)))
            shorter = F.col("code").bitwiseAND(F.lit((1 << CHAR_BITS * (length - 1)) - 1))
            counts = counts.groupBy(shorter.alias("code")).agg(F.count("*").alias("n"), F.min("low").alias("low"), F.max("high").alias("high"))
        return CharacterModel(tuple(reversed(levels)))

    def probability(self, codes: np.ndarray) -> np.ndarray:
        """Probability of the last character of each n-gram given the characters before it."""
        result = np.full(len(codes), 1 / (1 << CHAR_BITS))
        for length, level in enumerate(self.levels, 1):
            if not len(level.ngrams):
                continue
            wanted = codes & np.uint64((1 << CHAR_BITS * length) - 1)
            context = wanted >> np.uint64(CHAR_BITS)
            at = np.minimum(np.searchsorted(level.ngrams, wanted), len(level.ngrams) - 1)
            above = np.minimum(np.searchsorted(level.contexts, context), len(level.contexts) - 1)
            mixed = np.where(level.ngrams[at] == wanted, level.own[at], 0) + level.left[above] * result
            result = np.where(level.contexts[above] == context, mixed, result)
        return result
