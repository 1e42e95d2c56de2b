"""Quality rules for documents: counting rules, then perplexity bands of a character n-gram model.

The model is learned from all documents (see `charmodel`). Each language gets its own
lower and upper perplexity limit, set from the quartiles of its documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.llm.charmodel import CharacterModel, equal_together, ngram_codes
from leadflow.llm.storage import stored
from leadflow.llm.wordhash import IS_SPACE, TextSlice, mix, text_slices

REPEAT_WINDOW = 8

IS_SYMBOL = np.zeros(256, bool)
IS_SYMBOL[list(b"#*$%&|<>")] = True


@dataclass(frozen=True)
class QualityRules:
    """Limits of the rules. A document fails below min_words, or when more than
    max_repeated_percent of its words lie in repeated 8-word windows, or when its
    log-perplexity (natural log, per character) lies outside its language's middle half by more
    than band_width quartile distances (at least min_margin) plus sampling_error divided by
    the square root of its length, since short texts scatter more widely."""

    min_words: int = 20
    max_repeated_percent: int = 30
    band_width: float = 2.5
    min_margin: float = 0.07
    sampling_error: float = 2.0


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    totals = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return totals[offsets[1:]] - totals[offsets[:-1]]


def _repeated(keys: np.ndarray) -> np.ndarray:
    """For each key, whether it occurs at least twice."""
    ordered = np.sort(keys)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return np.zeros(len(keys), bool)
    return twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys


def _repeat_words(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Per text, the words inside 8-word windows that the text holds at least twice."""
    n = len(hashes)
    if n < REPEAT_WINDOW:
        return np.zeros(len(first) - 1, np.int64)
    text_of = np.repeat(np.arange(len(first) - 1, dtype=np.uint64), np.diff(first))
    size = n - REPEAT_WINDOW + 1
    keys = mix(text_of[:size] + np.uint64(1))
    for k in range(REPEAT_WINDOW):
        keys = mix(keys + hashes[k:k + size])
    whole = text_of[:size] == text_of[REPEAT_WINDOW - 1:]
    starts = np.flatnonzero(whole)[_repeated(keys[whole])]
    edges = np.zeros(n + 1, np.int64)
    edges[starts] += 1
    edges[starts + REPEAT_WINDOW] -= 1
    return _per_text(np.cumsum(edges[:-1]) > 0, first)


def _repeat_lines(part: TextSlice, word_starts: np.ndarray) -> np.ndarray:
    """Per text, the lines with a word that equal an earlier line of the text."""
    starts, ends, first = part.lines()
    row = np.repeat(np.arange(part.n_rows), np.diff(first))
    has_word = np.searchsorted(word_starts, ends) > np.searchsorted(word_starts, starts)
    starts, ends, row = starts[has_word], ends[has_word], row[has_word]
    keys = mix(part.hash_spans(starts, ends, False) + mix(row.astype(np.uint64)))
    _, first_seen = np.unique(keys, return_index=True)
    return np.bincount(row, minlength=part.n_rows) - np.bincount(row[first_seen], minlength=part.n_rows)


#: No character counts as rarer than this, so that a few words in a foreign script don't condemn a text.
RAREST = 2.0**-14


def _log_perplexity(part: TextSlice, model: CharacterModel) -> np.ndarray:
    """Per text, the mean negative log-probability of its characters (0 for no text)."""
    codes, first = ngram_codes(part)
    order, begin = equal_together(codes)
    logs = np.empty(len(codes))
    logs[order] = np.repeat(np.log(np.maximum(model.probability(codes[order[begin]]), RAREST)), np.diff(begin, append=len(codes)))
    totals = np.concatenate([[0], np.cumsum(logs)])
    return (totals[first[:-1]] - totals[first[1:]]) / np.maximum(np.diff(first), 1)


METRICS = "struct<n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,n_repeat_words:bigint,log_perplexity:double>"


def text_metrics(text: Column, model: Broadcast[CharacterModel]) -> Column:
    """Struct of the counts that the rules use and the mean negative log-probability per character (0 for no text)."""

    @F.arrow_udf(METRICS)
    def measure(column: pa.Array) -> pa.Array:
        found = []
        for part in text_slices(column):
            starts, ends, first = part.words()
            visible = ~IS_SPACE[part.data] & ((part.data & 0xC0) != 0x80)
            found.append((
                np.diff(first), _per_text(visible, part.offsets), _per_text(IS_SYMBOL[part.data], part.offsets),
                _repeat_lines(part, starts), _repeat_words(part.hash_spans(starts, ends, False), first),
                _log_perplexity(part, model.value)))
        names = [field.split(":")[0] for field in METRICS[7:-1].split(",")]
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 5 + [np.zeros(0)]
        return pa.StructArray.from_arrays([pa.array(c) for c in columns], names)

    return measure(text)


def judge_documents(docs: DataFrame, rules: QualityRules = QualityRules(), text: str = "text",
                    lang: str = "lang") -> DataFrame:
    """Add a struct column `quality` with the metrics, base_failed and kept; every row and column stays.

    A null text counts as empty and fails the word minimum. A null language is a
    language of its own. Repeated rows are judged alike. An existing column named
    `quality` is replaced.
    """
    model = docs.sparkSession.sparkContext.broadcast(CharacterModel.fit(docs, text))
    # The row travels in a struct, so that no column name can clash.
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "quality")).alias("row")
    measured = docs.select(row, F.coalesce(F.col(lang), F.lit("")).alias("language"), text_metrics(F.col(text), model).alias("quality"))
    failed = (F.col("quality.n_words") < rules.min_words) | (
        100 * F.col("quality.n_repeat_words") > rules.max_repeated_percent * F.col("quality.n_words"))
    quartiles = stored(
        # Failed texts become null instead of being filtered out, as a filter would measure every text once more.
        measured.select("language", F.when(~failed, F.col("quality.log_perplexity")).alias("x")).groupBy("language")
        .agg(F.percentile_approx("x", [0.25, 0.5, 0.75], 1000).alias("q")))
    margin = F.greatest(F.lit(rules.min_margin), rules.band_width * (F.col("q")[2] - F.col("q")[0]))
    bands = quartiles.select("language", (F.col("q")[0] - margin).alias("low"), (F.col("q")[2] + margin).alias("high"))
    scatter = rules.sampling_error / F.sqrt(F.greatest(F.col("quality.word_chars") + F.col("quality.n_words"), F.lit(1)))
    inside = F.coalesce(F.col("quality.log_perplexity").between(F.col("low") - scatter, F.col("high") + scatter), F.lit(True))
    judged = F.col("quality").withField("base_failed", failed).withField("kept", ~failed & inside).alias("quality")
    return measured.join(bands, "language", "left").select("row.*", judged)
