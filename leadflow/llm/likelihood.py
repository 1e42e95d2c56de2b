"""Log-likelihood of whole documents under a word-frequency model and a recurrent language model.

Spark counts every word of the training documents. The most frequent words form
the vocabulary of a gated recurrent model, which tasks train on their shares of the
documents and whose weights are averaged after each round. A word outside the
vocabulary is predicted as a rare word and then by its own count among rare words.
Counts of frequent words go to the tasks; those of all others are joined.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.llm.gru import END, RARE, Model, Trainer, class_edges, initial_weights, score, use_one_thread
from leadflow.llm.storage import stored
from leadflow.llm.wordhash import TextSlice, text_slices

#: Hash that stands for the end of a text, counted as a word.
END_WORD = 1
#: At most so many of the most frequent words are sent to every task.
SENT_WORDS = 1 << 18
LEADING_BITS = 20
VOCABULARY = 4096
#: Training documents are read by tasks of at least about so many words. A corpus with fewer is learned in several passes.
TASK_WORDS = 1_000_000
MOST_PASSES = 64
#: A longer text is learned in stretches of so many words, side by side, as if each were a text. Scores are of whole texts.
STRETCH_WORDS = 4096
#: Weights of so many tasks are averaged at once, and then the averages.
AVERAGED_TASKS = 256
#: Sixteenths of the training documents that each round of averaging learns from.
ROUNDS = ((0, 1), (1, 4), (4, 16))
SCORE_BYTES = 6_000_000
TRAIN_BYTES = 1_000_000


def _text_words(part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's words and its end, and where each text begins (plus the total)."""
    starts, ends, first = part.words()
    return np.insert(part.hash_spans(starts, ends, True), first[1:], np.uint64(END_WORD)), first + np.arange(len(first))


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """How often each word occurs over all texts: word (its hash) and n."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, counts, waiting = np.zeros(0, np.uint64), np.zeros(0, np.int64), []
        for batch in batches:
            for part in text_slices(batch.column(0)):
                waiting.append(_text_words(part)[0])
                if sum(map(len, waiting)) > 2_000_000:
                    words, counts = _added(words, counts, waiting)
                    waiting = []
                    if len(words) > 1_000_000:  # hand over what has gathered, to keep memory bounded
                        yield pa.RecordBatch.from_pydict({"word": words.view(np.int64), "n": counts})
                        words, counts = words[:0], counts[:0]
        words, counts = _added(words, counts, waiting)
        yield pa.RecordBatch.from_pydict({"word": words.view(np.int64), "n": counts})

    return docs.select(F.col(text).alias("text")).mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _added(words: np.ndarray, counts: np.ndarray, more: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    new, n = np.unique(np.concatenate(more or [words[:0]]), return_counts=True)
    merged, use = np.unique(np.concatenate([words, new]), return_inverse=True)
    return merged, np.bincount(use, np.concatenate([counts, n]), minlength=len(merged)).astype(np.int64)


@dataclass(frozen=True)
class WordTable:
    """Frequent words in order of their hashes, their counts and vocabulary numbers, and totals over all words."""

    hashes: np.ndarray
    counts: np.ndarray
    numbers: np.ndarray
    total: int
    distinct: int
    vocabulary_counts: np.ndarray

    @staticmethod
    def from_counts(counts: DataFrame) -> WordTable:
        sizes = counts.groupBy("n").agg(F.count("*").alias("words")).toArrow().sort_by([("n", "descending")])
        n, words = sizes["n"].to_numpy(), sizes["words"].to_numpy()
        fits = int(np.searchsorted(np.cumsum(words), SENT_WORDS, side="right"))
        least = int(n[fits - 1]) if fits else int(n[0]) + 1 if len(n) else 1
        sent = counts.where(F.col("n") >= least).toArrow()  # at most SENT_WORDS rows
        hashes, own = sent["word"].to_numpy().view(np.uint64), sent["n"].to_numpy()
        order = np.lexsort((hashes, -own, hashes != END_WORD))[:VOCABULARY - 1]
        numbers = np.zeros(len(hashes), np.int64)
        numbers[order] = np.arange(1, len(order) + 1)
        total, by_hash = int((n * words).sum()), np.argsort(hashes)
        known = np.zeros(max(len(order), 1) + 1, np.int64)
        known[1:len(order) + 1] = own[order]
        known[RARE] = total - known[1:].sum()
        return WordTable(hashes[by_hash], own[by_hash], numbers[by_hash], total, int(words.sum()), known)

    def reader(self) -> WordReader:
        return WordReader(self)


class WordReader:
    """Looks words up by the leading bits of their hashes, which are spread evenly."""

    def __init__(self, table: WordTable):
        self.table = table
        edges = np.arange(1 << LEADING_BITS, dtype=np.uint64) << np.uint64(64 - LEADING_BITS)
        self.begins = np.append(np.searchsorted(table.hashes, edges), len(table.hashes)).astype(np.int32)

    def look_up(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Counts of words (0 if not among the frequent) and their vocabulary numbers."""
        counts = np.zeros(len(words), np.int64)
        numbers = np.where(words == END_WORD, END, RARE)
        lead = (words >> np.uint64(64 - LEADING_BITS)).astype(np.int32)
        at, end, open_ = self.begins[lead], self.begins[lead + 1], np.arange(len(words))
        while True:
            left = at < end
            at, end, open_ = at[left], end[left], open_[left]
            if not len(at):
                return counts, numbers
            same = self.table.hashes[at] == words[open_]
            counts[open_[same]], numbers[open_[same]] = self.table.counts[at[same]], self.table.numbers[at[same]]
            at, end, open_ = at[~same] + 1, end[~same], open_[~same]


WEIGHTS_SCHEMA = "name string, learned long, data binary"


def _average(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Mean of one kind of weights over tasks, by the number of words that each has learned from."""
    total, sums = 0, 0.0
    for batch in rows:
        for name, learned, data in zip(*(batch.column(k).to_pylist() for k in ("name", "learned", "data"))):
            total, sums = total + learned, sums + np.frombuffer(data, np.float32) * np.float64(learned)
    yield pa.RecordBatch.from_pydict({"name": [name], "learned": [total], "data": [(sums / total).astype(np.float32).tobytes()]})


def _numbered_texts(batches: Iterator[pa.RecordBatch], reader: WordReader) -> Iterator[np.ndarray]:
    """Vocabulary numbers of the words of each text, or of each stretch of a long one, with an end."""
    for batch in batches:
        for part in text_slices(batch.column(0), TRAIN_BYTES):
            words, first = _text_words(part)
            for text in np.split(reader.look_up(words)[1], first[1:-1]):
                for start in range(0, len(text), STRETCH_WORDS):
                    stretch = text[start:start + STRETCH_WORDS]
                    yield stretch if stretch[-1] == END else np.append(stretch, END)


def train(docs: DataFrame, table: WordTable, share: Column, text: str = "text") -> Model:
    """Train on all documents in rounds. `share` is a number from 0 to 15 that deals documents to rounds."""
    edges = class_edges(table.vocabulary_counts)
    weights = initial_weights(table.vocabulary_counts, edges)
    tasks = max(table.total // TASK_WORDS, 1)
    passes = min(-(-TASK_WORDS // max(table.total, 1)), MOST_PASSES)
    for low, high in ROUNDS:

        def learn(batches: Iterator[pa.RecordBatch], weights: dict = weights) -> Iterator[pa.RecordBatch]:
            use_one_thread()
            trainer = Trainer(Model({k: w.copy() for k, w in weights.items()}, edges))
            texts = _numbered_texts(batches, table.reader())
            trainer.learn(texts if passes == 1 else chain.from_iterable(repeat(list(texts), passes)))  # a list of at most TASK_WORDS words
            if trainer.learned:
                for name, w in trainer.model.weights.items():
                    yield pa.RecordBatch.from_pydict({"name": [name], "learned": [trainer.learned], "data": [w.tobytes()]})

        trained = docs.where(share.between(low, high - 1)).select(F.col(text).alias("text")).coalesce(tasks).mapInArrow(learn, WEIGHTS_SCHEMA)
        some = trained.withColumn("some", F.floor(F.spark_partition_id() / AVERAGED_TASKS)).groupBy("name", "some")
        averages = some.applyInArrow(_average, WEIGHTS_SCHEMA).groupBy("name").applyInArrow(_average, WEIGHTS_SCHEMA)
        for row in averages.collect():  # six rows of fixed size
            weights = weights | {row.name: np.frombuffer(row.data, np.float32).reshape(weights[row.name].shape)}
    return Model(weights, edges)


def score_documents(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Score whole documents: doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score (log10 probabilities).

    Documents whose crc32 of the id as text leaves 1 when divided by 5 are held out; counts and model
    learn from all others. Words are compared without regard to ASCII case, and a text's end counts as a word. A null or
    empty text is its end alone. A null key is trained on and scored, with a null id. Repeated rows are scored alike.
    """
    held_out = F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 1, F.lit(False))
    learned = docs.where(~held_out)
    counts = stored(count_words(learned, text))
    table = WordTable.from_counts(counts)
    model = train(learned, table, F.pmod(F.coalesce(F.xxhash64(key), F.lit(0)), F.lit(16)), text)
    edges, weights = model.edges, model.weights

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        use_one_thread()
        scorer, reader = Model(weights, edges), table.reader()
        for batch in batches:
            for part in text_slices(batch.column(2), SCORE_BYTES):
                words, first = _text_words(part)
                own, numbers = reader.look_up(words)
                sent, logs = own > 0, np.log10(own + 0.5)
                per_text = lambda x: np.add.reduceat(x, first[:-1])
                missing = np.concatenate([[0], np.cumsum(~sent)])[first].astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    *(batch.column(k).slice(part.first_row, part.n_rows) for k in (0, 1)), pa.array(np.diff(first)),
                    pa.array(per_text(sent.astype(np.int64))), pa.array(per_text(np.where(sent, logs, 0))),
                    pa.array(per_text(np.where(sent & (numbers == RARE), logs, 0))), pa.array(per_text((numbers == RARE).astype(np.int64))),
                    pa.array(score(scorer, np.split(numbers, first[1:-1])) / math.log(10)),
                    pa.ListArray.from_arrays(pa.array(missing), pa.array(words[~sent].view(np.int64)))],
                    ["doc_id", "held_out", "n_tokens", "n_known", "logs", "rare_logs", "n_rare", "model_score", "others"])

    schema = ("doc_id long, held_out boolean, n_tokens long, n_known long, logs double, rare_logs double, n_rare long, "
              "model_score double, others array<long>")
    rows = docs.select(F.col(key).cast("long").alias("doc_id"), held_out.alias("held_out"), F.col(text).alias("text"))
    scored = stored(rows.mapInArrow(run, schema).withColumn("row", F.monotonically_increasing_id()))
    others = (scored.select("row", F.explode("others").alias("word")).groupBy("row", "word").agg(F.count("*").alias("times"))
              .join(counts, "word", "left").groupBy("row").agg(
                  F.sum(F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)).alias("other_known"),
                  F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("other_logs")))
    rare_total = int(table.vocabulary_counts[RARE])
    rare_kinds = table.distinct - int((table.vocabulary_counts[1:] > 0).sum())
    other_logs = F.coalesce("other_logs", F.lit(0.0))
    return scored.join(others, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("other_known", F.lit(0))).alias("n_known"),
        F.lit(table.total).cast("long").alias("train_tokens"),
        (F.col("logs") + other_logs - F.col("n_tokens") * math.log10(table.total + 0.5 * (table.distinct + 1))).alias("base_score"),
        (F.col("model_score") + F.col("rare_logs") + other_logs
         - F.col("n_rare") * math.log10(rare_total + 0.5 * (rare_kinds + 1))).alias("score"))
