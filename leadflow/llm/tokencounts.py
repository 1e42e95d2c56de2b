"""Token counts of whole texts, looked up chunk by chunk on the map side.

Lengths of the most frequent chunks are sent to all tasks in a compact hash table.
Chunks that it lacks are tokenized once per worker process and kept there. Texts and
chunks are never shuffled: each task sums up its chunk frequencies in a summary of
fixed size, and only the summaries are merged, in a tree.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.llm.chunks import KeptChunks, PieceEncoder, find_chunks, piece_encoder, with_leading_space
from leadflow.llm.wordhash import text_slices

#: Chunks in a summary, and so in the table sent to all tasks.
FREQUENT_CHUNKS = 1 << 15
#: Longer chunks are not taken into summaries, which bounds a summary's bytes.
LONGEST_FREQUENT = 64
#: So many summaries are merged at a time, in so many steps; any left after that are merged at the end.
FAN_IN = 128
MERGE_STEPS = 3
SLICE_BYTES = 1_000_000

_SUMMARY = "task long, hashes array<long>, counts array<long>, chunks array<binary>"


@dataclass
class ChunkSummary:
    """Frequent chunks with a lower bound of their counts. Any that makes up more than 1 / FREQUENT_CHUNKS of all is in it."""

    hashes: np.ndarray
    counts: np.ndarray
    chunks: np.ndarray

    @staticmethod
    def empty() -> ChunkSummary:
        return ChunkSummary(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, object))

    def plus(self, hashes: np.ndarray, counts: np.ndarray, chunk_at: Callable[[int], bytes]) -> ChunkSummary:
        """Add counts of distinct chunks; `chunk_at` gives the bytes of one that stays."""
        distinct, first, use = np.unique(np.concatenate([self.hashes, hashes]), return_index=True, return_inverse=True)
        total = np.bincount(use, np.concatenate([self.counts, counts]), minlength=len(distinct)).astype(np.int64)
        if len(total) > FREQUENT_CHUNKS:
            total -= np.partition(total, -FREQUENT_CHUNKS - 1)[-FREQUENT_CHUNKS - 1]
        stay = total > 0
        own = len(self.hashes)
        chunks = np.empty(int(stay.sum()), object)
        chunks[:] = [self.chunks[k] if k < own else chunk_at(k - own) for k in first[stay].tolist()]
        return ChunkSummary(distinct[stay], total[stay], chunks)

    def row(self, task: int) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([task]), pa.array([self.hashes.view(np.int64)], pa.list_(pa.int64())),
             pa.array([self.counts], pa.list_(pa.int64())), pa.array([self.chunks.tolist()], pa.list_(pa.binary()))],
            ["task", "hashes", "counts", "chunks"])

    def plus_rows(self, batch: pa.RecordBatch) -> ChunkSummary:
        total = self
        for hashes, counts, chunks in zip(*(batch.column(k) for k in (1, 2, 3))):
            values = chunks.values
            total = total.plus(hashes.values.to_numpy().view(np.uint64), counts.values.to_numpy(), lambda k: values[k].as_py())
        return total


def frequent_chunks(docs: DataFrame, text: str = "text") -> ChunkSummary:
    """The most frequent chunks of all texts. At most FREQUENT_CHUNKS short ones come to the driver."""

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = ChunkSummary.empty()
        for batch in batches:
            for part in text_slices(batch.column(0), SLICE_BYTES):
                part = with_leading_space(part)
                starts, ends, _ = find_chunks(part)
                short = ends - starts <= LONGEST_FREQUENT
                starts, ends = starts[short], ends[short]
                hashes, first, counts = np.unique(part.hash_spans(starts, ends, False), return_index=True, return_counts=True)
                total = total.plus(hashes, counts, lambda k: part.data[starts[first[k]]:ends[first[k]]].tobytes())
        yield total.row(TaskContext.get().partitionId())

    def merge(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = ChunkSummary.empty()
        for batch in batches:
            total = total.plus_rows(batch)
        yield total.row(key[0].as_py())

    summaries = docs.select(F.col(text).alias("text")).mapInArrow(summarize, _SUMMARY)
    for _ in range(MERGE_STEPS):
        summaries = summaries.withColumn("task", F.floor(F.col("task") / FAN_IN)).groupBy("task").applyInArrow(merge, _SUMMARY)
    total = ChunkSummary.empty()
    for batch in summaries.toArrow().to_batches():
        total = total.plus_rows(batch)
    return total


class LengthTable:
    """Hash table of chunk lengths in tokens: open addressing with linear probing, in two flat arrays."""

    def __init__(self, hashes: np.ndarray, lengths: np.ndarray):
        self.bits = max(int(2 * len(hashes)).bit_length(), 1)
        self.keys, self.lengths = np.zeros(1 << self.bits, np.uint64), np.full(1 << self.bits, -1, np.int32)
        slots = self._slots(hashes)
        while len(hashes):
            slot, first = np.unique(slots, return_index=True)
            first = first[self.lengths[slot] < 0]
            self.keys[slots[first]], self.lengths[slots[first]] = hashes[first], lengths[first]
            waiting = np.ones(len(hashes), bool)
            waiting[first] = False
            hashes, lengths, slots = hashes[waiting], lengths[waiting], self._next(slots[waiting])

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - self.bits)).astype(np.int64)

    def _next(self, slots: np.ndarray) -> np.ndarray:
        return (slots + 1) & ((1 << self.bits) - 1)

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        """Each chunk's length, or -1 for those not in the table."""
        slots = self._slots(hashes)
        found = self.lengths[slots]
        open_ = np.flatnonzero((self.keys[slots] != hashes) & (found >= 0))
        slots = slots[open_]
        while len(open_):
            slots = self._next(slots)
            found[open_] = self.lengths[slots]
            further = (self.keys[slots] != hashes[open_]) & (found[open_] >= 0)
            open_, slots = open_[further], slots[further]
        return found


@lru_cache(maxsize=1)
def _kept_lengths(model: bytes) -> KeptChunks:
    return KeptChunks(1)


def count_tokens(docs: DataFrame, model: bytes, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Count each text's tokens under a sentencepiece model, given as the bytes of its file: doc_id, n_bytes and n_tokens.

    The counts are those of the whole text, whatever its length; n_bytes is its length in UTF-8. A null
    or empty text has none. Null and repeated keys keep a row each, and a table without rows gives none.
    Chunks are told apart by 64-bit hashes.
    """
    frequent = frequent_chunks(docs, text)
    _, _, lengths, _ = PieceEncoder(model).encode(frequent.chunks.tolist())
    table = docs.sparkSession.sparkContext.broadcast(LengthTable(frequent.hashes, lengths))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, kept, sent = piece_encoder(model), _kept_lengths(model), table.value
        for batch in batches:
            for plain in text_slices(batch.column(1), SLICE_BYTES):
                part = with_leading_space(plain)
                starts, ends, first_chunk = find_chunks(part)
                hashes = part.hash_spans(starts, ends, False)
                counts = sent.look_up(hashes).astype(np.int64)
                others = np.flatnonzero(counts < 0)
                distinct, first = np.unique(hashes[others], return_index=True)
                if len(kept.hashes) > kept.limit:
                    kept.forget()
                new = kept.missing(distinct)
                chunks = [part.data[a:b].tobytes() for a, b in zip(starts[others[first[new]]].tolist(), ends[others[first[new]]].tolist())]
                kept.add(distinct[new], encoder.encode(chunks)[2][:, None])
                counts[others] = kept.look_up(hashes[others])[:, 0]
                n_bytes = np.diff(plain.offsets)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(plain.first_row, plain.n_rows), pa.array(n_bytes),
                     pa.array(np.where(n_bytes > 0, np.add.reduceat(counts, first_chunk[:-1]), 0))], ["doc_id", "n_bytes", "n_tokens"])

    rows = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")
