"""Packing of tokenized documents into training sequences.

Vector bin packing with the dot-product heuristic: a sequence has room for so many
tokens, segments and loss-bearing tokens, and each waiting example asks for some of
each. Of the examples that fit, the one whose demand has the largest dot product
with the remaining room goes in next, so scarce room is given to examples that use
it well. If none fits whole, one is cut. A sequence that closes early is cut to
power-of-two lengths, which need no padding.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.llm.tokens import word_tokenizer
from leadflow.llm.wordhash import text_slices

PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, loss_tokens long, "
          "sequence_id long, offset long")


@dataclass(frozen=True)
class SequenceLimits:
    """What one sequence may hold, and how many examples a task weighs against each other."""

    tokens: int = 4096
    segments: int = 512
    loss_tokens: int = 4096
    waiting: int = 512


@dataclass
class Example:
    """Some of a document's ids, from `start` to `end`; those from `loss_from` on bear loss."""

    doc_id: int | None
    ids: np.ndarray
    start: int
    end: int
    loss_from: int

    def cut(self, length: int) -> Example:
        """Take the first `length` ids away as an example of their own."""
        head = Example(self.doc_id, self.ids, self.start, self.start + length, self.loss_from)
        self.start += length
        return head

    def demand(self) -> tuple[int, int, int]:
        return self.end - self.start, 1, max(self.end - max(self.start, self.loss_from), 0)


class Packer:
    """Packs a stream of examples. Holds at most `waiting` of them, besides the longest."""

    def __init__(self, limits: SequenceLimits, first_sequence: int):
        self.limits, self.sequence = limits, first_sequence
        self.room = np.array([limits.tokens, limits.segments, limits.loss_tokens])
        self.examples: list[Example] = []
        self.demands = np.zeros((0, 3), np.int64)

    def add(self, new: list[Example]) -> Iterator[tuple]:
        """Queue examples and yield the pieces of every sequence that can be filled meanwhile."""
        for example in new:
            self.examples.append(example)
            if len(self.examples) > self.limits.waiting:
                yield from self._fill_until(self.limits.waiting // 2)

    def finish(self) -> Iterator[tuple]:
        yield from self._fill_until(0)

    def _fill_until(self, left: int) -> Iterator[tuple]:
        self.demands = np.array([e.demand() for e in self.examples]).reshape(-1, 3)
        while len(self.examples) > left:
            yield from self._emit(self._fill())

    def _take(self, k: int) -> Example:
        self.demands[k] = self.demands[-1]
        self.demands = self.demands[:-1]
        self.examples[k], self.examples[-1] = self.examples[-1], self.examples[k]
        return self.examples.pop()

    def _fill(self) -> list[Example]:
        """The pieces of one sequence."""
        chosen, room = [], self.room.copy()
        while len(self.examples) and room.min() > 0:
            gain = (self.demands / self.room) @ (room / self.room)
            gain[(self.demands > room).any(1)] = -1
            k = int(gain.argmax())
            if gain[k] < 0:  # none fits whole: cut the one that leaves the fewest tokens over
                k = int(self.demands[:, 0].argmin())
                example = self.examples[k]
                free_of_loss = max(example.loss_from - example.start, 0)
                piece = example.cut(min(int(room[0]), free_of_loss + int(room[2]), example.end - example.start))
                self.demands[k] = example.demand()
                if example.start == example.end:
                    self._take(k)
            else:
                piece = self._take(k)
            room -= piece.demand()
            chosen.append(piece)
        return chosen

    def _emit(self, pieces: list[Example]) -> Iterator[tuple]:
        """Rows of a full sequence, or of several of power-of-two lengths."""
        total = sum(p.end - p.start for p in pieces)
        while total:
            size = total if total == self.limits.tokens else 1 << (total.bit_length() - 1)
            total, offset = total - size, 0
            while offset < size:
                piece = pieces[0]
                if piece.end - piece.start > size - offset:
                    piece = piece.cut(size - offset)
                else:
                    pieces.pop(0)
                length, _, loss = piece.demand()
                yield (piece.doc_id, piece.start, length, piece.ids[piece.start:piece.end].astype("<u4").tobytes(),
                       len(piece.ids), loss, self.sequence, offset)
                offset += length
            self.sequence += 1


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, limits: SequenceLimits = SequenceLimits(),
                   text: str = "text", key: str = "doc_id", prompt_tokens: Column | None = None) -> DataFrame:
    """Tokenize documents, end each with end_id, and pack them: one row per piece of a document.

    `tokenizer` is the JSON definition of one that drops white space. `prompt_tokens` gives
    the ids at a document's start that bear no loss (none by default). `ids` holds a piece's
    ids as little-endian unsigned 32-bit numbers; `start` is its place in the document and
    `offset` its place in the sequence. Every id lies in exactly one piece. A null or empty
    text is just end_id. Null and repeated keys are packed like others. Each task packs its
    own rows, so nothing is shuffled; sequence ids are unique over all tasks.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_tokenizer(tokenizer)
        packer = Packer(limits, TaskContext.get().partitionId() << 40)
        for batch in batches:
            keys, prompts = batch.column(0).to_pylist(), batch.column(2).to_pylist()
            for part in text_slices(batch.column(1)):
                ids, first = encoder.encode(part)
                new = []
                for row, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist()), part.first_row):
                    own = np.append(ids[a:b], np.uint32(end_id))
                    new.append(Example(keys[row], own, 0, len(own), prompts[row] or 0))
                yield _rows(packer.add(new))
        yield _rows(packer.finish())

    rows = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"),
                       (F.lit(0) if prompt_tokens is None else prompt_tokens).cast("long").alias("prompt_tokens"))
    return rows.mapInArrow(pack, PIECES)


def _rows(pieces: Iterator[tuple]) -> pa.RecordBatch:
    names = [field.split(" ")[0] for field in PIECES.split(", ")]
    columns = list(zip(*pieces)) or [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, pa.binary() if n == "ids" else pa.int64()) for n, c in zip(names, columns)], names)
