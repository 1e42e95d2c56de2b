"""Alignment of two tokenizers over whole texts, and how often their tokens meet in a corpus.

Within each batch, an as-of merge keyed by document finds for every token start the
token of the other side that covers it. Both directions together give all overlaps.
Where tokens of both sides end at the same byte, a group ends: the smallest stretches
that both tokenizers cut out alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadflow.llm.chunks import ChunkEncoder, KeptChunks, byte_encoder, find_chunks, piece_encoder, spread, with_leading_space
from leadflow.llm.storage import stored, written
from leadflow.llm.wordhash import TextSlice, text_slices

#: Pairs that make up more than this part of all links are sent to every task, so there are fewer than so many.
SENT_PAIRS = 1 << 20
SLICE_BYTES = 1_000_000
_ID_BITS = 20

ALIGNED = ("row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, "
           "a_ids array<int>, b_ids array<int>, times array<int>")


@dataclass
class Tokens:
    """Tokens of several texts in order: their ids, where each begins and ends among all bytes, and its text's number."""

    ids: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    texts: np.ndarray

    def frame(self, name: str) -> pd.DataFrame:
        return pd.DataFrame({"at": self.starts, "text": self.texts, name: np.arange(len(self.ids))})


class PairEncoder:
    """Tokenizes texts with two tokenizers, each distinct chunk once per worker process."""

    def __init__(self, a: ChunkEncoder, b: ChunkEncoder):
        self.sides = (a, b)
        self.kept = KeptChunks(5)  # begin and number of its ids on either side, and whether both make up its bytes
        self._forget()

    def _forget(self) -> None:
        self.kept.forget()
        self.ids = [np.zeros(0, np.int32), np.zeros(0, np.int32)]

    def encode(self, part: TextSlice) -> tuple[Tokens, Tokens]:
        """Tokens of texts that begin with a space. Texts that either side doesn't make up again have none."""
        starts, ends, first_chunk = find_chunks(part)
        hashes = part.hash_spans(starts, ends, False)
        distinct, first, use = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.kept.hashes) > self.kept.limit:
            self._forget()
        new = self.kept.missing(distinct)
        chunks = [part.data[a:b].tobytes() for a, b in zip(starts[first[new]].tolist(), ends[first[new]].tolist())]
        rows = np.zeros((len(chunks), 5), np.int64)
        rows[:, 4] = 1
        for side, encoder in enumerate(self.sides):
            ids, begins, counts, exact = encoder.encode(chunks)
            rows[:, 2 * side], rows[:, 2 * side + 1] = begins + len(self.ids[side]), counts
            rows[:, 4] &= exact
            self.ids[side] = np.concatenate([self.ids[side], ids])
        self.kept.add(distinct[new], rows)
        known = self.kept.look_up(distinct)[use]
        lengths = np.diff(first_chunk)
        whole = (np.minimum.reduceat(known[:, 4], first_chunk[:-1]) == 1) & (np.diff(part.offsets) > 1)
        text_of = np.repeat(np.arange(part.n_rows), lengths)
        stays = whole[text_of]
        known, text_of, starts = known[stays], text_of[stays], starts[stays]
        return tuple(self._tokens(side, known[:, 2 * side], known[:, 2 * side + 1], text_of, starts) for side in (0, 1))

    def _tokens(self, side: int, begins: np.ndarray, counts: np.ndarray, text_of: np.ndarray, starts: np.ndarray) -> Tokens:
        ids = self.ids[side][spread(begins, counts)]
        sizes = self.sides[side].sizes[ids]
        total = np.cumsum(sizes) - sizes
        first = np.cumsum(counts) - counts
        token_starts = total + np.repeat(starts - total[first] if len(ids) else starts, counts)
        return Tokens(ids, token_starts, token_starts + sizes, np.repeat(text_of, counts))


@lru_cache(maxsize=1)
def _pair_encoder(definition: str, model: bytes) -> PairEncoder:
    return PairEncoder(byte_encoder(definition), piece_encoder(model))


def overlaps(a: Tokens, b: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """Indices of all tokens of both sides that share a byte, each pair once."""
    left, right = a.frame("a"), b.frame("b")
    covers_a = pd.merge_asof(left, right, on="at", by="text")
    covers_b = pd.merge_asof(right, left, on="at", by="text")
    covers_b = covers_b[a.starts[covers_b["a"].to_numpy(np.int64)] < covers_b["at"].to_numpy()]  # equal starts are in the other direction
    both = pd.concat([covers_a, covers_b])
    return both["a"].to_numpy(np.int64), both["b"].to_numpy(np.int64)


class _Numbers:
    """The decimal text of every number below a limit, each followed by one more byte."""

    def __init__(self, limit: int):
        texts = [b"%d," % n for n in range(limit)]
        self.data = np.frombuffer(b"".join(texts), np.uint8)
        self.sizes = np.array([len(t) for t in texts])
        self.begins = np.cumsum(self.sizes) - self.sizes


def _group_texts(a: Tokens, b: Tokens, numbers: _Numbers, n_texts: int) -> tuple[pa.Array, np.ndarray]:
    """Each text's groups written as 'a1,a2|b1;a3|b2,b3', and their number."""
    shared = np.intersect1d(a.ends, b.ends, assume_unique=True)
    group_a, group_b = np.searchsorted(shared, a.ends), np.searchsorted(shared, b.ends)
    in_a, in_b = np.cumsum(np.bincount(group_a, minlength=len(shared))), np.cumsum(np.bincount(group_b, minlength=len(shared)))
    place_a = np.arange(len(a.ids)) + np.append(0, in_b)[group_a]
    place_b = np.arange(len(b.ids)) + in_a[group_b]
    ids, marks = np.zeros(len(place_a) + len(place_b), np.int64), np.full(len(place_a) + len(place_b), ord(","), np.uint8)
    ids[place_a], ids[place_b] = a.ids, b.ids
    marks[place_a[in_a - 1]], marks[place_b[in_b - 1]] = ord("|"), ord(";")
    sizes = numbers.sizes[ids]
    per_text = np.bincount(a.texts, minlength=n_texts) + np.bincount(b.texts, minlength=n_texts)
    last = np.cumsum(per_text)[per_text > 0] - 1
    sizes[last] -= 1  # nothing follows a text's last id
    ends = np.cumsum(sizes)
    data = numbers.data[spread(numbers.begins[ids], sizes)]
    inner = np.ones(len(ids), bool)
    inner[last] = False
    data[ends[inner] - 1] = marks[inner]
    offsets = np.append(0, ends)[np.append(0, np.cumsum(per_text))]
    n_groups = np.bincount(b.texts[in_b - 1] if len(shared) else b.texts[:0], minlength=n_texts)
    return pa.LargeStringArray.from_buffers(n_texts, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)).cast(pa.string()), n_groups


def align_tokens(docs: DataFrame, definition: str, model: bytes, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Align two tokenizers over each text: the byte-level one `definition` (JSON), and the sentencepiece `model` (bytes).

    Both read the text with one space before it. `groups` lists the stretches that both cut out alike, as
    'a1,a2|b1;a3|b2,b3' with the ids of the first and the second side. `a_ids`, `b_ids` and `times` list the distinct
    pairs of ids whose tokens share a byte, and how many such links the text has. A text that is null or
    empty, or that the tokens of either side don't make up again byte by byte, has no tokens. Null and
    repeated keys keep a row each; `row` tells them apart. A table without rows gives none.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _pair_encoder(definition, model)
        numbers = _Numbers(max(len(side.pieces) for side in encoder.sides))
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for part in text_slices(batch.column(1), SLICE_BYTES):
                a, b = encoder.encode(with_leading_space(part))
                groups, n_groups = _group_texts(a, b, numbers, part.n_rows)
                link_a, link_b = overlaps(a, b)
                texts = a.texts[link_a]
                pairs, times = np.unique((((texts << _ID_BITS) | a.ids[link_a]) << _ID_BITS) | b.ids[link_b], return_counts=True)
                edges = pa.array(np.searchsorted(pairs >> (2 * _ID_BITS), np.arange(part.n_rows + 1)).astype(np.int32))
                low = (1 << _ID_BITS) - 1
                listed = (pa.ListArray.from_arrays(edges, pa.array(x.astype(np.int32))) for x in ((pairs >> _ID_BITS) & low, pairs & low, times))
                counts = (np.bincount(t, minlength=part.n_rows) for t in (a.texts, b.texts))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row + np.arange(part.n_rows)), batch.column(0).slice(part.first_row, part.n_rows),
                     *map(pa.array, counts), pa.array(n_groups), pa.array(np.bincount(texts, minlength=part.n_rows)), groups, *listed],
                    [field.split(" ")[0] for field in ALIGNED.split(", ")])
                row += part.n_rows

    return docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(run, ALIGNED)


def count_links(aligned: DataFrame) -> DataFrame:
    """How often each pair of ids is linked over all texts, and whether that is the most for its second id: a, b, linked, best."""
    links = aligned.select(F.explode(F.arrays_zip("a_ids", "b_ids", "times")).alias("link"))
    totals = links.groupBy(F.col("link.a_ids").alias("a"), F.col("link.b_ids").alias("b")).agg(F.sum("link.times").alias("linked"))
    return totals.withColumn("best", F.col("linked") == F.max("linked").over(Window.partitionBy("b")))  # at most a vocabulary per b


def weigh_links(aligned: DataFrame) -> DataFrame:
    """Add to each aligned text how many of its links are the most frequent ones of their second id (`n_best`),
    and the sum of all its links' counts over the corpus (`count_sum`). The alignment is computed once and kept
    in the session's shared folder. Counts of frequent pairs go to all tasks; the others are joined."""
    aligned = written(aligned)
    totals = stored(count_links(aligned))
    all_links = totals.agg(F.sum("linked")).first()[0] or 0
    frequent = F.col("linked") * SENT_PAIRS > all_links
    links = aligned.select("row", F.explode(F.arrays_zip("a_ids", "b_ids", "times")).alias("link")).select(
        "row", F.col("link.a_ids").alias("a"), F.col("link.b_ids").alias("b"), F.col("link.times").alias("times"))
    near = links.join(F.broadcast(totals.where(frequent)), ["a", "b"], "left")
    far = near.where("linked IS NULL").select("row", "a", "b", "times").join(totals.where(~frequent), ["a", "b"])
    weigh = (F.sum(F.col("times") * F.col("best").cast("long")).alias("n_best"), F.sum(F.col("times") * F.col("linked")).alias("count_sum"))
    sums = near.where("linked IS NOT NULL").groupBy("row").agg(*weigh).union(far.groupBy("row").agg(*weigh))
    sums = sums.groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    kept = aligned.drop("a_ids", "b_ids", "times")
    return kept.join(sums, "row", "left").fillna(0, ["n_best", "count_sum"]).drop("row")
