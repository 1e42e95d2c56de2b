"""Exact Jaccard join of documents on their word shingles, with count-vector R-trees.

1. Documents with the same shingle set are represented by one of them.
2. Representatives that share a min-hash band form a neighbourhood. With 40 bands
   of 4 hashes, two sets at a similarity of 0.75 miss each other in all bands with
   a probability of 3e-7, and more similar ones more rarely.
3. Inside each neighbourhood, shingles are hashed into groups and each document
   becomes the point of its group counts. An R-tree over the points bounds the
   overlap of a document with a whole subtree, and with a single document, by the
   sum of coordinate minima. Pairs that the bound lets through are compared
   exactly, unless earlier links already connect them.
4. The links' connected components are the groups of near duplicates.

Neighbourhoods beyond a fixed size are dealt out as pairs of blocks, so no task
ever holds more than two blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.llm.components import connected_components
from leadflow.llm.storage import stored
from leadflow.llm.wordhash import distinct_per_text, mix, shingles, text_slices

BANDS, ROWS_PER_BAND = 40, 4
GROUPS = 64
FANOUT = 32
#: Shingles (plus a fixed share for each document) that one block of a neighbourhood may hold.
BLOCK_SHINGLES = 1_500_000
DOCUMENT_SHARE = 300

_MULTIPLIERS = (mix(np.arange(1, BANDS * ROWS_PER_BAND + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


@dataclass(frozen=True)
class Similarity:
    """Shingle width in words, and the smallest linking similarity as a fraction of whole numbers."""

    shingle_words: int = 5
    numerator: int = 3
    denominator: int = 4

    def links(self, overlap: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Whether sets with this overlap and this sum of sizes are similar enough."""
        return self.denominator * overlap >= self.numerator * (sizes - overlap)


def _sets(part, width: int) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, first = part.words()
    return distinct_per_text(*shingles(part.hash_spans(starts, ends, True), first, width))


def sketch(docs: DataFrame, similarity: Similarity, text: str, key: str) -> DataFrame:
    """Per document: doc_id, n_shingles, a 128-bit fingerprint of its shingle set, and its min-hash bands."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(1)):
                values, first = _sets(part, similarity.shingle_words)
                sizes, rows = np.diff(first), part.n_rows
                full = np.flatnonzero(sizes)
                begins = first[:-1][full]
                bands = np.zeros((len(full), BANDS), np.uint64)
                print_a, print_b = np.zeros(rows, np.uint64), np.zeros(rows, np.uint64)
                if len(full):
                    print_a[full] = np.add.reduceat(values, begins)
                    print_b[full] = np.add.reduceat(mix(values), begins)
                    short, scratch = (values >> np.uint64(32)).astype(np.uint32), np.empty(len(values), np.uint32)
                    for k, factor in enumerate(_MULTIPLIERS):
                        np.multiply(short, factor, out=scratch)
                        band = k // ROWS_PER_BAND
                        bands[:, band] = mix(bands[:, band] + np.minimum.reduceat(scratch, begins) + np.uint64(k))
                offsets = np.concatenate([[0], np.cumsum(np.where(sizes > 0, BANDS, 0))]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(part.first_row, rows), pa.array(sizes), pa.array(print_a.view(np.int64)),
                    pa.array(print_b.view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(bands.ravel().view(np.int64)))],
                    ["doc_id", "n_shingles", "print_a", "print_b", "bands"])

    return docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        run, "doc_id long, n_shingles long, print_a long, print_b long, bands array<long>")


class CountTree:
    """R-tree of group-count points that finds the points whose overlap bound allows a link."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray, similarity: Similarity):
        self.similarity = similarity
        self.order = np.lexsort((points[:, 0], sizes))  # neighbours in size share leaves, so subtrees have tight sizes
        self.levels = [(points[self.order], sizes[self.order])]
        while len(self.levels[-1][0]) > FANOUT:
            corners, smallest = self.levels[-1]
            begins = np.arange(0, len(corners), FANOUT)
            self.levels.append((np.maximum.reduceat(corners, begins), np.minimum.reduceat(smallest, begins)))

    def search(self, point: np.ndarray, size: int) -> np.ndarray:
        """Indices of all points that may be similar to this one."""
        at = np.arange(len(self.levels[-1][0]))
        for level in range(len(self.levels) - 1, -1, -1):
            corners, smallest = self.levels[level]
            bound = np.minimum(corners[at], point).sum(1, dtype=np.int64)
            at = at[self.similarity.links(np.minimum(bound, size), smallest[at] + size)]
            if level:
                at = (at[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                at = at[at < len(self.levels[level - 1][0])]
        return self.order[at]


def _overlap(a: np.ndarray, b: np.ndarray) -> int:
    both = np.concatenate([a, b])
    both.sort()
    return int(np.count_nonzero(both[1:] == both[:-1]))


def link_block(values: np.ndarray, first: np.ndarray, block: np.ndarray, similarity: Similarity) -> np.ndarray:
    """For each document of a neighbourhood, the index of the first one that it is connected with.

    Documents carry a block number; with two blocks, only pairs across them are compared.
    """
    n = len(first) - 1
    sizes = np.diff(first)
    points = np.bincount(np.repeat(np.arange(n) * GROUPS, sizes) + (values % np.uint64(GROUPS)).astype(np.int64),
                         minlength=n * GROUPS).reshape(n, GROUPS).astype(np.int32)
    tree, root = CountTree(points, sizes, similarity), np.arange(n)
    across = block.min() != block.max()
    for i in range(n):
        found = tree.search(points[i], int(sizes[i]))
        found = found[found != i]
        if across:
            found = found[block[found] != block[i]]
        while len(found := found[root[found] != root[i]]):
            j, found = found[0], found[1:]
            overlap = _overlap(values[first[i]:first[i + 1]], values[first[j]:first[j + 1]])
            if similarity.links(overlap, sizes[i] + sizes[j]):
                low, high = sorted((root[i], root[j]))
                root[root == high] = low
    return root


def _link_groups(members: DataFrame, similarity: Similarity) -> DataFrame:
    """Edges (a, b) from each member to the first one of its connected part, per (hood, low, high) group of rows."""

    def link(ids: list[int], texts: list, blocks: list[int]) -> pa.RecordBatch:
        parts = [_sets(part, similarity.shingle_words) for part in text_slices(pa.array(texts, pa.large_string()))]
        sizes = np.concatenate([np.diff(first) for _, first in parts])
        root = link_block(np.concatenate([v for v, _ in parts]), np.concatenate([[0], np.cumsum(sizes)]),
                          np.array(blocks), similarity)
        ids = np.array(ids)
        joined = root != np.arange(len(root))
        return pa.RecordBatch.from_pydict({"a": ids[joined], "b": ids[root[joined]]})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, rows = None, []
        for batch in batches:
            hood, low, high, block, ids, texts = (batch.column(k) for k in range(6))
            keys = list(zip(hood.to_pylist(), low.to_pylist(), high.to_pylist()))
            for key, number, doc, text in zip(keys, block.to_pylist(), ids.to_pylist(), texts):
                if key != group:
                    if len(rows) > 1:
                        yield link(*map(list, zip(*rows)))
                    group, rows = key, []
                rows.append((doc, text.as_py(), number))
        if len(rows) > 1:
            yield link(*map(list, zip(*rows)))

    dealt = members.repartition("hood", "low", "high").sortWithinPartitions("hood", "low", "high", "doc_id")
    return dealt.select("hood", "low", "high", "block", "doc_id", "text").mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, similarity: Similarity = Similarity(), text: str = "text",
                    key: str = "doc_id") -> DataFrame:
    """Group documents whose shingle sets are similar: columns doc_id, n_shingles, component_id.

    component_id is the smallest doc_id that a chain of links reaches, the document's own
    where it has none. Words are compared without regard to ASCII case. A null or empty text
    has no shingles and no links. A null key stays null and takes part in no link. Repeated
    rows give repeated result rows; rows that share a key are linked by it.
    """
    sketches = stored(sketch(docs, similarity, text, key))
    linkable = sketches.where((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())
    owners = linkable.groupBy("print_a", "print_b").agg(F.min("doc_id").alias("owner"))
    owned = stored(linkable.join(owners, ["print_a", "print_b"]).select("doc_id", "owner", "n_shingles", "bands"))
    same = owned.where("doc_id != owner").select(F.col("doc_id").alias("a"), F.col("owner").alias("b"))
    banded = owned.where("doc_id = owner").select("doc_id", F.posexplode("bands").alias("band", "value"))
    centres = banded.groupBy("band", "value").agg(F.min("doc_id").alias("centre"), F.max("doc_id").alias("last")).where("centre != last")
    hoods = connected_components(
        banded.join(centres.drop("last"), ["band", "value"]).select(F.col("doc_id").alias("a"), F.col("centre").alias("b")))
    hoods = stored(hoods.union(hoods.select(F.col("component").alias("node"), "component").distinct())
                   .join(owned.where("doc_id = owner").select("doc_id", "n_shingles").distinct(), F.col("node") == F.col("doc_id"))
                   .select("doc_id", F.col("component").alias("hood"), "n_shingles"))
    blocks = hoods.groupBy("hood").agg(F.ceil(F.sum(F.col("n_shingles") + DOCUMENT_SHARE) / BLOCK_SHINGLES).cast("int").alias("n_blocks"))
    block = F.pmod(F.xxhash64("doc_id"), F.col("n_blocks")).cast("int")
    dealt = hoods.join(blocks, "hood").withColumn("block", block).select(
        "doc_id", "hood", "block", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)).alias("other"))
    texts = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    members = texts.join(dealt, "doc_id").select(
        "doc_id", "text", "hood", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    components = connected_components(_link_groups(members, similarity).union(same))
    return sketches.select("doc_id", "n_shingles").join(components, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
