"""Removal of lines that several documents share, kept as an index that documents can join and leave.

The index holds, for every distinct long line of every document, one exact row,
and for every line the number of documents that hold it. Sharded cuckoo filters
remember which lines are held by two or more documents. They follow the exact
counts as documents are inserted and deleted, so the index after a deletion is
the one that would have been built without those documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.llm.cuckoo import CuckooFilter
from leadflow.llm.storage import stored
from leadflow.llm.wordhash import TextSlice, text_slices

#: Each shard's filter is sent to so many tasks, which share the shard's lines.
SPREAD = 8
KEYS_PER_SHARD = 500_000


def line_keys(part: TextSlice, min_chars: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """128-bit key of every line (trimmed, ASCII letters in lower case) as two numbers, whether the
    trimmed line has min_chars code points, and for each text the index of its first line."""
    starts, ends, first = part.lines()
    word_starts, word_ends, _ = part.words()
    begin = np.searchsorted(word_starts, starts)
    end = np.searchsorted(word_ends, ends, side="right") - 1
    filled = end >= begin
    starts, ends = starts.copy(), ends.copy()
    starts[filled], ends[filled] = word_starts[begin[filled]], word_ends[end[filled]]
    ends[~filled] = starts[~filled]
    chars = np.concatenate([[0], np.cumsum((part.data & 0xC0) != 0x80)])
    long = chars[ends] - chars[starts] >= min_chars
    return (part.hash_spans(starts, ends, True).view(np.int64), part.hash_spans(starts, ends, True, 1).view(np.int64),
            long, first)


def _held_lines(docs: DataFrame, min_chars: int, text: str, key: str) -> DataFrame:
    """One row (doc_id, key_a, key_b) per document and distinct long line."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for part in text_slices(batch.column(1)):
                a, b, long, first = line_keys(part, min_chars)
                doc = np.repeat(ids[part.first_row:part.first_row + part.n_rows], np.diff(first))
                yield pa.RecordBatch.from_pydict({"doc_id": doc[long], "key_a": a[long], "key_b": b[long]})

    rows = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text")).where("doc_id IS NOT NULL")
    return rows.mapInArrow(run, "doc_id long, key_a long, key_b long").distinct()


@dataclass(frozen=True)
class LineIndex:
    """lines: doc_id, key_a, key_b. counts: key_a, key_b, n_docs. filters: shard, data."""

    lines: DataFrame
    counts: DataFrame
    filters: DataFrame
    n_shards: int
    min_chars: int

    @staticmethod
    def build(docs: DataFrame, min_chars: int = 10, text: str = "text", key: str = "doc_id") -> LineIndex:
        """Index all documents. Lines of fewer than min_chars code points are never repeated lines."""
        spark: SparkSession = docs.sparkSession
        lines = stored(_held_lines(docs, min_chars, text, key))
        empty = LineIndex(lines, spark.createDataFrame([], "key_a long, key_b long, n_docs long"),
                          spark.createDataFrame([], "shard long, data binary"),
                          1 + lines.count() // KEYS_PER_SHARD, min_chars)
        return empty._recount(lines, 1, lines)

    def insert(self, docs: DataFrame, text: str = "text", key: str = "doc_id") -> LineIndex:
        """The index with more documents; those it has already are left as they are."""
        new = _held_lines(docs, self.min_chars, text, key).join(self.lines.select("doc_id").distinct(), "doc_id", "left_anti")
        new = stored(new)
        return self._recount(new, 1, stored(self.lines.unionByName(new)))

    def delete(self, doc_ids: DataFrame, key: str = "doc_id") -> LineIndex:
        """The index without these documents; unknown ids are ignored."""
        gone = doc_ids.select(F.col(key).cast("long").alias("doc_id")).distinct()
        return self._recount(self.lines.join(gone, "doc_id"), -1, stored(self.lines.join(gone, "doc_id", "left_anti")))

    def _recount(self, changed: DataFrame, step: int, lines: DataFrame) -> LineIndex:
        """Add step to the count of each changed line, and move lines that became repeated, or no longer are, in the filters."""
        rows = self.counts.withColumn("before", F.col("n_docs")).unionByName(
            changed.select("key_a", "key_b", F.lit(step).cast("long").alias("n_docs"), F.lit(0).cast("long").alias("before")))
        counts = stored(rows.groupBy("key_a", "key_b").agg(F.sum("n_docs").alias("n_docs"), F.sum("before").alias("before"))
                        .where("n_docs > 0 OR before > 0"))
        moves = counts.where("(n_docs >= 2) != (before >= 2)").select(
            F.expr(f"pmod(key_b, {self.n_shards})").alias("shard"), "key_a", (F.col("n_docs") >= 2).alias("enters"))

        def update(old: pa.Table, moved: pa.Table) -> pa.Table:
            keys = moved["key_a"].to_numpy().view(np.uint64)
            enters = moved["enters"].to_numpy()
            shard = (old if old.num_rows else moved)["shard"][0].as_py()
            known = CuckooFilter.from_bytes(old["data"][0].as_py()) if old.num_rows else CuckooFilter.for_keys(int(enters.sum()))
            known.delete(keys[~enters])
            if not known.insert(keys[enters]):
                return pa.table({"shard": pa.array([shard]), "data": pa.array([None], pa.binary())})
            return pa.table({"shard": [shard], "data": pa.array([known.to_bytes()], pa.binary())})

        filters = stored(self.filters.groupBy("shard").cogroup(moves.groupBy("shard")).applyInArrow(update, "shard long, data binary"))
        full = filters.where("data IS NULL").select("shard")
        if not full.isEmpty():
            filters = stored(filters.where("data IS NOT NULL").unionByName(self._rebuilt(counts, full)))
        return LineIndex(lines, counts.where("n_docs > 0").drop("before"), filters, self.n_shards, self.min_chars)

    def _rebuilt(self, counts: DataFrame, shards: DataFrame) -> DataFrame:
        """New filters, made large enough, for the shards that ran full."""

        def build(rows: pa.Table) -> pa.Table:
            keys, room = rows["key_a"].to_numpy().view(np.uint64), 2 * rows.num_rows
            while not (new := CuckooFilter.for_keys(room)).insert(keys):
                room *= 2
            return pa.table({"shard": rows["shard"][:1], "data": pa.array([new.to_bytes()], pa.binary())})

        repeated = counts.where("n_docs >= 2").select(F.expr(f"pmod(key_b, {self.n_shards})").alias("shard"), "key_a")
        return repeated.join(shards, "shard").groupBy("shard").applyInArrow(build, "shard long, data binary")

    def surplus_lines(self) -> DataFrame:
        """Lines that a document with a smaller id holds too: doc_id, key_a, key_b.

        The filters pass on the lines that may be repeated; an exact grouping of those decides.
        """
        spread = F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1)))
        filters = self.filters.select("shard", spread.alias("part"), F.col("data"), *(F.lit(None).cast("long").alias(c) for c in ("doc_id", "key_a", "key_b")))
        lines = self.lines.select(F.expr(f"pmod(key_b, {self.n_shards})").alias("shard"),
                                  F.pmod("doc_id", F.lit(SPREAD)).cast("int").alias("part"),
                                  F.lit(None).cast("binary").alias("data"), "doc_id", "key_a", "key_b")

        def screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known, held = None, None
            for batch in batches:
                shards = batch.column("shard").to_numpy()
                edges = np.flatnonzero(np.append(True, shards[1:] != shards[:-1])) if len(shards) else np.zeros(0, int)
                filters_at = np.flatnonzero(batch.column("data").is_valid().to_numpy(zero_copy_only=False))
                for start, end in zip(cuts := np.union1d(edges, filters_at).tolist(), [*cuts[1:], len(shards)]):
                    if batch.column("data")[start].is_valid:
                        known, held = CuckooFilter.from_bytes(batch.column("data")[start].as_py()), shards[start]
                        start += 1
                    if start < end and held == shards[start]:
                        rows = batch.slice(start, end - start)
                        yield rows.filter(pa.array(known.contains(rows.column("key_a").to_numpy().view(np.uint64)))).select(["doc_id", "key_a", "key_b"])

        dealt = filters.unionByName(lines).repartition("shard", "part").sortWithinPartitions("shard", F.col("data").isNull())
        suspects = stored(dealt.mapInArrow(screen, "doc_id long, key_a long, key_b long"))
        keepers = suspects.groupBy("key_a", "key_b").agg(F.min("doc_id").alias("keeper"), F.count("*").alias("n")).where("n > 1")
        return suspects.join(keepers, ["key_a", "key_b"]).where("doc_id > keeper").select("doc_id", "key_a", "key_b")


LINES = "struct<text:string,n_lines:bigint,n_dropped:bigint>"


def drop_repeated_lines(docs: DataFrame, index: LineIndex, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Add a struct column `lines`: the text without surplus lines, its lines before, and how many went.

    A line repeated across documents stays only in the document with the smallest id, there in
    every copy. All rows and columns stay, but for an earlier column named `lines`. A null or empty text is one empty line. Rows
    without a key keep all their lines; rows that share a key count as one document.
    """

    min_chars = index.min_chars

    @F.arrow_udf(LINES)
    def clean(texts: pa.Array, surplus: pa.Array) -> pa.Array:
        kept, n_lines, n_dropped = [], [], []
        for part in text_slices(texts):
            mine = surplus.slice(part.first_row, part.n_rows)
            a, _, long, first = line_keys(part, min_chars)
            n_lines.append(np.diff(first))
            dropped = np.zeros(part.n_rows, np.int64)
            for row, listed in enumerate(mine):
                content = part.text_bytes(row)
                if listed.is_valid:
                    span = slice(first[row], first[row + 1])
                    out = long[span] & np.isin(a[span], listed.values.to_numpy())
                    dropped[row] = out.sum()
                    content = b"\n".join(x for x, gone in zip(content.split(b"\n"), out.tolist()) if not gone)
                kept.append(content)
            n_dropped.append(dropped)
        return pa.StructArray.from_arrays(
            [pa.array(kept, pa.binary()).cast(pa.string()), pa.array(np.concatenate(n_lines or [np.zeros(0, np.int64)])),
             pa.array(np.concatenate(n_dropped or [np.zeros(0, np.int64)]))], ["text", "n_lines", "n_dropped"])

    surplus = index.surplus_lines().groupBy("doc_id").agg(F.collect_list("key_a").alias("surplus"))
    # The row travels in a struct, so that no column name can clash.
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "lines")).alias("row")
    rows = docs.select(row, F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return rows.join(surplus, "doc_id", "left").select("row.*", clean("text", "surplus").alias("lines"))
