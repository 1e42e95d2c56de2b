"""Publishing results: temporary views and stored tables.

Stored tables are written run by run. Every run writes its tables into a
fresh folder ``<root>/runs/<run_id>/<table>`` and, once all of them are
complete, appends one commit record per table to ``<root>/_commits``.
Readers resolve each table through the newest run that committed it, so a
run that stops half-way leaves nothing visible, and a rerun simply writes a
new run. A job that rebuilds only some tables leaves the others at the run
that last wrote them; ``TableStore.commits()`` shows which run each came from.
Old runs are left in place for the owner of the folder to expire.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

COMMIT_SCHEMA = StructType([
    StructField("run_id", StringType()), StructField("table_name", StringType()),
    StructField("path", StringType()), StructField("committed_at", TimestampType()),
    StructField("schema_json", StringType()),
])


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as a temporary view for later steps, replacing an older one."""
    df.createOrReplaceTempView(name)
    return df


def write_table(
    df: DataFrame,
    path: str,
    partition_by: str | None = None,
    order_by: Sequence[str] = (),
    writers: int | None = None,
) -> int:
    """Write ``df`` as Parquet at ``path``, which must not exist yet; returns the number of rows written.

    With a partition column the rows are first rebalanced on it: adaptive
    execution splits a month holding a large share of the rows into several
    tasks and merges small ones, so files stay evenly sized. Rows are then
    sorted within each task by the partition and ``order_by`` columns, which
    lets readers skip row groups on those columns.

    ``writers`` fixes the number of writing tasks instead. It suits a table
    whose size is bounded by the calendar rather than the data (a row per day
    and channel) but which has many partition folders: adaptive execution
    would merge it into one task that writes every folder in turn.
    """
    out = df
    keys = [k for k in [partition_by, *order_by] if k]
    if partition_by and writers:
        out = out.repartition(writers, partition_by)
    elif partition_by:
        out = out.hint("rebalance", partition_by)
    written = Observation()
    out = out.observe(written, F.count(F.lit(1)).alias("n_rows"))
    if keys:
        out = out.sortWithinPartitions(*keys)
    writer = out.write.format("parquet")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.save(path)
    return written.get["n_rows"]


@dataclass
class TableRun:
    """One run of writes into a table store; nothing is visible before ``commit``."""

    store: "TableStore"
    run_id: str
    written: dict[str, str] = field(default_factory=dict)
    schemas: dict[str, StructType] = field(default_factory=dict)
    counts: dict[str, int] = field(default_factory=dict)

    def path(self, name: str) -> str:
        return f"{self.store.root}/runs/{self.run_id}/{name}"

    def write(self, name: str, df: DataFrame, partition_by: str | None = None,
              order_by: Sequence[str] = (), writers: int | None = None) -> str:
        p = self.path(name)
        self.counts[name] = write_table(df, p, partition_by, order_by, writers)
        self.written[name] = p
        self.schemas[name] = df.schema
        return p

    def read(self, name: str) -> DataFrame:
        """A table written earlier in this run, with the schema it was written with."""
        df = self.store.spark.read.schema(self.schemas[name]).parquet(self.written[name])
        return df.select(*self.schemas[name].fieldNames())

    def commit(self) -> None:
        now = datetime.now(timezone.utc)
        rows = [(self.run_id, n, p, now, self.schemas[n].json()) for n, p in self.written.items()]
        self.store.spark.createDataFrame(rows, COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(
            self.store.commits_path
        )

    def row_counts(self) -> DataFrame:
        """(table_name, row_count) of every table of this run, counted while it was written."""
        return self.store.spark.createDataFrame(list(self.counts.items()), "table_name string, row_count long")


class TableStore:
    """A folder of tables published by committed runs."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.commits_path = f"{self.root}/_commits"

    def begin(self) -> TableRun:
        stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
        return TableRun(self, f"{stamp}-{uuid.uuid4().hex[:8]}")

    def commits(self) -> DataFrame:
        return self.spark.read.schema(COMMIT_SCHEMA).parquet(self.commits_path)

    def is_empty(self) -> bool:
        """True before the first commit."""
        try:
            return self.commits().isEmpty()
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return True

    def _latest(self, name: str):
        latest = (
            self.commits()
            .where(F.col("table_name") == name)
            .orderBy(F.col("committed_at").desc(), F.col("run_id").desc())
            .select("path", "schema_json")
            .limit(1)
            .collect()
        )
        if not latest:
            raise KeyError(f"no committed table {name} in {self.root}")
        return latest[0]

    def current_path(self, name: str) -> str:
        """Path of ``name`` in the newest committed run."""
        return self._latest(name)["path"]

    def read(self, name: str) -> DataFrame:
        """The newest committed version of ``name``, with the columns and types it was written with."""
        row = self._latest(name)
        schema = StructType.fromJson(json.loads(row["schema_json"]))
        return self.spark.read.schema(schema).parquet(row["path"]).select(*schema.fieldNames())

    def history(self, name: str) -> DataFrame:
        """The rows of every committed version of ``name``, for tables that grow by one part per run."""
        parts = self.commits().where(F.col("table_name") == name).select("path", "schema_json").collect()  # a row per run
        if not parts:
            raise KeyError(f"no committed table {name} in {self.root}")
        schema = StructType.fromJson(json.loads(parts[0]["schema_json"]))
        return self.spark.read.schema(schema).parquet(*[p["path"] for p in parts])


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One (table_name, row_count) row per table, as a lazy union of counts.

    Every column of every row is computed while counting, so that a view with
    a value that cannot be read fails here and not at its readers.
    """
    def count(name: str, df: DataFrame) -> DataFrame:
        # The digest decides nothing, but Spark must compute it from all columns.
        both = df.agg(F.count(F.lit(1)).alias("row_count"), F.bit_xor(F.xxhash64(*df.columns)).alias("digest"))
        return both.select(F.lit(name).alias("table_name"),
                           F.when(F.col("digest").isNull(), F.lit(0)).otherwise(F.col("row_count")).alias("row_count"))

    parts = [count(n, df) for n, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
