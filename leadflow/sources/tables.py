"""Scan the raw exports and lookups with their declared schemas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructType, TimestampNTZType, TimestampType

from leadflow.schemas import LOOKUP_SCHEMAS, RAW_SCHEMAS


def strict_cast(c: Column, source: DataType, target: DataType, name: str) -> Column:
    """Cast that fails the job on a value the target type cannot hold.

    It does not depend on the session's ANSI setting: a non-NULL value whose
    cast comes out NULL raises an error naming the column.
    """
    if source == target:
        return c
    if isinstance(source, TimestampNTZType) and isinstance(target, TimestampType):
        # A wall-clock timestamp from the exports is a UTC reading.
        return F.to_utc_timestamp(c.cast(target), F.current_timezone())
    if isinstance(target, StringType):
        return c.cast(target)
    casted = c.try_cast(target)
    return F.when(c.isNotNull() & casted.isNull(), F.raise_error(F.lit(f"value not castable in column {name}"))).otherwise(casted)


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the declared columns in declared order with declared types."""
    have = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in have]
    if missing:
        raise ValueError(f"missing columns: {missing}")
    return df.select(
        [strict_cast(F.col(f.name), have[f.name], f.dataType, f.name).alias(f.name) for f in schema.fields]
    )


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def source_scan(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw export or lookup from ``folder`` by its logical name.

    A declared column that the files lack is an error. Where the files store a
    column with another type, its values are cast, and a value that the
    declared type cannot hold fails the job.
    """
    schema = RAW_SCHEMAS.get(name) or LOOKUP_SCHEMAS[name]
    files = spark.read.parquet(table_path(folder, name))
    stored = {f.name: f.dataType for f in files.schema.fields}
    same = all(stored.get(f.name) == f.dataType or isinstance(stored.get(f.name), TimestampNTZType)
               and isinstance(f.dataType, TimestampType) for f in schema.fields)
    return spark.read.schema(schema).parquet(table_path(folder, name)) if same else conform(files, schema)


class Inputs:
    """The eight raw exports and four lookups of one data set.

    Tables are scanned lazily on first use, so a job lists only the files it
    reads. Frames passed as keywords replace the scans, which lets callers and
    tests feed their own DataFrames; they are brought to the declared columns
    and types with strict casts.
    """

    def __init__(self, spark: SparkSession | None = None, folder: str | None = None, **frames: DataFrame):
        unknown = set(frames) - set(ALL_SCHEMAS)
        if unknown:
            raise ValueError(f"unknown inputs: {sorted(unknown)}")
        self._spark = spark
        self._folder = folder
        self._frames = {n: conform(df, ALL_SCHEMAS[n]) for n, df in frames.items()}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in ALL_SCHEMAS:
            raise AttributeError(name)
        if name not in self._frames:
            if self._spark is None or self._folder is None:
                raise ValueError(f"no frame and no folder for input {name}")
            self._frames[name] = source_scan(self._spark, self._folder, name)
        return self._frames[name]


ALL_SCHEMAS = {**RAW_SCHEMAS, **LOOKUP_SCHEMAS}


def load_inputs(spark: SparkSession, folder: str) -> Inputs:
    """Inputs read from ``folder``, one ``<name>.parquet`` per table."""
    return Inputs(spark, folder)
