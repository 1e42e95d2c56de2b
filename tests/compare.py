"""Helpers to compare a Spark result with a DuckDB result of reference SQL."""

from __future__ import annotations

import math
from collections import Counter
from datetime import datetime

import duckdb
from pyspark.sql import DataFrame

from leadflow.schemas import ALL_TABLES

_DUCK_TO_SPARK = {
    "VARCHAR": "string", "BIGINT": "bigint", "INTEGER": "int", "DOUBLE": "double", "DATE": "date",
    "BOOLEAN": "boolean", "TIMESTAMP WITH TIME ZONE": "timestamp",
    "VARCHAR[]": "array<string>",
}


def duck_connection(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in ALL_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, datetime):
        return v.timestamp()  # Spark gives local times, DuckDB times with a zone
    return tuple(v) if isinstance(v, list) else v


def compare(spark_df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str) -> list[str]:
    """Differences between the two results: schema, row count and the multiset of rows."""
    problems = []
    rel = con.sql(sql)
    duck_types = [_DUCK_TO_SPARK.get(str(t), str(t)) for t in rel.types]
    spark_types = [t for _, t in spark_df.dtypes]
    if list(rel.columns) != spark_df.columns:
        problems.append(f"columns differ: spark={spark_df.columns} duck={list(rel.columns)}")
    if duck_types != spark_types:
        problems.append(f"types differ: spark={spark_types} duck={duck_types}")
    duck_rows = Counter(tuple(_norm(v) for v in r) for r in rel.fetchall())
    spark_rows = Counter(tuple(_norm(v) for v in r) for r in spark_df.collect())
    if sum(duck_rows.values()) != sum(spark_rows.values()):
        problems.append(f"row count: spark={sum(spark_rows.values())} duck={sum(duck_rows.values())}")
    only_spark = spark_rows - duck_rows
    only_duck = duck_rows - spark_rows
    if only_spark or only_duck:
        problems.append(f"{sum(only_spark.values())} rows only in spark, e.g. {list(only_spark)[:2]}")
        problems.append(f"{sum(only_duck.values())} rows only in duck, e.g. {list(only_duck)[:2]}")
    return problems
