"""Lookup tables ("seeds"): small CSV or Parquet files of string codes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from leadflow.functions.columns import ltrimmed


def read_seed_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A UTF-8 CSV with a header, every column read as declared (strings keep leading zeros).

    Quoted values may contain commas and line breaks; white space before an
    opening quote is tolerated.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", True)
        .option("mode", "FAILFAST")
        .csv(path)
    )


def strip_leading_space(df: DataFrame) -> DataFrame:
    """Remove leading white space from every string value; nothing else changes."""
    return df.select([ltrimmed(c).alias(c) if t == "string" else F.col(c) for c, t in df.dtypes])
