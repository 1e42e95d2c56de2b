"""Prepare a document table for training: quality rules, line and document deduplication, decontamination, packing.

Each stage takes (spark, docs, folder) and returns a DataFrame. All but the last
return the documents that stay, with the columns that came in; the last returns
the pieces of packed training sequences. Null and empty texts, and tables without rows,
go through: the quality rules drop texts without words, and the other stages keep them.
Rows without a key stay; columns may have any names.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.llm.decontaminate import find_passages
from leadflow.llm.jaccard import near_duplicates
from leadflow.llm.linededup import LineIndex, drop_repeated_lines
from leadflow.llm.packing import pack_documents
from leadflow.llm.quality import judge_documents
from leadflow.llm.queries import END_ID, read, tokenizer_definition


#: Rows that Spark hands to a Python process at a time, unless the session sets its own number.
BATCH_ROWS = 1000
_BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def _small_batches(spark: SparkSession) -> None:
    """Documents are long rows: keep few of them in memory at once."""
    if spark.conf.get(_BATCH_SETTING) == "10000":  # Spark's default
        spark.conf.set(_BATCH_SETTING, BATCH_ROWS)


def _carried(docs: DataFrame) -> DataFrame:
    """The columns that operators read, with the whole row beside them, so that no column name can clash."""
    return docs.select("doc_id", "text", "lang", F.struct("*").alias("document"))


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    _small_batches(spark)
    return judge_documents(_carried(docs)).where("quality.kept").select("document.*")


def drop_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines that a document with a smaller id has too; n_chars follows the text."""
    _small_batches(spark)
    cleaned = drop_repeated_lines(_carried(docs), LineIndex.build(docs))
    document = F.col("document").withField("text", F.when(F.col("text").isNotNull(), F.col("lines.text")))
    if "n_chars" in docs.columns:
        document = F.when(F.col("lines.n_dropped") > 0, document.withField(
            "n_chars", F.length("lines.text").cast(docs.schema["n_chars"].dataType))).otherwise(document)
    return cleaned.select(document.alias("document")).select("document.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near duplicates, keep the document with the smallest id, and of repeated rows one."""
    _small_batches(spark)
    surplus = near_duplicates(docs).where("component_id != doc_id").select("doc_id").distinct()
    rows = docs.select("doc_id", F.struct("*").alias("document")).join(surplus, "doc_id", "left_anti")
    alike = rows.withColumn("content", F.xxhash64("document"))
    return alike.dropDuplicates(["doc_id", "content"]).select("document.*")


def drop_contaminated_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    _small_batches(spark)
    leaks = find_passages(docs, read(spark, folder, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*(f"`{c}`" for c in docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    _small_batches(spark)
    return pack_documents(docs, tokenizer_definition(), END_ID)


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_shared_lines),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("benchmark decontamination", drop_contaminated_documents),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents. Each stage's output is written to the session's
    checkpoint folder (or the warehouse, where there is none) and read again by the next. The session's
    batch size, which the stages lower, is the old one afterwards."""
    batch_rows = spark.conf.get(_BATCH_SETTING)
    shared = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.sql.warehouse.dir")
    place = f"{shared.rstrip('/')}/pipeline-{uuid.uuid4().hex}"
    docs = read(spark, folder, "documents")
    try:
        for number, (_, stage) in enumerate(STAGES, 1):
            stage(spark, docs, folder).write.parquet(f"{place}/{number}")
            docs = spark.read.parquet(f"{place}/{number}")
    finally:
        spark.conf.set(_BATCH_SETTING, batch_rows)
    return docs
