"""One job per operator, over the stored tables of a folder: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.llm.decontaminate import find_passages
from leadflow.llm.htmltext import extract_text
from leadflow.llm.jaccard import near_duplicates
from leadflow.llm.likelihood import score_documents
from leadflow.llm.linededup import LineIndex, drop_repeated_lines
from leadflow.llm.packing import pack_documents
from leadflow.llm.phrases import mine_phrases
from leadflow.llm.quality import judge_documents
from leadflow.llm.secretscan import find_secrets, labelled_strings, listed, train_ratios
from leadflow.llm.tokenalign import align_tokens, weigh_links
from leadflow.llm.tokencounts import count_tokens

TOKENIZER_FILE = "word_bpe_49k.json"
BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"
#: Texts with more tokens are too long for a training sequence.
TOKEN_LIMIT = 4096
#: Id that ends each document in packed sequences.
END_ID = 2


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def tokenizer_definition(folder: str | None = None, file: str = TOKENIZER_FILE) -> str:
    """A tokenizer's JSON definition, from a folder that defaults to the one named by TOKENIZER_DIR."""
    return Path(folder or os.environ["TOKENIZER_DIR"], file).read_text(encoding="utf-8")


def piece_model(folder: str | None = None) -> bytes:
    """The piece tokenizer's model file, from a folder that defaults to the one named by TOKENIZER_DIR."""
    return Path(folder or os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE).read_bytes()


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that documents hold, with their edits and places."""
    return find_passages(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets per document: counts by pattern, a digest of the patterns' spans, and all spans."""
    docs = read(spark, folder, "documents")
    found = find_secrets(docs, train_ratios(labelled_strings(docs)))
    base = F.col("pattern_secrets")
    counts = [_count(kind) for kind in ("assign", "access", "hex")]
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.array_sort(F.concat(base, F.col("random_secrets")))).alias("spans"))


def _count(kind: str) -> Column:
    return F.size(F.filter("pattern_secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's shingle count and group of near duplicates."""
    return near_duplicates(read(spark, folder, "documents"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality counts, whether the counting rules reject it, and whether it is kept."""
    judged = judge_documents(read(spark, folder, "documents"))
    return judged.select("doc_id", *(f"quality.{c}" for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "log_perplexity")))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a checksum of its ids."""
    pieces = pack_documents(read(spark, folder, "documents"), tokenizer_definition(), END_ID)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of each page."""
    return extract_text(read(spark, folder, "pages")).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def lines_kept(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's lines, how many repeat a line of an earlier document, and a digest of the rest."""
    docs = read(spark, folder, "documents")
    return drop_repeated_lines(docs, LineIndex.build(docs)).select(
        "doc_id", "lines.n_lines", "lines.n_dropped", F.sha2("lines.text", 256).alias("kept_sha256"))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of each document under word frequencies and under the recurrent model."""
    return score_documents(read(spark, folder, "documents"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How two tokenizers cut each document: token, group and link counts, how common the links are, and a digest of the groups."""
    aligned = align_tokens(read(spark, folder, "documents"), tokenizer_definition(file=BYTE_TOKENIZER_FILE), piece_model())
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    numbers = [c for c in aligned.columns if c != "groups"]
    return weigh_links(aligned.select(*numbers, digest)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's length in bytes and tokens, and whether it is too long for a training sequence."""
    return count_tokens(read(spark, folder, "documents"), piece_model()).withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def common_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return mine_phrases(read(spark, folder, "documents"))
