"""Every operator and pipeline stage on odd rows and on tables without rows; and results that depend on the order of rows."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from leadflow.llm import queries
from leadflow.llm.packing import pack_documents

#: Columns that operators might use themselves stand beside those that they read.
SCHEMA = ("doc_id long, text string, lang string, band_lang string, band_low double, surplus_doc long, surplus_keys array<long>, "
          "row long, language string, content long, `dotted.name` int")


@pytest.fixture(scope="module")
def prose() -> list[str]:
    """Made-up texts of common English words."""
    rnd = random.Random(2)
    words = "the of and to in is was for that on as with by at from his her are this be or had not but what all were when".split()
    return [" ".join(rnd.choice(words) + rnd.choice(["", "", "s", "ed"]) for _ in range(rnd.randint(60, 200))) for _ in range(30)]


@pytest.fixture(scope="module")
def odd(spark, prose):
    texts = [*prose, None, "", " \n", "word", prose[0] * 400, "x" * 200_000, prose[1], prose[1]]
    rows = [(k, t, "en" if k % 5 else None) for k, t in enumerate(texts)] + [(3, prose[3], "en")] * 2 + [(None, prose[4], "en"), (None, None, None)]
    return spark.createDataFrame([(*r, "en", 1.0, 1, [1], 7, "x", 9, 5) for r in rows], SCHEMA).repartition(3)


#: Operators that give one row for each row that comes in.
ROW_BY_ROW = {"secrets", "jaccard", "quality", "html", "lines", "likelihood"}


def test_stages_keep_columns_and_drop_repeated_rows(spark, odd, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = odd
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, folder)
        assert left.schema.simpleString() == odd.schema.simpleString(), name
        assert stage(spark, odd.limit(0), folder).count() == 0, name
        docs = left
    keys = [r.doc_id for r in docs.select("doc_id").collect()]
    assert keys.count(3) == 1 and len(set(keys)) == len([k for k in keys if k is not None]) + (None in keys)


def test_special_tokens_count_in_their_own_case_only(spark):
    definition = queries.tokenizer_definition()
    tokenizer = Tokenizer.from_str(definition)
    texts = ["a <|startoftext|> b", "a <|STARTOFTEXT|> b", "x<|endoftext|>", "X<|ENDOFTEXT|>", "<|endoftext|><|ENDOFTEXT|>", "<|ENDOFTEXT|><|endoftext|>"]
    for order in (texts, texts[::-1]):
        docs = spark.createDataFrame(list(enumerate(order)), "doc_id long, text string").coalesce(1)
        got = {r.doc_id: r.n for r in pack_documents(docs, definition, 2).groupBy("doc_id").agg(F.max("doc_tokens").alias("n")).collect()}
        assert got == {k: len(tokenizer.encode(t, add_special_tokens=False).ids) + 1 for k, t in enumerate(order)}


def test_tokenizers_that_tell_cases_apart_are_refused():
    from leadflow.llm.tokens import WordTokenizer
    with pytest.raises(ValueError, match="upper and lower case"):
        WordTokenizer(queries.tokenizer_definition(file=queries.BYTE_TOKENIZER_FILE))
