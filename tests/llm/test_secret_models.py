"""Recall of the secret models on keys held back from training, and ordinary strings that look random. All strings are made up."""

import random
import string
import uuid

import pytest
from pyspark.sql import functions as F

from leadflow.llm.secretscan import find_secrets, labelled_strings, sample_strings, train_ratios

ORDINARY = ["4929158830471265", "49301234567804930765", "4915-8830-4712-6594", "2024-11-30-17-45-59", "123e4567-e89b-12d3-a456-426614174000",
            "internationalization_settings", "/usr/local/lib/python3/site-packages", "order-confirmation-2024-11-30", "UncharacteristicallyLongName"]


@pytest.fixture(scope="module")
def ratios(spark):
    texts = ["Understanding administrative responsibilities requires uncharacteristically straightforward communication", None, ""]
    return train_ratios(labelled_strings(spark.createDataFrame([(t,) for t in texts], "text string")))


def test_ordinary_strings_are_not_reported(spark, ratios):
    rnd = random.Random(1)
    values = ORDINARY + [str(uuid.UUID(int=rnd.getrandbits(128))) for _ in range(300)] + [str(rnd.randrange(10**15, 10**24)) for _ in range(300)]
    docs = spark.createDataFrame([(f"see {v} there",) for v in values], "text string")
    assert [r.text for r in find_secrets(docs, ratios).where(F.size("random_secrets") > 0).collect()] == []


def test_random_keys_are_found(spark, ratios):
    rnd = random.Random(2)
    keys = ["".join(rnd.choice(string.ascii_letters + string.digits) for _ in range(size)) for size in (20, 24, 32, 40) for _ in range(250)]
    docs = spark.createDataFrame([(f"see {k} there", len(k)) for k in keys], "text string, size int")
    found = {r.size: r.n for r in find_secrets(docs, ratios).where(F.size("random_secrets") > 0).groupBy("size").agg(F.count("*").alias("n")).collect()}
    assert min(found[size] for size in (20, 24, 32, 40)) >= 0.98 * 250


def test_samples_are_the_same_in_every_run(spark):
    assert sample_strings(spark).exceptAll(sample_strings(spark)).isEmpty()
    assert sample_strings(spark, 5000).select("value").intersect(sample_strings(spark).select("value")).isEmpty()
