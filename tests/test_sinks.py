"""Publishing: committed runs, partition layout and sort order of stored tables."""

import os
from datetime import date

import pytest

from leadflow.sources.sinks import TableStore, write_table


def test_uncommitted_run_stays_invisible(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    first = store.begin()
    first.write("t", spark.range(3))
    first.commit()
    second = store.begin()
    second.write("t", spark.range(10))
    # The second run stops before committing: readers still see the first.
    assert store.read("t").count() == 3
    second.commit()
    assert store.read("t").count() == 10


def test_reading_an_unknown_table_fails(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    run = store.begin()
    run.write("t", spark.range(1))
    run.commit()
    with pytest.raises(KeyError):
        store.current_path("other")


def test_partitioned_and_sorted_layout(spark, tmp_path):
    rows = [(date(2024, m, 1), f"r{(m * 7 + i) % 3}", f"c{i % 2}", i) for m in (1, 2) for i in range(20)]
    df = spark.createDataFrame(rows, "date_month date, region string, channel string, n int")
    path = str(tmp_path / "facts")
    write_table(df, path, "date_month", ("region", "channel"))
    assert sorted(p for p in os.listdir(path) if p.startswith("date_month=")) == [
        "date_month=2024-01-01", "date_month=2024-02-01"]
    back = spark.read.parquet(path)
    assert back.count() == 40
    for part in ("date_month=2024-01-01", "date_month=2024-02-01"):
        for f in os.listdir(f"{path}/{part}"):
            if f.endswith(".parquet"):
                got = [(r.region, r.channel) for r in spark.read.parquet(f"{path}/{part}/{f}").collect()]
                assert got == sorted(got)


def test_run_keeps_written_schema(spark, tmp_path):
    df = spark.createDataFrame([(date(2024, 1, 1), "a")], "date_month date, comercial_name string")
    run = TableStore(spark, str(tmp_path)).begin()
    run.write("s", df, "date_month", ("comercial_name",))
    assert run.read("s").dtypes == df.dtypes
