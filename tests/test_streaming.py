"""Streams: late files count in their own day, and a restart neither loses nor double counts."""

import shutil

from pyspark.sql import functions as F

from leadflow import jobs
from leadflow.sources.sinks import TableStore
from leadflow.streaming.daily import ad_cost_daily_stream, stage_changes_daily_stream


def split_into(spark, src, dest, parts, order_col):
    """Write the table as several files, later dates first so some rows arrive late."""
    df = spark.read.parquet(src).withColumn("_part", F.abs(F.hash(order_col)) % parts)
    paths = []
    for p in range(parts):
        out = f"{dest}/part{p}"
        df.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(out)
        paths.append(out)
    return paths


def test_stage_stream_restart_equals_batch(spark, data_dir, tmp_path):
    src = f"{data_dir}/odd/crm_stage_history.parquet"
    staged = split_into(spark, src, str(tmp_path / "staged"), 3, "created_time")
    incoming = tmp_path / "incoming"
    incoming.mkdir()
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    for i, part in enumerate(staged):
        for f in (tmp_path / "staged" / f"part{i}").glob("*.parquet"):
            shutil.copy(f, incoming / f"{i}-{f.name}")
        # A new query on the same checkpoint each time: a restart after a stop.
        stage_changes_daily_stream(spark, str(incoming), out, ckpt).awaitTermination()
    got = sorted(map(tuple, TableStore(spark, out).read("stage_changes_daily").collect()), key=repr)
    want = sorted(map(tuple, jobs.stage_changes_daily(spark, f"{data_dir}/odd").collect()), key=repr)
    assert got == want


def test_cost_stream_counts_late_files_after_a_restart(spark, data_dir, tmp_path):
    tables = {"google_campaign_stats": "segments_date", "meta_insights": "metric_date"}
    for name, day in tables.items():
        split_into(spark, f"{data_dir}/odd/{name}.parquet", str(tmp_path / "staged" / name), 2, day)
        (tmp_path / name).mkdir()
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    campaigns = spark.read.parquet(f"{data_dir}/odd/google_campaigns.parquet")
    for i in range(2):
        for name in tables:
            for f in (tmp_path / "staged" / name / f"part{i}").glob("*.parquet"):
                shutil.copy(f, tmp_path / name / f"{i}-{f.name}")
        ad_cost_daily_stream(spark, *[str(tmp_path / n) for n in tables], campaigns, out, ckpt).awaitTermination()
    got = sorted(map(tuple, TableStore(spark, out).read("ad_cost_daily").collect()), key=repr)
    assert got == sorted(map(tuple, jobs.ad_cost_daily(spark, f"{data_dir}/odd").collect()), key=repr)


def test_ad_cost_stream_equals_batch(spark, data_dir):
    got = jobs.ad_cost_daily_stream(spark, f"{data_dir}/odd")
    want = jobs.ad_cost_daily(spark, f"{data_dir}/odd")
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)
