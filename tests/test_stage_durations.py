"""Successor times across range partitions, against a brute-force scan."""

from datetime import datetime, timedelta, timezone

from leadflow.operators.relational import next_later_time


def test_next_later_time_across_partitions(spark):
    base = datetime(2024, 1, 1, tzinfo=timezone.utc)
    # One deal with 2,000 change times (a hot key), a few small deals, and copied times.
    rows = [(1, base + timedelta(minutes=7 * i)) for i in range(2000)]
    rows += [(2, base), (2, base), (2, base + timedelta(days=1)), (3, base + timedelta(hours=5))]
    df = spark.createDataFrame(rows, "deal_id long, t timestamp")
    before = {k: spark.conf.get(k) for k in ["spark.sql.adaptive.coalescePartitions.enabled",
                                             "spark.sql.shuffle.partitions"]}
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    try:
        got = {(r.deal_id, r.t): r.next_ts for r in next_later_time(df, "deal_id", "t").collect()}
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    def epoch(t):
        return None if t is None else round(t.timestamp())

    want = {}
    by_deal = {}
    for d, t in set(rows):
        by_deal.setdefault(d, []).append(t)
    for d, ts in by_deal.items():
        ts.sort()
        for a, b in zip(ts, ts[1:] + [None]):
            want[(d, epoch(a))] = epoch(b)
    assert {(d, epoch(t)): epoch(n) for (d, t), n in got.items()} == want


def test_hot_key_spans_several_range_partitions(spark):
    from pyspark.sql import functions as F

    base = datetime(2024, 1, 1, tzinfo=timezone.utc)
    df = spark.createDataFrame([(1, base + timedelta(minutes=i)) for i in range(2000)], "deal_id long, t timestamp")
    parts = df.repartitionByRange(8, "deal_id", "t").select(F.spark_partition_id().alias("p")).distinct().count()
    assert parts > 1
