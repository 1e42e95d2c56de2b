"""Tests of the raw exports before a refresh, and the reference SQL (DuckDB dialect) that states their results."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.functions.columns import from_fixed, month_start, to_fixed, utc_date
from leadflow.sources.sinks import TableRun
from leadflow.sources.tables import Inputs


def _repeated(rows: DataFrame, key: str) -> DataFrame:
    """All rows whose key occurs in several rows."""
    several = rows.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(key)
    return rows.join(several, key, "left_semi")


def _unmatched(rows: DataFrame, column: str, known: DataFrame, key: str) -> DataFrame:
    """Rows whose reference is set but names no known key."""
    keys = known.select(F.col(key).alias(column)).distinct()
    return rows.where(F.col(column).isNotNull()).join(keys, column, "left_anti")


def failing_rows(exports: Inputs) -> dict[str, tuple[str, DataFrame]]:
    """For each check, the table it tests and the rows of that table that break it."""
    deals = exports.crm_deals
    return {
        "contact_unique": ("crm_contacts", _repeated(exports.crm_contacts, "contact_id")),
        "fields_unique": ("crm_deal_fields", _repeated(exports.crm_deal_fields, "deal_id")),
        "deal_contact": ("crm_deals", _unmatched(deals, "contact_id", exports.crm_contacts, "contact_id")),
        "fields_deal": ("crm_deal_fields", _unmatched(exports.crm_deal_fields, "deal_id", deals, "id")),
        "history_deal": ("crm_stage_history", _unmatched(exports.crm_stage_history, "deal_id", deals, "id")),
        "stats_campaign": ("google_campaign_stats", _unmatched(
            exports.google_campaign_stats, "campaign_id", exports.google_campaigns, "campaign_id")),
        "geo_campaign": ("google_geo_stats", _unmatched(
            exports.google_geo_stats, "campaign_id", exports.google_campaigns, "campaign_id")),
        "deal_stage": ("crm_deals", deals.where(F.col("stage_id").isNull())),
        "deal_closed": ("crm_deals", deals.where(utc_date("closedate") < utc_date("date_create"))),
    }


def export_checks(exports: Inputs, run: TableRun) -> DataFrame:
    """Store the failing rows of each check as table ``failed_<check>`` of the run; one row of counts per check.

    Failures are reported and never stop the run. A repeated row fails in every copy.
    """
    checks = failing_rows(exports)
    sizes = {table: getattr(exports, table).count() for table, _ in checks.values()}
    for name, (_, rows) in checks.items():
        run.write(f"failed_{name}", rows.withColumn("check_name", F.lit(name)))
    run.commit()
    counts = [(name, table, sizes[table], run.counts[f"failed_{name}"]) for name, (table, _) in checks.items()]
    return run.store.spark.createDataFrame(counts, "check_name string, table_name string, checked long, failed long")


EXPORT_CHECKS_SQL = """
SELECT 'contact_unique' AS check_name, 'crm_contacts' AS table_name, count(*) AS checked, count(*) FILTER (n > 1) AS failed
FROM (SELECT count(*) OVER (PARTITION BY contact_id) AS n FROM crm_contacts)
UNION ALL SELECT 'fields_unique', 'crm_deal_fields', count(*), count(*) FILTER (n > 1)
FROM (SELECT count(*) OVER (PARTITION BY deal_id) AS n FROM crm_deal_fields)
UNION ALL SELECT 'deal_contact', 'crm_deals', count(*), count(*) FILTER (contact_id NOT IN (SELECT contact_id FROM crm_contacts))
FROM crm_deals
UNION ALL SELECT 'fields_deal', 'crm_deal_fields', count(*), count(*) FILTER (deal_id NOT IN (SELECT id FROM crm_deals))
FROM crm_deal_fields
UNION ALL SELECT 'history_deal', 'crm_stage_history', count(*), count(*) FILTER (deal_id NOT IN (SELECT id FROM crm_deals))
FROM crm_stage_history
UNION ALL SELECT 'stats_campaign', 'google_campaign_stats', count(*),
       count(*) FILTER (campaign_id NOT IN (SELECT campaign_id FROM google_campaigns))
FROM google_campaign_stats
UNION ALL SELECT 'geo_campaign', 'google_geo_stats', count(*),
       count(*) FILTER (campaign_id NOT IN (SELECT campaign_id FROM google_campaigns))
FROM google_geo_stats
UNION ALL SELECT 'deal_stage', 'crm_deals', count(*), count(*) FILTER (stage_id IS NULL) FROM crm_deals
UNION ALL SELECT 'deal_closed', 'crm_deals', count(*),
       count(*) FILTER (make_timestamp(epoch_us(closedate))::DATE < make_timestamp(epoch_us(date_create))::DATE)
FROM crm_deals
"""


def repeated_ad_spend(exports: Inputs) -> DataFrame:
    """Ad cost per month and export table, and how much of it comes from exact copies of other rows.

    Equal rows are first counted, with partial counts before the shuffle, so a
    row delivered very many times is one row afterwards.
    """
    micros = F.col("metrics_cost_micros").cast("decimal(20,0)") / F.lit(1_000_000).cast("decimal(7,0)")
    tables = {
        "google_campaign_stats": ("segments_date", micros),
        "google_geo_stats": ("segments_date", micros),
        "meta_insights": ("metric_date", to_fixed("spend")),
    }

    def monthly(name: str, day: str, cost: Column) -> DataFrame:
        rows = getattr(exports, name)
        copies = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_n"))
        cost, times = cost.cast("decimal(27,10)"), F.col("_n").cast("decimal(10,0)")
        return copies.groupBy(month_start(day).alias("month")).agg(
            F.lit(name).alias("table_name"), F.sum("_n").alias("rows"), F.sum(F.col("_n") - 1).alias("repeats"),
            F.coalesce(from_fixed(F.sum(cost * times)), F.lit(0.0)).alias("cost"),
            F.coalesce(from_fixed(F.sum(cost * (times - 1).cast("decimal(10,0)"))), F.lit(0.0)).alias("repeated_cost"))

    return reduce(DataFrame.unionByName, [monthly(name, *columns) for name, columns in tables.items()])


def _copies_sql(table: str, day: str, cost: str) -> str:
    return f"""
SELECT date_trunc('month', {day})::DATE AS month, '{table}' AS table_name, sum(n)::BIGINT AS rows, sum(n - 1)::BIGINT AS repeats,
       coalesce(sum({cost} * n), 0)::DOUBLE AS cost, coalesce(sum({cost} * (n - 1)), 0)::DOUBLE AS repeated_cost
FROM (SELECT *, count(*)::INTEGER AS n FROM {table} GROUP BY ALL) GROUP BY 1"""


REPEATED_AD_SPEND_SQL = " UNION ALL ".join([
    _copies_sql("google_campaign_stats", "segments_date", "(metrics_cost_micros::DECIMAL(20, 0) * 0.000001)"),
    _copies_sql("google_geo_stats", "segments_date", "(metrics_cost_micros::DECIMAL(20, 0) * 0.000001)"),
    _copies_sql("meta_insights", "metric_date", "spend::DECIMAL(18, 6)"),
])
