"""Lookups made unique on their keys, and the calendar.

The lookups are small, fixed-size tables; each is reduced to one whole row
per key so that joining it never multiplies fact rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.functions.columns import ltrimmed, month_start, utc_date, week_start
from leadflow.operators.relational import Lookup, unique_lookup

CHANNEL_ATTRS = ["channel_name", "source", "ads_platform", "medium"]


def channel_lookup(dim_channel: DataFrame) -> DataFrame:
    """One channel description per lead-source code (leading space removed)."""
    return unique_lookup(dim_channel, ltrimmed("source_id"), CHANNEL_ATTRS, "source_id", skip_empty_rows=True)


def stage_lookup(dim_stage: DataFrame) -> DataFrame:
    """One readable name per stage code (leading space removed)."""
    return unique_lookup(dim_stage, ltrimmed("stage_id"), ["stage_name"], "stage_id")


def sales_rep_lookup(dim_sales_rep: DataFrame) -> DataFrame:
    """One name per rep id string (leading space removed)."""
    return unique_lookup(dim_sales_rep, ltrimmed("comercial_id"), ["comercial_name"], "comercial_id")


def geo_lookup(dim_geo: DataFrame) -> DataFrame:
    """One region per postal code exactly as stored; the smallest region wins."""
    return unique_lookup(dim_geo, "postal_code", ["region"], "postal_code")


def fact_lookups(dim_channel: DataFrame, dim_stage: DataFrame, dim_sales_rep: DataFrame,
                 dim_geo: DataFrame) -> list[Lookup]:
    """The four joins that enrich every funnel fact."""
    return [
        Lookup(geo_lookup(dim_geo), "postal_code", "postal_code", {"region": "region"}),
        Lookup(
            channel_lookup(dim_channel),
            "source_id",
            "source_id",
            {"channel_name": "channel", "source": "source", "ads_platform": "ads_platform", "medium": "medium"},
        ),
        Lookup(stage_lookup(dim_stage), "stage_id", "stage_id", {"stage_name": "stage_name"}),
        Lookup(sales_rep_lookup(dim_sales_rep), "comercial_id", "comercial_id", {"comercial_name": "comercial_name"}),
    ]


def calendar_days(crm_contacts: DataFrame, crm_deals: DataFrame, crm_deal_fields: DataFrame,
                  google_campaign_stats: DataFrame, meta_insights: DataFrame) -> DataFrame:
    """One row per day from the earliest to the latest date the outputs use.

    The bounds are one global aggregate inside the plan (partial min/max per
    task, then a single row); the days are generated from it, so the calendar
    is as long as the date span, not as the data.
    """
    bounds = [
        crm_contacts.select(utc_date("date_create").alias("d")),
        crm_deals.select(utc_date("date_create").alias("d")),
        crm_deals.select(utc_date("closedate").alias("d")),
        crm_deal_fields.select(utc_date("fecha_visita_").alias("d")),
        google_campaign_stats.select(F.col("segments_date").alias("d")),
        meta_insights.select(F.col("metric_date").alias("d")),
    ]
    per_source = [b.agg(F.min("d").alias("lo"), F.max("d").alias("hi")) for b in bounds]
    span = per_source[0]
    for p in per_source[1:]:
        span = span.unionByName(p)
    days = span.agg(F.min("lo").alias("lo"), F.max("hi").alias("hi")).where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi")).alias("date")
    )
    return days.select("date", week_start("date").alias("date_week"), month_start("date").alias("date_month"))
