"""Advertising spend: Google and Meta costs per campaign, day, channel and month.

Costs are added in fixed point (whole micro-units as longs) and turned back
into doubles at the end, so totals do not depend on partitioning or row
order. Google stats are aggregated per (day, campaign) before they meet the
campaign descriptors, so the join sees one row per campaign and day rather
than one per raw stats row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.functions.columns import (
    exact_sum,
    from_fixed,
    id_string,
    micros_to_currency,
    month_start,
    to_fixed,
    week_start,
)
from leadflow.plans.staging import campaign_descriptors, clean_google_geo, clean_meta, clean_meta_regional
from leadflow.rules import DEFAULT_RULES, FunnelRules


def _google_daily_raw(google_campaign_stats: DataFrame) -> DataFrame:
    """Per (date, numeric campaign id): summed measures, cost kept in micros."""
    return google_campaign_stats.groupBy(
        F.col("segments_date").alias("date"), "campaign_id"
    ).agg(
        F.sum("metrics_clicks").alias("clicks"),
        F.sum(to_fixed("metrics_conversions")).alias("_conv_fixed"),
        F.sum("metrics_impressions").alias("impressions"),
        F.sum("metrics_cost_micros").alias("_cost_micros"),
    )


def google_campaign_daily(google_campaign_stats: DataFrame, google_campaigns: DataFrame) -> DataFrame:
    """Daily totals per described Google campaign with its chosen name and channel."""
    daily = _google_daily_raw(google_campaign_stats)
    return daily.join(campaign_descriptors(google_campaigns), "campaign_id", "inner").select(
        "date",
        id_string("campaign_id").alias("campaign_id"),
        "campaign_name",
        "channel",
        "clicks",
        from_fixed("_conv_fixed").alias("conversions"),
        "impressions",
        micros_to_currency("_cost_micros").alias("cost_stats"),
    )


def google_campaign_monthly(google_campaign_stats: DataFrame, google_campaigns: DataFrame) -> DataFrame:
    """Monthly totals per described Google campaign."""
    monthly = google_campaign_stats.groupBy(
        month_start("segments_date").alias("month"), "campaign_id"
    ).agg(
        F.sum("metrics_clicks").alias("clicks"),
        F.sum("metrics_impressions").alias("impressions"),
        F.sum(to_fixed("metrics_conversions")).alias("_conv_fixed"),
        F.sum("metrics_cost_micros").alias("_cost_micros"),
    )
    return monthly.join(campaign_descriptors(google_campaigns), "campaign_id", "inner").select(
        "month",
        id_string("campaign_id").alias("campaign_id"),
        "campaign_name",
        "channel",
        "clicks",
        "impressions",
        from_fixed("_conv_fixed").alias("conversions"),
        micros_to_currency("_cost_micros").alias("cost"),
    )


def google_geo_metrics(google_geo_stats: DataFrame, rules: FunnelRules = DEFAULT_RULES) -> DataFrame:
    """Google geo stats renamed for the cost layer; not aggregated."""
    return clean_google_geo(google_geo_stats, rules).select(
        "date", "campaign_id", "geo_id_ads", "clicks", "conversions", "impressions", F.col("cost").alias("cost_geo")
    )


def google_geo_cost_daily(google_geo_stats: DataFrame, rules: FunnelRules = DEFAULT_RULES) -> DataFrame:
    """Daily Google cost, clicks and conversions per location id."""
    return google_geo_metrics(google_geo_stats, rules).groupBy("date", "geo_id_ads").agg(
        F.sum("clicks").alias("clicks"),
        F.sum("impressions").alias("impressions"),
        exact_sum("conversions").alias("conversions"),
        exact_sum("cost_geo").alias("cost_geo"),
        F.count_distinct("campaign_id").alias("campaigns"),
    )


def meta_metrics(meta_insights: DataFrame, rules: FunnelRules = DEFAULT_RULES) -> DataFrame:
    """Meta insights renamed for the cost layer; not aggregated."""
    return clean_meta(meta_insights, rules).withColumnRenamed("region_raw", "region")


def meta_region_monthly(meta_insights: DataFrame, rules: FunnelRules = DEFAULT_RULES) -> DataFrame:
    """Monthly Meta spend and results per translated region."""
    return clean_meta_regional(meta_insights, rules).groupBy("date_month", "region").agg(
        exact_sum("cost").alias("cost"),
        F.sum("clicks").alias("clicks"),
        F.sum("impressions").alias("impressions"),
        F.sum("reach").alias("reach"),
        F.sum("conversions").alias("conversions"),
        F.count(F.lit(1)).alias("rows"),
    )


def cost_rows(google_daily: DataFrame, meta_rows: DataFrame) -> DataFrame:
    """Both platforms' cost rows as (date, channel, platform, _fixed), stacked.

    ``google_daily`` is ``google_campaign_daily`` (one row per day and
    described campaign) and ``meta_rows`` is ``meta_metrics``; either may be
    a stored copy, so a refresh reads the raw stats once. ``_fixed`` is the
    cost as an exact decimal. Every cost report aggregates these rows.
    """
    google = google_daily.select("date", "channel", F.lit("google").alias("platform"),
                                 to_fixed("cost_stats").alias("_fixed"))
    meta = meta_rows.select("date", "channel", F.lit("meta").alias("platform"), to_fixed("cost").alias("_fixed"))
    return google.unionByName(meta)


def channel_cost_rows(
    google_campaign_stats: DataFrame, google_campaigns: DataFrame, meta_insights: DataFrame, rules: FunnelRules
) -> DataFrame:
    """``cost_rows`` computed from the raw exports."""
    return cost_rows(google_campaign_daily(google_campaign_stats, google_campaigns), meta_metrics(meta_insights, rules))


def ad_cost_by_channel_from_rows(rows: DataFrame) -> DataFrame:
    """Daily cost per channel from ``cost_rows``, with week and month."""
    daily = rows.groupBy("date", "channel").agg(F.sum("_fixed").alias("_fixed"))
    return daily.select(
        "date",
        week_start("date").alias("date_week"),
        month_start("date").alias("date_month"),
        "channel",
        from_fixed("_fixed").alias("total_cost"),
    )


def ad_cost_by_channel(
    google_campaign_stats: DataFrame,
    google_campaigns: DataFrame,
    meta_insights: DataFrame,
    rules: FunnelRules = DEFAULT_RULES,
) -> DataFrame:
    """Daily cost per channel over both platforms, with week and month."""
    return ad_cost_by_channel_from_rows(channel_cost_rows(google_campaign_stats, google_campaigns, meta_insights, rules))


def ad_cost_by_channel_month_from_daily(daily: DataFrame) -> DataFrame:
    """Monthly cost per channel from ``ad_cost_by_channel``, with the number of days that had cost rows."""
    return daily.groupBy("date_month", "channel").agg(
        exact_sum("total_cost").alias("total_cost"),
        F.count(F.lit(1)).alias("days"),
    )


def ad_cost_by_channel_month(
    google_campaign_stats: DataFrame,
    google_campaigns: DataFrame,
    meta_insights: DataFrame,
    rules: FunnelRules = DEFAULT_RULES,
) -> DataFrame:
    """Monthly cost per channel, with the number of days that had cost rows."""
    return ad_cost_by_channel_month_from_daily(
        ad_cost_by_channel(google_campaign_stats, google_campaigns, meta_insights, rules)
    )


def ad_cost_daily_from_rows(rows: DataFrame) -> DataFrame:
    """Google, Meta and total cost per day from ``cost_rows``; a platform with no cost that day gives 0.

    One aggregation with a sum per platform replaces two daily sums and a
    full outer join on date: a single shuffle, with partial sums before it.
    """
    sums = rows.groupBy("date").agg(
        F.sum(F.when(F.col("platform") == "google", F.col("_fixed"))).alias("_g"),
        F.sum(F.when(F.col("platform") == "meta", F.col("_fixed"))).alias("_m"),
    )
    g = F.coalesce(from_fixed("_g"), F.lit(0.0))
    m = F.coalesce(from_fixed("_m"), F.lit(0.0))
    return sums.select("date", g.alias("google_cost"), m.alias("meta_cost"), (g + m).alias("total_cost"))


def ad_cost_daily(
    google_campaign_stats: DataFrame,
    google_campaigns: DataFrame,
    meta_insights: DataFrame,
    rules: FunnelRules = DEFAULT_RULES,
) -> DataFrame:
    """Google, Meta and total cost per day; a platform with no cost that day gives 0."""
    return ad_cost_daily_from_rows(channel_cost_rows(google_campaign_stats, google_campaigns, meta_insights, rules))


def unmatched_google_spend(google_campaign_stats: DataFrame, google_campaigns: DataFrame) -> DataFrame:
    """Google spend of campaigns without a descriptor, which cost reports leave out."""
    orphan = google_campaign_stats.join(google_campaigns.select("campaign_id"), "campaign_id", "left_anti")
    return orphan.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("rows"),
        micros_to_currency(F.sum("metrics_cost_micros")).alias("cost"),
        F.min("segments_date").alias("first_date"),
        F.max("segments_date").alias("last_date"),
    )


def meta_campaign_daily(meta_insights: DataFrame, rules: FunnelRules = DEFAULT_RULES) -> DataFrame:
    """Daily totals per Meta campaign over all regions, with one campaign name.

    The campaign name is the smallest non-NULL name the campaign used that
    day. Measures are the zero-filled values of ``clean_meta_regional``, and
    cost skips NULL spend (NULL only when every row of the day has none).
    """
    return clean_meta_regional(meta_insights, rules).groupBy("date", "campaign_id").agg(
        F.min("campaign_name").alias("campaign_name"),
        exact_sum("cost").alias("cost"),
        F.sum("clicks").alias("clicks"),
        F.sum("impressions").alias("impressions"),
        F.sum("reach").alias("reach"),
        F.sum("conversions").alias("conversions"),
        F.count(F.lit(1)).alias("rows"),
    )
