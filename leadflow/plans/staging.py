"""Staging: clean and type the raw exports, one row per input row.

No staging step filters rows except the test-deal rule of ``clean_deals``;
repeated rows stay, because later steps define what a repeat means.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.functions.columns import (
    attribute_platform,
    blank_to_null,
    extract_after,
    first_token,
    id_string,
    is_test_title,
    micros_to_currency,
    month_start,
    title_case_words,
    translate_region,
    utc_date,
    week_start,
    zero_fill,
)
from leadflow.operators.relational import asc, first_per_key, left_join_copies
from leadflow.rules import DEFAULT_RULES, FunnelRules

DEAL_COLUMNS = [
    "deal_id", "comercial_id", "contact_id", "funnel_id", "date_create_deal", "date_closed_lead",
    "date_first_visit", "id_marketing_ghl", "campaign_name", "campaign_id", "source_id", "stage_id",
    "canal_ghl", "source_platform", "total_amount",
]


def clean_contacts(crm_contacts: DataFrame) -> DataFrame:
    """Contact id as text, creation time as its UTC date, postal code as stored."""
    return crm_contacts.select(
        id_string("contact_id").alias("contact_id"),
        utc_date("date_create").alias("date_create_contact"),
        F.col("address_postal_code").alias("postal_code"),
    )


def contact_rows(crm_contacts: DataFrame) -> DataFrame:
    """Contacts keyed by their numeric id, for joins on the raw key."""
    return crm_contacts.select(
        F.col("contact_id").alias("contact_key"),
        id_string("contact_id").alias("contact_id"),
        utc_date("date_create").alias("date_create_contact"),
        F.col("address_postal_code").alias("postal_code"),
    )


def kept_deals(crm_deals: DataFrame, rules: FunnelRules = DEFAULT_RULES) -> DataFrame:
    """Deals that are not tests: the title is present and matches no test word."""
    return crm_deals.where(~is_test_title("title", rules.test_title_pattern))


def in_pipelines(pipelines: tuple[str, ...]) -> Column:
    """Pipeline filter on the raw numeric column, so Parquet can skip row groups."""
    if all(p.isdigit() for p in pipelines):
        return F.col("category_id").isin(*[int(p) for p in pipelines])
    return id_string("category_id").isin(*pipelines)


# Custom-field columns in the order that picks one fields row of a deal.
FIELD_ORDER = ["date_first_visit", "id_marketing_ghl", "campaign_name", "campaign_id", "canal_ghl"]
FIELD_COLUMNS = [*FIELD_ORDER, "source_platform"]


def deal_rows(crm_deals: DataFrame, crm_deal_fields: DataFrame, rules: FunnelRules = DEFAULT_RULES,
              pipelines: tuple[str, ...] | None = None, first_fields_only: bool = False,
              columns: Sequence[str] = DEAL_COLUMNS) -> DataFrame:
    """``clean_deals`` plus the numeric contact id as ``contact_key``.

    The custom fields join on the raw numeric deal id, which hashes faster
    than its text form. Spark broadcasts the fields only while their
    estimated size is under the broadcast threshold; at scale, where they
    grow with the deals, it is a shuffle join, in which equal fields rows
    travel as one. ``pipelines`` keeps only deals of those pipelines, filtered
    before the join, and ``columns`` says which columns the caller needs.
    ``first_fields_only`` keeps one fields row per deal, the first by
    ``FIELD_ORDER`` (NULLs first), reduced before the join with map-side
    pre-aggregation; callers that pick one row per deal anyway use it.
    """
    deals = crm_deals if pipelines is None else crm_deals.where(in_pipelines(pipelines))
    d = kept_deals(deals, rules).select(
        F.col("id").alias("_deal_key"),
        id_string("id").alias("deal_id"),
        id_string("assigned_by_id").alias("comercial_id"),
        F.col("contact_id").alias("contact_key"),
        id_string("contact_id").alias("contact_id"),
        id_string("category_id").alias("funnel_id"),
        utc_date("date_create").alias("date_create_deal"),
        utc_date("closedate").alias("date_closed_lead"),
        "source_id",
        F.col("stage_id").cast("string").alias("stage_id"),
        F.col("opportunity").alias("total_amount"),
    )
    cf = crm_deal_fields.select(
        F.col("deal_id").alias("_deal_key"),
        utc_date("fecha_visita_").alias("date_first_visit"),
        F.col("id_marketing_ghl").cast("string").alias("id_marketing_ghl"),
        F.col("nombre_de_campa_a").cast("string").alias("campaign_name"),
        first_token(F.col("id_campa_a").cast("string")).alias("campaign_id"),
        blank_to_null("canal_ghl").alias("canal_ghl"),
        attribute_platform("id_marketing_ghl", "canal_ghl", rules).alias("source_platform"),
    )
    if first_fields_only:
        cf = first_per_key(cf, ["_deal_key"], [asc(c) for c in FIELD_ORDER])
        joined = d.join(cf, "_deal_key", "left")
    else:
        joined = left_join_copies(d, cf.select("_deal_key", *[c for c in FIELD_COLUMNS if c in columns]), "_deal_key")
    return joined.select(*columns, "contact_key")


def clean_deals(crm_deals: DataFrame, crm_deal_fields: DataFrame, rules: FunnelRules = DEFAULT_RULES) -> DataFrame:
    """Typed deals with their custom fields; one row per matching fields row."""
    return deal_rows(crm_deals, crm_deal_fields, rules).select(*DEAL_COLUMNS)


def test_deals_excluded(crm_deals: DataFrame, rules: FunnelRules = DEFAULT_RULES) -> DataFrame:
    """The deals the test rule removes, with the reason, for audit."""
    return crm_deals.where(is_test_title("title", rules.test_title_pattern)).select(
        "id",
        "title",
        F.when(F.col("title").isNull(), F.lit("null_title")).otherwise(F.lit("test_title")).alias("reason"),
    )


def clean_stage_history(crm_stage_history: DataFrame) -> DataFrame:
    """Typed stage-change log; repeats, test deals and unknown deals stay."""
    return crm_stage_history.select(
        id_string("deal_id").alias("deal_id"),
        id_string("pipeline_id").alias("funnel_id"),
        utc_date("created_time").alias("created_time_stage_id"),
        F.col("stage_id").alias("stage_id_history"),
    )


def campaign_descriptors(google_campaigns: DataFrame) -> DataFrame:
    """One (name, channel) per Google campaign: smallest name, then channel, NULLs first.

    Keyed by the numeric ``campaign_id``.
    """
    named = google_campaigns.select(
        "campaign_id",
        "campaign_name",
        title_case_words("campaign_advertising_channel_type").alias("channel"),
    )
    return first_per_key(named, ["campaign_id"], [asc("campaign_name"), asc("channel")])


def clean_google_stats(google_campaign_stats: DataFrame, google_campaigns: DataFrame) -> DataFrame:
    """Stats of described campaigns with cost in currency and the campaign's descriptor."""
    return google_campaign_stats.join(campaign_descriptors(google_campaigns), "campaign_id", "inner").select(
        F.col("segments_date").alias("date"),
        id_string("campaign_id").alias("campaign_id"),
        F.col("metrics_clicks").alias("clicks"),
        F.col("metrics_conversions").alias("conversions"),
        micros_to_currency("metrics_cost_micros").alias("cost_stats"),
        F.col("metrics_impressions").alias("impressions"),
        "campaign_name",
        "channel",
    )


def clean_google_geo(google_geo_stats: DataFrame, rules: FunnelRules = DEFAULT_RULES) -> DataFrame:
    """Geo stats with the numeric location id and cost in currency."""
    return google_geo_stats.select(
        id_string("campaign_id").alias("campaign_id"),
        F.col("segments_date").alias("date"),
        extract_after("segments_geo_target_most_specific_location", rules.geo_target_prefix).alias("geo_id_ads"),
        F.col("metrics_clicks").alias("clicks"),
        F.col("metrics_impressions").alias("impressions"),
        micros_to_currency("metrics_cost_micros").alias("cost"),
        F.col("metrics_conversions").alias("conversions"),
    )


def clean_meta_regional(meta_insights: DataFrame, rules: FunnelRules = DEFAULT_RULES) -> DataFrame:
    """Meta insights per region: counts zero-filled, spend kept NULL, regions translated."""
    return meta_insights.select(
        F.col("metric_date").alias("date"),
        week_start("metric_date").alias("date_week"),
        month_start("metric_date").alias("date_month"),
        "campaign_id",
        F.col("spend").alias("cost"),
        zero_fill("inline_link_clicks").alias("clicks"),
        zero_fill("impressions").alias("impressions"),
        "campaign_name",
        zero_fill("reach").alias("reach"),
        "objective",
        zero_fill("a_onsite_conversion_lead_grouped").alias("conversions"),
        translate_region(blank_to_null("region"), rules.region_translations).alias("region"),
    )


def clean_meta(meta_insights: DataFrame, rules: FunnelRules = DEFAULT_RULES) -> DataFrame:
    """Meta insights for cost reporting: every measure zero-filled, raw region, channel label."""
    return meta_insights.select(
        F.col("metric_date").alias("date"),
        "campaign_id",
        zero_fill("impressions").alias("impressions"),
        zero_fill("inline_link_clicks").alias("clicks"),
        zero_fill("spend", 0.0).alias("cost"),
        zero_fill("reach").alias("reach"),
        zero_fill("a_onsite_conversion_lead_grouped").alias("conversions"),
        blank_to_null("region").alias("region_raw"),
        F.lit(rules.meta_channel).alias("channel"),
    )
