"""Declared schemas of the raw exports and of the lookup tables.

Every column is nullable; which columns the exports promise to fill is a
property of the data, not of the schema.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

LONG, STRING, TIMESTAMP, DATE, DOUBLE = LongType(), StringType(), TimestampType(), DateType(), DoubleType()


def _fields(*cols: tuple[str, DataType]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in cols])


RAW_SCHEMAS: dict[str, StructType] = {
    "crm_contacts": _fields(
        ("contact_id", LONG),
        ("date_create", TIMESTAMP),
        ("address_postal_code", STRING),
    ),
    "crm_deals": _fields(
        ("id", LONG),
        ("title", STRING),
        ("assigned_by_id", LONG),
        ("contact_id", LONG),
        ("category_id", LONG),
        ("stage_id", STRING),
        ("date_create", TIMESTAMP),
        ("closedate", TIMESTAMP),
        ("source_id", STRING),
        ("opportunity", DOUBLE),
    ),
    "crm_deal_fields": _fields(
        ("deal_id", LONG),
        ("fecha_visita_", TIMESTAMP),
        ("id_marketing_ghl", STRING),
        ("nombre_de_campa_a", STRING),
        ("id_campa_a", STRING),
        ("canal_ghl", STRING),
    ),
    "crm_stage_history": _fields(
        ("deal_id", LONG),
        ("pipeline_id", LONG),
        ("created_time", TIMESTAMP),
        ("stage_id", STRING),
    ),
    "google_campaign_stats": _fields(
        ("segments_date", DATE),
        ("campaign_id", LONG),
        ("metrics_clicks", LONG),
        ("metrics_conversions", DOUBLE),
        ("metrics_cost_micros", LONG),
        ("metrics_impressions", LONG),
    ),
    "google_campaigns": _fields(
        ("campaign_id", LONG),
        ("campaign_name", STRING),
        ("campaign_advertising_channel_type", STRING),
    ),
    "google_geo_stats": _fields(
        ("campaign_id", LONG),
        ("segments_date", DATE),
        ("segments_geo_target_most_specific_location", STRING),
        ("metrics_clicks", LONG),
        ("metrics_impressions", LONG),
        ("metrics_cost_micros", LONG),
        ("metrics_conversions", DOUBLE),
    ),
    "meta_insights": _fields(
        ("metric_date", DATE),
        ("campaign_id", STRING),
        ("campaign_name", STRING),
        ("objective", STRING),
        ("region", STRING),
        ("spend", DOUBLE),
        ("inline_link_clicks", LONG),
        ("impressions", LONG),
        ("reach", LONG),
        ("a_onsite_conversion_lead_grouped", LONG),
    ),
}

LOOKUP_SCHEMAS: dict[str, StructType] = {
    "dim_channel": _fields(
        ("source_id", STRING),
        ("channel_name", STRING),
        ("source", STRING),
        ("ads_platform", STRING),
        ("medium", STRING),
    ),
    "dim_stage": _fields(("stage_id", STRING), ("stage_name", STRING)),
    "dim_sales_rep": _fields(("comercial_id", STRING), ("comercial_name", STRING)),
    "dim_geo": _fields(("postal_code", STRING), ("region", STRING)),
}

RAW_TABLES = tuple(RAW_SCHEMAS)
LOOKUP_TABLES = tuple(LOOKUP_SCHEMAS)
ALL_TABLES = RAW_TABLES + LOOKUP_TABLES
