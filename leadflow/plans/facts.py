"""Enriched funnel facts: each entity row with region, channel, stage and rep labels.

Lookups join by left joins on their unique key, so a fact keeps its row
count. Week and month columns are computed with ``trunc`` on each date
role (the event date and the contact-creation date), which equals joining a
complete calendar and costs no join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from leadflow.functions.columns import month_start, week_start
from leadflow.operators.relational import Lookup, enrich

LEAD_FACT_COLUMNS = [
    "contact_id", "date_create_contact", "date_week", "date_month", "postal_code", "region", "deal_id",
    "date_create_deal", "date_closed_lead", "date_first_visit", "funnel_id", "stage_id", "stage_name",
    "comercial_id", "comercial_name", "id_marketing_ghl", "campaign_name", "campaign_id", "canal_ghl",
    "source_id", "channel", "source", "ads_platform", "medium", "total_amount", "is_qualified",
]
QUALIFIED_FACT_COLUMNS = [
    "contact_id", "date_create_contact", "date_month_create_contact", "date_week_create_contact",
    "postal_code", "region", "deal_id", "date_create_deal", "date_closed_lead", "comercial_id",
    "comercial_name", "funnel_id", "stage_id", "stage_name", "id_marketing_ghl", "campaign_name",
    "campaign_id", "canal_ghl", "source_id", "channel", "source", "ads_platform", "medium", "total_amount",
]
_LABELLED_TAIL = [
    "postal_code", "region", "deal_id", "date_create_deal", "date_closed_lead", "comercial_id",
    "comercial_name", "funnel_id", "stage_id", "stage_name", "id_marketing_ghl", "campaign_name",
    "campaign_id", "canal_ghl", "source_id", "channel", "source", "ads_platform", "medium", "total_amount",
]
_CONTACT_ROLE = ["contact_id", "date_create_contact", "date_month_create_contact", "date_week_create_contact"]
SCHEDULED_FACT_COLUMNS = ["date_first_visit", "date_week", "date_month"] + _CONTACT_ROLE + _LABELLED_TAIL
COMPLETED_FACT_COLUMNS = ["date_first_visit", "date_week", "date_month"] + _CONTACT_ROLE + [
    c for c in _LABELLED_TAIL if c not in ("date_closed_lead", "total_amount")
]
WON_FACT_COLUMNS = ["date_closed_deal", "date_week", "date_month"] + _CONTACT_ROLE + [
    "postal_code", "region", "deal_id", "date_create_deal", "date_first_visit", "comercial_id",
    "comercial_name", "funnel_id", "stage_id", "stage_name", "id_marketing_ghl", "campaign_name",
    "campaign_id", "canal_ghl", "source_id", "channel", "source", "ads_platform", "medium", "total_amount",
]


def _contact_role(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "date_month_create_contact": month_start("date_create_contact"),
        "date_week_create_contact": week_start("date_create_contact"),
    })


def _event_role(df: DataFrame, date_col: str) -> DataFrame:
    return df.withColumns({"date_week": week_start(date_col), "date_month": month_start(date_col)})


def lead_facts(lead_table: DataFrame, lookups: list[Lookup]) -> DataFrame:
    """Leads with labels; NULL or blank keys match no lookup row."""
    out = enrich(lead_table, lookups, guard_blank_keys=True)
    return _event_role(out, "date_create_contact").select(*LEAD_FACT_COLUMNS)


def qualified_lead_facts(qualified: DataFrame, lookups: list[Lookup]) -> DataFrame:
    return _contact_role(enrich(qualified, lookups)).select(*QUALIFIED_FACT_COLUMNS)


def scheduled_visit_facts(scheduled: DataFrame, lookups: list[Lookup]) -> DataFrame:
    out = _event_role(_contact_role(enrich(scheduled, lookups)), "date_first_visit")
    return out.select(*SCHEDULED_FACT_COLUMNS)


def completed_visit_facts(completed: DataFrame, lookups: list[Lookup]) -> DataFrame:
    out = _event_role(_contact_role(enrich(completed, lookups)), "date_first_visit")
    return out.select(*COMPLETED_FACT_COLUMNS)


def won_deal_facts(won: DataFrame, lookups: list[Lookup]) -> DataFrame:
    out = _event_role(_contact_role(enrich(won, lookups)), "date_closed_deal")
    return out.select(*WON_FACT_COLUMNS)
