"""CRM entities: leads, their funnel steps and upsells.

A lead is a contact joined to the in-scope deal created on the contact's
creation day. The four subsets (qualified, scheduled visit, completed visit,
won) are each cut from the leads directly, not from the step before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.functions.columns import contains_any, lacks_all
from leadflow.operators.relational import asc, desc, first_per_key
from leadflow.plans.staging import DEAL_COLUMNS, contact_rows, deal_rows
from leadflow.rules import DEFAULT_RULES, FunnelRules

LEAD_COLUMNS = [
    "contact_id", "date_create_contact", "postal_code", "deal_id", "date_create_deal", "date_closed_lead",
    "date_first_visit", "comercial_id", "funnel_id", "stage_id", "id_marketing_ghl", "campaign_name",
    "campaign_id", "canal_ghl", "source_id", "total_amount", "is_qualified",
]
QUALIFIED_COLUMNS = LEAD_COLUMNS[:-1]
SCHEDULED_COLUMNS = [
    "date_first_visit", "contact_id", "date_create_contact", "postal_code", "deal_id", "date_create_deal",
    "date_closed_lead", "comercial_id", "funnel_id", "stage_id", "id_marketing_ghl", "campaign_name",
    "campaign_id", "canal_ghl", "source_id", "total_amount",
]
COMPLETED_COLUMNS = [
    "date_first_visit", "contact_id", "deal_id", "funnel_id", "stage_id", "date_create_contact",
    "date_create_deal", "id_marketing_ghl", "canal_ghl", "comercial_id", "campaign_id", "campaign_name",
    "source_id", "postal_code",
]
WON_COLUMNS = [
    "date_closed_deal", "contact_id", "deal_id", "funnel_id", "stage_id", "date_create_contact",
    "date_create_deal", "date_first_visit", "id_marketing_ghl", "canal_ghl", "comercial_id", "campaign_id",
    "campaign_name", "source_id", "postal_code", "total_amount",
]
UPSELL_COLUMNS = [
    "date_create_deal", "contact_id", "date_create_contact", "postal_code", "deal_id", "date_closed_lead",
    "comercial_id", "funnel_id", "stage_id", "source_id", "total_amount",
]

# Deal columns in the order used to break ties between candidates of one contact and day.
_TIE_ORDER = [
    "date_first_visit", "comercial_id", "funnel_id", "stage_id", "id_marketing_ghl", "campaign_name",
    "campaign_id", "canal_ghl", "source_id", "total_amount", "is_qualified",
]


# --- step predicates, shared by the subsets and the single-pass reports ---

def is_qualified(rules: FunnelRules = DEFAULT_RULES) -> Column:
    """False if the stage holds an unqualified code, true otherwise, NULL for NULL stages."""
    return ~contains_any("stage_id", rules.unqualified_stages)


def is_scheduled(rules: FunnelRules = DEFAULT_RULES) -> Column:
    return (F.col("funnel_id") == rules.sales_pipeline) & lacks_all("stage_id", rules.not_scheduled_stages)


def is_completed(rules: FunnelRules = DEFAULT_RULES) -> Column:
    return (F.col("funnel_id") == rules.sales_pipeline) & lacks_all("stage_id", rules.not_completed_stages)


def is_won(rules: FunnelRules = DEFAULT_RULES) -> Column:
    return F.coalesce(F.col("stage_id") == rules.won_stage, F.lit(False))


def visit_date() -> Column:
    """Visit date, falling back to the deal's creation date."""
    return F.coalesce(F.col("date_first_visit"), F.col("date_create_deal"))


# --- entities ---

def lead_rows(
    crm_contacts: DataFrame,
    crm_deals: DataFrame,
    crm_deal_fields: DataFrame,
    rules: FunnelRules = DEFAULT_RULES,
) -> DataFrame:
    """Leads with the chosen deal's ``source_platform`` carried along.

    Within one deal only the custom fields differ between its rows, and they
    come after every deal column in the tie order, so the fields are first
    reduced to one row per deal. The choice of one deal per (contact,
    creation day) is a grouped top-1, so it is pre-aggregated on the map side; the result is hash-partitioned
    on (contact, day), which is also the join key to the contacts, so only
    the contact side is shuffled for the join.
    """
    candidates = (
        deal_rows(crm_deals, crm_deal_fields, rules, rules.lead_pipelines, first_fields_only=True)
        .where(
            F.col("contact_key").isNotNull()
            & (F.col("source_id") != rules.upsell_source)
        )
        .withColumn("is_qualified", is_qualified(rules))
        .select(
            "contact_key", "date_create_deal", "date_closed_lead", "deal_id", *_TIE_ORDER, "source_platform"
        )
    )
    chosen = first_per_key(
        candidates,
        ["contact_key", "date_create_deal"],
        [desc("date_closed_lead", nulls_first=False), asc("deal_id")] + [asc(c) for c in _TIE_ORDER],
    )
    contacts = contact_rows(crm_contacts).withColumnRenamed("date_create_contact", "date_create_deal")
    joined = contacts.join(chosen, ["contact_key", "date_create_deal"], "inner")
    return joined.select(
        "contact_id",
        F.col("date_create_deal").alias("date_create_contact"),
        "postal_code",
        "deal_id",
        "date_create_deal",
        *[c for c in LEAD_COLUMNS[5:]],
        "source_platform",
    )


def leads(crm_contacts: DataFrame, crm_deals: DataFrame, crm_deal_fields: DataFrame,
          rules: FunnelRules = DEFAULT_RULES) -> DataFrame:
    """Core lead entity: one row per contact row with a same-day in-scope deal."""
    return lead_rows(crm_contacts, crm_deals, crm_deal_fields, rules).select(*LEAD_COLUMNS)


def qualified_leads(lead_table: DataFrame) -> DataFrame:
    """Leads whose qualification flag is true."""
    return lead_table.where(F.col("is_qualified")).select(*QUALIFIED_COLUMNS)


def scheduled_visits(lead_table: DataFrame, rules: FunnelRules = DEFAULT_RULES) -> DataFrame:
    """Leads of the sales pipeline that reached a scheduled visit."""
    return lead_table.where(is_scheduled(rules)).withColumn("date_first_visit", visit_date()).select(
        *SCHEDULED_COLUMNS
    )


def completed_visits(lead_table: DataFrame, rules: FunnelRules = DEFAULT_RULES) -> DataFrame:
    """Leads of the sales pipeline whose visit took place."""
    return lead_table.where(is_completed(rules)).withColumn("date_first_visit", visit_date()).select(
        *COMPLETED_COLUMNS
    )


def won_deals(lead_table: DataFrame, rules: FunnelRules = DEFAULT_RULES) -> DataFrame:
    """Leads whose deal is won; the close date becomes ``date_closed_deal``."""
    return lead_table.where(is_won(rules)).withColumnRenamed("date_closed_lead", "date_closed_deal").select(
        *WON_COLUMNS
    )


def upsell_deals(crm_contacts: DataFrame, crm_deals: DataFrame, crm_deal_fields: DataFrame,
                 rules: FunnelRules = DEFAULT_RULES) -> DataFrame:
    """Upsell deals of existing contacts: any stage, any day, no deduplication.

    The join is on the contact alone. A placeholder contact many deals point
    to makes one hot key; adaptive execution splits that skewed partition of
    the deal side (``spark.sql.adaptive.skewJoin.enabled``).
    """
    needed = [c for c in DEAL_COLUMNS if c in UPSELL_COLUMNS and c != "contact_id"]
    ups = deal_rows(crm_deals, crm_deal_fields, rules, rules.lead_pipelines, columns=needed).where(
        F.col("contact_key").isNotNull()
        & (F.col("source_id") == rules.upsell_source)
    )
    contacts = contact_rows(crm_contacts)
    return ups.join(contacts, "contact_key", "inner").select(*UPSELL_COLUMNS)
