"""Data-quality reports: rows the pipeline drops or cannot label, and stage-log summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.functions.columns import id_string, month_start, utc_date
from leadflow.operators.relational import next_later_time
from leadflow.plans.staging import clean_stage_history, kept_deals
from leadflow.rules import DEFAULT_RULES, FunnelRules


def unmapped_postal_codes(lead_fact_table: DataFrame) -> DataFrame:
    """Postal codes of leads the geo lookup cannot place, with their lead counts."""
    return lead_fact_table.where(F.col("region").isNull()).groupBy("postal_code").agg(
        F.count(F.lit(1)).alias("leads")
    )


def unknown_deal_codes(crm_deals: DataFrame, stage_lookup: DataFrame, channel_lookup: DataFrame) -> DataFrame:
    """Stage and source codes used by deals (tests included) that the lookups lack.

    Deals are counted per code first, so the anti-joins see one row per code.
    """
    def missing(code_col: str, lookup: DataFrame, key: str, kind: str) -> DataFrame:
        counts = crm_deals.where(F.col(code_col).isNotNull()).groupBy(F.col(code_col).alias("code")).agg(
            F.count(F.lit(1)).alias("deals")
        )
        known = lookup.select(F.col(key).alias("code"))
        return counts.join(known, "code", "left_anti").select(F.lit(kind).alias("kind"), "code", "deals")

    return missing("stage_id", stage_lookup, "stage_id", "stage").unionByName(
        missing("source_id", channel_lookup, "source_id", "source")
    )


def repeated_contacts(crm_contacts: DataFrame) -> DataFrame:
    """Contact ids delivered more than once, and whether their copies differ."""
    versions = crm_contacts.groupBy("contact_id", "date_create", "address_postal_code").agg(
        F.count(F.lit(1)).alias("n")
    )
    per_id = versions.groupBy("contact_id").agg(
        F.sum("n").alias("copies"), F.count(F.lit(1)).alias("versions")
    )
    return per_id.where(F.col("copies") > 1).select(
        "contact_id", "copies", "versions", (F.col("versions") > 1).alias("differs")
    )


def stage_changes_daily(crm_stage_history: DataFrame) -> DataFrame:
    """Stage changes per day, pipeline and stage code."""
    return clean_stage_history(crm_stage_history).groupBy(
        "created_time_stage_id", "funnel_id", "stage_id_history"
    ).agg(F.count(F.lit(1)).alias("changes"))


def deal_stage_first_dates(crm_stage_history: DataFrame) -> DataFrame:
    """First and last day each deal entered each stage, and how often."""
    return clean_stage_history(crm_stage_history).groupBy("deal_id", "stage_id_history").agg(
        F.min("created_time_stage_id").alias("first_date"),
        F.max("created_time_stage_id").alias("last_date"),
        F.count(F.lit(1)).alias("entries"),
    )


def stage_reach_by_cohort(crm_deals: DataFrame, crm_stage_history: DataFrame,
                          rules: FunnelRules = DEFAULT_RULES) -> DataFrame:
    """Deals that ever entered each stage, by deal-creation month and pipeline.

    Deals carry only their current stage, so the funnels cannot show how many
    deals passed a stage and moved on; the stage-change log can. Test deals
    are left out and log rows of unknown deals are ignored. The log is first
    reduced to one row per (deal, stage), with partial aggregation before the
    shuffle, so a deal with a huge history costs no more than a deal with one
    change, and only then joined to the deals.
    """
    reached = crm_stage_history.groupBy("deal_id", F.col("stage_id").alias("stage_id_history")).agg(
        F.count(F.lit(1)).alias("entries")
    )
    deals = kept_deals(crm_deals, rules).select(
        F.col("id").alias("deal_id"),
        month_start(utc_date("date_create")).alias("month"),
        id_string("category_id").alias("funnel_id"),
    )
    return reached.join(deals, "deal_id", "inner").groupBy("month", "funnel_id", "stage_id_history").agg(
        F.count(F.lit(1)).alias("deals"),
        F.sum("entries").alias("entries"),
    )


MICROS_PER_DAY = 86_400_000_000


def stage_durations(crm_stage_history: DataFrame) -> DataFrame:
    """How long deals stay in each stage before their next stage change, per pipeline and stage.

    For every logged change, the wait is the time to the same deal's next
    later change. entries counts log rows (copies included), moved_on those
    followed by a later change, and the average and longest wait are in
    days over those. Copies are counted first per (deal, time, pipeline,
    stage), and successors come from ``next_later_time``, so neither a deal
    with a huge history nor a heavily copied row lands in one task.
    """
    changes = crm_stage_history.groupBy("deal_id", "created_time", "pipeline_id", "stage_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    nxt = next_later_time(crm_stage_history, "deal_id", "created_time")
    waits = changes.join(nxt, ["deal_id", "created_time"], "inner").withColumn(
        "wait", F.unix_micros("next_ts") - F.unix_micros("created_time")
    )
    out = waits.groupBy(id_string("pipeline_id").alias("funnel_id"), F.col("stage_id").alias("stage_id_history")).agg(
        F.sum("n").alias("entries"),
        F.sum(F.when(F.col("wait").isNotNull(), F.col("n"))).alias("moved_on"),
        F.sum(F.col("wait") * F.col("n")).alias("_wait_sum"),
        F.max("wait").alias("_wait_max"),
    )
    moved = F.coalesce(F.col("moved_on"), F.lit(0)).cast("long")
    return out.select(
        "funnel_id",
        "stage_id_history",
        F.col("entries").cast("long").alias("entries"),
        moved.alias("moved_on"),
        (F.try_divide(F.col("_wait_sum").cast("double"), moved) / F.lit(float(MICROS_PER_DAY))).alias("avg_days_to_next"),
        (F.col("_wait_max").cast("double") / F.lit(float(MICROS_PER_DAY))).alias("max_days_to_next"),
    )
