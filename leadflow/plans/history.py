"""Reports that follow deals and contacts over time, and the reference SQL (DuckDB dialect) that states their rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadflow.functions.columns import from_fixed, id_string, month_start, to_fixed, utc_date
from leadflow.plans.staging import in_pipelines, kept_deals
from leadflow.rules import DEFAULT_RULES, FunnelRules


def latest_change() -> Column:
    """A deal's latest logged change; of changes at the same time, the largest pipeline, then stage code."""
    return F.max(F.struct("created_time", "pipeline_id", "stage_id"))


def pipeline_month_end(crm_stage_history: DataFrame, crm_deals: DataFrame) -> DataFrame:
    """Deals, and their present amount, that stood in each stage at the end of each month.

    The log is reduced to each deal's last change of a month. That change adds
    the deal to a stage, and the deal's next one takes it away again, so a
    stage's level is a running sum over a table of months and stages, and no
    deal is repeated for the months it stays.
    """
    month = month_start(utc_date("created_time"))
    last = crm_stage_history.groupBy("deal_id", month.alias("month")).agg(latest_change().alias("change"))
    stays = last.withColumn("until", F.lead("month").over(Window.partitionBy("deal_id").orderBy("month")))
    amounts = crm_deals.select(F.col("id").alias("deal_id"), to_fixed("opportunity").alias("amount"))
    amount = F.coalesce("amount", to_fixed(F.lit(0)))
    moves = stays.join(amounts, "deal_id", "left").select(
        id_string("change.pipeline_id").alias("funnel_id"), F.col("change.stage_id").alias("stage_id_history"),
        F.inline(F.array(F.struct(F.col("month"), F.lit(1).alias("deals"), amount.alias("amount")),
                         F.struct(F.col("until").alias("month"), F.lit(-1).alias("deals"), (-amount).alias("amount")))),
    ).where("month IS NOT NULL")
    stage = ["funnel_id", "stage_id_history"]
    monthly = moves.groupBy("month", *stage).agg(F.sum("deals").alias("deals"), F.sum("amount").alias("amount"))
    in_order = Window.partitionBy(*stage).orderBy("month")
    levels = monthly.select(
        "month", *stage, F.sum("deals").over(in_order).alias("deals"), F.sum("amount").over(in_order).alias("amount"),
        F.add_months(F.lead("month").over(in_order), -1).alias("until"),
    ).where("deals > 0")
    end = F.coalesce("until", crm_stage_history.agg(F.max(month)).scalar())
    return levels.select(F.explode(F.sequence("month", end, F.expr("INTERVAL 1 MONTH"))).alias("month"), *stage,
                         "deals", from_fixed("amount").alias("total_amount"))


PIPELINE_MONTH_END_SQL = """
WITH log AS (
    SELECT *, date_trunc('month', make_timestamp(epoch_us(created_time)))::DATE AS logged FROM crm_stage_history
), months AS (
    SELECT unnest(generate_series((SELECT min(logged) FROM log), (SELECT max(logged) FROM log), INTERVAL 1 MONTH))::DATE AS month
), standing AS (
    SELECT month, deal_id, pipeline_id, stage_id FROM months JOIN log ON logged <= month
    QUALIFY row_number() OVER (PARTITION BY month, deal_id ORDER BY created_time DESC, pipeline_id DESC, stage_id DESC) = 1
)
SELECT month, pipeline_id::VARCHAR AS funnel_id, standing.stage_id AS stage_id_history, count(*) AS deals,
       coalesce(sum(opportunity::DECIMAL(28, 10)), 0)::DOUBLE AS total_amount
FROM standing LEFT JOIN crm_deals ON id = deal_id GROUP BY ALL
"""


def cohort_revenue_by_age(crm_contacts: DataFrame, crm_deals: DataFrame, rules: FunnelRules = DEFAULT_RULES) -> DataFrame:
    """What each monthly cohort of contacts has bought, by calendar months since the first contact.

    Every won deal of the lead pipelines counts, upsells included. Wins are
    added up per contact and close month before the join, so a contact with
    very many deals is a few rows in it.
    """
    cohorts = crm_contacts.groupBy("contact_id").agg(month_start(utc_date(F.min("date_create"))).alias("month"))
    wins = kept_deals(crm_deals, rules).where(in_pipelines(rules.lead_pipelines) & (F.col("stage_id") == rules.won_stage))
    bought = wins.groupBy("contact_id", month_start(utc_date("closedate")).alias("closed")).agg(
        F.count(F.lit(1)).alias("deals"), F.sum(to_fixed("opportunity")).alias("amount"))
    age = (F.year("closed") - F.year("month")) * 12 + F.month("closed") - F.month("month")
    by_age = bought.join(cohorts, "contact_id").groupBy("month", age.alias("age_months")).agg(
        F.count(F.lit(1)).alias("buyers"), F.sum("deals").alias("deals"),
        F.coalesce(from_fixed(F.sum("amount")), F.lit(0.0)).alias("total_amount"))
    sizes = cohorts.groupBy("month").agg(F.count(F.lit(1)).alias("contacts"))
    return by_age.join(sizes, "month").select("month", "age_months", "contacts", "buyers", "deals", "total_amount")


COHORT_REVENUE_BY_AGE_SQL = f"""
WITH cohorts AS (
    SELECT contact_id, date_trunc('month', make_timestamp(epoch_us(min(date_create))))::DATE AS month
    FROM crm_contacts GROUP BY contact_id
), wins AS (
    SELECT month, contact_id, opportunity,
           date_diff('month', month, make_timestamp(epoch_us(closedate))::DATE)::INTEGER AS age_months
    FROM crm_deals JOIN cohorts USING (contact_id)
    WHERE category_id IN (0, 17) AND stage_id = 'WON' AND NOT regexp_matches(title, '{DEFAULT_RULES.test_title_pattern}')
)
SELECT month, age_months, (SELECT count(*) FROM cohorts c WHERE c.month = wins.month) AS contacts,
       count(DISTINCT contact_id) AS buyers, count(*) AS deals,
       coalesce(sum(opportunity::DECIMAL(28, 10)), 0)::DOUBLE AS total_amount
FROM wins GROUP BY month, age_months
"""
