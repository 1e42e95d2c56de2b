"""Deals along their timeline: the stage they stood in at a visit, and how long they take to be won.

The reference SQL (DuckDB dialect) states the rows where it can.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadflow.functions.columns import id_string, utc_date
from leadflow.plans.staging import kept_deals
from leadflow.rules import DEFAULT_RULES, FunnelRules

MICROS_PER_DAY = 86_400_000_000


def stage_at_visit(crm_deal_fields: DataFrame, crm_stage_history: DataFrame) -> DataFrame:
    """The stage each deal stood in at each of its visits; NULL where its log begins later.

    An as-of join in two steps. Within a deal's day, a running maximum over changes and visits finds the latest
    change before each visit. Across days, each deal has at most one row per day, and the same maximum
    carries its last change on. So a deal with a very long log is dealt to many tasks, and no visit meets
    more than one change.
    """
    visits = crm_deal_fields.select("deal_id", F.col("fecha_visita_").alias("at")).where("at IS NOT NULL").distinct()
    change = F.struct("created_time", "pipeline_id", "stage_id")  # of changes at the same time, the largest codes count
    changes = crm_stage_history.select("deal_id", F.col("created_time").alias("at"), change.alias("change"), F.lit(False).alias("is_visit"))
    events = changes.unionByName(visits.withColumn("is_visit", F.lit(True)), allowMissingColumns=True).withColumn("day", utc_date("at"))

    in_day = Window.partitionBy("deal_id", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    same_day = events.withColumn("latest", F.max("change").over(in_day)).where("is_visit")
    days = events.groupBy("deal_id", "day").agg(F.max("change").alias("last"))
    before = Window.partitionBy("deal_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select("deal_id", "day", F.max("last").over(before).alias("carried"))

    latest = F.coalesce("latest", "carried")
    found = same_day.join(carried, ["deal_id", "day"]).select("deal_id", "at", latest.alias("latest"))
    since = F.unix_micros("at") - F.unix_micros("latest.created_time")
    return found.select(
        id_string("deal_id").alias("deal_id"), F.col("at").alias("visit_time"), id_string("latest.pipeline_id").alias("funnel_id"),
        F.col("latest.stage_id").alias("stage_id_history"), F.floor(since / MICROS_PER_DAY).cast("int").alias("days_since_change"))


STAGE_AT_VISIT_SQL = """
WITH visits AS (SELECT DISTINCT deal_id, fecha_visita_ AS visit_time FROM crm_deal_fields WHERE fecha_visita_ IS NOT NULL)
SELECT v.deal_id::VARCHAR AS deal_id, visit_time, pipeline_id::VARCHAR AS funnel_id, stage_id AS stage_id_history,
       ((epoch_us(visit_time) - epoch_us(created_time)) // 86400000000)::INTEGER AS days_since_change
FROM visits v LEFT JOIN crm_stage_history h ON h.deal_id = v.deal_id AND created_time <= visit_time
QUALIFY row_number() OVER (PARTITION BY v.deal_id, visit_time
                           ORDER BY created_time DESC NULLS LAST, pipeline_id DESC, stage_id DESC NULLS LAST) = 1
"""


def time_to_win_curve(crm_deals: DataFrame, rules: FunnelRules = DEFAULT_RULES) -> DataFrame:
    """Shares of sales deals won, and still open, by days since creation.

    Deals won and deals lost compete, and open deals count as at risk up to their present age and not beyond
    (the Aalen-Johansen estimate). All deals become one row per age, so what follows is bounded by the calendar.
    """
    newest = crm_deals.agg(F.max(utc_date("date_create"))).scalar()
    sales = kept_deals(crm_deals, rules).where(F.col("category_id") == int(rules.sales_pipeline))
    won = F.coalesce(F.col("stage_id") == rules.won_stage, F.lit(False))
    lost = F.coalesce(F.col("stage_id") == rules.lost_stage, F.lit(False))
    end = F.when(won | lost, utc_date("closedate")).otherwise(newest)
    aged = sales.select(F.greatest(F.date_diff(end, utc_date("date_create")), F.lit(0)).alias("age_days"),
                        end.isNull().alias("undated"), won.alias("won"), lost.alias("lost")).where("NOT undated")
    ages = aged.groupBy("age_days").agg(F.count(F.lit(1)).alias("deals"), F.count_if("won").alias("won"), F.count_if("lost").alias("lost"))
    older = Window.orderBy(F.desc("age_days"))
    risks = ages.withColumn("at_risk", F.sum("deals").over(older)).where("won + lost > 0")
    younger = Window.orderBy("age_days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    shares = risks.withColumn("open_share", F.product(1 - (F.col("won") + F.col("lost")) / F.col("at_risk")).over(younger))
    open_before = F.lag("open_share", 1, 1.0).over(Window.orderBy("age_days"))
    steps = shares.withColumn("won_step", F.col("won") / F.col("at_risk") * open_before)
    return steps.select("age_days", "at_risk", "won", "lost", "open_share", F.sum("won_step").over(younger).alias("won_share"))
