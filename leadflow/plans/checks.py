"""Consistency laws the funnel and cost outputs must keep.

Each check is a small aggregate over the outputs it compares and yields one
(check_name, holds) row; the rows are stacked so one job evaluates them all
and a failing law is reported, not raised.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.plans.model import FunnelModel


def _check(name: str, df: DataFrame, holds: Column) -> DataFrame:
    return df.agg(F.coalesce(holds, F.lit(True)).alias("holds")).select(F.lit(name).alias("check_name"), "holds")


def _tagged_counts(pairs: list[tuple[DataFrame, DataFrame]]) -> DataFrame:
    parts = []
    for i, (fact, source) in enumerate(pairs):
        parts.append(fact.agg(F.count(F.lit(1)).alias("n")).select(F.lit(i).alias("pair"), F.lit("a").alias("side"), "n"))
        parts.append(source.agg(F.count(F.lit(1)).alias("n")).select(F.lit(i).alias("pair"), F.lit("b").alias("side"), "n"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("pair").agg(
        F.sum(F.when(F.col("side") == "a", F.col("n"))).alias("a"),
        F.sum(F.when(F.col("side") == "b", F.col("n"))).alias("b"),
    )


def funnel_invariant_checks(m: FunnelModel) -> DataFrame:
    checks = []

    daily = m.google_campaign_daily.groupBy("date", "campaign_id").agg(F.count(F.lit(1)).alias("n"))
    checks.append(_check("google_daily_unique", daily, F.max("n") <= 1))

    per_day = m.leads.groupBy("contact_id", "date_create_contact").agg(F.count_distinct("deal_id").alias("n"))
    checks.append(_check("one_deal_per_contact_day", per_day, F.max("n") <= 1))

    counts = _tagged_counts([
        (m.lead_facts, m.leads),
        (m.qualified_lead_facts, m.qualified_leads),
        (m.scheduled_visit_facts, m.scheduled_visits),
        (m.completed_visit_facts, m.completed_visits),
        (m.won_deal_facts, m.won_deals),
    ])
    checks.append(_check("facts_keep_row_counts", counts, F.min(F.col("a") == F.col("b"))))

    outside = m.completed_visits.select("deal_id").join(m.scheduled_visits.select("deal_id"), "deal_id", "left_anti")
    checks.append(_check("completed_within_scheduled", outside, F.count(F.lit(1)) == 0))

    both = m.leads.select("deal_id").join(m.upsell_deals.select("deal_id"), "deal_id", "left_semi")
    checks.append(_check("leads_not_upsells", both, F.count(F.lit(1)) == 0))

    totals = m.ad_cost_daily.select(F.col("total_cost").alias("a"), F.lit(None).cast("double").alias("b")).unionByName(
        m.ad_cost_by_channel.select(F.lit(None).cast("double").alias("a"), F.col("total_cost").alias("b"))
    ).agg(F.coalesce(F.sum("a"), F.lit(0.0)).alias("a"), F.coalesce(F.sum("b"), F.lit(0.0)).alias("b"))
    rel = F.abs(F.col("a") - F.col("b")) <= F.lit(1e-9) * F.greatest(F.abs("a"), F.abs("b"), F.lit(1e-300))
    checks.append(_check("cost_totals_match", totals, F.min(rel | (F.col("a") == F.col("b")))))

    shared = ["month", "total_contacts", "total_leads_cualificados", "total_cost"]
    a, b = m.funnel_by_cohort.select(*shared), m.funnel_by_event_date.select(*shared)
    diff = a.exceptAll(b).unionByName(b.exceptAll(a))
    checks.append(_check("funnels_agree", diff, F.count(F.lit(1)) == 0))

    steps = ["total_visitas_agendadas", "total_visitas_efectivas", "total_deals_ganados"]
    sums = m.funnel_by_event_date.select(*[F.col(s).alias(f"e_{s}") for s in steps],
                                         *[F.lit(0).cast("long").alias(f"c_{s}") for s in steps]).unionByName(
        m.funnel_by_cohort.select(*[F.lit(0).cast("long").alias(f"e_{s}") for s in steps],
                                  *[F.col(s).alias(f"c_{s}") for s in steps])
    ).agg(*[F.sum(f"e_{s}").alias(f"e_{s}") for s in steps], *[F.sum(f"c_{s}").alias(f"c_{s}") for s in steps])
    within = F.lit(True)
    for s in steps:
        within = within & (F.coalesce(F.col(f"e_{s}"), F.lit(0)) <= F.coalesce(F.col(f"c_{s}"), F.lit(0)))
    checks.append(_check("event_not_above_cohort", sums, F.min(within)))

    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out
