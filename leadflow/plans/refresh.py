"""Rebuild jobs: compute outputs from the whole input and publish them.

Every job recomputes everything it publishes from the raw exports, because
deals carry only their current stage: past months change as deals move, so
appending only new months would be wrong. Outputs are written into a new run
of a ``TableStore`` and committed together at the end.

The lead table is stored once per run and the four subsets, the facts and
the funnels are read from the stored copy; likewise every cost output reads
the stored Google campaign-day totals and Meta rows, so the raw stats are
scanned once. This also cuts the lineage: a lost executor recomputes from
the stored tables, not from the raw exports.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.operators.relational import sort_by_date
from leadflow.plans.model import FunnelModel
from leadflow.schemas import LOOKUP_SCHEMAS, LOOKUP_TABLES
from leadflow.sources.seeds import read_seed_csv, strip_leading_space
from leadflow.sources.sinks import TableRun, TableStore, publish_view, row_counts
from leadflow.sources.tables import Inputs

STAGING_OUTPUTS = [
    "clean_contacts", "clean_deals", "clean_stage_history", "clean_google_stats", "clean_google_geo",
    "clean_meta_regional", "clean_meta",
]

# Layout of stored outputs: (partition column, sort columns within files).
FACT_LAYOUT = {
    "lead_facts": ("date_month", ("region", "channel")),
    "qualified_lead_facts": ("date_month_create_contact", ("region", "channel")),
    "scheduled_visit_facts": ("date_month", ("region", "channel")),
    "completed_visit_facts": ("date_month", ("region", "channel")),
    "won_deal_facts": ("date_month", ("region", "channel")),
}
MART_LAYOUT = {
    **FACT_LAYOUT,
    "ad_cost_by_channel": ("date", ("channel",)),
    "funnel_by_cohort": ("month", ()),
    "funnel_by_event_date": ("month", ()),
    "sales_rep_monthly": ("date_month", ("comercial_name",)),
}
ENTITY_OUTPUTS = ["qualified_leads", "scheduled_visits", "completed_visits", "won_deals", "upsell_deals"]
CRM_MARTS = list(FACT_LAYOUT) + ["funnel_by_cohort", "funnel_by_event_date"]


# Outputs with one row per day (and channel): size bounded by the calendar, one folder per day.
DAILY_OUTPUTS = {"ad_cost_by_channel"}
# Calendar-sized outputs stored in date order: (column, descending).
SORTED_OUTPUTS = {"ad_cost_daily": ("date", False), "cost_per_scheduled_visit": ("month", True)}


def _write(run: TableRun, model: FunnelModel, name: str) -> None:
    part, order = MART_LAYOUT.get(name, (None, ()))
    writers = run.store.spark.sparkContext.defaultParallelism if name in DAILY_OUTPUTS else None
    df = getattr(model, name)
    if name in SORTED_OUTPUTS:
        df = sort_by_date(df, *SORTED_OUTPUTS[name])
    run.write(name, df, part, order, writers)


def _store(run: TableRun, model: FunnelModel, *names: str) -> FunnelModel:
    """Write outputs that later outputs read, and read them back from storage from now on."""
    for name in names:
        _write(run, model, name)
    return model.with_stored(**{n: run.read(n) for n in names})


def staging_refresh(inputs: Inputs) -> DataFrame:
    """Publish the seven staging outputs as views; returns their row counts."""
    model = FunnelModel(inputs)
    views = {n: publish_view(getattr(model, n), n) for n in STAGING_OUTPUTS}
    return row_counts(views)


def full_refresh(spark: SparkSession, inputs: Inputs, root: str) -> DataFrame:
    """Rebuild all 27 outputs: 7 staging views and 20 stored tables, committed as one run."""
    model = FunnelModel(inputs)
    views = {n: publish_view(getattr(model, n), n) for n in STAGING_OUTPUTS}
    run = TableStore(spark, root).begin()
    model = _store(run, model, "leads", "google_campaign_daily", "meta_metrics")
    for name in ENTITY_OUTPUTS + ["google_geo_metrics", "ad_cost_daily", "ad_cost_by_channel"] + CRM_MARTS:
        _write(run, model, name)
    for name in ("cost_per_scheduled_visit", "sales_rep_monthly"):
        _write(run, model, name)
    staged = row_counts(views).collect()  # seven rows; an unreadable value stops the run before it is published
    run.commit()
    return spark.createDataFrame(staged, "table_name string, row_count long").unionByName(run.row_counts())


def crm_funnel_refresh(spark: SparkSession, inputs: Inputs, root: str) -> DataFrame:
    """Rebuild the lead entities, the five facts and both monthly funnels."""
    run = TableStore(spark, root).begin()
    model = _store(run, FunnelModel(inputs), "leads")
    for name in ENTITY_OUTPUTS + CRM_MARTS:
        _write(run, model, name)
    run.commit()
    return run.row_counts()


def ad_spend_refresh(spark: SparkSession, inputs: Inputs, root: str) -> DataFrame:
    """Rebuild daily platform costs, daily cost per channel and monthly cost per scheduled visit."""
    run = TableStore(spark, root).begin()
    model = FunnelModel(inputs)
    for name in ["clean_google_stats", "clean_meta"]:
        _write(run, model, name)
    model = _store(run, model, "google_campaign_daily", "meta_metrics")
    for name in ["ad_cost_daily", "ad_cost_by_channel", "cost_per_scheduled_visit"]:
        _write(run, model, name)
    run.commit()
    return run.row_counts()


def sales_rep_refresh(spark: SparkSession, inputs: Inputs, root: str) -> DataFrame:
    """Rebuild and store the monthly sales-rep scorecard; returns the stored rows."""
    run = TableStore(spark, root).begin()
    _write(run, FunnelModel(inputs), "sales_rep_monthly")
    run.commit()
    return run.read("sales_rep_monthly").select(
        "comercial_name", "comercial_id", "date_month", "total_visitas_agendadas", "total_visitas_efectivas",
        "total_ganados", "total_amount", "cpl_visita_agendada",
    )


def seed_load(spark: SparkSession, inputs: Inputs, root: str) -> DataFrame:
    """Store the four lookups as string tables without leading white space; returns their row counts."""
    run = TableStore(spark, root).begin()
    for name in LOOKUP_TABLES:
        run.write(name, strip_leading_space(getattr(inputs, name)))
    run.commit()
    return run.row_counts()


def lookup_csv_load(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Store the four lookups from ``<folder>/<name>.csv``; returns all their rows, marking codes listed more than once.

    Every value stays text, an empty one an empty string; only leading white space goes.
    """
    run = TableStore(spark, root).begin()
    for name in LOOKUP_TABLES:
        run.write(name, strip_leading_space(read_seed_csv(spark, f"{folder}/{name}.csv", LOOKUP_SCHEMAS[name]).fillna("")))
    run.commit()

    def listed(name: str) -> DataFrame:
        rows = run.read(name)
        code, *others = rows.columns
        uses = rows.groupBy(code).agg(F.count(F.lit(1)).alias("_n"))
        return rows.join(uses, code).select(F.lit(name).alias("table_name"), F.col(code).alias("code"),
                                            F.array(*others).alias("attributes"), (F.col("_n") > 1).alias("repeated"))

    return reduce(DataFrame.unionByName, map(listed, LOOKUP_TABLES))
