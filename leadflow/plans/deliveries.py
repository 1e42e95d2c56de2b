"""The monthly funnel kept up to date delivery by delivery.

Exports arrive in named deliveries: new rows of every table, and deals again in
their present form when they changed. Each delivery's CRM rows are stored as a
part of their own. A delivery can change the leads of the contacts it touches
and no others, so only their leads are worked out, once without and once with
the delivery. The difference is a few rows per month, stored as the delivery's
part of table ``funnel_changes``, and the funnel is the sum of all parts.
All tables of a delivery become visible in one commit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.functions.columns import from_fixed
from leadflow.plans import ads, crm, reports
from leadflow.rules import DEFAULT_RULES, FunnelRules
from leadflow.sources.sinks import TableStore
from leadflow.sources.tables import Inputs

FUNNEL = "funnel_by_event_date"
CRM_TABLES = ("crm_contacts", "crm_deals", "crm_deal_fields")
MEASURES = reports.FUNNEL_COLUMNS[1:]


def _present(deals: DataFrame) -> DataFrame:
    """Each deal as its newest delivery has it."""
    newest = deals.groupBy("id").agg(F.max("delivery").alias("delivery"))
    return deals.join(newest, ["id", "delivery"], "left_semi")


def _steps(crm_rows: dict[str, DataFrame], touched: DataFrame | None, rules: FunnelRules) -> DataFrame:
    """Monthly funnel steps of the touched contacts' leads, or of all leads."""
    contacts, deals, fields = (crm_rows[t] for t in CRM_TABLES)
    deals = _present(deals)
    if touched is not None:
        contacts, deals = (rows.join(touched, "contact_id", "left_semi") for rows in (contacts, deals))
    return reports.monthly_events(crm.leads(*(rows.drop("delivery") for rows in (contacts, deals, fields)), rules), rules)


def take_delivery(spark: SparkSession, root: str, name: str, delivery: Inputs,
                  rules: FunnelRules = DEFAULT_RULES) -> DataFrame:
    """Bring the funnel stored under ``root`` up to date with a delivery; returns the funnel.

    ``name`` identifies the delivery: one that was taken in before changes
    nothing. One delivery is taken in at a time. ``google_campaigns`` must
    describe all campaigns of the delivery's stats.
    """
    store = TableStore(spark, root)
    first = store.is_empty()
    taken = [] if first else [row["name"] for row in store.history("deliveries").collect()]  # a row per delivery
    if name in taken:
        return store.read(FUNNEL)
    run = store.begin()
    for table in CRM_TABLES:
        run.write(table, getattr(delivery, table).withColumn("delivery", F.lit(len(taken))))
    new = {t: run.read(t) for t in CRM_TABLES}
    if first:
        steps = _steps(new, None, rules)
    else:
        before = {t: store.history(t) for t in CRM_TABLES}
        after = {t: before[t].unionByName(new[t]) for t in CRM_TABLES}
        changed = new["crm_deals"].select("id").union(new["crm_deal_fields"].select("deal_id")).distinct()
        run.write("touched_contacts", after["crm_deals"].join(changed, "id", "left_semi").select("contact_id")
                  .union(new["crm_contacts"].select("contact_id")).distinct())
        touched = run.read("touched_contacts")
        gone = _steps(before, touched, rules)
        steps = _steps(after, touched, rules).unionByName(gone.select("month", *((-F.col(c)).alias(c) for c in gone.columns[1:])))
    cost = reports.monthly_cost(ads.channel_cost_rows(
        delivery.google_campaign_stats, delivery.google_campaigns, delivery.meta_insights, rules))
    changes = steps.unionByName(cost.withColumnRenamed("_cost_fixed", "total_cost"), allowMissingColumns=True)
    run.write("funnel_changes", _added(changes))
    parts = run.read("funnel_changes")
    total = _added(parts if first else parts.unionByName(store.history("funnel_changes"))).where("total_contacts > 0")
    money = {c: F.coalesce(from_fixed(c), F.lit(0.0)) for c in ("total_amount", "total_cost")}
    run.write(FUNNEL, total.withColumns(money))
    run.write("deliveries", spark.createDataFrame([(name,)], "name string"))
    run.commit()
    return store.read(FUNNEL)


def _added(changes: DataFrame) -> DataFrame:
    """Changes added up per month, in columns of fixed types."""
    types = {c: "decimal(38,10)" if c in ("total_amount", "total_cost") else "long" for c in MEASURES}
    return changes.groupBy("month").agg(*(F.sum(c).cast(t).alias(c) for c, t in types.items()))
