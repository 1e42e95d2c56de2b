"""Monthly reports over the lead entity and the ad costs.

Each funnel is one aggregation over the leads with a conditional count per
step, instead of one scan and one join per step: the steps are subsets of
the leads, so counting them in one pass is equal and reads the leads once.
Where a step counts in another month than the contact's (visit month, close
month), each lead emits one small tagged row per month role and a single
grouped sum adds them up, with partial sums before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadflow.functions.columns import (
    FIXED,
    exact_sum,
    from_fixed,
    id_string,
    month_start,
    safe_ratio,
    to_fixed,
    trimmed,
    utc_date,
)
from leadflow.operators.relational import Lookup
from leadflow.plans.crm import is_completed, is_scheduled, is_won, visit_date
from leadflow.rules import DEFAULT_RULES, FunnelRules

FUNNEL_COLUMNS = [
    "month", "total_contacts", "total_leads_cualificados", "total_visitas_agendadas",
    "total_visitas_efectivas", "total_deals_ganados", "total_amount", "total_cost",
]


def _count(flag: Column) -> Column:
    return F.coalesce(F.count_if(flag), F.lit(0)).cast("long")


def monthly_cost(channel_cost_fixed: DataFrame) -> DataFrame:
    """Ad cost per month over all channels, from (date, channel, _fixed) rows; NULL dates dropped."""
    return channel_cost_fixed.where(F.col("date").isNotNull()).groupBy(
        month_start("date").alias("month")
    ).agg(F.sum("_fixed").alias("_cost_fixed"))


def _with_cost(monthly: DataFrame, cost: DataFrame) -> DataFrame:
    out = monthly.join(cost, "month", "left")
    return out.withColumn("total_cost", F.coalesce(from_fixed("_cost_fixed"), F.lit(0.0))).select(*FUNNEL_COLUMNS)


def funnel_by_cohort(lead_table: DataFrame, channel_cost_fixed: DataFrame,
                     rules: FunnelRules = DEFAULT_RULES) -> DataFrame:
    """Every step counted in the month the contact was created, plus that month's ad cost."""
    won = is_won(rules)
    monthly = lead_table.groupBy(month_start("date_create_contact").alias("month")).agg(
        F.count(F.lit(1)).alias("total_contacts"),
        _count(F.col("is_qualified")).alias("total_leads_cualificados"),
        _count(is_scheduled(rules)).alias("total_visitas_agendadas"),
        _count(is_completed(rules)).alias("total_visitas_efectivas"),
        _count(won).alias("total_deals_ganados"),
        F.coalesce(exact_sum(F.when(won, F.col("total_amount"))), F.lit(0.0)).alias("total_amount"),
    )
    return _with_cost(monthly, monthly_cost(channel_cost_fixed))


def _flag(c: Column) -> Column:
    return F.when(c, F.lit(1)).otherwise(F.lit(0))


def _event_rows(lead_table: DataFrame, rules: FunnelRules, key: list[str] | None = None,
                steps_only: bool = False) -> DataFrame:
    """One tagged row per lead and month role: creation, visit and close.

    Columns: the ``key`` columns, month, lead, qualified, scheduled,
    completed, won (0/1) and amount (fixed point). Roles that do not apply
    are dropped; ``steps_only`` drops the creation role too. A win without a
    close date keeps its row with a NULL month.
    """
    key = key or []
    sched = is_scheduled(rules)
    done = is_completed(rules)
    won = is_won(rules)
    zero = F.lit(0)
    none = F.lit(None).cast(FIXED)

    def role(on: Column, month: Column, lead, qual, s, c, w, amount) -> Column:
        return F.struct(
            on.alias("on"), month.alias("month"), lead.alias("lead"), qual.alias("qualified"),
            s.alias("scheduled"), c.alias("completed"), w.alias("won"), amount.alias("amount"),
        )

    roles = F.array(
        role(F.lit(not steps_only), month_start("date_create_contact"), F.lit(1),
             _flag(F.coalesce(F.col("is_qualified"), F.lit(False))), zero, zero, zero, none),
        role(F.coalesce(sched, F.lit(False)) | F.coalesce(done, F.lit(False)), month_start(visit_date()), zero, zero,
             _flag(sched), _flag(done), zero, none),
        role(won, month_start("date_closed_lead"), zero, zero, zero, zero, F.lit(1), to_fixed("total_amount")),
    )
    return lead_table.select(*key, F.inline(roles)).where(F.col("on")).drop("on")


def monthly_events(lead_table: DataFrame, rules: FunnelRules = DEFAULT_RULES) -> DataFrame:
    """Funnel steps per month of the event, the amount still in fixed point; months without new contacts included."""
    return _event_rows(lead_table, rules).where(F.col("month").isNotNull()).groupBy("month").agg(
        F.sum("lead").cast("long").alias("total_contacts"),
        F.sum("qualified").cast("long").alias("total_leads_cualificados"),
        F.sum("scheduled").cast("long").alias("total_visitas_agendadas"),
        F.sum("completed").cast("long").alias("total_visitas_efectivas"),
        F.sum("won").cast("long").alias("total_deals_ganados"),
        F.sum("amount").alias("total_amount"),
    )


def funnel_by_event_date(lead_table: DataFrame, channel_cost_fixed: DataFrame,
                         rules: FunnelRules = DEFAULT_RULES) -> DataFrame:
    """Visits counted in the visit month and wins in the close month; leads in the creation month."""
    monthly = monthly_events(lead_table, rules).withColumn("total_amount", F.coalesce(from_fixed("total_amount"), F.lit(0.0)))
    return _with_cost(monthly.where(F.col("total_contacts") > 0), monthly_cost(channel_cost_fixed))


def cost_per_scheduled_visit(lead_table: DataFrame, channel_cost_fixed: DataFrame,
                             rules: FunnelRules = DEFAULT_RULES) -> DataFrame:
    """Month's ad cost over the month's scheduled visits; 0 when there are none."""
    visits = lead_table.where(is_scheduled(rules)).groupBy(month_start(visit_date()).alias("month")).agg(
        F.count(F.lit(1)).alias("total_visitas_agendadas")
    )
    out = monthly_cost(channel_cost_fixed).join(visits, "month", "left")
    total = from_fixed("_cost_fixed")
    return out.select(
        "month",
        total.alias("total_cost"),
        "total_visitas_agendadas",
        safe_ratio(total, "total_visitas_agendadas").alias("cpl_visita_agendada"),
    )


def sales_rep_monthly(lead_table: DataFrame, rep_lookup: DataFrame, channel_cost_fixed: DataFrame,
                      rules: FunnelRules = DEFAULT_RULES) -> DataFrame:
    """Per rep id and event month: visits, completed visits, wins, won amount and the month's cost per scheduled visit.

    The groups of one aggregation over the tagged visit and win rows are
    exactly the distinct (rep, month) pairs of the three facts. Pairs with a
    NULL rep or month keep their row with zero counts. The month's scheduled
    visits are the sum over its reps, so the leads are read once; the window
    holds one month's reps at a time, a set bounded by the sales team.
    """
    rows = _event_rows(lead_table, rules, ["comercial_id"], steps_only=True)
    spine = rows.groupBy("comercial_id", F.col("month").alias("date_month")).agg(
        F.sum("scheduled").alias("s"),
        F.sum("completed").alias("c"),
        F.sum("won").alias("w"),
        F.sum("amount").alias("a"),
    )
    known = F.col("comercial_id").isNotNull() & F.col("date_month").isNotNull()

    def z(c: str) -> Column:
        return F.when(known, F.coalesce(F.col(c), F.lit(0))).otherwise(F.lit(0)).cast("long")

    names = rep_lookup.select("comercial_id", "comercial_name")
    cost = monthly_cost(channel_cost_fixed).withColumnRenamed("month", "date_month")
    spine = spine.withColumn("month_visits", F.sum("s").over(Window.partitionBy("date_month")))
    out = spine.join(names, "comercial_id", "left").join(cost, "date_month", "left")
    return out.select(
        "comercial_name",
        "comercial_id",
        "date_month",
        z("s").alias("total_visitas_agendadas"),
        z("c").alias("total_visitas_efectivas"),
        z("w").alias("total_ganados"),
        F.when(known, F.coalesce(from_fixed("a"), F.lit(0.0))).otherwise(F.lit(0.0)).alias("total_amount"),
        safe_ratio(from_fixed("_cost_fixed"), "month_visits").alias("cpl_visita_agendada"),
    )


def top_sales_reps_monthly(rep_monthly: DataFrame, top: int = 3) -> DataFrame:
    """The reps with the largest won amount in each month; ties share a rank.

    The window holds one month's reps at a time, a set bounded by the sales
    team, not by the data.
    """
    ranked = rep_monthly.where(F.col("comercial_id").isNotNull() & F.col("date_month").isNotNull()).withColumn(
        "rank", F.rank().over(Window.partitionBy("date_month").orderBy(F.col("total_amount").desc()))
    )
    return ranked.where(F.col("rank") <= top).select(
        "date_month", "comercial_id", "comercial_name", "total_amount", "total_ganados",
        F.col("rank").cast("long").alias("rank"),
    )


def cohort_conversion_rates(cohort: DataFrame) -> DataFrame:
    """Step-to-step conversion of each monthly cohort; 0 where a divisor is 0."""
    return cohort.select(
        "month",
        safe_ratio("total_leads_cualificados", "total_contacts").alias("qualified_rate"),
        safe_ratio("total_visitas_agendadas", "total_leads_cualificados").alias("scheduled_rate"),
        safe_ratio("total_visitas_efectivas", "total_visitas_agendadas").alias("completed_rate"),
        safe_ratio("total_deals_ganados", "total_visitas_efectivas").alias("won_rate"),
        safe_ratio("total_cost", "total_contacts").alias("cost_per_lead"),
    )


def funnel_by_label_month(lead_table: DataFrame, lookup: Lookup, attr: str, label: str,
                          rules: FunnelRules = DEFAULT_RULES, with_leads_only: bool = False) -> DataFrame:
    """Cohort funnel split by one lookup label (channel or region) of the lead.

    The lead fact ignores blank keys while the step facts do not, so the
    lead count groups by the guarded label and the steps by the plain one.
    So a row can have steps without leads; ``with_leads_only`` drops those.
    """
    dim = lookup.table.select(F.col(lookup.key).alias("_jk"), F.col(attr).alias("_u"))
    base = lead_table.withColumn("_jk", F.col(lookup.fact_key)).join(dim, "_jk", "left")
    guarded = F.when(trimmed(lookup.fact_key) != "", F.col("_u"))
    won = is_won(rules)
    zero = F.lit(0)

    def tag(lab: Column, lead, qual, s, c, w, amount) -> Column:
        return F.struct(
            lab.alias(label), lead.alias("l"), qual.alias("q"), s.alias("s"), c.alias("c"), w.alias("w"),
            amount.alias("a"),
        )

    tags = F.array(
        tag(guarded, F.lit(1), zero, zero, zero, zero, F.lit(None).cast(FIXED)),
        tag(F.col("_u"), zero, _flag(F.coalesce(F.col("is_qualified"), F.lit(False))), _flag(is_scheduled(rules)),
            _flag(is_completed(rules)), _flag(won), F.when(won, to_fixed("total_amount"))),
    )
    rows = base.select(month_start("date_create_contact").alias("month"), F.inline(tags))
    out = rows.groupBy("month", label).agg(
        F.sum("l").cast("long").alias("total_contacts"),
        F.sum("q").cast("long").alias("total_leads_cualificados"),
        F.sum("s").cast("long").alias("total_visitas_agendadas"),
        F.sum("c").cast("long").alias("total_visitas_efectivas"),
        F.sum("w").cast("long").alias("total_deals_ganados"),
        F.coalesce(from_fixed(F.sum("a")), F.lit(0.0)).alias("total_amount"),
    )
    if with_leads_only:
        return out.where("total_contacts > 0")
    return out.where("total_contacts + total_leads_cualificados + total_visitas_agendadas"
                     " + total_visitas_efectivas + total_deals_ganados > 0")


def cost_per_scheduled_visit_by_channel(lead_table: DataFrame, channel_cost_fixed: DataFrame,
                                        channel: Lookup, rules: FunnelRules = DEFAULT_RULES) -> DataFrame:
    """Monthly cost of each channel over scheduled visits of leads from that channel."""
    cost = channel_cost_fixed.where(F.col("date").isNotNull() & F.col("channel").isNotNull()).groupBy(
        month_start("date").alias("month"), "channel"
    ).agg(F.sum("_fixed").alias("_fixed"))
    dim = channel.table.select(F.col(channel.key).alias("_jk"), F.col("channel_name").alias("channel"))
    visits = (
        lead_table.where(is_scheduled(rules))
        .withColumn("_jk", F.col(channel.fact_key))
        .join(dim, "_jk", "inner")
        .groupBy(month_start(visit_date()).alias("month"), "channel")
        .agg(F.count(F.lit(1)).alias("_visits"))
    )
    out = cost.join(visits, ["month", "channel"], "left")
    total = from_fixed("_fixed")
    n = F.coalesce(F.col("_visits"), F.lit(0)).cast("long")
    return out.select(
        "month", "channel", total.alias("total_cost"), n.alias("total_visitas_agendadas"),
        safe_ratio(total, n).alias("cpl_visita_agendada"),
    )


def upsell_monthly(upsells: DataFrame, rules: FunnelRules = DEFAULT_RULES) -> DataFrame:
    """Upsell deals per creation month: count, distinct contacts, amount and wins."""
    return upsells.groupBy(month_start("date_create_deal").alias("month")).agg(
        F.count(F.lit(1)).alias("upsells"),
        F.count_distinct("contact_id").alias("contacts"),
        F.coalesce(exact_sum("total_amount"), F.lit(0.0)).alias("total_amount"),
        _count(F.col("stage_id") == rules.won_stage).alias("won"),
    )


def lead_platform_mix(lead_rows_with_platform: DataFrame) -> DataFrame:
    """Leads per contact-creation month and attributed ad platform."""
    return lead_rows_with_platform.groupBy(
        month_start("date_create_contact").alias("month"), "source_platform"
    ).agg(
        F.count(F.lit(1)).alias("leads"),
        _count(F.col("is_qualified")).alias("qualified"),
    )


def campaign_lead_attribution(lead_table: DataFrame, google_daily: DataFrame, meta_rows: DataFrame,
                              rules: FunnelRules = DEFAULT_RULES) -> DataFrame:
    """Ad cost, leads and wins per ad campaign.

    ``meta_rows`` are Meta insights with campaign_id, campaign_name, cost and
    clicks (the regional staging output keeps the campaign name).

    CRM deals carry the campaign id the marketing tool recorded (the first
    of its ids). Both platforms' campaigns are summed per campaign id, the
    leads are counted per campaign id, and the two sides meet in a full
    outer join, so campaigns with spend but no leads and leads whose
    campaign id no platform reports both stay visible (``platform`` NULL for
    the latter). Both sides are aggregated before the join, so it joins one
    row per campaign.
    """
    google = google_daily.groupBy("campaign_id").agg(
        F.min("campaign_name").alias("campaign_name"),
        F.sum(to_fixed("cost_stats")).alias("_cost"),
        F.sum("clicks").alias("clicks"),
    ).select(F.lit(rules.google_platform).alias("platform"), "campaign_id", "campaign_name", "_cost", "clicks")
    meta = meta_rows.groupBy("campaign_id").agg(
        F.min("campaign_name").alias("campaign_name"),
        F.sum(to_fixed("cost")).alias("_cost"),
        F.sum("clicks").alias("clicks"),
    ).select(
        F.lit(rules.meta_platform).alias("platform"), "campaign_id", "campaign_name", "_cost", "clicks"
    )
    spend = google.unionByName(meta)
    won = is_won(rules)
    crm_side = lead_table.where(F.col("campaign_id").isNotNull() & (F.col("campaign_id") != "")).groupBy(
        "campaign_id"
    ).agg(
        F.count(F.lit(1)).alias("leads"),
        _count(F.col("is_qualified")).alias("qualified_leads"),
        _count(is_scheduled(rules)).alias("scheduled_visits"),
        _count(won).alias("won_deals"),
        F.sum(F.when(won, to_fixed("total_amount"))).alias("_amount"),
    )
    out = spend.join(crm_side, "campaign_id", "full")
    cost = F.coalesce(from_fixed("_cost"), F.lit(0.0))
    n = F.coalesce(F.col("leads"), F.lit(0)).cast("long")
    return out.select(
        "platform",
        "campaign_id",
        "campaign_name",
        cost.alias("cost"),
        F.coalesce(F.col("clicks"), F.lit(0)).cast("long").alias("clicks"),
        n.alias("leads"),
        F.coalesce(F.col("qualified_leads"), F.lit(0)).cast("long").alias("qualified_leads"),
        F.coalesce(F.col("scheduled_visits"), F.lit(0)).cast("long").alias("scheduled_visits"),
        F.coalesce(F.col("won_deals"), F.lit(0)).cast("long").alias("won_deals"),
        F.coalesce(from_fixed("_amount"), F.lit(0.0)).alias("won_amount"),
        safe_ratio(cost, n).alias("cost_per_lead"),
    )


def visit_lead_time_monthly(lead_table: DataFrame, rules: FunnelRules = DEFAULT_RULES,
                            quick_days: int = 7) -> DataFrame:
    """How fast visits are booked: per contact-creation month, the scheduled visits,
    the average and longest wait in days from contact creation to the visit date
    (after its fallback to the deal's creation), and the share booked within
    ``quick_days`` days. A visit dated before the contact counts with a negative wait.
    """
    visits = lead_table.where(is_scheduled(rules)).select(
        month_start("date_create_contact").alias("month"),
        F.datediff(visit_date(), F.col("date_create_contact")).alias("wait"),
    )
    return visits.groupBy("month").agg(
        F.count(F.lit(1)).alias("scheduled_visits"),
        (F.sum("wait").cast("double") / F.count(F.lit(1))).alias("avg_days_to_visit"),
        F.max("wait").cast("long").alias("max_days_to_visit"),
        (F.count_if(F.col("wait") <= quick_days).cast("double") / F.count(F.lit(1))).alias("share_within_week"),
    )


def lead_response_days(lead_fact_table: DataFrame, crm_stage_history: DataFrame) -> DataFrame:
    """How fast sales first acts on a lead, per contact-creation month and lead channel.

    A lead's response is the first logged stage change of its deal; the wait
    is the number of days from the contact's creation day to that change's
    UTC day (negative if the log starts earlier). The log is reduced to one
    first time per deal before the join, with partial aggregation, so a deal
    with a huge history costs one row.
    """
    first = crm_stage_history.groupBy(id_string("deal_id").alias("deal_id")).agg(
        F.min("created_time").alias("_first")
    )
    waits = lead_fact_table.select("deal_id", "date_month", "channel", "date_create_contact").join(
        first, "deal_id", "left"
    ).withColumn("wait", F.datediff(utc_date("_first"), F.col("date_create_contact")))
    out = waits.groupBy(F.col("date_month").alias("month"), "channel").agg(
        F.count(F.lit(1)).alias("leads"),
        F.count("wait").alias("responded"),
        F.sum("wait").alias("_sum"),
        F.max("wait").alias("max_days_to_response"),
    )
    return out.select(
        "month", "channel", "leads", "responded",
        F.try_divide(F.col("_sum").cast("double"), F.col("responded")).alias("avg_days_to_response"),
        F.col("max_days_to_response").cast("long").alias("max_days_to_response"),
    )
