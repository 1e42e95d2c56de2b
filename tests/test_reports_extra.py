"""Reports without reference SQL, checked by laws and by a brute-force recount."""

from collections import defaultdict

from pyspark.sql import functions as F

from leadflow import jobs
from leadflow.plans.model import FunnelModel
from leadflow.schemas import LOOKUP_SCHEMAS
from leadflow.sources.seeds import read_seed_csv, strip_leading_space
from leadflow.sources.tables import load_inputs


def test_channel_split_adds_up_to_cohort_funnel(spark, data_dir):
    folder = f"{data_dir}/odd"
    steps = ["total_contacts", "total_leads_cualificados", "total_visitas_agendadas",
             "total_visitas_efectivas", "total_deals_ganados"]
    split = jobs.funnel_by_channel_month(spark, folder).groupBy("month").agg(*[F.sum(s).alias(s) for s in steps])
    whole = jobs.funnel_by_cohort(spark, folder).select("month", *steps)
    assert split.exceptAll(whole).count() == 0 and whole.exceptAll(split).count() == 0


def test_campaign_attribution_against_recount(spark, data_dir):
    folder = f"{data_dir}/odd"
    model = FunnelModel(load_inputs(spark, folder))
    got = {(r.platform, r.campaign_id): r for r in model.campaign_lead_attribution.collect()}

    leads = defaultdict(int)
    won_amount = defaultdict(float)
    for r in model.leads.collect():
        if r.campaign_id:
            leads[r.campaign_id] += 1
            if r.stage_id == "WON" and r.total_amount is not None:
                won_amount[r.campaign_id] += r.total_amount
    cost = defaultdict(float)
    for r in model.google_campaign_daily.collect():
        cost[("Google ads", r.campaign_id)] += r.cost_stats or 0.0
    for r in model.meta_metrics.collect():
        cost[("Meta", r.campaign_id)] += r.cost

    for key, c in cost.items():
        assert abs(got[key].cost - c) < 1e-6
        assert got[key].leads == leads.get(key[1], 0)
    matched = {cid for _, cid in cost}
    for cid, n in leads.items():
        if cid not in matched:
            assert got[(None, cid)].leads == n
            assert abs(got[(None, cid)].won_amount - won_amount[cid]) < 1e-6
    assert sum(r.leads for r in got.values() if r.platform is None) + sum(
        leads.get(cid, 0) for _, cid in cost) >= sum(leads.values())


def test_seed_csv_keeps_codes_as_text(spark, tmp_path):
    path = tmp_path / "dim_sales_rep.csv"
    # Rep names made up for the test.
    path.write_text('comercial_id,comercial_name\n"01", "Añá B"\n 7,Rep Siete\n', encoding="utf-8")
    df = strip_leading_space(read_seed_csv(spark, str(path), LOOKUP_SCHEMAS["dim_sales_rep"]))
    assert sorted(map(tuple, df.collect())) == [("01", "Añá B"), ("7", "Rep Siete")]


def test_upsell_monthly_counts_distinct_contacts(spark, data_dir):
    folder = f"{data_dir}/odd"
    ups = jobs.upsell_deals(spark, folder)
    monthly = jobs.upsell_monthly(spark, folder)
    assert monthly.agg(F.sum("upsells")).first()[0] == ups.count()
    assert all(r.contacts <= r.upsells for r in monthly.collect())


def test_checks_report_a_broken_law(spark, data_dir):
    from functools import cached_property

    from leadflow.plans.checks import funnel_invariant_checks

    class Duplicated(FunnelModel):
        @cached_property
        def google_campaign_daily(self):
            daily = FunnelModel.google_campaign_daily.func(self)
            return daily.unionByName(daily)

    got = {r.check_name: r.holds for r in funnel_invariant_checks(
        Duplicated(load_inputs(spark, f"{data_dir}/odd"))).collect()}
    assert got["google_daily_unique"] is False
    assert all(v for k, v in got.items() if k != "google_daily_unique")


def test_stored_daily_cost_is_in_date_order(spark, data_dir, tmp_path):
    from leadflow.sources.sinks import TableStore

    jobs.ad_spend_refresh(spark, f"{data_dir}/odd", str(tmp_path))
    path = TableStore(spark, str(tmp_path)).current_path("ad_cost_daily")
    dates = [r.date for r in spark.read.parquet(path).collect()]
    assert dates == sorted(dates)


def test_lead_response_counts_add_up_to_cohort_leads(spark, data_dir):
    folder = f"{data_dir}/odd"
    resp = jobs.lead_response_days(spark, folder)
    per_month = resp.groupBy("month").agg(F.sum("leads").alias("total_contacts"))
    cohort = jobs.funnel_by_cohort(spark, folder).select("month", "total_contacts")
    assert per_month.exceptAll(cohort).count() == 0 and cohort.exceptAll(per_month).count() == 0
    assert all(r.responded <= r.leads for r in resp.collect())
