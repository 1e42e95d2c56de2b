"""A small worked example of the whole funnel, checked figure by figure."""

from datetime import date, datetime, timezone

import pytest

from leadflow.plans.model import FunnelModel
from leadflow.schemas import LOOKUP_SCHEMAS, RAW_SCHEMAS
from leadflow.sources.tables import Inputs


def ts(m, d, h=0):
    return datetime(2024, m, d, h, tzinfo=timezone.utc)


def D(m, d):
    return date(2024, m, d)


@pytest.fixture(scope="module")
def model(spark):
    # Contacts, deals, reps and costs below are made up for the test.
    contacts = [(1, ts(1, 10, 9)), (2, ts(1, 15)), (3, ts(1, 20)), (4, ts(2, 5)), (5, ts(2, 6)), (6, ts(2, 7))]
    deals = [
        # id, title, rep, contact, pipeline, stage, created, closed, source, amount
        (101, "Deal", 1, 1, 0, "WON", ts(1, 10, 12), ts(2, 20), "6", 1000.0),
        (102, "Deal", 1, 1, 0, "LOSE", ts(1, 10, 13), ts(1, 12), "6", 50.0),
        (103, "Deal", 2, 2, 17, "C17:LOSE", ts(1, 15), ts(1, 16), "CALLBACK", 0.0),
        (104, "Deal", None, 3, 0, "PREPAYMENT_INVOICE", ts(1, 20), None, "CALL", 0.0),
        (105, "Deal", 2, 4, 0, "WON", ts(2, 5), ts(3, 3), "WEBFORM", 500.0),
        (106, "Deal", 1, 5, 0, "WON", ts(2, 7), ts(2, 8), "6", 700.0),
        (107, "No contesta", 1, 6, 0, "WON", ts(2, 7), ts(2, 8), "6", 900.0),
        (108, "Deal", 1, 1, 0, "WON", ts(3, 1), ts(3, 2), "UC_YPDXY6", 200.0),
    ]
    fields = [(101, ts(2, 2), None, None, None, None), (105, ts(2, 10), None, None, None, None)]
    stats = [
        (D(1, 10), 1, 1, 0.0, 100_000_000, 10),
        (D(2, 1), 1, 1, 0.0, 60_000_000, 10),
        (D(1, 10), 9, 1, 0.0, 5_000_000, 10),
    ]
    campaigns = [(1, "B", "PERFORMANCE_MAX"), (1, "A", "PERFORMANCE_MAX")]
    meta = [
        (D(1, 10), "1", "m", "o", "Galicia", 20.0, 1, 1, 1, 1),
        (D(3, 5), "1", "m", "o", "Galicia", 30.0, 1, 1, 1, 1),
    ]
    frames = {
        "crm_contacts": spark.createDataFrame([(c, t, "28001") for c, t in contacts], RAW_SCHEMAS["crm_contacts"]),
        "crm_deals": spark.createDataFrame(
            [(i, t, r, c, p, s, cr, cl, src, a) for i, t, r, c, p, s, cr, cl, src, a in deals],
            RAW_SCHEMAS["crm_deals"],
        ),
        "crm_deal_fields": spark.createDataFrame(fields, RAW_SCHEMAS["crm_deal_fields"]),
        "crm_stage_history": spark.createDataFrame([], RAW_SCHEMAS["crm_stage_history"]),
        "google_campaign_stats": spark.createDataFrame(stats, RAW_SCHEMAS["google_campaign_stats"]),
        "google_campaigns": spark.createDataFrame(campaigns, RAW_SCHEMAS["google_campaigns"]),
        "google_geo_stats": spark.createDataFrame([], RAW_SCHEMAS["google_geo_stats"]),
        "meta_insights": spark.createDataFrame(meta, RAW_SCHEMAS["meta_insights"]),
        "dim_channel": spark.createDataFrame([("6", "Search", "Google", "Google ads", "paid")], LOOKUP_SCHEMAS["dim_channel"]),
        "dim_stage": spark.createDataFrame([("WON", "Ganado")], LOOKUP_SCHEMAS["dim_stage"]),
        "dim_sales_rep": spark.createDataFrame([("1", "Rep 1"), ("2", "Rep 2")], LOOKUP_SCHEMAS["dim_sales_rep"]),
        "dim_geo": spark.createDataFrame([("28001", "Madrid")], LOOKUP_SCHEMAS["dim_geo"]),
    }
    return FunnelModel(Inputs(**frames))


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_ad_cost_daily(model):
    assert rows(model.ad_cost_daily) == sorted([
        (D(1, 10), 100.0, 20.0, 120.0), (D(2, 1), 60.0, 0.0, 60.0), (date(2024, 3, 5), 0.0, 30.0, 30.0)
    ], key=repr)


def test_ad_cost_by_channel(model):
    assert rows(model.ad_cost_by_channel) == sorted([
        (D(1, 10), D(1, 8), D(1, 1), "Performance_Max", 100.0),
        (D(1, 10), D(1, 8), D(1, 1), "Social_Ads", 20.0),
        (D(2, 1), D(1, 29), D(2, 1), "Performance_Max", 60.0),
        (D(3, 5), D(3, 4), D(3, 1), "Social_Ads", 30.0),
    ], key=repr)


def test_campaign_takes_smallest_name(model):
    assert {r.campaign_name for r in model.google_campaign_daily.collect()} == {"A"}


def test_funnel_by_cohort(model):
    assert rows(model.funnel_by_cohort) == sorted([
        (D(1, 1), 3, 2, 2, 1, 1, 1000.0, 120.0), (D(2, 1), 1, 1, 1, 1, 1, 500.0, 60.0)
    ], key=repr)


def test_funnel_by_event_date(model):
    assert rows(model.funnel_by_event_date) == sorted([
        (D(1, 1), 3, 2, 1, 0, 0, 0.0, 120.0), (D(2, 1), 1, 1, 2, 2, 1, 1000.0, 60.0)
    ], key=repr)


def test_cost_per_scheduled_visit(model):
    assert rows(model.cost_per_scheduled_visit) == sorted([
        (D(3, 1), 30.0, None, 0.0), (D(2, 1), 60.0, 2, 30.0), (D(1, 1), 120.0, 1, 120.0)
    ], key=repr)


def test_sales_rep_monthly(model):
    assert rows(model.sales_rep_monthly) == sorted([
        (None, None, D(1, 1), 0, 0, 0, 0.0, 120.0),
        ("Rep 1", "1", D(2, 1), 1, 1, 1, 1000.0, 30.0),
        ("Rep 2", "2", D(2, 1), 1, 1, 0, 0.0, 30.0),
        ("Rep 2", "2", D(3, 1), 0, 0, 1, 500.0, 0.0),
    ], key=repr)


def test_leads_and_upsells(model):
    assert sorted(r.deal_id for r in model.leads.collect()) == ["101", "103", "104", "105"]
    assert [r.deal_id for r in model.upsell_deals.collect()] == ["108"]
    assert [r.id for r in model.test_deals_excluded.collect()] == [107]


def test_invariants_hold(model):
    from leadflow.plans.checks import funnel_invariant_checks
    assert all(r.holds for r in funnel_invariant_checks(model).collect())
