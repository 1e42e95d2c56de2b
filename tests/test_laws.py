"""Each consistency law is reported as broken when one output departs from the others."""

from types import SimpleNamespace

import pytest

from leadflow.plans.checks import funnel_invariant_checks

FUNNEL = ("month string, total_contacts long, total_leads_cualificados long, total_cost double, "
          "total_visitas_agendadas long, total_visitas_efectivas long, total_deals_ganados long")
LEADS = "contact_id string, date_create_contact string, deal_id string"
DEALS = "deal_id string"

# Small outputs, made up for the test, that keep every law.
SOUND = {
    "google_campaign_daily": ("date string, campaign_id string", [("d1", "7"), ("d2", "7")]),
    "leads": (LEADS, [("a", "d1", "1"), ("b", "d1", "2")]),
    "lead_facts": (LEADS, [("a", "d1", "1"), ("b", "d1", "2")]),
    "qualified_leads": (DEALS, [("1",)]), "qualified_lead_facts": (DEALS, [("1",)]),
    "scheduled_visits": (DEALS, [("1",)]), "scheduled_visit_facts": (DEALS, [("1",)]),
    "completed_visits": (DEALS, [("1",)]), "completed_visit_facts": (DEALS, [("1",)]),
    "won_deals": (DEALS, [("1",)]), "won_deal_facts": (DEALS, [("1",)]),
    "upsell_deals": (DEALS, [("9",)]),
    "ad_cost_daily": ("total_cost double", [(2.0,), (3.0,)]),
    "ad_cost_by_channel": ("total_cost double", [(5.0,)]),
    "funnel_by_cohort": (FUNNEL, [("m1", 2, 1, 5.0, 1, 1, 1)]),
    "funnel_by_event_date": (FUNNEL, [("m1", 2, 1, 5.0, 1, 1, 1)]),
}
BROKEN = {
    "google_daily_unique": {"google_campaign_daily": [("d1", "7"), ("d1", "7")]},
    "one_deal_per_contact_day": {"leads": [("a", "d1", "1"), ("a", "d1", "2")]},
    "facts_keep_row_counts": {"won_deal_facts": [("1",), ("1",)]},
    "completed_within_scheduled": {"completed_visits": [("2",)]},
    "leads_not_upsells": {"upsell_deals": [("2",)]},
    "cost_totals_match": {"ad_cost_by_channel": [(5.01,)]},
    "funnels_agree": {"funnel_by_event_date": [("m1", 3, 1, 5.0, 1, 1, 1)]},
    "event_not_above_cohort": {"funnel_by_event_date": [("m1", 2, 1, 5.0, 1, 2, 1)]},
}


@pytest.mark.parametrize("law", [None, *BROKEN])
def test_only_the_broken_law_is_reported(spark, law):
    changed = BROKEN.get(law, {})
    outputs = SimpleNamespace(**{
        name: spark.createDataFrame(changed.get(name, rows), schema) for name, (schema, rows) in SOUND.items()})
    got = {r.check_name: r.holds for r in funnel_invariant_checks(outputs).collect()}
    assert got == {name: name != law for name in BROKEN}
