"""Plan guards: every report runs inside the JVM and never pairs all rows with all rows."""

import pytest

from leadflow import jobs
from leadflow.plans.oracle_sql import ORACLE_SQL

STORING = {"full_refresh", "staging_refresh", "crm_funnel_refresh", "ad_spend_refresh", "sales_rep_refresh",
           "seed_load", "ad_cost_daily_stream", "stage_changes_daily_stream"}
REPORTS = sorted((set(ORACLE_SQL) | {"campaign_lead_attribution", "funnel_invariant_checks"}) - STORING)
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF"]


@pytest.mark.parametrize("name", REPORTS)
def test_plan_has_no_python_or_cartesian_step(spark, data_dir, name, capsys):
    getattr(jobs, name)(spark, f"{data_dir}/sf0.001").explain(mode="formatted")
    plan = capsys.readouterr().out
    assert plan.strip()
    assert not [op for op in FORBIDDEN if op in plan]


def test_raw_filters_reach_the_scan(spark, data_dir, capsys):
    jobs.leads(spark, f"{data_dir}/sf0.001").explain(mode="formatted")
    plan = capsys.readouterr().out
    assert "In(category_id, [0,17])" in plan
    assert "IsNotNull(contact_id)" in plan
