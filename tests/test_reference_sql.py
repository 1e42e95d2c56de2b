"""Each query against its reference SQL in DuckDB, on the odd tables and at sf0.01."""

from inspect import isfunction

import pytest

from compare import compare, duck_connection
from leadflow import jobs
from leadflow.plans.oracle_sql import ORACLE_SQL

HEADLINE = ["leads", "lead_facts", "ad_cost_by_channel", "funnel_by_cohort", "funnel_by_event_date",
            "cost_per_scheduled_visit", "sales_rep_monthly", "upsell_deals", "clean_deals"]


@pytest.fixture(scope="module")
def odd(data_dir):
    folder = f"{data_dir}/odd"
    return folder, duck_connection(folder)


@pytest.fixture(scope="module")
def sf001(data_dir):
    folder = f"{data_dir}/sf0.01"
    return folder, duck_connection(folder)


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_odd_tables(spark, odd, name):
    folder, con = odd
    assert compare(getattr(jobs, name)(spark, folder), con, ORACLE_SQL[name]) == []


@pytest.mark.parametrize("name", HEADLINE)
def test_sf001(spark, sf001, name):
    folder, con = sf001
    assert compare(getattr(jobs, name)(spark, folder), con, ORACLE_SQL[name]) == []


def test_every_job_has_reference_sql_or_a_test():
    untested_here = {"funnel_invariant_checks", "campaign_lead_attribution", "time_to_win_curve"}
    names = {n for n, f in vars(jobs).items() if isfunction(f) and f.__module__ == jobs.__name__}
    names -= {"model", "work_dir", "stream_path"}
    assert names - set(ORACLE_SQL) == untested_here
