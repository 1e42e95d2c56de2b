"""Hot keys: a deal whose custom fields are copied thousands of times, and NULL keys."""

import contextlib
import io
from datetime import datetime, timezone

import pytest

from leadflow import jobs
from leadflow.operators.relational import COPY_BATCH, left_join_copies
from leadflow.plans.crm import leads
from leadflow.plans.staging import clean_deals
from leadflow.schemas import RAW_SCHEMAS
from leadflow.sources.tables import Inputs


def test_left_join_copies_equals_left_join(spark):
    left = spark.createDataFrame([(1, "a"), (2, "b"), (None, "c"), (3, "d")], "k int, l string")
    right = spark.createDataFrame(
        [(1, "x")] * (2 * COPY_BATCH + 1) + [(1, None)] * COPY_BATCH + [(2, "y"), (None, "z"), (4, "w")], "k int, r string")
    want = sorted(map(tuple, left.join(right, "k", "left").collect()), key=repr)
    got = left_join_copies(left, right, "k")
    assert got.columns == ["k", "l", "r"]
    assert sorted(map(tuple, got.collect()), key=repr) == want


@pytest.mark.parametrize("job", [jobs.clean_deals, jobs.upsell_deals])
def test_deals_and_fields_are_read_once(spark, data_dir, job):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shown = io.StringIO()
        with contextlib.redirect_stdout(shown):
            job(spark, f"{data_dir}/odd").explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    for table in ("crm_deals", "crm_deal_fields"):
        assert shown.getvalue().count(f"{table}.parquet") == 1


def test_hot_deal_in_custom_fields(spark):
    ts = datetime(2024, 3, 1, 10, tzinfo=timezone.utc)
    deals = [(1, "Deal", 5, 100, 0, "WON", ts, ts, "CALL", 10.0), (2, "Deal", 5, 101, 0, "NEW", ts, None, "CALL", 1.0)]
    # Deal 1 has 3,000 identical custom-field rows and one that differs; deal 2 has none.
    fields = [(1, ts, "m", "camp", "11 12", "facebook")] * 3000 + [(1, ts, "m", "camp", "10", "facebook")]
    contacts = [(100, ts, "28001"), (101, ts, None)]
    frames = {
        "crm_deals": spark.createDataFrame(deals, RAW_SCHEMAS["crm_deals"]),
        "crm_deal_fields": spark.createDataFrame(fields, RAW_SCHEMAS["crm_deal_fields"]).repartition(4),
        "crm_contacts": spark.createDataFrame(contacts, RAW_SCHEMAS["crm_contacts"]),
    }
    i = Inputs(**frames)
    assert clean_deals(i.crm_deals, i.crm_deal_fields).count() == 3002
    got = {r.deal_id: r.campaign_id for r in leads(i.crm_contacts, i.crm_deals, i.crm_deal_fields).collect()}
    # One lead per contact; deal 1 keeps its smallest campaign id, "10".
    assert got == {"1": "10", "2": None}
