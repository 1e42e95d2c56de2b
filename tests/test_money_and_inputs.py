"""Money sums without a cap, and inputs that cannot be read as declared."""

import pytest
from pyspark.sql import functions as F

from leadflow import jobs
from leadflow.functions.columns import exact_sum
from leadflow.plans import refresh
from leadflow.rules import FunnelRules
from leadflow.plans.model import FunnelModel
from leadflow.sources.tables import load_inputs


def test_large_amounts_add_up_exactly(spark):
    one = spark.createDataFrame([(1e13,)], "x double")
    assert one.agg(exact_sum("x").alias("s")).first().s == 1e13
    ten = spark.range(10).select(F.lit(1e13 + 0.25).alias("x"))
    assert ten.agg(exact_sum("x").alias("s")).first().s == 1e14 + 2.5


def _copy(spark, data_dir, tmp_path, table, change):
    """A folder like the smallest data set, with one table changed."""
    source = f"{data_dir}/sf0.001"
    for name in ("crm_contacts", "crm_deals", "crm_deal_fields", "crm_stage_history", "google_campaign_stats",
                 "google_geo_stats", "meta_insights", "google_campaigns", "dim_channel", "dim_stage", "dim_sales_rep", "dim_geo"):
        frame = spark.read.parquet(f"{source}/{name}.parquet")
        (change(frame) if name == table else frame).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def test_missing_column_is_an_error(spark, data_dir, tmp_path):
    folder = _copy(spark, data_dir, tmp_path, "crm_deals", lambda d: d.drop("title"))
    with pytest.raises(ValueError, match="title"):
        jobs.leads(spark, folder)


def test_unreadable_values_fail_the_staging_refresh(spark, data_dir, tmp_path):
    folder = _copy(spark, data_dir, tmp_path, "crm_stage_history", lambda d: d.withColumn("deal_id", F.lit("no number")))
    with pytest.raises(Exception, match="deal_id"):
        refresh.staging_refresh(load_inputs(spark, folder)).collect()


def test_completed_visits_count_without_a_scheduled_one(spark, data_dir):
    rules = FunnelRules(not_scheduled_stages=("NEW", "LOSE"))
    model = FunnelModel(load_inputs(spark, f"{data_dir}/sf0.001"), rules)
    total = lambda frame: frame.agg(F.sum("total_visitas_efectivas")).first()[0]
    assert total(model.funnel_by_event_date) == total(model.funnel_by_cohort) == model.completed_visits.count()


def test_campaigns_keep_their_names(spark, data_dir):
    rows = jobs.campaign_lead_attribution(spark, f"{data_dir}/sf0.01")
    named = spark.read.parquet(f"{data_dir}/sf0.01/meta_insights.parquet").where("campaign_name IS NOT NULL").select("campaign_id").distinct()
    assert rows.where("campaign_name IS NULL").join(named, "campaign_id", "left_semi").count() == 0


def test_lasting_root_is_stable_per_input_folder(spark):
    spark.conf.set("spark.leadflow.root", "/shared/funnel")
    try:
        assert jobs.work_dir(spark, "/data/a", "store") == jobs.work_dir(spark, "/data/a/", "store")
        assert jobs.work_dir(spark, "/data/a", "store") != jobs.work_dir(spark, "/data/b", "store")
    finally:
        spark.conf.unset("spark.leadflow.root")
