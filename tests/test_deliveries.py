"""The funnel kept delivery by delivery equals the one computed at once."""

from pyspark.sql import functions as F

from leadflow import jobs
from leadflow.plans.deliveries import FUNNEL, take_delivery
from leadflow.sources.sinks import TableStore
from leadflow.sources.tables import Inputs, load_inputs


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_three_deliveries_equal_one_computation(spark, data_dir, tmp_path):
    folder, root = f"{data_dir}/odd", str(tmp_path)
    whole = load_inputs(spark, folder)
    part = {"crm_contacts": "contact_id", "crm_deals": "id", "crm_deal_fields": "deal_id",
            "google_campaign_stats": "segments_date", "meta_insights": "metric_date"}

    def delivery(k: int) -> dict:
        return {t: getattr(whole, t).where(F.pmod(F.hash(c), F.lit(3)) == k) for t, c in part.items()}

    def taken(name: str, frames: dict):
        return take_delivery(spark, root, name, Inputs(google_campaigns=whole.google_campaigns, **frames))

    first, second, third = (delivery(k) for k in range(3))
    present = first["crm_deals"]
    # Made up: at first all these deals were new and belonged to the next contact.
    first["crm_deals"] = present.withColumn("stage_id", F.lit("NEW")).withColumn("contact_id", F.col("contact_id") + 1)
    second["crm_deals"] = second["crm_deals"].unionByName(present)
    taken("a", first)
    after_two = rows(taken("b", second))
    assert rows(taken("b", second)) == after_two  # the same delivery again changes nothing
    want = rows(jobs.funnel_by_event_date(spark, folder))
    assert after_two != want
    assert rows(taken("c", third)) == want


def test_a_stopped_delivery_leaves_nothing_visible(spark, data_dir, tmp_path, monkeypatch):
    whole, root = load_inputs(spark, f"{data_dir}/odd"), str(tmp_path)
    frames = {t: getattr(whole, t) for t in ("crm_contacts", "crm_deals", "crm_deal_fields", "google_campaign_stats",
                                             "google_campaigns", "meta_insights")}
    before = rows(take_delivery(spark, root, "a", Inputs(**{**frames, "crm_deals": whole.crm_deals.where("id % 2 = 0")})))

    class Stop(Exception):
        pass

    def stop(run):
        raise Stop

    rest = Inputs(**{**{t: df.limit(0) for t, df in frames.items()}, "google_campaigns": whole.google_campaigns,
                     "crm_deals": whole.crm_deals.where("id % 2 != 0")})
    with monkeypatch.context() as patch:
        patch.setattr("leadflow.sources.sinks.TableRun.commit", stop)
        try:
            take_delivery(spark, root, "b", rest)
        except Stop:
            pass
    assert rows(TableStore(spark, root).read(FUNNEL)) == before
    assert rows(take_delivery(spark, root, "b", rest)) == rows(jobs.funnel_by_event_date(spark, f"{data_dir}/odd"))
