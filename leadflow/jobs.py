"""Runnable jobs: each takes a Spark session and the folder of input tables.

The folder holds one ``<table>.parquet`` per raw export and lookup. Report
jobs return a lazy DataFrame of the result; refresh and stream jobs write
their outputs first and return what they wrote. Set ``spark.leadflow.root`` to a
shared folder to give stored tables and streams a lasting home: each input
folder has its own place there, a later run replaces an earlier one, and a
stream resumes. Without it, each run gets a fresh folder inside the session's
checkpoint directory, or inside its warehouse where there is none.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

from leadflow.plans import ad_watch, checks, exports, history, refresh, timelines
from leadflow.plans.model import FunnelModel
from leadflow.sources.sinks import TableStore
from leadflow.sources.tables import Inputs, load_inputs
from leadflow.streaming import current_stage, daily, follow_up, stalled


def stream_path(folder: str, name: str) -> str:
    """Glob of one table's files; a glob, unlike a plain file path, is a valid stream source."""
    return f"{folder.rstrip('/')}/{{{name}.parquet}}"


def model(spark: SparkSession, folder: str) -> FunnelModel:
    """All outputs over the tables in ``folder``, built lazily."""
    return FunnelModel(load_inputs(spark, folder))


def work_dir(spark: SparkSession, folder: str, purpose: str) -> str:
    """The input folder's place under ``spark.leadflow.root``; without that setting, a new folder of the session."""
    root = spark.conf.get("spark.leadflow.root", None)
    if root:
        return f"{root.rstrip('/')}/{purpose}-{hashlib.sha256(folder.rstrip('/').encode()).hexdigest()[:12]}"
    base = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.sql.warehouse.dir")
    return f"{base.rstrip('/')}/leadflow-{purpose}-{uuid.uuid4().hex[:12]}"


def clean_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """Typed contacts: id as text, creation time as its UTC date, postal code as stored; every row kept."""
    return model(spark, folder).clean_contacts

def clean_deals(spark: SparkSession, folder: str) -> DataFrame:
    """Deals without test deals, typed, with their custom fields (one row per fields row), first campaign id and credited ad platform."""
    return model(spark, folder).clean_deals

def clean_stage_history(spark: SparkSession, folder: str) -> DataFrame:
    """Typed stage-change log: ids as text and the UTC day of each change; nothing filtered."""
    return model(spark, folder).clean_stage_history

def clean_google_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Google campaign stats in currency with each campaign's chosen name and channel; undescribed campaigns dropped."""
    return model(spark, folder).clean_google_stats

def clean_google_geo(spark: SparkSession, folder: str) -> DataFrame:
    """Google geo stats in currency with the numeric location id taken from the target resource."""
    return model(spark, folder).clean_google_geo

def clean_meta_regional(spark: SparkSession, folder: str) -> DataFrame:
    """Meta insights per region: counts zero-filled, spend kept as is, four region names translated, week and month added."""
    return model(spark, folder).clean_meta_regional

def clean_meta(spark: SparkSession, folder: str) -> DataFrame:
    """Meta insights for cost reporting: every measure zero-filled, raw region, channel labelled."""
    return model(spark, folder).clean_meta

def google_campaign_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily totals per described Google campaign, carrying its chosen name and channel."""
    return model(spark, folder).google_campaign_daily

def google_geo_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Google geo stats renamed for the cost layer, one row per stats row."""
    return model(spark, folder).google_geo_metrics

def meta_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Meta insights renamed for the cost layer, one row per insights row."""
    return model(spark, folder).meta_metrics

def ad_cost_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily Google and Meta cost side by side, with their total."""
    return model(spark, folder).ad_cost_daily

def ad_cost_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Daily ad cost per channel across both platforms, with week and month."""
    return model(spark, folder).ad_cost_by_channel

def cost_per_scheduled_visit(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly ad cost divided by the month's scheduled sales visits."""
    return model(spark, folder).cost_per_scheduled_visit

def ad_cost_by_channel_month(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly ad cost per channel, with the number of days that had cost."""
    return model(spark, folder).ad_cost_by_channel_month

def google_campaign_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly totals per described Google campaign."""
    return model(spark, folder).google_campaign_monthly

def leads(spark: SparkSession, folder: str) -> DataFrame:
    """The lead entity: each contact joined to the in-scope deal created on its creation day, with a qualification flag."""
    return model(spark, folder).leads

def qualified_leads(spark: SparkSession, folder: str) -> DataFrame:
    """Leads whose qualification flag is true."""
    return model(spark, folder).qualified_leads

def scheduled_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Leads of the sales pipeline that reached a scheduled visit, dated by the visit."""
    return model(spark, folder).scheduled_visits

def completed_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Leads of the sales pipeline whose visit took place."""
    return model(spark, folder).completed_visits

def won_deals(spark: SparkSession, folder: str) -> DataFrame:
    """Leads whose deal is won, dated by the close."""
    return model(spark, folder).won_deals

def upsell_deals(spark: SparkSession, folder: str) -> DataFrame:
    """Upsell deals of existing contacts, any stage and any day."""
    return model(spark, folder).upsell_deals

def lead_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Leads with region, channel, stage and rep labels and the contact's creation week and month."""
    return model(spark, folder).lead_facts

def qualified_lead_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Qualified leads with labels and contact-creation week and month."""
    return model(spark, folder).qualified_lead_facts

def scheduled_visit_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Scheduled visits with labels, visit week and month, and contact-creation week and month."""
    return model(spark, folder).scheduled_visit_facts

def completed_visit_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Completed visits with labels, visit week and month, and contact-creation week and month."""
    return model(spark, folder).completed_visit_facts

def won_deal_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Won deals with labels, close week and month, and contact-creation week and month."""
    return model(spark, folder).won_deal_facts

def funnel_by_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly funnel by contact-creation cohort: leads, qualified, scheduled, completed, won, won amount and ad cost."""
    return model(spark, folder).funnel_by_cohort

def funnel_by_event_date(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly funnel with visits in the visit month and wins in the close month."""
    return model(spark, folder).funnel_by_event_date

def sales_rep_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Per rep and month: scheduled and completed visits, wins, won amount and the month's cost per visit."""
    return model(spark, folder).sales_rep_monthly

def channel_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Lead-source lookup made unique: one channel description per source code."""
    return model(spark, folder).channel_lookup

def stage_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Stage-name lookup made unique: one name per stage code."""
    return model(spark, folder).stage_lookup

def sales_rep_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Sales-rep lookup made unique: one name per rep id."""
    return model(spark, folder).sales_rep_lookup

def geo_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Postal-code lookup made unique: one region per code."""
    return model(spark, folder).geo_lookup

def calendar_days(spark: SparkSession, folder: str) -> DataFrame:
    """One row per day over every date the outputs use, with week and month."""
    return model(spark, folder).calendar_days

def google_geo_cost_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily Google cost, clicks and conversions per location."""
    return model(spark, folder).google_geo_cost_daily

def meta_region_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly Meta spend and results per translated region."""
    return model(spark, folder).meta_region_monthly

def stage_changes_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Stage changes per day, pipeline and stage."""
    return model(spark, folder).stage_changes_daily

def deal_stage_first_dates(spark: SparkSession, folder: str) -> DataFrame:
    """When each deal first and last entered each stage, and how often."""
    return model(spark, folder).deal_stage_first_dates

def unmapped_postal_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Postal codes of leads the geo lookup cannot place, with lead counts, to fix the lookup or the CRM."""
    return model(spark, folder).unmapped_postal_codes

def unknown_deal_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Stage and source codes used by deals that the lookups lack."""
    return model(spark, folder).unknown_deal_codes

def repeated_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """Contact ids delivered more than once, and whether their copies differ."""
    return model(spark, folder).repeated_contacts

def unmatched_google_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Google spend left out of cost reports because its campaign has no descriptor."""
    return model(spark, folder).unmatched_google_spend

def test_deals_excluded(spark: SparkSession, folder: str) -> DataFrame:
    """Deals the test-title rule removes, with the reason, for audit."""
    return model(spark, folder).test_deals_excluded

def lead_platform_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Leads per month by the ad platform credited from the marketing fields."""
    return model(spark, folder).lead_platform_mix

def funnel_by_channel_month(spark: SparkSession, folder: str) -> DataFrame:
    """Cohort funnel split by lead channel."""
    return model(spark, folder).funnel_by_channel_month

def funnel_by_region_month(spark: SparkSession, folder: str) -> DataFrame:
    """Cohort funnel split by the contact's region."""
    return model(spark, folder).funnel_by_region_month

def cohort_conversion_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Step-to-step conversion rates and cost per lead of each monthly cohort."""
    return model(spark, folder).cohort_conversion_rates

def top_sales_reps_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """The three reps with the largest won amount in each month (ties share a rank)."""
    return model(spark, folder).top_sales_reps_monthly

def cost_per_scheduled_visit_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly ad cost of each channel over scheduled visits of leads from that channel."""
    return model(spark, folder).cost_per_scheduled_visit_by_channel

def upsell_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly count, distinct contacts, amount and wins of upsell deals."""
    return model(spark, folder).upsell_monthly

def campaign_lead_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Ad cost, leads and wins per ad campaign, linking CRM campaign ids to Google and Meta campaigns."""
    return model(spark, folder).campaign_lead_attribution


def visit_lead_time_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """How fast visits are booked after a lead arrives, per contact-creation month."""
    return model(spark, folder).visit_lead_time_monthly


def stage_reach_by_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """Deals that ever entered each stage, from the stage-change log, per creation month and pipeline."""
    return model(spark, folder).stage_reach_by_cohort


def meta_campaign_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily Meta spend, clicks, reach and leads per campaign over all regions."""
    return model(spark, folder).meta_campaign_daily


def stage_durations(spark: SparkSession, folder: str) -> DataFrame:
    """How long deals stay in each stage before their next change, per pipeline and stage."""
    return model(spark, folder).stage_durations


def lead_response_days(spark: SparkSession, folder: str) -> DataFrame:
    """Days from a lead's arrival to the first logged change of its deal, per month and channel."""
    return model(spark, folder).lead_response_days


def pipeline_month_end(spark: SparkSession, folder: str) -> DataFrame:
    """Deals and their amount standing in each stage at the end of each month."""
    inputs = load_inputs(spark, folder)
    return history.pipeline_month_end(inputs.crm_stage_history, inputs.crm_deals)


def cohort_revenue_by_age(spark: SparkSession, folder: str) -> DataFrame:
    """What each monthly cohort of contacts has bought, by months since first contact."""
    inputs = load_inputs(spark, folder)
    return history.cohort_revenue_by_age(inputs.crm_contacts, inputs.crm_deals)


def stage_at_visit(spark: SparkSession, folder: str) -> DataFrame:
    """The stage each deal stood in when its first sales visit took place."""
    inputs = load_inputs(spark, folder)
    return timelines.stage_at_visit(inputs.crm_deal_fields, inputs.crm_stage_history)


def time_to_win_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Shares of sales deals won, and still open, by days since creation."""
    return timelines.time_to_win_curve(load_inputs(spark, folder).crm_deals)


def unusual_ad_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Days on which a channel's ad cost was far above or below its usual level."""
    return ad_watch.unusual_ad_spend(model(spark, folder).ad_cost_by_channel)


def campaign_place_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of Google campaigns that pay for the same places on the same days."""
    return ad_watch.campaign_place_overlap(load_inputs(spark, folder).google_geo_stats)


def repeated_ad_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly ad cost per export table, and how much of it comes from exact copies of rows."""
    return exports.repeated_ad_spend(load_inputs(spark, folder))


def export_checks(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Test the exports for repeated keys, broken references and impossible values; store the failing rows."""
    store = TableStore(spark, root or work_dir(spark, folder, "export-checks"))
    return exports.export_checks(load_inputs(spark, folder), store.begin())


def funnel_invariant_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Each consistency law of the funnel and cost outputs, holding or not. Outputs that several laws read are stored first."""
    built, run = model(spark, folder), TableStore(spark, work_dir(spark, folder, "checks")).begin()
    for name in ("leads", "google_campaign_daily", "meta_metrics"):
        run.write(name, getattr(built, name))
    return checks.funnel_invariant_checks(built.with_stored(**{n: run.read(n) for n in run.written}))


def staging_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the seven staging views; returns their row counts."""
    return refresh.staging_refresh(load_inputs(spark, folder))


def full_refresh(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Rebuild every output; returns one row count per output."""
    return refresh.full_refresh(spark, load_inputs(spark, folder), root or work_dir(spark, folder, "store"))


def crm_funnel_refresh(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Rebuild and store the lead entities, the five facts and both funnels; returns their row counts."""
    return refresh.crm_funnel_refresh(spark, load_inputs(spark, folder), root or work_dir(spark, folder, "store"))


def ad_spend_refresh(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Rebuild and store daily platform cost, daily cost per channel and monthly cost per visit; returns row counts."""
    return refresh.ad_spend_refresh(spark, load_inputs(spark, folder), root or work_dir(spark, folder, "store"))


def sales_rep_refresh(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Rebuild and store the monthly rep scorecard (by month, sorted by rep name); returns the stored rows."""
    return refresh.sales_rep_refresh(spark, load_inputs(spark, folder), root or work_dir(spark, folder, "store"))


def seed_load(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Store the four lookups as string tables without leading white space; returns their row counts."""
    return refresh.seed_load(spark, load_inputs(spark, folder), root or work_dir(spark, folder, "store"))


def ad_cost_daily_stream(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Run the daily-cost stream over the exports until all rows are in; returns the kept table."""
    root = root or work_dir(spark, folder, "stream")
    inputs: Inputs = load_inputs(spark, folder)
    query = daily.ad_cost_daily_stream(
        spark, stream_path(folder, "google_campaign_stats"), stream_path(folder, "meta_insights"),
        inputs.google_campaigns, root, f"{root}/_checkpoint_ad_cost_daily",
    )
    query.awaitTermination()
    return TableStore(spark, root).read("ad_cost_daily")


def stage_changes_daily_stream(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Run the stage-change stream until all rows are in; returns the kept table."""
    root = root or work_dir(spark, folder, "stream")
    query = daily.stage_changes_daily_stream(
        spark, stream_path(folder, "crm_stage_history"), root, f"{root}/_checkpoint_stage_changes_daily",
    )
    query.awaitTermination()
    return TableStore(spark, root).read("stage_changes_daily")


def deal_current_stage_stream(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Run the current-stage stream until all rows are in; returns one row per deal."""
    root = root or work_dir(spark, folder, "stream")
    current_stage.deal_current_stage_stream(
        spark, stream_path(folder, "crm_stage_history"), root, f"{root}/_checkpoint_deal_current_stage",
    ).awaitTermination()
    return current_stage.deal_current_stage(TableStore(spark, root))


def stalled_deals_stream(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Run the stalled-deals stream until all rows are in; returns the stalls that stand."""
    root = root or work_dir(spark, folder, "stream")
    stalled.stalled_deals_stream(
        spark, stream_path(folder, "crm_stage_history"), root, f"{root}/_checkpoint_stalled_deals",
    ).awaitTermination()
    return TableStore(spark, root).read(stalled.STALLS)


def contact_follow_up_stream(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Match contacts with the lead deals of their first day, as streams, until all rows are in; one row per contact and day."""
    root = root or work_dir(spark, folder, "stream")
    follow_up.contact_follow_up_stream(
        spark, stream_path(folder, "crm_contacts"), stream_path(folder, "crm_deals"), root, f"{root}/_checkpoint_contact_follow_ups",
    ).awaitTermination()
    return TableStore(spark, root).read(follow_up.FOLLOW_UPS).drop("day_over")
