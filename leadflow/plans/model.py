"""All outputs of one data set, wired together.

``FunnelModel`` builds each output lazily from the inputs and remembers the
DataFrame, so outputs that share upstream steps share one logical plan. No
method runs a Spark job; callers decide what to write or collect.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from leadflow.operators.relational import Lookup
from leadflow.plans import ads, audits, crm, dimensions, facts, reports, staging
from leadflow.rules import DEFAULT_RULES, FunnelRules
from leadflow.sources.tables import Inputs


class FunnelModel:
    # Outputs that later outputs read, and that a caller may supply from storage.
    STORABLE = ("leads", "google_campaign_daily", "meta_metrics")

    def __init__(self, inputs: Inputs, rules: FunnelRules = DEFAULT_RULES,
                 stored: dict[str, DataFrame] | None = None):
        self.inputs = inputs
        self.rules = rules
        self._stored = dict(stored or {})
        unknown = set(self._stored) - set(self.STORABLE)
        if unknown:
            raise ValueError(f"cannot read these outputs from storage: {sorted(unknown)}")

    def with_stored(self, **tables: DataFrame) -> "FunnelModel":
        """The same model reading the given outputs from stored tables instead of recomputing them."""
        return FunnelModel(self.inputs, self.rules, {**self._stored, **tables})

    # --- staging ---
    @cached_property
    def clean_contacts(self) -> DataFrame:
        return staging.clean_contacts(self.inputs.crm_contacts)

    @cached_property
    def clean_deals(self) -> DataFrame:
        return staging.clean_deals(self.inputs.crm_deals, self.inputs.crm_deal_fields, self.rules)

    @cached_property
    def clean_stage_history(self) -> DataFrame:
        return staging.clean_stage_history(self.inputs.crm_stage_history)

    @cached_property
    def clean_google_stats(self) -> DataFrame:
        return staging.clean_google_stats(self.inputs.google_campaign_stats, self.inputs.google_campaigns)

    @cached_property
    def clean_google_geo(self) -> DataFrame:
        return staging.clean_google_geo(self.inputs.google_geo_stats, self.rules)

    @cached_property
    def clean_meta_regional(self) -> DataFrame:
        return staging.clean_meta_regional(self.inputs.meta_insights, self.rules)

    @cached_property
    def clean_meta(self) -> DataFrame:
        return staging.clean_meta(self.inputs.meta_insights, self.rules)

    @cached_property
    def test_deals_excluded(self) -> DataFrame:
        return staging.test_deals_excluded(self.inputs.crm_deals, self.rules)

    # --- lookups ---
    @cached_property
    def channel_lookup(self) -> DataFrame:
        return dimensions.channel_lookup(self.inputs.dim_channel)

    @cached_property
    def stage_lookup(self) -> DataFrame:
        return dimensions.stage_lookup(self.inputs.dim_stage)

    @cached_property
    def sales_rep_lookup(self) -> DataFrame:
        return dimensions.sales_rep_lookup(self.inputs.dim_sales_rep)

    @cached_property
    def geo_lookup(self) -> DataFrame:
        return dimensions.geo_lookup(self.inputs.dim_geo)

    @cached_property
    def lookups(self) -> list[Lookup]:
        i = self.inputs
        return dimensions.fact_lookups(i.dim_channel, i.dim_stage, i.dim_sales_rep, i.dim_geo)

    @cached_property
    def calendar_days(self) -> DataFrame:
        i = self.inputs
        return dimensions.calendar_days(
            i.crm_contacts, i.crm_deals, i.crm_deal_fields, i.google_campaign_stats, i.meta_insights
        )

    # --- ads ---
    @cached_property
    def google_campaign_daily(self) -> DataFrame:
        if "google_campaign_daily" in self._stored:
            return self._stored["google_campaign_daily"]
        return ads.google_campaign_daily(self.inputs.google_campaign_stats, self.inputs.google_campaigns)

    @cached_property
    def google_campaign_monthly(self) -> DataFrame:
        return ads.google_campaign_monthly(self.inputs.google_campaign_stats, self.inputs.google_campaigns)

    @cached_property
    def google_geo_metrics(self) -> DataFrame:
        return ads.google_geo_metrics(self.inputs.google_geo_stats, self.rules)

    @cached_property
    def google_geo_cost_daily(self) -> DataFrame:
        return ads.google_geo_cost_daily(self.inputs.google_geo_stats, self.rules)

    @cached_property
    def meta_metrics(self) -> DataFrame:
        if "meta_metrics" in self._stored:
            return self._stored["meta_metrics"]
        return ads.meta_metrics(self.inputs.meta_insights, self.rules)

    @cached_property
    def meta_campaign_daily(self) -> DataFrame:
        return ads.meta_campaign_daily(self.inputs.meta_insights, self.rules)

    @cached_property
    def meta_region_monthly(self) -> DataFrame:
        return ads.meta_region_monthly(self.inputs.meta_insights, self.rules)

    @cached_property
    def channel_cost_fixed(self) -> DataFrame:
        return ads.cost_rows(self.google_campaign_daily, self.meta_metrics)

    @cached_property
    def ad_cost_daily(self) -> DataFrame:
        return ads.ad_cost_daily_from_rows(self.channel_cost_fixed)

    @cached_property
    def ad_cost_by_channel(self) -> DataFrame:
        return ads.ad_cost_by_channel_from_rows(self.channel_cost_fixed)

    @cached_property
    def ad_cost_by_channel_month(self) -> DataFrame:
        return ads.ad_cost_by_channel_month_from_daily(self.ad_cost_by_channel)

    @cached_property
    def unmatched_google_spend(self) -> DataFrame:
        return ads.unmatched_google_spend(self.inputs.google_campaign_stats, self.inputs.google_campaigns)

    # --- CRM entities ---
    @cached_property
    def lead_rows(self) -> DataFrame:
        i = self.inputs
        return crm.lead_rows(i.crm_contacts, i.crm_deals, i.crm_deal_fields, self.rules)

    @cached_property
    def leads(self) -> DataFrame:
        if "leads" in self._stored:
            return self._stored["leads"].select(*crm.LEAD_COLUMNS)
        return self.lead_rows.select(*crm.LEAD_COLUMNS)

    @cached_property
    def qualified_leads(self) -> DataFrame:
        return crm.qualified_leads(self.leads)

    @cached_property
    def scheduled_visits(self) -> DataFrame:
        return crm.scheduled_visits(self.leads, self.rules)

    @cached_property
    def completed_visits(self) -> DataFrame:
        return crm.completed_visits(self.leads, self.rules)

    @cached_property
    def won_deals(self) -> DataFrame:
        return crm.won_deals(self.leads, self.rules)

    @cached_property
    def upsell_deals(self) -> DataFrame:
        i = self.inputs
        return crm.upsell_deals(i.crm_contacts, i.crm_deals, i.crm_deal_fields, self.rules)

    # --- facts ---
    @cached_property
    def lead_facts(self) -> DataFrame:
        return facts.lead_facts(self.leads, self.lookups)

    @cached_property
    def qualified_lead_facts(self) -> DataFrame:
        return facts.qualified_lead_facts(self.qualified_leads, self.lookups)

    @cached_property
    def scheduled_visit_facts(self) -> DataFrame:
        return facts.scheduled_visit_facts(self.scheduled_visits, self.lookups)

    @cached_property
    def completed_visit_facts(self) -> DataFrame:
        return facts.completed_visit_facts(self.completed_visits, self.lookups)

    @cached_property
    def won_deal_facts(self) -> DataFrame:
        return facts.won_deal_facts(self.won_deals, self.lookups)

    # --- reports ---
    @cached_property
    def funnel_by_cohort(self) -> DataFrame:
        return reports.funnel_by_cohort(self.leads, self.channel_cost_fixed, self.rules)

    @cached_property
    def funnel_by_event_date(self) -> DataFrame:
        return reports.funnel_by_event_date(self.leads, self.channel_cost_fixed, self.rules)

    @cached_property
    def cost_per_scheduled_visit(self) -> DataFrame:
        return reports.cost_per_scheduled_visit(self.leads, self.channel_cost_fixed, self.rules)

    @cached_property
    def sales_rep_monthly(self) -> DataFrame:
        return reports.sales_rep_monthly(self.leads, self.sales_rep_lookup, self.channel_cost_fixed, self.rules)

    @cached_property
    def top_sales_reps_monthly(self) -> DataFrame:
        return reports.top_sales_reps_monthly(self.sales_rep_monthly)

    @cached_property
    def cohort_conversion_rates(self) -> DataFrame:
        return reports.cohort_conversion_rates(self.funnel_by_cohort)

    @cached_property
    def funnel_by_channel_month(self) -> DataFrame:
        return reports.funnel_by_label_month(self.leads, self.lookups[1], "channel_name", "channel", self.rules)

    @cached_property
    def funnel_by_region_month(self) -> DataFrame:
        return reports.funnel_by_label_month(self.leads, self.lookups[0], "region", "region", self.rules, with_leads_only=True)

    @cached_property
    def cost_per_scheduled_visit_by_channel(self) -> DataFrame:
        return reports.cost_per_scheduled_visit_by_channel(
            self.leads, self.channel_cost_fixed, self.lookups[1], self.rules
        )

    @cached_property
    def upsell_monthly(self) -> DataFrame:
        return reports.upsell_monthly(self.upsell_deals, self.rules)

    @cached_property
    def lead_platform_mix(self) -> DataFrame:
        return reports.lead_platform_mix(self.lead_rows)

    @cached_property
    def lead_response_days(self) -> DataFrame:
        return reports.lead_response_days(self.lead_facts, self.inputs.crm_stage_history)

    @cached_property
    def visit_lead_time_monthly(self) -> DataFrame:
        return reports.visit_lead_time_monthly(self.leads, self.rules)

    @cached_property
    def campaign_lead_attribution(self) -> DataFrame:
        return reports.campaign_lead_attribution(
            self.leads, self.google_campaign_daily, self.clean_meta_regional, self.rules
        )

    # --- audits ---
    @cached_property
    def unmapped_postal_codes(self) -> DataFrame:
        return audits.unmapped_postal_codes(self.lead_facts)

    @cached_property
    def unknown_deal_codes(self) -> DataFrame:
        return audits.unknown_deal_codes(self.inputs.crm_deals, self.stage_lookup, self.channel_lookup)

    @cached_property
    def repeated_contacts(self) -> DataFrame:
        return audits.repeated_contacts(self.inputs.crm_contacts)

    @cached_property
    def stage_changes_daily(self) -> DataFrame:
        return audits.stage_changes_daily(self.inputs.crm_stage_history)

    @cached_property
    def stage_reach_by_cohort(self) -> DataFrame:
        return audits.stage_reach_by_cohort(self.inputs.crm_deals, self.inputs.crm_stage_history, self.rules)

    @cached_property
    def stage_durations(self) -> DataFrame:
        return audits.stage_durations(self.inputs.crm_stage_history)

    @cached_property
    def deal_stage_first_dates(self) -> DataFrame:
        return audits.deal_stage_first_dates(self.inputs.crm_stage_history)
