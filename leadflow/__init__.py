"""leadflow: sales-funnel and advertising-spend analytics on Spark.

The package turns raw CRM exports (contacts, deals, custom deal fields, stage
changes) and ad-platform exports (Google campaign and geo stats, Meta
insights) into cleaned staging tables, lead entities, enriched facts and
monthly reports: funnels by cohort and by event date, daily cost per channel,
cost per scheduled visit and a sales-rep scorecard.

Every transformation is a plain function from DataFrames to a DataFrame, so
Catalyst sees one plan per output and can prune, push down and reuse work.
"""

from leadflow.rules import FunnelRules, DEFAULT_RULES

__all__ = ["FunnelRules", "DEFAULT_RULES"]
