"""Reference SQL (DuckDB dialect) stating what each query returns.

The statements read the raw exports and lookups registered as views under
their table names. They follow the plain multi-step shape of the rules
(a window per top-1, one scan per funnel step, spines and left joins), so a
test that compares them with the single-pass Spark plans checks both the
rules and the rewrites. Money is added in whole micro-units, as the library
does, so both sides give the same doubles.
"""

from __future__ import annotations

from leadflow.plans.ad_watch import CAMPAIGN_PLACE_OVERLAP_SQL, DENSE_COST_SQL, UNUSUAL_AD_SPEND_SQL
from leadflow.plans.exports import EXPORT_CHECKS_SQL, REPEATED_AD_SPEND_SQL
from leadflow.plans.history import COHORT_REVENUE_BY_AGE_SQL, PIPELINE_MONTH_END_SQL
from leadflow.plans.timelines import STAGE_AT_VISIT_SQL
from leadflow.rules import DEFAULT_RULES
from leadflow.streaming.current_stage import DEAL_CURRENT_STAGE_SQL
from leadflow.streaming.follow_up import CONTACT_FOLLOW_UPS_SQL
from leadflow.streaming.stalled import STALLED_DEALS_SQL


def _utc_date(x: str) -> str:
    return f"(DATE '1970-01-01' + CAST(floor(epoch_us({x}) / 86400000000.0) AS INTEGER))"


_WS = r"[\s\p{Z}\x0B\x85]"


def _trim(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _ltrim(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+', '')"


def _fix(x: str) -> str:
    return f"CAST(floor(({x}) * 1000000.0 + 0.5) AS BIGINT)"


def _unfix(x: str) -> str:
    return f"(CAST({x} AS DOUBLE) / 1000000.0)"


def _week(x: str) -> str:
    return f"CAST(date_trunc('week', {x}) AS DATE)"


def _month(x: str) -> str:
    return f"CAST(date_trunc('month', {x}) AS DATE)"


def _ratio(a: str, b: str) -> str:
    return f"coalesce(CAST({a} AS DOUBLE) / nullif(CAST({b} AS DOUBLE), 0), 0.0)"


TEST_TITLE = DEFAULT_RULES.test_title_pattern

# Named steps; a query's SQL is a WITH over the steps it needs, in this order.
STEPS: dict[str, str] = {}

STEPS["clean_contacts"] = f"""
SELECT CAST(contact_id AS VARCHAR) AS contact_id, {_utc_date('date_create')} AS date_create_contact,
       address_postal_code AS postal_code
FROM crm_contacts"""

STEPS["deals_kept"] = f"""
SELECT id, CAST(id AS VARCHAR) AS deal_id, CAST(assigned_by_id AS VARCHAR) AS comercial_id,
       CAST(contact_id AS VARCHAR) AS contact_id, CAST(category_id AS VARCHAR) AS funnel_id,
       {_utc_date('date_create')} AS date_create_deal, {_utc_date('closedate')} AS date_closed_lead,
       source_id, stage_id, opportunity AS total_amount
FROM crm_deals
WHERE title IS NOT NULL AND NOT regexp_matches(title, '{TEST_TITLE}')"""

STEPS["deal_custom_fields"] = f"""
SELECT deal_id AS fields_deal_id, {_utc_date('fecha_visita_')} AS date_first_visit, id_marketing_ghl,
       nombre_de_campa_a AS campaign_name, split_part(id_campa_a, ' ', 1) AS campaign_id,
       nullif({_trim('canal_ghl')}, '') AS canal_ghl,
       CASE WHEN id_marketing_ghl IS NULL THEN NULL
            WHEN regexp_matches(lower(canal_ghl), 'adwords|google') THEN 'Google ads'
            WHEN regexp_matches(lower(canal_ghl), 'facebook') THEN 'Meta'
            ELSE 'Google ads' END AS source_platform
FROM crm_deal_fields"""

STEPS["clean_deals"] = """
SELECT d.deal_id, d.comercial_id, d.contact_id, d.funnel_id, d.date_create_deal, d.date_closed_lead,
       f.date_first_visit, f.id_marketing_ghl, f.campaign_name, f.campaign_id, d.source_id, d.stage_id,
       f.canal_ghl, f.source_platform, d.total_amount
FROM deals_kept d LEFT JOIN deal_custom_fields f ON d.id = f.fields_deal_id"""

STEPS["lead_candidates"] = """
SELECT *, NOT regexp_matches(stage_id, 'C17:LOSE|C17:UC_FBOOU8|C17:UC_K8WTPA') AS is_qualified,
       row_number() OVER (
         PARTITION BY contact_id, date_create_deal
         ORDER BY date_closed_lead DESC NULLS LAST, deal_id ASC NULLS FIRST, date_first_visit ASC NULLS FIRST,
                  comercial_id ASC NULLS FIRST, funnel_id ASC NULLS FIRST, stage_id ASC NULLS FIRST,
                  id_marketing_ghl ASC NULLS FIRST, campaign_name ASC NULLS FIRST, campaign_id ASC NULLS FIRST,
                  canal_ghl ASC NULLS FIRST, source_id ASC NULLS FIRST, total_amount ASC NULLS FIRST,
                  NOT regexp_matches(stage_id, 'C17:LOSE|C17:UC_FBOOU8|C17:UC_K8WTPA') ASC NULLS FIRST
       ) AS rn
FROM clean_deals
WHERE funnel_id IN ('0', '17') AND contact_id IS NOT NULL AND source_id <> 'UC_YPDXY6'"""

STEPS["lead_rows"] = """
SELECT c.contact_id, c.date_create_contact, c.postal_code, d.deal_id, d.date_create_deal, d.date_closed_lead,
       d.date_first_visit, d.comercial_id, d.funnel_id, d.stage_id, d.id_marketing_ghl, d.campaign_name,
       d.campaign_id, d.canal_ghl, d.source_id, d.total_amount, d.is_qualified, d.source_platform
FROM clean_contacts c
JOIN lead_candidates d ON c.contact_id = d.contact_id AND c.date_create_contact = d.date_create_deal AND d.rn = 1"""

LEAD_COLS = ("contact_id, date_create_contact, postal_code, deal_id, date_create_deal, date_closed_lead, "
             "date_first_visit, comercial_id, funnel_id, stage_id, id_marketing_ghl, campaign_name, campaign_id, "
             "canal_ghl, source_id, total_amount")

STEPS["leads"] = f"SELECT {LEAD_COLS}, is_qualified FROM lead_rows"

STEPS["qualified_leads"] = f"SELECT {LEAD_COLS} FROM leads WHERE is_qualified"

STEPS["scheduled_visits"] = """
SELECT coalesce(date_first_visit, date_create_deal) AS date_first_visit, contact_id, date_create_contact,
       postal_code, deal_id, date_create_deal, date_closed_lead, comercial_id, funnel_id, stage_id,
       id_marketing_ghl, campaign_name, campaign_id, canal_ghl, source_id, total_amount
FROM leads
WHERE funnel_id = '0' AND stage_id IS NOT NULL AND NOT contains(stage_id, 'NEW')"""

STEPS["completed_visits"] = """
SELECT coalesce(date_first_visit, date_create_deal) AS date_first_visit, contact_id, deal_id, funnel_id,
       stage_id, date_create_contact, date_create_deal, id_marketing_ghl, canal_ghl, comercial_id, campaign_id,
       campaign_name, source_id, postal_code
FROM leads
WHERE funnel_id = '0' AND stage_id IS NOT NULL
  AND NOT regexp_matches(stage_id, 'NEW|PREPAYMENT_INVOICE|UC_OISV41|UC_7LBK41')"""

STEPS["won_deals"] = """
SELECT date_closed_lead AS date_closed_deal, contact_id, deal_id, funnel_id, stage_id, date_create_contact,
       date_create_deal, date_first_visit, id_marketing_ghl, canal_ghl, comercial_id, campaign_id, campaign_name,
       source_id, postal_code, total_amount
FROM leads WHERE stage_id = 'WON'"""

STEPS["upsell_deals"] = """
SELECT d.date_create_deal, c.contact_id, c.date_create_contact, c.postal_code, d.deal_id, d.date_closed_lead,
       d.comercial_id, d.funnel_id, d.stage_id, d.source_id, d.total_amount
FROM clean_deals d JOIN clean_contacts c ON d.contact_id = c.contact_id
WHERE d.funnel_id IN ('0', '17') AND d.contact_id IS NOT NULL AND d.source_id = 'UC_YPDXY6'"""

STEPS["geo_lookup"] = """
SELECT postal_code, region FROM (
  SELECT postal_code, region, row_number() OVER (PARTITION BY postal_code ORDER BY region ASC NULLS FIRST) AS rn
  FROM dim_geo) WHERE rn = 1"""

STEPS["channel_lookup"] = f"""
SELECT source_id, channel_name, source, ads_platform, medium FROM (
  SELECT {_ltrim('source_id')} AS source_id, channel_name, source, ads_platform, medium,
         row_number() OVER (PARTITION BY {_ltrim('source_id')}
                            ORDER BY channel_name ASC NULLS FIRST, source ASC NULLS FIRST,
                                     ads_platform ASC NULLS FIRST, medium ASC NULLS FIRST) AS rn
  FROM dim_channel
  WHERE channel_name IS NOT NULL OR source IS NOT NULL OR ads_platform IS NOT NULL OR medium IS NOT NULL)
WHERE rn = 1"""

STEPS["stage_lookup"] = f"""
SELECT stage_id, stage_name FROM (
  SELECT {_ltrim('stage_id')} AS stage_id, stage_name,
         row_number() OVER (PARTITION BY {_ltrim('stage_id')} ORDER BY stage_name ASC NULLS FIRST) AS rn
  FROM dim_stage) WHERE rn = 1"""

STEPS["sales_rep_lookup"] = f"""
SELECT comercial_id, comercial_name FROM (
  SELECT {_ltrim('comercial_id')} AS comercial_id, comercial_name,
         row_number() OVER (PARTITION BY {_ltrim('comercial_id')} ORDER BY comercial_name ASC NULLS FIRST) AS rn
  FROM dim_sales_rep) WHERE rn = 1"""


def _labelled(src: str, guard: bool) -> str:
    def key(c: str) -> str:
        return f"CASE WHEN {_trim('f.' + c)} <> '' THEN f.{c} END" if guard else f"f.{c}"
    return f"""
SELECT f.*, g.region, ch.channel_name AS channel, ch.source, ch.ads_platform, ch.medium, st.stage_name,
       r.comercial_name
FROM {src} f
LEFT JOIN geo_lookup g ON g.postal_code = {key('postal_code')}
LEFT JOIN channel_lookup ch ON ch.source_id = {key('source_id')}
LEFT JOIN stage_lookup st ON st.stage_id = {key('stage_id')}
LEFT JOIN sales_rep_lookup r ON r.comercial_id = {key('comercial_id')}"""


STEPS["leads_labelled"] = _labelled("leads", True)
STEPS["qualified_labelled"] = _labelled("qualified_leads", False)
STEPS["scheduled_labelled"] = _labelled("scheduled_visits", False)
STEPS["completed_labelled"] = _labelled("completed_visits", False)
STEPS["won_labelled"] = _labelled("won_deals", False)

_CONTACT_ROLE = (f"contact_id, date_create_contact, {_month('date_create_contact')} AS date_month_create_contact, "
                 f"{_week('date_create_contact')} AS date_week_create_contact")

STEPS["lead_facts"] = f"""
SELECT contact_id, date_create_contact, {_week('date_create_contact')} AS date_week,
       {_month('date_create_contact')} AS date_month, postal_code, region, deal_id, date_create_deal,
       date_closed_lead, date_first_visit, funnel_id, stage_id, stage_name, comercial_id, comercial_name,
       id_marketing_ghl, campaign_name, campaign_id, canal_ghl, source_id, channel, source, ads_platform, medium,
       total_amount, is_qualified
FROM leads_labelled"""

STEPS["qualified_lead_facts"] = f"""
SELECT {_CONTACT_ROLE}, postal_code, region, deal_id, date_create_deal, date_closed_lead, comercial_id,
       comercial_name, funnel_id, stage_id, stage_name, id_marketing_ghl, campaign_name, campaign_id, canal_ghl,
       source_id, channel, source, ads_platform, medium, total_amount
FROM qualified_labelled"""

STEPS["scheduled_visit_facts"] = f"""
SELECT date_first_visit, {_week('date_first_visit')} AS date_week, {_month('date_first_visit')} AS date_month,
       {_CONTACT_ROLE}, postal_code, region, deal_id, date_create_deal, date_closed_lead, comercial_id,
       comercial_name, funnel_id, stage_id, stage_name, id_marketing_ghl, campaign_name, campaign_id, canal_ghl,
       source_id, channel, source, ads_platform, medium, total_amount
FROM scheduled_labelled"""

STEPS["completed_visit_facts"] = f"""
SELECT date_first_visit, {_week('date_first_visit')} AS date_week, {_month('date_first_visit')} AS date_month,
       {_CONTACT_ROLE}, postal_code, region, deal_id, date_create_deal, comercial_id, comercial_name, funnel_id,
       stage_id, stage_name, id_marketing_ghl, campaign_name, campaign_id, canal_ghl, source_id, channel, source,
       ads_platform, medium
FROM completed_labelled"""

STEPS["won_deal_facts"] = f"""
SELECT date_closed_deal, {_week('date_closed_deal')} AS date_week, {_month('date_closed_deal')} AS date_month,
       {_CONTACT_ROLE}, postal_code, region, deal_id, date_create_deal, date_first_visit, comercial_id,
       comercial_name, funnel_id, stage_id, stage_name, id_marketing_ghl, campaign_name, campaign_id, canal_ghl,
       source_id, channel, source, ads_platform, medium, total_amount
FROM won_labelled"""

# --- ads ---
STEPS["google_descriptors"] = """
SELECT campaign_id, campaign_name, channel FROM (
  SELECT campaign_id, campaign_name, channel,
         row_number() OVER (PARTITION BY campaign_id ORDER BY campaign_name ASC NULLS FIRST, channel ASC NULLS FIRST) AS rn
  FROM (SELECT campaign_id, campaign_name,
               array_to_string(list_transform(string_split(lower(campaign_advertising_channel_type), '_'),
                                              lambda w: upper(w[1:1]) || w[2:]), '_') AS channel
        FROM google_campaigns))
WHERE rn = 1"""

STEPS["clean_google_stats"] = """
SELECT s.segments_date AS date, CAST(s.campaign_id AS VARCHAR) AS campaign_id, s.metrics_clicks AS clicks,
       s.metrics_conversions AS conversions, CAST(s.metrics_cost_micros AS DOUBLE) / 1000000.0 AS cost_stats,
       s.metrics_impressions AS impressions, d.campaign_name, d.channel
FROM google_campaign_stats s JOIN google_descriptors d ON s.campaign_id = d.campaign_id"""

STEPS["google_campaign_daily"] = f"""
SELECT s.segments_date AS date, CAST(s.campaign_id AS VARCHAR) AS campaign_id, d.campaign_name, d.channel,
       CAST(sum(s.metrics_clicks) AS BIGINT) AS clicks, {_unfix('sum(' + _fix('s.metrics_conversions') + ')')} AS conversions,
       CAST(sum(s.metrics_impressions) AS BIGINT) AS impressions,
       CAST(sum(s.metrics_cost_micros) AS DOUBLE) / 1000000.0 AS cost_stats
FROM google_campaign_stats s JOIN google_descriptors d ON s.campaign_id = d.campaign_id
GROUP BY s.segments_date, s.campaign_id, d.campaign_name, d.channel"""

STEPS["google_campaign_monthly"] = f"""
SELECT {_month('s.segments_date')} AS month, CAST(s.campaign_id AS VARCHAR) AS campaign_id, d.campaign_name,
       d.channel, CAST(sum(s.metrics_clicks) AS BIGINT) AS clicks,
       CAST(sum(s.metrics_impressions) AS BIGINT) AS impressions,
       {_unfix('sum(' + _fix('s.metrics_conversions') + ')')} AS conversions,
       CAST(sum(s.metrics_cost_micros) AS DOUBLE) / 1000000.0 AS cost
FROM google_campaign_stats s JOIN google_descriptors d ON s.campaign_id = d.campaign_id
GROUP BY 1, 2, 3, 4"""

STEPS["clean_google_geo"] = """
SELECT CAST(campaign_id AS VARCHAR) AS campaign_id, segments_date AS date,
       CASE WHEN strpos(segments_geo_target_most_specific_location, 'geoTargetConstants/') > 0 THEN
         nullif(regexp_extract(substr(segments_geo_target_most_specific_location,
                                      strpos(segments_geo_target_most_specific_location, 'geoTargetConstants/') + 19),
                               '^[0-9]+'), '') END AS geo_id_ads,
       metrics_clicks AS clicks, metrics_impressions AS impressions,
       CAST(metrics_cost_micros AS DOUBLE) / 1000000.0 AS cost, metrics_conversions AS conversions
FROM google_geo_stats"""

STEPS["google_geo_metrics"] = """
SELECT date, campaign_id, geo_id_ads, clicks, conversions, impressions, cost AS cost_geo FROM clean_google_geo"""

STEPS["google_geo_cost_daily"] = f"""
SELECT date, geo_id_ads, CAST(sum(clicks) AS BIGINT) AS clicks, CAST(sum(impressions) AS BIGINT) AS impressions,
       {_unfix('sum(' + _fix('conversions') + ')')} AS conversions, {_unfix('sum(' + _fix('cost_geo') + ')')} AS cost_geo,
       CAST(count(DISTINCT campaign_id) AS BIGINT) AS campaigns
FROM google_geo_metrics GROUP BY date, geo_id_ads"""

_REGION = _trim("region")

STEPS["clean_meta_regional"] = f"""
SELECT metric_date AS date, {_week('metric_date')} AS date_week, {_month('metric_date')} AS date_month, campaign_id,
       spend AS cost, coalesce(inline_link_clicks, 0) AS clicks, coalesce(impressions, 0) AS impressions,
       campaign_name, coalesce(reach, 0) AS reach, objective,
       coalesce(a_onsite_conversion_lead_grouped, 0) AS conversions,
       CASE WHEN contains(r, 'Principality of Asturias') THEN 'Asturias'
            WHEN contains(r, 'Region of Murcia') THEN 'Región de Murcia'
            WHEN contains(r, 'Balearic Islands') THEN 'Islas Baleares'
            WHEN contains(r, 'Andalusia') THEN 'Andalucía'
            ELSE r END AS region
FROM (SELECT *, nullif({_REGION}, '') AS r FROM meta_insights)"""

STEPS["clean_meta"] = f"""
SELECT metric_date AS date, campaign_id, coalesce(impressions, 0) AS impressions,
       coalesce(inline_link_clicks, 0) AS clicks, coalesce(spend, 0.0) AS cost, coalesce(reach, 0) AS reach,
       coalesce(a_onsite_conversion_lead_grouped, 0) AS conversions, nullif({_REGION}, '') AS region_raw,
       'Social_Ads' AS channel
FROM meta_insights"""

STEPS["meta_metrics"] = """
SELECT date, campaign_id, impressions, clicks, cost, reach, conversions, region_raw AS region, channel
FROM clean_meta"""

STEPS["meta_region_monthly"] = f"""
SELECT date_month, region, {_unfix('sum(' + _fix('cost') + ')')} AS cost, CAST(sum(clicks) AS BIGINT) AS clicks,
       CAST(sum(impressions) AS BIGINT) AS impressions, CAST(sum(reach) AS BIGINT) AS reach,
       CAST(sum(conversions) AS BIGINT) AS conversions, CAST(count(*) AS BIGINT) AS rows
FROM clean_meta_regional GROUP BY date_month, region"""

STEPS["meta_campaign_daily"] = f"""
SELECT date, campaign_id, min(campaign_name) AS campaign_name, {_unfix('sum(' + _fix('cost') + ')')} AS cost,
       CAST(sum(clicks) AS BIGINT) AS clicks, CAST(sum(impressions) AS BIGINT) AS impressions,
       CAST(sum(reach) AS BIGINT) AS reach, CAST(sum(conversions) AS BIGINT) AS conversions,
       CAST(count(*) AS BIGINT) AS rows
FROM clean_meta_regional GROUP BY date, campaign_id"""

STEPS["ad_cost_daily"] = f"""
SELECT coalesce(g.date, m.date) AS date, coalesce(g.cost, 0.0) AS google_cost, coalesce(m.cost, 0.0) AS meta_cost,
       coalesce(g.cost, 0.0) + coalesce(m.cost, 0.0) AS total_cost
FROM (SELECT date, {_unfix('sum(' + _fix('cost_stats') + ')')} AS cost FROM google_campaign_daily GROUP BY date) g
FULL OUTER JOIN (SELECT date, {_unfix('sum(' + _fix('cost') + ')')} AS cost FROM meta_metrics GROUP BY date) m
ON g.date = m.date"""

STEPS["ad_cost_by_channel"] = f"""
SELECT date, {_week('date')} AS date_week, {_month('date')} AS date_month, channel,
       {_unfix('sum(f)')} AS total_cost
FROM (SELECT date, channel, {_fix('cost_stats')} AS f FROM google_campaign_daily
      UNION ALL SELECT date, channel, {_fix('cost')} AS f FROM meta_metrics)
GROUP BY date, channel"""

STEPS["ad_cost_by_channel_month"] = f"""
SELECT date_month, channel, {_unfix('sum(' + _fix('total_cost') + ')')} AS total_cost,
       CAST(count(*) AS BIGINT) AS days
FROM ad_cost_by_channel GROUP BY date_month, channel"""

STEPS["cost_per_scheduled_visit"] = f"""
SELECT c.month, c.total_cost, v.n AS total_visitas_agendadas, {_ratio('c.total_cost', 'v.n')} AS cpl_visita_agendada
FROM (SELECT {_month('date')} AS month, {_unfix('sum(' + _fix('total_cost') + ')')} AS total_cost
      FROM ad_cost_by_channel WHERE date IS NOT NULL GROUP BY 1) c
LEFT JOIN (SELECT {_month('date_first_visit')} AS month, CAST(count(*) AS BIGINT) AS n
           FROM scheduled_visit_facts GROUP BY 1) v ON c.month = v.month"""

STEPS["monthly_cost"] = f"""
SELECT date_month AS month, {_unfix('sum(' + _fix('total_cost') + ')')} AS cost
FROM ad_cost_by_channel GROUP BY date_month"""

_AMOUNT = _unfix("sum(" + _fix("total_amount") + ")")

STEPS["funnel_by_cohort"] = f"""
SELECT l.month, l.n AS total_contacts, coalesce(q.n, 0) AS total_leads_cualificados,
       coalesce(s.n, 0) AS total_visitas_agendadas, coalesce(c.n, 0) AS total_visitas_efectivas,
       coalesce(w.n, 0) AS total_deals_ganados, coalesce(w.amount, 0.0) AS total_amount,
       coalesce(k.cost, 0.0) AS total_cost
FROM (SELECT date_month AS month, CAST(count(*) AS BIGINT) AS n FROM lead_facts GROUP BY 1) l
LEFT JOIN (SELECT date_month_create_contact AS month, CAST(count(*) AS BIGINT) AS n FROM qualified_lead_facts GROUP BY 1) q ON l.month = q.month
LEFT JOIN (SELECT date_month_create_contact AS month, CAST(count(*) AS BIGINT) AS n FROM scheduled_visit_facts GROUP BY 1) s ON l.month = s.month
LEFT JOIN (SELECT date_month_create_contact AS month, CAST(count(*) AS BIGINT) AS n FROM completed_visit_facts GROUP BY 1) c ON l.month = c.month
LEFT JOIN (SELECT date_month_create_contact AS month, CAST(count(*) AS BIGINT) AS n, {_AMOUNT} AS amount
           FROM won_deal_facts GROUP BY 1) w ON l.month = w.month
LEFT JOIN monthly_cost k ON l.month = k.month"""

STEPS["funnel_by_event_date"] = f"""
SELECT l.month, l.n AS total_contacts, coalesce(q.n, 0) AS total_leads_cualificados,
       coalesce(s.n, 0) AS total_visitas_agendadas, coalesce(c.n, 0) AS total_visitas_efectivas,
       coalesce(w.n, 0) AS total_deals_ganados, coalesce(w.amount, 0.0) AS total_amount,
       coalesce(k.cost, 0.0) AS total_cost
FROM (SELECT date_month AS month, CAST(count(*) AS BIGINT) AS n FROM lead_facts GROUP BY 1) l
LEFT JOIN (SELECT date_month_create_contact AS month, CAST(count(*) AS BIGINT) AS n FROM qualified_lead_facts GROUP BY 1) q ON l.month = q.month
LEFT JOIN (SELECT date_month AS month, CAST(count(*) AS BIGINT) AS n FROM scheduled_visit_facts GROUP BY 1) s ON l.month = s.month
LEFT JOIN (SELECT date_month AS month, CAST(count(*) AS BIGINT) AS n FROM completed_visit_facts GROUP BY 1) c ON l.month = c.month
LEFT JOIN (SELECT date_month AS month, CAST(count(*) AS BIGINT) AS n, {_AMOUNT} AS amount
           FROM won_deal_facts GROUP BY 1) w ON l.month = w.month
LEFT JOIN monthly_cost k ON l.month = k.month"""

STEPS["sales_rep_monthly"] = f"""
SELECT r.comercial_name, sp.comercial_id, sp.date_month,
       coalesce(s.n, 0) AS total_visitas_agendadas, coalesce(c.n, 0) AS total_visitas_efectivas,
       coalesce(w.n, 0) AS total_ganados, coalesce(w.amount, 0.0) AS total_amount,
       coalesce(p.cpl_visita_agendada, 0.0) AS cpl_visita_agendada
FROM (SELECT comercial_id, date_month FROM scheduled_visit_facts
      UNION SELECT comercial_id, date_month FROM completed_visit_facts
      UNION SELECT comercial_id, date_month FROM won_deal_facts) sp
LEFT JOIN sales_rep_lookup r ON r.comercial_id = sp.comercial_id
LEFT JOIN (SELECT comercial_id, date_month, CAST(count(*) AS BIGINT) AS n FROM scheduled_visit_facts GROUP BY 1, 2) s
  ON s.comercial_id = sp.comercial_id AND s.date_month = sp.date_month
LEFT JOIN (SELECT comercial_id, date_month, CAST(count(*) AS BIGINT) AS n FROM completed_visit_facts GROUP BY 1, 2) c
  ON c.comercial_id = sp.comercial_id AND c.date_month = sp.date_month
LEFT JOIN (SELECT comercial_id, date_month, CAST(count(*) AS BIGINT) AS n, {_AMOUNT} AS amount
           FROM won_deal_facts GROUP BY 1, 2) w
  ON w.comercial_id = sp.comercial_id AND w.date_month = sp.date_month
LEFT JOIN cost_per_scheduled_visit p ON p.month = sp.date_month"""

STEPS["top_sales_reps_monthly"] = """
SELECT date_month, comercial_id, comercial_name, total_amount, total_ganados, rank FROM (
  SELECT *, CAST(rank() OVER (PARTITION BY date_month ORDER BY total_amount DESC) AS BIGINT) AS rank
  FROM sales_rep_monthly WHERE comercial_id IS NOT NULL AND date_month IS NOT NULL)
WHERE rank <= 3"""

STEPS["cohort_conversion_rates"] = f"""
SELECT month, {_ratio('total_leads_cualificados', 'total_contacts')} AS qualified_rate,
       {_ratio('total_visitas_agendadas', 'total_leads_cualificados')} AS scheduled_rate,
       {_ratio('total_visitas_efectivas', 'total_visitas_agendadas')} AS completed_rate,
       {_ratio('total_deals_ganados', 'total_visitas_efectivas')} AS won_rate,
       {_ratio('total_cost', 'total_contacts')} AS cost_per_lead
FROM funnel_by_cohort"""


def _split_funnel(label: str) -> str:
    return f"""
SELECT l.month, l.{label}, l.n AS total_contacts, coalesce(q.n, 0) AS total_leads_cualificados,
       coalesce(s.n, 0) AS total_visitas_agendadas, coalesce(c.n, 0) AS total_visitas_efectivas,
       coalesce(w.n, 0) AS total_deals_ganados, coalesce(w.amount, 0.0) AS total_amount
FROM (SELECT date_month AS month, {label}, CAST(count(*) AS BIGINT) AS n FROM lead_facts GROUP BY 1, 2) l
LEFT JOIN (SELECT date_month_create_contact AS month, {label}, CAST(count(*) AS BIGINT) AS n
           FROM qualified_lead_facts GROUP BY 1, 2) q ON l.month = q.month AND l.{label} IS NOT DISTINCT FROM q.{label}
LEFT JOIN (SELECT date_month_create_contact AS month, {label}, CAST(count(*) AS BIGINT) AS n
           FROM scheduled_visit_facts GROUP BY 1, 2) s ON l.month = s.month AND l.{label} IS NOT DISTINCT FROM s.{label}
LEFT JOIN (SELECT date_month_create_contact AS month, {label}, CAST(count(*) AS BIGINT) AS n
           FROM completed_visit_facts GROUP BY 1, 2) c ON l.month = c.month AND l.{label} IS NOT DISTINCT FROM c.{label}
LEFT JOIN (SELECT date_month_create_contact AS month, {label}, CAST(count(*) AS BIGINT) AS n, {_AMOUNT} AS amount
           FROM won_deal_facts GROUP BY 1, 2) w ON l.month = w.month AND l.{label} IS NOT DISTINCT FROM w.{label}"""


STEPS["funnel_by_channel_month"] = f"""
SELECT month, channel, count(*) FILTER (WHERE fact = 1) AS total_contacts, count(*) FILTER (WHERE fact = 2) AS total_leads_cualificados,
       count(*) FILTER (WHERE fact = 3) AS total_visitas_agendadas, count(*) FILTER (WHERE fact = 4) AS total_visitas_efectivas,
       count(*) FILTER (WHERE fact = 5) AS total_deals_ganados, coalesce({_AMOUNT}, 0.0) AS total_amount
FROM (SELECT 1 AS fact, date_month AS month, channel, NULL AS total_amount FROM lead_facts
      UNION ALL SELECT 2, date_month_create_contact, channel, NULL FROM qualified_lead_facts
      UNION ALL SELECT 3, date_month_create_contact, channel, NULL FROM scheduled_visit_facts
      UNION ALL SELECT 4, date_month_create_contact, channel, NULL FROM completed_visit_facts
      UNION ALL SELECT 5, date_month_create_contact, channel, total_amount FROM won_deal_facts)
GROUP BY month, channel"""
STEPS["funnel_by_region_month"] = _split_funnel("region")

STEPS["cost_per_scheduled_visit_by_channel"] = f"""
SELECT c.month, c.channel, c.total_cost, coalesce(v.n, 0) AS total_visitas_agendadas,
       {_ratio('c.total_cost', 'coalesce(v.n, 0)')} AS cpl_visita_agendada
FROM (SELECT date_month AS month, channel, {_unfix('sum(' + _fix('total_cost') + ')')} AS total_cost
      FROM ad_cost_by_channel WHERE channel IS NOT NULL AND date IS NOT NULL GROUP BY 1, 2) c
LEFT JOIN (SELECT date_month AS month, channel, CAST(count(*) AS BIGINT) AS n
           FROM scheduled_visit_facts GROUP BY 1, 2) v ON c.month = v.month AND c.channel = v.channel"""

STEPS["upsell_monthly"] = f"""
SELECT {_month('date_create_deal')} AS month, CAST(count(*) AS BIGINT) AS upsells,
       CAST(count(DISTINCT contact_id) AS BIGINT) AS contacts, coalesce({_AMOUNT}, 0.0) AS total_amount,
       CAST(count(*) FILTER (WHERE stage_id = 'WON') AS BIGINT) AS won
FROM upsell_deals GROUP BY 1"""

STEPS["lead_platform_mix"] = f"""
SELECT {_month('date_create_contact')} AS month, source_platform, CAST(count(*) AS BIGINT) AS leads,
       CAST(count(*) FILTER (WHERE is_qualified) AS BIGINT) AS qualified
FROM lead_rows GROUP BY 1, 2"""

STEPS["visit_lead_time_monthly"] = """
SELECT date_month_create_contact AS month, CAST(count(*) AS BIGINT) AS scheduled_visits,
       CAST(sum(date_diff('day', date_create_contact, date_first_visit)) AS DOUBLE) / count(*) AS avg_days_to_visit,
       CAST(max(date_diff('day', date_create_contact, date_first_visit)) AS BIGINT) AS max_days_to_visit,
       CAST(count(*) FILTER (WHERE date_diff('day', date_create_contact, date_first_visit) <= 7) AS DOUBLE)
         / count(*) AS share_within_week
FROM scheduled_visit_facts GROUP BY 1"""

STEPS["stage_reach_by_cohort"] = f"""
SELECT {_month(_utc_date('d.date_create'))} AS month, CAST(d.category_id AS VARCHAR) AS funnel_id,
       h.stage_id AS stage_id_history, CAST(count(DISTINCT h.deal_id) AS BIGINT) AS deals,
       CAST(count(*) AS BIGINT) AS entries
FROM crm_stage_history h JOIN crm_deals d ON h.deal_id = d.id
WHERE d.title IS NOT NULL AND NOT regexp_matches(d.title, '{TEST_TITLE}')
GROUP BY 1, 2, 3"""

STEPS["stage_durations"] = """
SELECT CAST(h.pipeline_id AS VARCHAR) AS funnel_id, h.stage_id AS stage_id_history, CAST(count(*) AS BIGINT) AS entries,
       CAST(count(n.wait) AS BIGINT) AS moved_on,
       CAST(sum(n.wait) AS DOUBLE) / CAST(count(n.wait) AS BIGINT) / 86400000000.0 AS avg_days_to_next,
       CAST(max(n.wait) AS DOUBLE) / 86400000000.0 AS max_days_to_next
FROM crm_stage_history h
JOIN (SELECT deal_id, created_time,
             epoch_us(lead(created_time) OVER (PARTITION BY deal_id ORDER BY created_time)) - epoch_us(created_time) AS wait
      FROM (SELECT DISTINCT deal_id, created_time FROM crm_stage_history)) n
  ON h.deal_id = n.deal_id AND h.created_time = n.created_time
GROUP BY 1, 2"""

STEPS["lead_response_days"] = f"""
SELECT month, channel, CAST(count(*) AS BIGINT) AS leads, CAST(count(wait) AS BIGINT) AS responded,
       CAST(sum(wait) AS DOUBLE) / nullif(count(wait), 0) AS avg_days_to_response,
       CAST(max(wait) AS BIGINT) AS max_days_to_response
FROM (SELECT l.date_month AS month, l.channel,
             date_diff('day', l.date_create_contact, {_utc_date('f.first_time')}) AS wait
      FROM lead_facts l
      LEFT JOIN (SELECT CAST(deal_id AS VARCHAR) AS deal_id, min(created_time) AS first_time
                 FROM crm_stage_history GROUP BY 1) f ON f.deal_id = l.deal_id)
GROUP BY 1, 2"""

STEPS["calendar_days"] = f"""
SELECT CAST(d AS DATE) AS date, {_week('CAST(d AS DATE)')} AS date_week, {_month('CAST(d AS DATE)')} AS date_month
FROM (SELECT min(x) AS lo, max(x) AS hi FROM (
        SELECT {_utc_date('date_create')} AS x FROM crm_contacts
        UNION ALL SELECT {_utc_date('date_create')} FROM crm_deals
        UNION ALL SELECT {_utc_date('closedate')} FROM crm_deals
        UNION ALL SELECT {_utc_date('fecha_visita_')} FROM crm_deal_fields
        UNION ALL SELECT segments_date FROM google_campaign_stats
        UNION ALL SELECT metric_date FROM meta_insights)) b,
     generate_series(b.lo, b.hi, INTERVAL 1 DAY) AS t(d)"""

STEPS["clean_stage_history"] = f"""
SELECT CAST(deal_id AS VARCHAR) AS deal_id, CAST(pipeline_id AS VARCHAR) AS funnel_id,
       {_utc_date('created_time')} AS created_time_stage_id, stage_id AS stage_id_history
FROM crm_stage_history"""

STEPS["stage_changes_daily"] = """
SELECT created_time_stage_id, funnel_id, stage_id_history, CAST(count(*) AS BIGINT) AS changes
FROM clean_stage_history GROUP BY 1, 2, 3"""

STEPS["deal_stage_first_dates"] = """
SELECT deal_id, stage_id_history, min(created_time_stage_id) AS first_date, max(created_time_stage_id) AS last_date,
       CAST(count(*) AS BIGINT) AS entries
FROM clean_stage_history GROUP BY 1, 2"""

STEPS["unmapped_postal_codes"] = """
SELECT postal_code, CAST(count(*) AS BIGINT) AS leads FROM lead_facts WHERE region IS NULL GROUP BY 1"""

STEPS["unknown_deal_codes"] = """
SELECT 'stage' AS kind, stage_id AS code, CAST(count(*) AS BIGINT) AS deals FROM crm_deals
WHERE stage_id IS NOT NULL AND stage_id NOT IN (SELECT stage_id FROM stage_lookup WHERE stage_id IS NOT NULL)
GROUP BY 2
UNION ALL
SELECT 'source' AS kind, source_id AS code, CAST(count(*) AS BIGINT) AS deals FROM crm_deals
WHERE source_id IS NOT NULL AND source_id NOT IN (SELECT source_id FROM channel_lookup WHERE source_id IS NOT NULL)
GROUP BY 2"""

STEPS["repeated_contacts"] = """
SELECT contact_id, CAST(count(*) AS BIGINT) AS copies,
       CAST(count(DISTINCT struct_pack(d := date_create, p := address_postal_code)) AS BIGINT) AS versions,
       count(DISTINCT struct_pack(d := date_create, p := address_postal_code)) > 1 AS differs
FROM crm_contacts GROUP BY contact_id HAVING count(*) > 1"""

STEPS["unmatched_google_spend"] = """
SELECT campaign_id, CAST(count(*) AS BIGINT) AS rows,
       CAST(sum(metrics_cost_micros) AS DOUBLE) / 1000000.0 AS cost,
       min(segments_date) AS first_date, max(segments_date) AS last_date
FROM google_campaign_stats
WHERE campaign_id NOT IN (SELECT campaign_id FROM google_campaigns WHERE campaign_id IS NOT NULL)
GROUP BY campaign_id"""

STEPS["test_deals_excluded"] = f"""
SELECT id, title, CASE WHEN title IS NULL THEN 'null_title' ELSE 'test_title' END AS reason
FROM crm_deals WHERE title IS NULL OR regexp_matches(title, '{TEST_TITLE}')"""


STEPS["dense"] = DENSE_COST_SQL
STEPS["unusual_ad_spend"] = UNUSUAL_AD_SPEND_SQL


def _counts(names: list[str]) -> str:
    return "\nUNION ALL ".join(f"SELECT '{n}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {n}"
                               for n in names)


_STAGING = ["clean_contacts", "clean_deals", "clean_stage_history", "clean_google_stats", "clean_google_geo",
            "clean_meta_regional", "clean_meta"]
_CRM = ["leads", "qualified_leads", "scheduled_visits", "completed_visits", "won_deals", "upsell_deals",
        "lead_facts", "qualified_lead_facts", "scheduled_visit_facts", "completed_visit_facts", "won_deal_facts",
        "funnel_by_cohort", "funnel_by_event_date"]
_ADS = ["clean_google_stats", "clean_meta", "google_campaign_daily", "meta_metrics", "ad_cost_daily",
        "ad_cost_by_channel", "cost_per_scheduled_visit"]
_ALL = _STAGING + ["google_campaign_daily", "google_geo_metrics", "meta_metrics", "ad_cost_daily"] + _CRM + [
    "ad_cost_by_channel", "cost_per_scheduled_visit", "sales_rep_monthly"]

STEPS["staging_counts"] = _counts(_STAGING)
STEPS["crm_counts"] = _counts(_CRM)
STEPS["ad_counts"] = _counts(_ADS)
STEPS["all_counts"] = _counts(_ALL)
STEPS["seed_counts"] = _counts(["dim_channel", "dim_stage", "dim_sales_rep", "dim_geo"])

# Which steps each step reads (its own dependencies come first in STEPS order).
_DEPENDS = {
    "deals_kept": [], "deal_custom_fields": [], "clean_deals": ["deals_kept", "deal_custom_fields"],
    "lead_candidates": ["clean_deals"], "lead_rows": ["clean_contacts", "lead_candidates"], "leads": ["lead_rows"],
    "qualified_leads": ["leads"], "scheduled_visits": ["leads"], "completed_visits": ["leads"],
    "won_deals": ["leads"], "upsell_deals": ["clean_deals", "clean_contacts"],
    "leads_labelled": ["leads", "geo_lookup", "channel_lookup", "stage_lookup", "sales_rep_lookup"],
    "qualified_labelled": ["qualified_leads", "geo_lookup", "channel_lookup", "stage_lookup", "sales_rep_lookup"],
    "scheduled_labelled": ["scheduled_visits", "geo_lookup", "channel_lookup", "stage_lookup", "sales_rep_lookup"],
    "completed_labelled": ["completed_visits", "geo_lookup", "channel_lookup", "stage_lookup", "sales_rep_lookup"],
    "won_labelled": ["won_deals", "geo_lookup", "channel_lookup", "stage_lookup", "sales_rep_lookup"],
    "lead_facts": ["leads_labelled"], "qualified_lead_facts": ["qualified_labelled"],
    "scheduled_visit_facts": ["scheduled_labelled"], "completed_visit_facts": ["completed_labelled"],
    "won_deal_facts": ["won_labelled"],
    "clean_google_stats": ["google_descriptors"], "google_campaign_daily": ["google_descriptors"],
    "google_campaign_monthly": ["google_descriptors"], "google_geo_metrics": ["clean_google_geo"],
    "google_geo_cost_daily": ["google_geo_metrics"], "meta_metrics": ["clean_meta"],
    "meta_region_monthly": ["clean_meta_regional"], "meta_campaign_daily": ["clean_meta_regional"],
    "ad_cost_daily": ["google_campaign_daily", "meta_metrics"],
    "ad_cost_by_channel": ["google_campaign_daily", "meta_metrics"],
    "ad_cost_by_channel_month": ["ad_cost_by_channel"],
    "cost_per_scheduled_visit": ["ad_cost_by_channel", "scheduled_visit_facts"],
    "monthly_cost": ["ad_cost_by_channel"],
    "funnel_by_cohort": ["lead_facts", "qualified_lead_facts", "scheduled_visit_facts", "completed_visit_facts",
                         "won_deal_facts", "monthly_cost"],
    "funnel_by_event_date": ["lead_facts", "qualified_lead_facts", "scheduled_visit_facts",
                             "completed_visit_facts", "won_deal_facts", "monthly_cost"],
    "sales_rep_monthly": ["scheduled_visit_facts", "completed_visit_facts", "won_deal_facts", "sales_rep_lookup",
                          "cost_per_scheduled_visit"],
    "top_sales_reps_monthly": ["sales_rep_monthly"], "cohort_conversion_rates": ["funnel_by_cohort"],
    "funnel_by_channel_month": ["lead_facts", "qualified_lead_facts", "scheduled_visit_facts",
                                "completed_visit_facts", "won_deal_facts"],
    "funnel_by_region_month": ["lead_facts", "qualified_lead_facts", "scheduled_visit_facts",
                               "completed_visit_facts", "won_deal_facts"],
    "cost_per_scheduled_visit_by_channel": ["ad_cost_by_channel", "scheduled_visit_facts"],
    "upsell_monthly": ["upsell_deals"], "visit_lead_time_monthly": ["scheduled_visit_facts"],
    "lead_response_days": ["lead_facts"], "lead_platform_mix": ["lead_rows"],
    "stage_changes_daily": ["clean_stage_history"], "deal_stage_first_dates": ["clean_stage_history"],
    "dense": ["ad_cost_by_channel"], "unusual_ad_spend": ["dense"],
    "unmapped_postal_codes": ["lead_facts"], "unknown_deal_codes": ["stage_lookup", "channel_lookup"],
    "staging_counts": _STAGING, "crm_counts": _CRM, "ad_counts": _ADS, "all_counts": _ALL,
}


def _closure(name: str, seen: list[str]) -> None:
    for dep in _DEPENDS.get(name, []):
        _closure(dep, seen)
    if name not in seen:
        seen.append(name)


def query_sql(name: str, step: str | None = None) -> str:
    """A single statement computing ``step`` (default ``name``) with every step it needs as a CTE."""
    target = step or name
    needed: list[str] = []
    _closure(target, needed)
    ordered = [s for s in STEPS if s in needed]
    ctes = ",\n".join(f"{s} AS ({STEPS[s]}\n)" for s in ordered)
    return f"WITH {ctes}\nSELECT * FROM {target}"


# Query name -> the step whose rows it returns.
_QUERY_STEPS = {
    **{s: s for s in [
        "clean_contacts", "clean_deals", "clean_stage_history", "clean_google_stats", "clean_google_geo",
        "clean_meta_regional", "clean_meta", "google_campaign_daily", "google_geo_metrics", "meta_metrics",
        "ad_cost_daily", "ad_cost_by_channel", "cost_per_scheduled_visit", "ad_cost_by_channel_month",
        "google_campaign_monthly", "leads", "qualified_leads", "scheduled_visits", "completed_visits",
        "won_deals", "upsell_deals", "lead_facts", "qualified_lead_facts", "scheduled_visit_facts",
        "completed_visit_facts", "won_deal_facts", "funnel_by_cohort", "funnel_by_event_date",
        "sales_rep_monthly", "channel_lookup", "stage_lookup", "sales_rep_lookup", "geo_lookup",
        "calendar_days", "google_geo_cost_daily", "meta_region_monthly", "stage_changes_daily",
        "deal_stage_first_dates", "unmapped_postal_codes", "unknown_deal_codes", "repeated_contacts",
        "unmatched_google_spend", "test_deals_excluded", "lead_platform_mix", "funnel_by_channel_month",
        "funnel_by_region_month", "cohort_conversion_rates", "top_sales_reps_monthly",
        "cost_per_scheduled_visit_by_channel", "upsell_monthly", "visit_lead_time_monthly", "stage_reach_by_cohort", "meta_campaign_daily", "stage_durations", "lead_response_days",
        "unusual_ad_spend",
    ]},
    "full_refresh": "all_counts",
    "staging_refresh": "staging_counts",
    "crm_funnel_refresh": "crm_counts",
    "ad_spend_refresh": "ad_counts",
    "sales_rep_refresh": "sales_rep_monthly",
    "seed_load": "seed_counts",
    "ad_cost_daily_stream": "ad_cost_daily",
    "stage_changes_daily_stream": "stage_changes_daily",
}

ORACLE_SQL: dict[str, str] = {q: query_sql(q, s) for q, s in _QUERY_STEPS.items()}
ORACLE_SQL |= {
    "pipeline_month_end": PIPELINE_MONTH_END_SQL,
    "cohort_revenue_by_age": COHORT_REVENUE_BY_AGE_SQL,
    "export_checks": EXPORT_CHECKS_SQL,
    "repeated_ad_spend": REPEATED_AD_SPEND_SQL,
    "deal_current_stage_stream": DEAL_CURRENT_STAGE_SQL,
    "stage_at_visit": STAGE_AT_VISIT_SQL,
    "campaign_place_overlap": CAMPAIGN_PLACE_OVERLAP_SQL,
    "stalled_deals_stream": STALLED_DEALS_SQL,
    "contact_follow_up_stream": CONTACT_FOLLOW_UPS_SQL,
}
