"""Business rules of the funnel, gathered in one object.

The defaults are the codes the CRM and the ad exports use. A caller with other
pipelines or stage codes passes its own ``FunnelRules``.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class FunnelRules:
    # Pipelines whose deals can make a contact a lead: main sales and pre-sales calls.
    lead_pipelines: tuple[str, ...] = ("0", "17")
    # Pipeline whose deals count as sales visits and wins at the visit steps.
    sales_pipeline: str = "0"
    # Lead source code that marks an upsell of an existing customer.
    upsell_source: str = "UC_YPDXY6"
    # Stage codes that make a lead unqualified (matched as substrings):
    # invalid, out of area, duplicate.
    unqualified_stages: tuple[str, ...] = ("C17:LOSE", "C17:UC_FBOOU8", "C17:UC_K8WTPA")
    # Stage codes meaning the visit is not yet scheduled (substring).
    not_scheduled_stages: tuple[str, ...] = ("NEW",)
    # Stage codes meaning the visit has not taken place (substring).
    not_completed_stages: tuple[str, ...] = ("NEW", "PREPAYMENT_INVOICE", "UC_OISV41", "UC_7LBK41")
    # Stage code of a won deal (exact match).
    won_stage: str = "WON"
    # Stage code of a lost deal (exact match).
    lost_stage: str = "LOSE"
    # Title pattern of test deals: "test" in any case, or the six characters
    # [Pr][Rr][[Uu][Ee][Bb][Aa] (a class of '[', 'U' and 'u' in third place).
    test_title_pattern: str = r"[Tt][Ee][Ss][Tt]|[Pr][Rr][\[Uu][Ee][Bb][Aa]"
    # Meta region names translated for reporting, checked in this order (case-sensitive substring).
    region_translations: tuple[tuple[str, str], ...] = (
        ("Principality of Asturias", "Asturias"),
        ("Region of Murcia", "Región de Murcia"),
        ("Balearic Islands", "Islas Baleares"),
        ("Andalusia", "Andalucía"),
    )
    # Channel label given to every Meta cost row.
    meta_channel: str = "Social_Ads"
    # Platform labels attributed from the marketing fields of a deal.
    google_platform: str = "Google ads"
    meta_platform: str = "Meta"
    # Lower-cased channel-text markers of each platform.
    google_markers: tuple[str, ...] = ("adwords", "google")
    meta_markers: tuple[str, ...] = ("facebook",)
    # Prefix of Google geo target resources.
    geo_target_prefix: str = "geoTargetConstants/"
    # Fixed-point scale used to add money exactly: 6 decimals (micros).
    money_scale: int = 6


DEFAULT_RULES = FunnelRules()
