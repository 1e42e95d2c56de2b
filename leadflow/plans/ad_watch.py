"""Watching ad spend: days that depart from a channel's usual cost, and campaigns that bid for the same places.

The reference SQL (DuckDB dialect) states the rows of both reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadflow.functions.columns import extract_after, id_string, micros_to_currency
from leadflow.rules import DEFAULT_RULES, FunnelRules

#: Days before a day that tell what is usual.
USUAL_DAYS = 28
#: One task pairs up campaigns of places and days that have about so many pairs together.
PAIRS_PER_TASK = 500_000


def unusual_ad_spend(daily_cost: DataFrame) -> DataFrame:
    """Days on which a channel cost more than twice, or less than half, the median of its previous 28 calendar days.

    `daily_cost` is `ad_cost_by_channel`. Days without a row count as free of cost. A channel has one row per
    day, so its window is bounded by the calendar.
    """
    cents = F.coalesce((F.col("total_cost").cast("decimal(28,2)") * 100).cast("long"), F.lit(0))
    costs = daily_cost.select("channel", "date", cents.alias("cents"))
    newest = daily_cost.agg(F.max("date")).scalar()
    free = costs.groupBy("channel").agg(F.min("date").alias("first")).select(
        "channel", F.explode(F.sequence("first", newest)).alias("date"), F.lit(0).cast("long").alias("cents"))
    dense = costs.unionByName(free).groupBy("channel", "date").agg(F.sum("cents").alias("cents"))
    in_order = Window.partitionBy("channel").orderBy("date")
    before = F.array_sort(F.collect_list("cents").over(in_order.rowsBetween(-USUAL_DAYS, -1)))
    judged = dense.withColumn("before", before).where(F.size("before") == USUAL_DAYS)
    twice_usual = F.get("before", F.lit(USUAL_DAYS // 2 - 1)) + F.get("before", F.lit(USUAL_DAYS // 2))
    judged = judged.select("date", "channel", "cents", twice_usual.alias("twice_usual"))
    unusual = judged.where((F.col("cents") > F.col("twice_usual")) | (4 * F.col("cents") < F.col("twice_usual")))
    return unusual.select("date", "channel", (F.col("cents") / 100).alias("total_cost"), (F.col("twice_usual") / 200).alias("usual_cost"))


UNUSUAL_AD_SPEND_SQL = """
SELECT date, channel, cents / 100 AS total_cost, usual AS usual_cost FROM (
    SELECT days.date, days.channel, days.cents, median(earlier.cents) / 100 AS usual
    FROM dense days JOIN dense earlier ON earlier.channel IS NOT DISTINCT FROM days.channel
         AND earlier.date BETWEEN days.date - 28 AND days.date - 1
    GROUP BY ALL HAVING count(*) = 28)
WHERE cents / 100 > 2 * usual OR cents / 100 < usual / 2
"""
#: Each channel's cost in cents for every day from its first on, over `ad_cost_by_channel`.
DENSE_COST_SQL = """
SELECT date, channel, coalesce(sum(cents), 0)::BIGINT AS cents FROM (
    SELECT date, channel, round(total_cost * 100)::BIGINT AS cents FROM ad_cost_by_channel UNION ALL
    SELECT unnest(generate_series(min(date), (SELECT max(date) FROM ad_cost_by_channel), INTERVAL 1 DAY))::DATE, channel, 0
    FROM ad_cost_by_channel GROUP BY channel)
GROUP BY ALL
"""


def campaign_place_overlap(google_geo_stats: DataFrame, rules: FunnelRules = DEFAULT_RULES) -> DataFrame:
    """Pairs of campaigns that pay for the same places on the same days, with what both paid there.

    Stats are added up per campaign, place and day first, so a campaign with very many rows meets
    the others once per place and day. The pairs grow faster than the stats, so they are counted
    first and dealt to as many tasks as they need.
    """
    place = extract_after("segments_geo_target_most_specific_location", rules.geo_target_prefix)
    paid = google_geo_stats.select("segments_date", place.alias("place"), "campaign_id", "metrics_cost_micros").where("place IS NOT NULL")
    paid = paid.groupBy("segments_date", "place", "campaign_id").agg(F.sum("metrics_cost_micros").alias("micros")).where("micros > 0")
    campaigns = paid.groupBy("segments_date", "place").agg(F.count("*").cast("double").alias("n"))
    n_pairs = campaigns.agg(F.coalesce(F.sum(F.col("n") * (F.col("n") - 1) / 2), F.lit(0.0))).first()[0]
    paid = paid.repartition(int(n_pairs / PAIRS_PER_TASK) + 1, "segments_date", "place")
    other = paid.withColumnsRenamed({"campaign_id": "other_id", "micros": "other_micros"})
    both = paid.join(other, ["segments_date", "place"]).where("campaign_id < other_id")
    pairs = both.groupBy("campaign_id", "other_id").agg(
        F.count_distinct("segments_date").alias("shared_days"), F.count_distinct("place").alias("shared_places"),
        F.sum("micros").alias("micros"), F.sum("other_micros").alias("other_micros"))
    return pairs.select(id_string("campaign_id").alias("campaign_id"), id_string("other_id").alias("other_campaign_id"), "shared_days",
                        "shared_places", micros_to_currency("micros").alias("cost"), micros_to_currency("other_micros").alias("other_cost"))


CAMPAIGN_PLACE_OVERLAP_SQL = """
WITH paid AS (
    SELECT segments_date, campaign_id, sum(metrics_cost_micros) AS micros,
           nullif(regexp_extract(segments_geo_target_most_specific_location, 'geoTargetConstants/([0-9]+)', 1), '') AS place
    FROM google_geo_stats WHERE place IS NOT NULL GROUP BY ALL HAVING micros > 0)
SELECT a.campaign_id::VARCHAR AS campaign_id, b.campaign_id::VARCHAR AS other_campaign_id,
       count(DISTINCT segments_date) AS shared_days, count(DISTINCT place) AS shared_places,
       sum(a.micros)::DOUBLE / 1000000 AS cost, sum(b.micros)::DOUBLE / 1000000 AS other_cost
FROM paid a JOIN paid b USING (segments_date, place) WHERE a.campaign_id < b.campaign_id GROUP BY a.campaign_id, b.campaign_id
"""
