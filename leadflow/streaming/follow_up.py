"""Contacts and the deals of their first day, matched while both exports arrive as streams.

Rows of both streams are added up per contact and UTC day, so neither has to wait for the other, and a late
row corrects its own day. The state is one row per contact and day. Every micro-batch publishes the whole
result in one commit, so a restart or a replayed batch neither loses nor double counts rows. With very many
contacts, keep the state in RocksDB (``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from leadflow.functions.columns import id_string, utc_date
from leadflow.plans.staging import in_pipelines, kept_deals
from leadflow.rules import DEFAULT_RULES, FunnelRules
from leadflow.schemas import RAW_SCHEMAS
from leadflow.sources.sinks import TableStore

FOLLOW_UPS = "contact_follow_ups"


def follow_up_days(crm_contacts: DataFrame, crm_deals: DataFrame, rules: FunnelRules = DEFAULT_RULES) -> DataFrame:
    """Contact rows, lead deals and the first deal's time, per contact and day, also for days with deals only."""
    deals = kept_deals(crm_deals, rules).where(in_pipelines(rules.lead_pipelines) & (F.col("source_id") != rules.upsell_source))
    contact_rows = crm_contacts.select("contact_id", "date_create", F.lit(1).alias("contacts"), F.lit(0).alias("deals"))
    deal_rows = deals.select("contact_id", "date_create", F.lit(0).alias("contacts"), F.lit(1).alias("deals"))
    return contact_rows.unionByName(deal_rows).groupBy("contact_id", utc_date("date_create").alias("day")).agg(
        F.sum("contacts").alias("contacts"), F.sum("deals").alias("deals"), F.min(F.when(F.col("deals") == 1, F.col("date_create"))).alias("first_deal_time"))


def contact_follow_ups(days: DataFrame) -> DataFrame:
    """One row per contact and day with its lead deals; ``day_over`` tells whether both streams have gone on to a later day."""
    seen = days.agg(F.least(F.max(F.when(F.col("contacts") > 0, F.col("day"))), F.max(F.when(F.col("deals") > 0, F.col("day"))))).scalar()
    return days.where("contacts > 0").select(id_string("contact_id").alias("contact_id"), F.col("day").alias("date_create_contact"), "deals",
                                             "first_deal_time", F.coalesce(F.col("day") < seen, F.lit(False)).alias("day_over"))


def contact_follow_up_stream(spark: SparkSession, contacts_path: str, deals_path: str, store_root: str, checkpoint_path: str,
                             rules: FunnelRules = DEFAULT_RULES) -> StreamingQuery:
    """Take in all files that have arrived since the last start, and keep table ``contact_follow_ups`` of the store up to date."""
    contacts, deals = (spark.readStream.schema(RAW_SCHEMAS[name]).parquet(path)
                       for name, path in (("crm_contacts", contacts_path), ("crm_deals", deals_path)))

    def publish(batch: DataFrame, batch_id: int) -> None:
        run = TableStore(batch.sparkSession, store_root).begin()
        run.write("follow_up_days", batch)
        run.write(FOLLOW_UPS, contact_follow_ups(run.read("follow_up_days")))
        run.commit()

    writer = follow_up_days(contacts, deals, rules).writeStream.outputMode("complete").option("checkpointLocation", checkpoint_path)
    return writer.foreachBatch(publish).trigger(availableNow=True).start()


def contacts_to_call(store: TableStore) -> DataFrame:
    """Contacts that got no deal on a day that is over."""
    return store.read(FOLLOW_UPS).where("deals = 0 AND day_over").select("contact_id", "date_create_contact")


CONTACT_FOLLOW_UPS_SQL = f"""
WITH contacts AS (
    SELECT DISTINCT contact_id, make_timestamp(epoch_us(date_create))::DATE AS day FROM crm_contacts
), deals AS (
    SELECT contact_id, make_timestamp(epoch_us(date_create))::DATE AS day, date_create FROM crm_deals
    WHERE category_id IN (0, 17) AND source_id != 'UC_YPDXY6' AND NOT regexp_matches(title, '{DEFAULT_RULES.test_title_pattern}')
)
SELECT contact_id::VARCHAR AS contact_id, day AS date_create_contact, count(date_create) AS deals, min(date_create) AS first_deal_time
FROM contacts LEFT JOIN deals USING (contact_id, day) GROUP BY contact_id, day
"""
