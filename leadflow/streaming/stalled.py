"""Deals that stand still, reported while the stage-change log arrives as a stream.

Changes of a deal that follow each other within a week form a session. Spark keeps the sessions as the
stream's state and joins them when a late change fills a gap. A stall is the time after a session:
up to the deal's next one or, once the log has moved on for more than a week, up to now. Every micro-batch
publishes all stalls anew in one commit, so a late change withdraws or corrects a report, and neither a
restart nor a replayed batch loses or repeats one. With very many deals, keep the state in RocksDB
(``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from leadflow.functions.columns import id_string, utc_date
from leadflow.plans.history import latest_change
from leadflow.rules import DEFAULT_RULES, FunnelRules
from leadflow.schemas import RAW_SCHEMAS
from leadflow.sources.sinks import TableStore

STALLS = "stalled_deals"
STALL_HOURS = 7 * 24


def change_sessions(crm_stage_history: DataFrame) -> DataFrame:
    """A deal's changes in sessions without a gap of more than a week: the first time and the last change of each."""
    gap = F.session_window("created_time", f"{STALL_HOURS} hours 1 microsecond")  # exactly a week is no gap
    return crm_stage_history.groupBy("deal_id", gap.alias("session")).agg(F.min("created_time").alias("begins"), latest_change().alias("last"))


def stalls(sessions: DataFrame, rules: FunnelRules = DEFAULT_RULES) -> DataFrame:
    """The stalls between a deal's sessions, and after its last one if the whole log has gone on for a week since."""
    log_time = sessions.agg(F.max("last.created_time")).scalar()
    moved_on = F.lead("begins").over(Window.partitionBy("deal_id").orderBy("begins"))  # a deal has at most one session a week
    decided = F.coalesce(F.col("last.stage_id").rlike(f"^(C[0-9]+:)?({rules.won_stage}|{rules.lost_stage})$"), F.lit(False))
    waited = log_time > F.col("last.created_time") + F.expr(f"INTERVAL '{STALL_HOURS}' HOUR")
    found = sessions.withColumn("moved_on", moved_on).where(~decided & (F.col("moved_on").isNotNull() | waited))
    return found.select(id_string("deal_id").alias("deal_id"), id_string("last.pipeline_id").alias("funnel_id"),
                        F.col("last.stage_id").alias("stage_id_history"), utc_date("last.created_time").alias("stalled_since"),
                        utc_date("moved_on").alias("moved_on"))


def stalled_deals_stream(spark: SparkSession, stage_history_path: str, store_root: str, checkpoint_path: str,
                         rules: FunnelRules = DEFAULT_RULES) -> StreamingQuery:
    """Take in all log files that have arrived since the last start, and keep table ``stalled_deals`` of the store up to date."""
    log = spark.readStream.schema(RAW_SCHEMAS["crm_stage_history"]).parquet(stage_history_path)

    def publish(batch: DataFrame, batch_id: int) -> None:
        run = TableStore(batch.sparkSession, store_root).begin()
        run.write("change_sessions", batch.select("deal_id", "begins", "last"))
        run.write(STALLS, stalls(run.read("change_sessions"), rules))
        run.commit()

    writer = change_sessions(log).writeStream.outputMode("complete").option("checkpointLocation", checkpoint_path)
    return writer.foreachBatch(publish).trigger(availableNow=True).start()


STALLED_DEALS_SQL = """
WITH changes AS (
    SELECT * FROM crm_stage_history
    QUALIFY row_number() OVER (PARTITION BY deal_id, created_time ORDER BY pipeline_id DESC, stage_id DESC NULLS LAST) = 1
), followed AS (
    SELECT *, lead(created_time) OVER (PARTITION BY deal_id ORDER BY created_time) AS next FROM changes
)
SELECT deal_id::VARCHAR AS deal_id, pipeline_id::VARCHAR AS funnel_id, stage_id AS stage_id_history,
       make_timestamp(epoch_us(created_time))::DATE AS stalled_since, make_timestamp(epoch_us(next))::DATE AS moved_on
FROM followed
WHERE epoch_us(coalesce(next, (SELECT max(created_time) FROM crm_stage_history))) - epoch_us(created_time) > 7 * 86400000000
  AND NOT coalesce(regexp_full_match(stage_id, '(C[0-9]+:)?(WON|LOSE)'), false)
"""
