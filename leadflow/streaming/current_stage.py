"""The current stage of every deal, kept up to date while the stage-change log arrives as a stream.

The stream's state is one row per deal: its latest change and how many changes
it had. Each micro-batch stores only the deals it touched, as a new run of a
``TableStore``. A deal's count grows with every update, so its row with the
largest count is the current one, and a replayed batch is harmless. With very
many deals, keep the state in RocksDB (``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from leadflow.functions.columns import id_string, utc_date
from leadflow.plans.history import latest_change
from leadflow.schemas import RAW_SCHEMAS
from leadflow.sources.sinks import TableStore

UPDATES = "deal_stage_updates"


def deal_current_stage_stream(spark: SparkSession, stage_history_path: str, store_root: str,
                              checkpoint_path: str) -> StreamingQuery:
    """Take in all log files that have arrived since the last start; late rows never replace a later change."""
    log = spark.readStream.schema(RAW_SCHEMAS["crm_stage_history"]).parquet(stage_history_path)
    deals = log.groupBy("deal_id").agg(F.count(F.lit(1)).alias("changes"), latest_change().alias("latest"))

    def store(batch: DataFrame, batch_id: int) -> None:
        run = TableStore(batch.sparkSession, store_root).begin()
        run.write(UPDATES, batch)
        run.commit()

    writer = deals.writeStream.outputMode("update").option("checkpointLocation", checkpoint_path).foreachBatch(store)
    return writer.trigger(availableNow=True).start()


def deal_current_stage(store: TableStore) -> DataFrame:
    """One row per deal from the stored updates: its latest change and the number of its log rows."""
    deals = store.history(UPDATES).groupBy("deal_id").agg(F.max(F.struct("changes", "latest")).alias("deal"))
    return deals.select(
        id_string("deal_id").alias("deal_id"), id_string("deal.latest.pipeline_id").alias("funnel_id"),
        F.col("deal.latest.stage_id").alias("stage_id_history"),
        utc_date("deal.latest.created_time").alias("created_time_stage_id"), F.col("deal.changes").alias("changes"))


DEAL_CURRENT_STAGE_SQL = """
SELECT deal_id::VARCHAR AS deal_id, pipeline_id::VARCHAR AS funnel_id, stage_id AS stage_id_history,
       make_timestamp(epoch_us(created_time))::DATE AS created_time_stage_id, count(*) OVER (PARTITION BY deal_id) AS changes
FROM crm_stage_history
QUALIFY row_number() OVER (PARTITION BY deal_id ORDER BY created_time DESC, pipeline_id DESC, stage_id DESC) = 1
"""
