"""Daily summaries kept up to date while export rows arrive as streams.

Both streams aggregate without a watermark: late rows (rows of an earlier
day that arrive after later days) must still count in their own day, and
the state is one row per day (per pipeline and stage), bounded by the
calendar rather than by the data. Files are taken oldest first; by default
each micro-batch takes every file that has arrived, and ``files_per_trigger``
caps that for smoother batches. Each micro-batch emits the complete
result, which is written as a new run of a ``TableStore`` and then committed:
readers see the old result or the new one, never a part, and a replayed
batch is harmless. The checkpoint keeps source offsets and state, so a
restart neither loses nor double counts rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from leadflow.functions.columns import FIXED, from_fixed, id_string, micros_to_currency, to_fixed, utc_date
from leadflow.plans.staging import campaign_descriptors
from leadflow.rules import DEFAULT_RULES, FunnelRules
from leadflow.schemas import RAW_SCHEMAS
from leadflow.sources.sinks import TableStore


def _publish(root: str, name: str, select):
    def write(batch: DataFrame, batch_id: int) -> None:
        run = TableStore(batch.sparkSession, root).begin()
        run.write(name, select(batch))
        run.commit()
    return write


def _source(spark: SparkSession, path: str, name: str, files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(RAW_SCHEMAS[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def ad_cost_daily_stream(
    spark: SparkSession,
    google_stats_path: str,
    meta_insights_path: str,
    google_campaigns: DataFrame,
    store_root: str,
    checkpoint_path: str,
    rules: FunnelRules = DEFAULT_RULES,
    available_now: bool = True,
    files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the stream that keeps daily Google, Meta and total cost as table ``ad_cost_daily`` of the store.

    Google rows count only for campaigns described in the static
    ``google_campaigns`` lookup (a stream-static join).
    """
    described = campaign_descriptors(google_campaigns).select("campaign_id")
    google = _source(spark, google_stats_path, "google_campaign_stats", files_per_trigger).join(
        described, "campaign_id", "inner"
    ).select(F.col("segments_date").alias("date"), to_fixed(micros_to_currency("metrics_cost_micros")).alias("_g"),
             F.lit(None).cast(FIXED).alias("_m"))
    meta = _source(spark, meta_insights_path, "meta_insights", files_per_trigger).select(
        F.col("metric_date").alias("date"), F.lit(None).cast(FIXED).alias("_g"),
        to_fixed(F.coalesce(F.col("spend"), F.lit(0.0))).alias("_m"),
    )
    sums = google.unionByName(meta).groupBy("date").agg(F.sum("_g").alias("_g"), F.sum("_m").alias("_m"))

    def finish(batch: DataFrame) -> DataFrame:
        g = F.coalesce(from_fixed("_g"), F.lit(0.0))
        m = F.coalesce(from_fixed("_m"), F.lit(0.0))
        return batch.select("date", g.alias("google_cost"), m.alias("meta_cost"), (g + m).alias("total_cost"))

    writer = sums.writeStream.outputMode("complete").option("checkpointLocation", checkpoint_path).foreachBatch(
        _publish(store_root, "ad_cost_daily", finish)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def stage_changes_daily_stream(
    spark: SparkSession,
    stage_history_path: str,
    store_root: str,
    checkpoint_path: str,
    available_now: bool = True,
    files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the stream that keeps stage changes per day, pipeline and stage as table ``stage_changes_daily`` of the store."""
    changes = _source(spark, stage_history_path, "crm_stage_history", files_per_trigger).select(
        utc_date("created_time").alias("created_time_stage_id"),
        id_string("pipeline_id").alias("funnel_id"),
        F.col("stage_id").alias("stage_id_history"),
    ).groupBy("created_time_stage_id", "funnel_id", "stage_id_history").agg(F.count(F.lit(1)).alias("changes"))
    writer = changes.writeStream.outputMode("complete").option("checkpointLocation", checkpoint_path).foreachBatch(
        _publish(store_root, "stage_changes_daily", lambda b: b)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
