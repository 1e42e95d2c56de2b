"""Every state that a deal has had, kept export by export, so that earlier reports can be repeated.

A deal's present state is one row of table ``present_deals``; its earlier ones are kept in parts of table
``past_deals``, one part per export, and never read again by a merge. Both become visible in one commit.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.functions.columns import id_string
from leadflow.sources.sinks import TableStore

PRESENT, PAST = "present_deals", "past_deals"


def merge_export(spark: SparkSession, root: str, day: date, states: DataFrame) -> None:
    """Merge a full export of deals, as of ``day``, into the versions stored under ``root``.

    ``states`` has one row per deal: id, category_id and stage_id. A deal whose pipeline or stage differs from its present
    version's gets a new one; NULL equals NULL. A deal that the export lacks keeps its version. Exports are merged in
    order of their days; one of an earlier day is an error, and the latest merged again changes nothing.
    """
    store = TableStore(spark, root)
    run = store.begin()
    new = states.select("id", F.struct("category_id", "stage_id").alias("state"))
    if store.is_empty():
        run.write(PRESENT, new.select("id", "state", F.lit(day).alias("valid_from"), F.lit(day).alias("merged")))
        run.commit()
        return
    latest, present = last_merged(spark, root), store.read(PRESENT)
    if latest and latest > day:
        raise ValueError(f"the export of {latest} is merged already, so that of {day} comes too late")
    changed = F.col("new.id").isNotNull() & (F.col("old.id").isNull() | ~F.col("old.state").eqNullSafe(F.col("new.state")))
    both = present.alias("old").join(new.alias("new"), F.col("old.id") == F.col("new.id"), "full")
    merged = both.select(
        F.coalesce("old.id", "new.id").alias("id"), F.when(changed, F.col("new.state")).otherwise(F.col("old.state")).alias("state"),
        F.when(changed, F.lit(day)).otherwise(F.col("old.valid_from")).alias("valid_from"), F.lit(day).alias("merged"),
        F.when(changed & (F.col("old.valid_from") < day), F.struct("old.state", "old.valid_from")).alias("past"))
    run.write("merge", merged)
    merged = run.read("merge")
    run.write(PRESENT, merged.drop("past"))
    run.write(PAST, merged.where("past IS NOT NULL").select("id", "past.state", "past.valid_from", F.lit(day).alias("valid_to")))
    run.commit()


def last_merged(spark: SparkSession, root: str) -> date | None:
    """Day of the latest export merged under ``root``."""
    store = TableStore(spark, root)
    return None if store.is_empty() else store.read(PRESENT).agg(F.max("merged")).first()[0]


def deal_versions(spark: SparkSession, root: str) -> DataFrame:
    """All stored versions: one row per deal and version. ``valid_to`` is NULL for the present one."""
    store = TableStore(spark, root)
    versions = store.read(PRESENT).select("id", "state", "valid_from", F.lit(None).cast("date").alias("valid_to"))
    if store.commits().where(F.col("table_name") == PAST).count():
        versions = versions.unionByName(store.history(PAST))
    return versions.select(id_string("id").alias("deal_id"), id_string("state.category_id").alias("funnel_id"), "state.stage_id",
                           "valid_from", "valid_to")
