"""Cutting lineage with tables and reliable checkpoints in the session's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame


def stored(frame: DataFrame) -> DataFrame:
    """Compute a frame once and keep it in the session's checkpoint folder.

    The folder is the one of spark.checkpoint.dir. Where a session has none, a
    folder inside its warehouse is used, which all executors share as well.
    """
    context = frame.sparkSession.sparkContext
    if not context.getCheckpointDir():
        warehouse = frame.sparkSession.conf.get("spark.sql.warehouse.dir")
        context.setCheckpointDir(f"{warehouse.rstrip('/')}/checkpoints")
    return frame.checkpoint()


def written(frame: DataFrame) -> DataFrame:
    """Compute a frame once and keep it as a Parquet table in the session's checkpoint folder, or its warehouse.

    Takes less room than a checkpoint where values repeat, and later steps read only the columns they need.
    """
    spark = frame.sparkSession
    shared = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.sql.warehouse.dir")
    place = f"{shared.rstrip('/')}/table-{uuid.uuid4().hex}"
    frame.write.parquet(place)
    return spark.read.schema(frame.schema).parquet(place)
