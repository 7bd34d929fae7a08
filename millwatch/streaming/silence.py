"""Alarms for machines that fell silent, kept up to date as readings arrive.

A gap shows only once its tag reports again.  An alarm must come without that
reading, so it compares each tag's newest time with the newest time of the
whole fleet.  The newest times are the stream's only state, one per tag.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millwatch.functions.columns import MICROS_PER_SECOND, epoch_us, from_epoch_us, micros_to_seconds
from millwatch.model import DEFAULT_THRESHOLDS
from millwatch.sources import layers

ALARMS_SCHEMA = "tag string, last_time timestamp, alarm_time timestamp, silent_seconds double"


def standing_alarms(newest: DataFrame, gap_seconds: float = DEFAULT_THRESHOLDS.gap_seconds) -> DataFrame:
    """``tag, last_time, alarm_time, silent_seconds`` of the tags silent for longer than ``gap_seconds``.

    ``newest`` holds ``tag, last_us`` for every tag.
    """
    gap_us = int(gap_seconds * MICROS_PER_SECOND)
    now = newest.agg(F.max("last_us").alias("now"))
    silent = newest.crossJoin(F.broadcast(now)).where(F.col("now") - F.col("last_us") > gap_us)  # one row is joined
    return silent.select(
        "tag", from_epoch_us("last_us").alias("last_time"), from_epoch_us(F.col("last_us") + gap_us).alias("alarm_time"),
        micros_to_seconds(F.col("now") - F.col("last_us")).alias("silent_seconds"),
    )


def silence_alarms(
    spark: SparkSession, stream: DataFrame, table_dir: str, checkpoint: str, gap_seconds: float = DEFAULT_THRESHOLDS.gap_seconds
) -> StreamingQuery:
    """Publishes the alarms that stand after every micro-batch as a new version of ``table_dir``.

    A tag's alarm appears with the first reading of any other tag that shows it
    to be silent, and is gone from the version after a reading ends the silence.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        layers.write_snapshot(spark, standing_alarms(batch, gap_seconds), table_dir)
        batch.unpersist()

    newest = stream.groupBy("tag").agg(F.max(epoch_us("time")).alias("last_us"))
    return newest.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).trigger(availableNow=True).foreachBatch(publish).start()
