"""Reviews per product and week of event time on the live stream.

A message's event time counts if it lies within ``FAR_SECONDS`` of its broker
time. So the watermark, which follows the event times, can't run ahead of
messages still to come: it trails them by twice that distance and
``DISORDER_SECONDS`` for messages that arrive out of order. Weeks are written
once, when it has passed their end, and leave the state. Messages with far-off
event times go to a table of their own instead of moving the watermark.
"""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from revsense.functions import is_negative_standin
from revsense.operators import messages as msg
from revsense.operators.windows import FAR_SECONDS, WEEK, WEEK_SECONDS
from revsense.streaming.copies import drop_copies

DISORDER_SECONDS = 24 * 3600
WATERMARK = f"{2 * FAR_SECONDS + DISORDER_SECONDS} seconds"

WEEKS = T.StructType(
    [
        T.StructField("product_id", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("reviews", T.LongType()),
        T.StructField("negative_count", T.LongType()),
    ]
)
SET_ASIDE = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("broker_ts", T.TimestampType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("event_time", T.DoubleType()),
        T.StructField("is_neg", T.IntegerType()),
    ]
)


def _dated(envelopes: DataFrame) -> DataFrame:
    parsed = msg.parse_envelopes(envelopes)
    rows = parsed.where(msg.is_valid(parsed) & F.col("event_time").isNotNull())
    columns = ["topic", "partition", "offset", "broker_ts", "product_id", "event_time"]
    return rows.select(*columns, is_negative_standin(F.col("review")).alias("is_neg"))


def _is_near() -> Column:
    lag = F.unix_micros("broker_ts").cast("double") / F.lit(1e6) - F.col("event_time")
    return F.abs(lag) <= F.lit(float(FAR_SECONDS))


def start_week_stream(envelopes: DataFrame, root: str, trigger: dict | None = None) -> StreamingQuery:
    """Append each product's weeks to ``weeks`` under ``root`` once they are closed.

    Copies are known by their key and event time, which leave the state with
    the watermark; a copy that comes later is late itself.
    """
    rows = (
        _dated(envelopes)
        .where(_is_near())
        .withColumn("event_ts", F.timestamp_seconds("event_time"))
        .withWatermark("event_ts", WATERMARK)
        .dropDuplicates([*msg.MESSAGE_KEY, "event_ts"])
    )
    counts = rows.groupBy("product_id", F.window("event_ts", WEEK).alias("w")).agg(
        F.count(F.lit(1)).alias("reviews"), F.sum("is_neg").cast("long").alias("negative_count")
    )
    weeks = counts.select("product_id", F.col("w.start").alias("window_start"), "reviews", "negative_count")
    return _append(weeks, root, "weeks", trigger)


def start_week_streams(envelopes: DataFrame, root: str, trigger: dict | None = None) -> list[StreamingQuery]:
    """The stream of weeks, and one that sets messages with far-off event times aside."""
    far = drop_copies(_dated(envelopes).where(~_is_near())).select(*SET_ASIDE.names)
    return [start_week_stream(envelopes, root, trigger), _append(far, root, "set-aside", trigger)]


def _append(rows: DataFrame, root: str, table: str, trigger: dict | None) -> StreamingQuery:
    return (
        rows.writeStream.format("parquet")
        .option("path", os.path.join(root, table))
        .option("checkpointLocation", os.path.join(root, "checkpoint", table))
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def closed_weeks(spark: SparkSession, root: str) -> DataFrame:
    """The weeks written so far, with their negative rate."""
    weeks = spark.read.schema(WEEKS).parquet(os.path.join(root, "weeks"))
    return weeks.withColumn("negative_rate", F.col("negative_count").cast("double") / F.col("reviews").cast("double"))


def open_weeks(spark: SparkSession, root: str) -> DataFrame:
    """The weeks that the stream still counts, read from the state in its checkpoint."""
    state = spark.read.format("statestore").load(os.path.join(root, "checkpoint", "weeks"))
    return state.select(
        "key.product_id",
        F.col("key.window.start").alias("window_start"),
        F.col("value.count").alias("reviews"),
        F.col("value.sum").alias("negative_count"),
    )


def all_weeks(spark: SparkSession, root: str, newest: datetime | None) -> DataFrame:
    """Every counted week, and per product a row without a week for the messages set aside.

    A week is ``closed`` if ``newest``, the latest broker time of the topic, is
    at least ``FAR_SECONDS`` after its end: no message for it can come.
    """
    end = F.unix_seconds("window_start") + F.lit(WEEK_SECONDS + FAR_SECONDS)
    weeks = closed_weeks(spark, root).select(*WEEKS.names).union(open_weeks(spark, root))
    weeks = weeks.withColumn("closed", F.timestamp_seconds(end) <= F.lit(newest).cast("timestamp"))
    aside = spark.read.schema(SET_ASIDE).parquet(os.path.join(root, "set-aside")).groupBy("product_id")
    aside = aside.agg(F.count("*").alias("reviews"), F.sum("is_neg").cast("long").alias("negative_count"))
    return weeks.unionByName(aside, allowMissingColumns=True)
