"""Checks of the stored counters, and counts without the producers' mistakes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revsense.functions import ascii_lower, is_negative_standin, strip_py_whitespace
from revsense.operators import messages as msg
from revsense.operators.prefix import time_bucket

# A producer repeats a message within this time.
RESEND_SECONDS = 10


def reconcile_stats(stats: DataFrame, history: DataFrame) -> DataFrame:
    """Per product in either table, the reviews that the history holds beyond the stored counters.

    Counters may exceed the history, as they also cover older reviews. One
    aggregation over both tables together, partial per task, serves every
    product, however many reviews it has.
    """
    positive = F.coalesce(F.col("sentiment") == F.lit("positive"), F.lit(False)).cast("long")
    zero = F.lit(0).cast("long")
    rows = stats.select(
        "product_id",
        F.col("positive_count").alias("stats_positive"),
        F.col("negative_count").alias("stats_negative"),
        zero.alias("history_positive"),
        zero.alias("history_negative"),
    ).union(history.select("product_id", zero, zero, positive, 1 - positive))
    sums = rows.groupBy("product_id").agg(*[F.coalesce(F.sum(c), zero).alias(c) for c in rows.columns[1:]])
    missing = [
        F.greatest(F.col(f"history_{side}") - F.col(f"stats_{side}"), zero).alias(f"missing_{side}")
        for side in ("positive", "negative")
    ]
    return sums.select("*", *missing).withColumn(
        "consistent", (F.col("missing_positive") == 0) & (F.col("missing_negative") == 0)
    )


def mark_resends(envelopes: DataFrame, seconds: int = RESEND_SECONDS) -> DataFrame:
    """Distinct valid messages with ``resend``: whether an equal one came at most ``seconds`` before.

    Columns: partition, offset, broker_ts, product_id, is_neg, resend. Equal
    messages have the same key and value. They are compared within slices of
    time, and each message also stands in the slice after its own, so a value
    that is sent all the time is spread over many groups.
    """
    parsed = msg.parse_envelopes(envelopes)
    sent = F.struct(F.xxhash64("key"), F.xxhash64("value"), F.length("value"))
    valid = parsed.where(msg.is_valid(parsed)).select(
        *msg.MESSAGE_KEY, "broker_ts", "product_id", is_negative_standin(F.col("review")).alias("is_neg"), sent.alias("sent")
    )
    slices = time_bucket(F.col("broker_ts"), seconds)
    placed = msg.dedupe_messages(valid).select(
        "*", F.posexplode(F.array(slices, slices + 1)).alias("later", "slice")
    )
    order = Window.partitionBy("sent", "slice").orderBy("broker_ts", "partition", "offset")
    gap = F.unix_micros("broker_ts") - F.unix_micros(F.lag("broker_ts").over(order))
    marked = placed.withColumn("resend", F.coalesce(gap <= F.lit(seconds * 1_000_000), F.lit(False)))
    return marked.where("later = 0").select("partition", "offset", "broker_ts", "product_id", "is_neg", "resend")


def product_spellings(marked: DataFrame) -> DataFrame:
    """Every spelling of a product id with the one that stands for its product, and its counts.

    Spellings of one product differ only in outer white space and the case of
    ASCII letters. The one with the most messages that are no re-sends stands
    for all, the smallest on a tie. Columns: spelling, product_id, kept,
    negative, resends.
    """
    kept = (~F.col("resend")).cast("long")
    counts = marked.groupBy(F.col("product_id").alias("spelling")).agg(
        F.sum(kept).alias("kept"),
        F.sum(kept * F.col("is_neg")).alias("negative"),
        F.sum(1 - kept).alias("resends"),
    )
    counts = counts.withColumn("name", ascii_lower(strip_py_whitespace(F.col("spelling"))))
    best = Window.partitionBy("name").orderBy(F.col("kept").desc(), F.col("spelling").asc())
    return counts.select("spelling", F.first("spelling").over(best).alias("product_id"), "kept", "negative", "resends")


def corrected_counts(spellings: DataFrame) -> DataFrame:
    """True review counts per product, with the number of its spellings and of re-sends left out."""
    return spellings.groupBy("product_id").agg(
        F.count("*").alias("spellings"),
        F.sum("kept").alias("total_reviews"),
        (F.sum("kept") - F.sum("negative")).alias("positive_count"),
        F.sum("negative").alias("negative_count"),
        F.sum("resends").alias("resends"),
    )
