"""Encoding reviews as topic messages and publishing them keyed by product.

A message is ``key`` = product id as UTF-8 and ``value`` = a UTF-8 JSON
object with exactly ``product_id``, ``review`` and ``timestamp`` (epoch
seconds, or null). Keying by product sends every message of a product to
one topic partition, which is what keeps a product's reviews in order for
the consumers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revsense.functions import strip_py_whitespace
from revsense.sources.topic import TOPIC


def epoch_seconds(ts: Column) -> Column:
    """A TIMESTAMP as epoch seconds, exact to the microsecond (DECIMAL(20,6))."""
    return (F.unix_micros(ts).cast("decimal(20,0)") / F.lit(1_000_000)).cast("decimal(20,6)")


def encode_messages(product_id: Column, review: Column, timestamp: Column) -> list[Column]:
    """``key`` and ``value`` columns of a review message; a NULL timestamp is written as null."""
    payload = F.struct(product_id.alias("product_id"), review.alias("review"), timestamp.alias("timestamp"))
    return [
        F.encode(product_id, "UTF-8").alias("key"),
        F.encode(F.to_json(payload, {"ignoreNullFields": "false"}), "UTF-8").alias("value"),
    ]


def clean_form_submissions(subs: DataFrame) -> DataFrame:
    """Strip surrounding Unicode white space from form reviews and drop the blank ones."""
    stripped = subs.select(
        "submission_id", "product_id", strip_py_whitespace(F.col("review")).alias("review"), "submitted_at"
    )
    return stripped.where(F.length("review") > 0)


def form_messages(subs: DataFrame) -> DataFrame:
    """One message per non-blank submission: submission_id, key, value."""
    clean = clean_form_submissions(subs)
    return clean.select(
        "submission_id",
        *encode_messages(F.col("product_id"), F.col("review"), epoch_seconds(F.col("submitted_at"))),
        "product_id",
        F.col("submitted_at").alias("_order"),
    )


def history_messages(history: DataFrame) -> DataFrame:
    """One message per stored review, text as stored, with its stored time: id, key, value."""
    return history.select(
        "id",
        *encode_messages(F.col("product_id"), F.col("review"), epoch_seconds(F.col("timestamp"))),
        "product_id",
        F.col("id").alias("_order"),
    )


def rekeyed_messages(decoded: DataFrame) -> DataFrame:
    """Valid decoded messages re-encoded and keyed by product: partition, offset, key, value."""
    return decoded.select(
        "partition",
        "offset",
        *encode_messages(F.col("product_id"), F.col("review"), F.col("event_time")),
        "product_id",
        F.struct("broker_ts", "partition", "offset").alias("_order"),
    )


def in_publish_order(messages: DataFrame, partitions: int | None = None) -> DataFrame:
    """Messages grouped by product, each product's messages in ``_order``.

    A topic partition is a sequential log, so a product's messages must be
    sent by one writer in order; products spread over the writers by hash.
    """
    by_product = messages.repartition(partitions, "product_id") if partitions else messages.repartition("product_id")
    return by_product.sortWithinPartitions("product_id", "_order")


def publish(messages: DataFrame, *, topic: str = TOPIC, bootstrap_servers: str | None = None,
            archive_path: str | None = None, partitions: int | None = None) -> None:
    """Send messages to Kafka, or append them to a topic archive on files.

    Input columns: key, value, product_id, _order and any others. The archive
    has the columns of a topic reader, with offsets that rise in the order of
    sending, and keeps the others in the column ``source``.
    """
    ordered = in_publish_order(messages, partitions)
    if bootstrap_servers:
        (
            ordered.select("key", "value", F.lit(topic).alias("topic"))
            .write.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .save()
        )
        return
    if archive_path is None:
        raise ValueError("either bootstrap_servers or archive_path is required")
    others = [c for c in messages.columns if c not in ("key", "value", "_order")]
    ordered.select(
        "key",
        "value",
        F.lit(topic).alias("topic"),
        F.spark_partition_id().alias("partition"),
        # The lower 33 bits count the rows of a partition.
        F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)).alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
        F.struct(*others).alias("source"),
    ).write.mode("errorifexists").parquet(archive_path)
