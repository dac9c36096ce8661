"""Decode review-topic envelopes into typed reviews, and quarantine the rest.

A message is named by (topic, partition, offset); an archive that holds a
message twice holds exact copies, so copies are removed on that key. A
producer re-send has a new offset and is a message of its own.

Decoding applies the fixed three-field message schema:

* the value is read as UTF-8, invalid bytes becoming U+FFFD;
* it must be one well-formed JSON object, else the message is malformed;
* field names match exactly (``Product_ID`` is not ``product_id``);
* a number or nested value in a string field becomes its compact JSON text;
* ``timestamp`` is a double, NULL when missing or not a JSON number.

A message is valid when both ``product_id`` and ``review`` are present;
empty and white-space reviews are valid and nothing is trimmed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revsense import schemas
from revsense.functions.text import is_negative_standin
from revsense.operators.partitioning import spread_small
from revsense.sources.topic import TOPIC

MESSAGE_KEY = ["topic", "partition", "offset"]

REASON_MALFORMED = "malformed"
REASON_NO_PRODUCT = "missing_product_id"
REASON_NO_REVIEW = "missing_review"
STATUS_VALID = "valid"


def _value_text(value: Column) -> Column:
    return F.make_valid_utf8(value.cast("string"))


def _parsed(text: Column) -> Column:
    """The items of an array that holds ``text`` and one empty object; null if that isn't well-formed JSON.

    There are two of them, the first not null, exactly when ``text`` is one
    object. So one parse gives the fields and checks the form. Of a name that
    stands twice in an object, the last value counts.
    """
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    return F.from_json(F.concat(F.lit("["), text, F.lit(",{}]")), T.ArrayType(schemas.MESSAGE), strict)


def spread_for_parsing(envelopes: DataFrame) -> DataFrame:
    """Spread a batch input that has fewer splits than the cluster has cores.

    JSON decoding is the costliest step per message; see
    :func:`revsense.operators.partitioning.spread_small`.
    """
    return spread_small(envelopes)


def parse_envelopes(envelopes: DataFrame, topic: str = TOPIC) -> DataFrame:
    """Add the decoded fields to every envelope of ``topic``.

    Output: topic, partition, offset, broker_ts, key, value, malformed,
    product_id, review, event_time. Works on batch and streaming frames.
    The payload is parsed once per message: a generator takes the result
    apart, which keeps the optimizer from re-parsing the JSON for each field.
    """
    parsed = envelopes.where(F.col("topic") == F.lit(topic)).select(
        "topic",
        "partition",
        "offset",
        F.col("timestamp").alias("broker_ts"),
        "key",
        "value",
        F.explode(F.array(_parsed(_value_text(F.col("value"))))).alias("items"),
    )
    message = F.when(F.size("items") == 2, F.get("items", F.lit(0)))
    fields = parsed.withColumn("message", message)
    ts = F.col("message.timestamp")
    return fields.select(
        "topic",
        "partition",
        "offset",
        "broker_ts",
        "key",
        "value",
        F.col("message").isNull().alias("malformed"),
        "message.product_id",
        "message.review",
        F.when(F.abs(ts) != F.lit(float("inf")), ts).alias("event_time"),
    )


def is_valid(df: DataFrame) -> Column:
    return df["product_id"].isNotNull() & df["review"].isNotNull()


def dedupe_messages(df: DataFrame) -> DataFrame:
    """Keep one row per (topic, partition, offset).

    Archive copies are exact, so any survivor is right. Select only the
    needed columns before calling this: the shuffle carries whatever is
    left in the frame.
    """
    return df.dropDuplicates(MESSAGE_KEY)


def valid_messages(envelopes: DataFrame, *, with_text: bool = True, topic: str = TOPIC) -> DataFrame:
    """Distinct valid messages with the keyword scorer's ``is_neg`` flag.

    Columns: partition, offset, broker_ts, product_id, [review,] event_time,
    is_neg. ``is_neg`` is computed before the copies are dropped so that a
    job that needs no text shuffles no text.
    """
    parsed = parse_envelopes(envelopes, topic)
    cols = ["topic", "partition", "offset", "broker_ts", "product_id"]
    if with_text:
        cols.append("review")
    cols += ["event_time", is_negative_standin(F.col("review")).alias("is_neg")]
    out = dedupe_messages(parsed.where(is_valid(parsed)).select(*cols))
    return out.drop("topic")


def decode_review_messages(envelopes: DataFrame, topic: str = TOPIC) -> DataFrame:
    """Typed rows of the valid messages, one per message.

    Columns: partition, offset, broker_ts, product_id, review, event_time.
    """
    parsed = parse_envelopes(envelopes, topic)
    kept = parsed.where(is_valid(parsed)).select(
        "topic", "partition", "offset", "broker_ts", "product_id", "review", "event_time"
    )
    return dedupe_messages(kept).drop("topic")


def rejection_reason(df: DataFrame) -> Column:
    return (
        F.when(df["malformed"], F.lit(REASON_MALFORMED))
        .when(df["product_id"].isNull(), F.lit(REASON_NO_PRODUCT))
        .when(df["review"].isNull(), F.lit(REASON_NO_REVIEW))
    )


def invalid_review_messages(envelopes: DataFrame, topic: str = TOPIC) -> DataFrame:
    """Every distinct message that decoding drops, with the reason.

    Columns: partition, offset, broker_ts, value (raw bytes), reason, which
    is 'malformed', else 'missing_product_id', else 'missing_review'.
    Together with :func:`decode_review_messages` this covers each message
    exactly once.
    """
    parsed = parse_envelopes(envelopes, topic)
    rejected = parsed.where(~is_valid(parsed)).select(
        "topic", "partition", "offset", "broker_ts", "value", rejection_reason(parsed).alias("reason")
    )
    return dedupe_messages(rejected).drop("topic")


def daily_message_quality(envelopes: DataFrame, topic: str = TOPIC) -> DataFrame:
    """Distinct messages per UTC day of broker time and decoding outcome.

    Columns: day_start, status ('valid' or the rejection reason), messages,
    share (of that day's distinct messages). The live job drops invalid
    messages without a trace; this is the series that shows when a producer
    starts sending bad payloads. Only the message key, broker time and
    outcome are shuffled to remove copies, the counts are partial per task,
    and the share is a window over the few outcome rows of each day.
    """
    parsed = parse_envelopes(envelopes, topic)
    status = F.coalesce(rejection_reason(parsed), F.lit(STATUS_VALID))
    rows = dedupe_messages(parsed.select(*MESSAGE_KEY, "broker_ts", status.alias("status")))
    g = rows.groupBy(F.window("broker_ts", "1 day").alias("d"), "status").agg(F.count(F.lit(1)).alias("messages"))
    per_day = Window.partitionBy("day_start")
    return g.select(F.col("d.start").alias("day_start"), "status", "messages").withColumn(
        "share", F.col("messages").cast("double") / F.sum("messages").over(per_day).cast("double")
    )
