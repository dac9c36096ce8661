"""Explicit schemas of every stored table and of the review message.

Tables are always read with these schemas, never by inference, so a job
fails fast on a changed layout and pays no extra pass over the data.
"""

from __future__ import annotations

from pyspark.sql import types as T

# One message of the review topic as a stream reader receives it (the
# standard Kafka source envelope).
ENVELOPE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# The JSON payload of a review message: product, review text and the
# client's event time in epoch seconds.
MESSAGE = T.StructType(
    [
        T.StructField("product_id", T.StringType()),
        T.StructField("review", T.StringType()),
        T.StructField("timestamp", T.DoubleType()),
    ]
)

REVIEW_HISTORY = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("review", T.StringType()),
        T.StructField("sentiment", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

PRODUCT_STATS = T.StructType(
    [
        T.StructField("product_id", T.StringType()),
        T.StructField("total_reviews", T.LongType()),
        T.StructField("positive_count", T.LongType()),
        T.StructField("negative_count", T.LongType()),
        T.StructField("positive_pct", T.DoubleType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("alert", T.StringType()),
        T.StructField("last_updated", T.TimestampType()),
    ]
)

# The labelled corpus: a headerless three-column file, named by position.
TRAINING_REVIEWS = T.StructType(
    [
        T.StructField("polarity", T.IntegerType()),
        T.StructField("title", T.StringType()),
        T.StructField("text", T.StringType()),
    ]
)

FORM_SUBMISSIONS = T.StructType(
    [
        T.StructField("submission_id", T.LongType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("review", T.StringType()),
        T.StructField("submitted_at", T.TimestampType()),
    ]
)

LABELLED_TEXT = T.StructType(
    [
        T.StructField("label", T.DoubleType()),
        T.StructField("text", T.StringType()),
    ]
)

TABLES = {
    "review_messages": ENVELOPE,
    "review_history": REVIEW_HISTORY,
    "product_stats": PRODUCT_STATS,
    "training_reviews": TRAINING_REVIEWS,
    "form_submissions": FORM_SUBMISSIONS,
    "fallback_examples": LABELLED_TEXT,
}
