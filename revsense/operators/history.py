"""Review-history rows and per-batch log lines.

History ids are dense and follow arrival order. A global ``row_number``
would put every review into one task; instead broker time is cut into
buckets, each bucket's size is counted, and ids are the preceding buckets'
total plus the row's rank inside its bucket (see ``operators.prefix``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revsense.operators.prefix import running_totals, time_bucket

HISTORY_COLUMNS = ["id", "product_id", "review", "sentiment", "timestamp"]

# Broker-time bucket width for numbering reviews globally.
ID_BUCKET_SECONDS = 60
# Micro-batch interval of the live job; the batch log groups by it.
TRIGGER_SECONDS = 2


def sentiment_label(prediction: F.Column) -> F.Column:
    """'positive' only for a prediction of exactly 1.0, else 'negative'."""
    return F.when(prediction == F.lit(1.0), F.lit("positive")).otherwise(F.lit("negative"))


def number_in_arrival_order(
    scored: DataFrame, first_id: int, bucket_seconds: int = ID_BUCKET_SECONDS, materialize: bool = True
) -> DataFrame:
    """History rows for scored reviews, with ids ``first_id``, ``first_id + 1``, ...

    Input: partition, offset, broker_ts, product_id, review, prediction.
    The broker time stands for the insert time.
    """
    ranked = running_totals(
        scored,
        by=[],
        buckets=[(time_bucket(F.col("broker_ts"), bucket_seconds), True)],
        order=[F.col("broker_ts").asc(), F.col("partition").asc(), F.col("offset").asc()],
        position="_rank",
        materialize=materialize,
    )
    return ranked.select(
        (F.lit(first_id - 1).cast("long") + F.col("_rank")).alias("id"),
        "product_id",
        "review",
        sentiment_label(F.col("prediction")).alias("sentiment"),
        F.col("broker_ts").alias("timestamp"),
    )


def batch_summaries(scored: DataFrame, seconds: int = TRIGGER_SECONDS) -> DataFrame:
    """One log line per non-empty trigger interval of broker time.

    ``signs`` holds '+' for a positive and '-' for a negative review in
    arrival order. A group is one interval, so its size is bounded by the
    topic's arrival rate times the interval, not by the data volume.
    """
    start = time_bucket(F.col("broker_ts"), seconds) * F.lit(seconds)
    sign = F.when(F.col("prediction") == F.lit(1.0), F.lit("+")).otherwise(F.lit("-"))
    g = scored.groupBy(F.timestamp_seconds(start).alias("batch_start")).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.array_sort(F.collect_list(F.struct("broker_ts", "partition", "offset", sign.alias("s")))).alias(
            "items"
        ),
    )
    return g.select(
        "batch_start",
        "reviews",
        F.array_join(F.transform("items", lambda x: x.getField("s")), "").alias("signs"),
    )
