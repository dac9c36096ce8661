"""Batch jobs over the archived review topic and the stored tables.

Each job takes the folder that holds the tables (``review_messages``,
``review_history``, ``product_stats`` ...) and returns a DataFrame. Jobs
that write a table write it under the session's work root and return the
stored copy. Wherever a job needs a sentiment without the trained model it
uses the keyword scorer (negative when the review mentions 'bad', 'broke'
or 'refund').
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revsense.functions import standin_sentiment
from revsense.operators import corrections
from revsense.operators import history as hist
from revsense.operators import messages as msg
from revsense.operators import stats, windows
from revsense.operators.alerts import alert_periods
from revsense import workspace
from revsense.plans.store import write_snapshot
from revsense.sources import read_table, read_topic_archive, table_path


def _envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_topic_archive(spark, table_path(tables_dir, "review_messages"))


def _scored(spark: SparkSession, tables_dir: str, with_text: bool = False) -> DataFrame:
    return msg.valid_messages(_envelopes(spark, tables_dir), with_text=with_text)


def decode_review_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows of every valid archived message, each message once."""
    return msg.decode_review_messages(_envelopes(spark, tables_dir))


def invalid_review_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the rejected messages with their reason to a quarantine table and return it."""
    rejected = msg.invalid_review_messages(_envelopes(spark, tables_dir))
    return write_snapshot(rejected, workspace.new_folder(spark, "quarantine"))


def daily_message_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day of broker time: distinct messages by decoding outcome and each outcome's share."""
    return msg.daily_message_quality(_envelopes(spark, tables_dir))


def product_review_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counters, positive share, score and negative rate per product."""
    return stats.product_review_counts(_scored(spark, tables_dir))


def running_product_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each product's state after every one of its reviews, in arrival order."""
    return stats.running_product_stats(_scored(spark, tables_dir))


def negative_rate_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative negative rate, its previous value and the change, per review."""
    return stats.negative_rate_changes(_scored(spark, tables_dir))


def negative_spike_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews at which the per-review spike rule fires."""
    return stats.negative_spike_events(_scored(spark, tables_dir))


def spike_alert_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The console alert line of every spike event."""
    return stats.spike_alert_messages(stats.negative_spike_events(_scored(spark, tables_dir)))


def build_product_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The product_stats table rebuilt from the archive alone."""
    return stats.build_product_stats(_scored(spark, tables_dir))


def merge_product_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored counters plus the archive's new reviews, per product."""
    return stats.merge_product_counts(read_table(spark, tables_dir, "product_stats"), _scored(spark, tables_dir))


def upsert_product_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the archive into product_stats and store the result as a new snapshot."""
    merged = stats.upsert_product_stats(read_table(spark, tables_dir, "product_stats"), _scored(spark, tables_dir))
    return write_snapshot(merged, workspace.new_folder(spark, "product_stats"))


def windowed_product_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews per product per seven-day event-time window."""
    return windows.windowed_product_counts(_scored(spark, tables_dir))


def event_time_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day of broker time: lag of broker time behind event time, and what the watermark would drop."""
    return windows.event_time_lag(_scored(spark, tables_dir))


def windowed_spikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Adjacent seven-day windows whose negative rate jumped by more than 0.15."""
    return windows.windowed_spikes(_scored(spark, tables_dir))


def batch_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One log line per 2-second interval of broker time with the sign of each review."""
    scored = _scored(spark, tables_dir).withColumn("prediction", (F.lit(1) - F.col("is_neg")).cast("double"))
    return hist.batch_summaries(scored)


def append_review_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append one history row per valid archived message and return the whole table.

    New ids continue after the largest stored id in arrival order. The new
    rows go to their own folder; the stored rows are never rewritten.
    """
    stored = read_table(spark, tables_dir, "review_history")
    max_id = stored.agg(F.max("id")).first()[0] or 0
    scored = msg.decode_review_messages(_envelopes(spark, tables_dir)).withColumn(
        "prediction", standin_sentiment(F.col("review"))
    )
    new_rows = hist.number_in_arrival_order(scored, max_id + 1)
    appended = write_snapshot(new_rows, os.path.join(workspace.new_folder(spark, "review_history"), "appended"))
    return stored.unionByName(appended)


def daily_product_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews, negatives and negative share per product per UTC day, the series of a trend chart."""
    return stats.daily_product_sentiment(_scored(spark, tables_dir))


def weekly_top_negative_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per seven-day window, the ten products with the highest negative share (at least 20 reviews)."""
    return stats.weekly_top_negative_products(_scored(spark, tables_dir))


def product_last_updated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest stored review time and number of stored reviews per product."""
    return stats.product_last_updated(read_table(spark, tables_dir, "review_history"))


def lookup_product_counts(spark: SparkSession, tables_dir: str, product_id: str | None = None) -> DataFrame:
    """One product's counters; by default the product with the most reviews."""
    stored = read_table(spark, tables_dir, "product_stats")
    if product_id is None:
        top = stored.orderBy(F.col("total_reviews").desc(), F.col("product_id")).select("product_id").first()
        if top is None:
            return stats.lookup_product_counts(stored, "")
        product_id = top[0]
    return stats.lookup_product_counts(stored, product_id)


def product_alert_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each product's spike alert was raised, how long it stayed on and when it was cleared."""
    return alert_periods(_scored(spark, tables_dir), read_table(spark, tables_dir, "product_stats"))


def corrected_product_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review counts per product without re-sent messages, for all spellings of its id together.

    The re-sends left out and all spellings with their product id are written
    as tables; the counts come from the latter.
    """
    folder = workspace.new_folder(spark, "corrected-counts")
    marked = workspace.stage_table(corrections.mark_resends(_envelopes(spark, tables_dir)), "marked-resends")
    write_snapshot(marked.where("resend").drop("resend"), os.path.join(folder, "resends"))
    spellings = write_snapshot(corrections.product_spellings(marked), os.path.join(folder, "spellings"))
    return corrections.corrected_counts(spellings)


# DuckDB SQL over the stored tables that states what the history and
# lookup jobs return.

PRODUCT_LAST_UPDATED_SQL = """
SELECT product_id, max(timestamp) AS last_updated, count(*) AS reviews
FROM review_history GROUP BY product_id
"""

LOOKUP_PRODUCT_COUNTS_SQL = """
SELECT product_id, total_reviews, positive_count, negative_count
FROM product_stats ORDER BY total_reviews DESC, product_id LIMIT 1
"""
