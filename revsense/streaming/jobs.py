"""Structured Streaming jobs over the review topic.

Library functions start queries on any envelope stream (Kafka or archived
files); the ``stream_*`` functions at the bottom run them over the archived
topic of a folder of tables until the available input is processed and
return the resulting table. Every run keeps its checkpoint and outputs in
a fresh folder under the session's work root.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from revsense.functions import positive_pct, product_score, standin_sentiment
from revsense.operators import messages as msg
from revsense.operators import model as mdl
from revsense.operators import reports
from revsense.operators import windows as win
from revsense import schemas, workspace
from revsense.plans.model_jobs import saved_model
from revsense.sources import read_or_create, read_review_stream, read_table, read_topic_archive, table_path
from revsense.streaming import store_job as sj
from revsense.streaming import weekly
from revsense.streaming.copies import drop_copies

AVAILABLE_NOW = {"availableNow": True}
# What the live job keeps: the history and each product's counters.
LIVE_TABLES = frozenset({"review_history", "product_changes"})

COUNTS = T.StructType(
    [
        T.StructField("product_id", T.StringType()),
        T.StructField("total_reviews", T.LongType()),
        T.StructField("negative_count", T.LongType()),
        T.StructField("batch", T.LongType()),
    ]
)
SCORED = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("broker_ts", T.TimestampType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("review", T.StringType()),
        T.StructField("event_time", T.DoubleType()),
        T.StructField("prediction", T.DoubleType()),
    ]
)
ROUTED = T.StructType(
    [
        *SCORED.fields,
        T.StructField("value", T.BinaryType()),
        T.StructField("reason", T.StringType()),
    ]
)


def _await(q: StreamingQuery) -> None:
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def _checkpoint(root: str) -> str:
    return os.path.join(root, "checkpoint")


def start_score_stream(envelopes: DataFrame, model, root: str, trigger: dict | None = None) -> StreamingQuery:
    """Stateless scoring: decode, keep valid, drop copies, predict, append to a Parquet sink."""
    parsed = msg.parse_envelopes(envelopes)
    valid = parsed.where(msg.is_valid(parsed)).select(
        "topic", "partition", "offset", "broker_ts", "product_id", "review", "event_time"
    )
    scored = mdl.predict(model, drop_copies(valid).drop("topic"), "review")
    return _append(scored.select(*SCORED.names), root, "scored", trigger)


def start_count_stream(envelopes: DataFrame, root: str, trigger: dict | None = None) -> StreamingQuery:
    """All-time counters per product as a streaming aggregation in update mode.

    The aggregation is partial per task and its state lives in the
    checkpoint. The changed counters of every batch are appended with its
    number; a replayed batch appends the same rows again, which changes no
    latest counter.
    """
    rows = msg.valid_messages(envelopes, with_text=False)
    counts = rows.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("total_reviews"), F.sum("is_neg").cast("long").alias("negative_count")
    )

    def write(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.withColumn("batch", F.lit(batch_id).cast("long")).write.mode("append").parquet(os.path.join(root, "counts"))

    return (
        counts.writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", _checkpoint(root))
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )


def current_counts(spark: SparkSession, root: str) -> DataFrame:
    """Latest counters per product with positive share and score."""
    rows = spark.read.schema(COUNTS).parquet(os.path.join(root, "counts"))
    latest = rows.groupBy("product_id").agg(
        F.max_by(F.struct("total_reviews", "negative_count"), F.col("batch")).alias("c")
    )
    total, neg = F.col("c.total_reviews"), F.col("c.negative_count")
    pos = total - neg
    return latest.select(
        "product_id",
        total.alias("total_reviews"),
        pos.alias("positive_count"),
        neg.alias("negative_count"),
        positive_pct(pos, total).alias("positive_pct"),
        product_score(pos, neg, total).alias("score"),
    )


def start_routing_stream(envelopes: DataFrame, root: str, trigger: dict | None = None) -> StreamingQuery:
    """Write every arriving message once: valid ones with a prediction, rejected ones with the ``reason``.

    Both go to one Parquet sink, so they commit together.
    """
    parsed = msg.parse_envelopes(envelopes)
    routed = drop_copies(parsed.withColumn("reason", msg.rejection_reason(parsed)).drop("key", "malformed")).drop("topic")
    prediction = F.when(F.col("reason").isNull(), standin_sentiment(F.col("review")))
    return _append(routed.withColumn("prediction", prediction).select(*ROUTED.names), root, "messages", trigger)


def start_archive_stream(envelopes: DataFrame, root: str, trigger: dict | None = None) -> StreamingQuery:
    """Write the archive of a topic anew with every message once, as it was archived."""
    return _append(drop_copies(envelopes), root, "messages", trigger)


def _append(rows: DataFrame, root: str, table: str, trigger: dict | None) -> StreamingQuery:
    """Append a stream to a Parquet table; the file sink commits each batch exactly once with the checkpoint."""
    return (
        rows.writeStream.format("parquet")
        .option("path", os.path.join(root, table))
        .option("checkpointLocation", _checkpoint(root))
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )


# ---------------------------------------------------------------------------
# Runs over the archived topic of a folder of tables.


def _topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_review_stream(spark, table_path(tables_dir, "review_messages"))


def stream_score_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the topic as a stream with the saved model; the scored rows."""
    model = saved_model(spark, tables_dir)
    root = workspace.new_folder(spark, "stream-score")
    _await(start_score_stream(_topic(spark, tables_dir), model, root))
    return spark.read.schema(SCORED).parquet(os.path.join(root, "scored")).select(
        "partition", "offset", "product_id", "review", "event_time", "broker_ts", "prediction"
    )


def stream_product_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time counters and metrics per product kept by a streaming aggregation."""
    root = workspace.new_folder(spark, "stream-counts")
    _await(start_count_stream(_topic(spark, tables_dir), root))
    return current_counts(spark, root)


def stream_invalid_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rejected messages with their reason after streaming the topic."""
    root = workspace.new_folder(spark, "stream-routing")
    _await(start_routing_stream(_topic(spark, tables_dir), root))
    rejected = spark.read.schema(ROUTED).parquet(os.path.join(root, "messages")).where(F.col("reason").isNotNull())
    return rejected.select("partition", "offset", "broker_ts", "value", "reason")


def stream_message_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archived topic with every message once, written by a stream."""
    root = workspace.new_folder(spark, "stream-archive")
    _await(start_archive_stream(_topic(spark, tables_dir), root))
    return spark.read.schema(schemas.ENVELOPE).parquet(os.path.join(root, "messages"))


def stream_weekly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews per product and week of event time; those with far-off event times in a row without a week."""
    root = workspace.new_folder(spark, "stream-weeks")
    for query in weekly.start_week_streams(_topic(spark, tables_dir), root):
        _await(query)
    newest = read_topic_archive(spark, table_path(tables_dir, "review_messages")).agg(F.max("timestamp")).first()[0]
    return weekly.all_weeks(spark, root, newest)


def stream_windowed_spikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Adjacent-window spikes over the weeks that the stream closed."""
    root = workspace.new_folder(spark, "stream-windows")
    _await(weekly.start_week_stream(_topic(spark, tables_dir), root))
    return win.compare_adjacent_windows(weekly.closed_weeks(spark, root))


def _store_run(spark: SparkSession, tables_dir: str, kind: str, *, continue_tables: bool, model=None, outputs=None):
    """Run the store job over the topic; tables that don't exist yet are created empty beside its own."""
    root = workspace.new_folder(spark, kind)
    stats, history = (read_or_create(spark, tables_dir, name, root) for name in ("product_stats", "review_history"))
    last_id = (history.agg(F.max("id")).first()[0] or 0) if continue_tables else 0
    store = sj.run_store_stream(
        spark, _topic(spark, tables_dir), root, last_stored_id=last_id, model=model, outputs=outputs
    )
    return store, stats, history


def stream_to_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the topic into history and product_stats (keyword scorer); the final product_stats."""
    store, stats, _ = _store_run(spark, tables_dir, "stream-store", continue_tables=True, outputs=LIVE_TABLES)
    return sj.current_stats(store, stats)


def score_and_store_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the topic, score with the saved model, continue the stored tables; the final product_stats."""
    model = saved_model(spark, tables_dir)
    store, stats, _ = _store_run(
        spark, tables_dir, "stream-live", continue_tables=True, model=model, outputs=LIVE_TABLES
    )
    return sj.current_stats(store, stats)


def stream_review_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored history followed by one streamed row per valid message, ids continuing."""
    store, _, history = _store_run(
        spark, tables_dir, "stream-history", continue_tables=True, outputs={"review_history"}
    )
    return sj.current_history(store, history)


def stream_spike_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spike events of the per-review rule over all micro-batches."""
    store, _, _ = _store_run(spark, tables_dir, "stream-spikes", continue_tables=False, outputs={"first_reviews"})
    return sj.current_spikes(store)


def stream_batch_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per micro-batch: batch id, reviews processed and one sign per review in arrival order.

    A large batch has several rows, in the order of ``part``.
    """
    store, _, _ = _store_run(spark, tables_dir, "stream-log", continue_tables=False, outputs={"batch_log"})
    return store.read("batch_log")


def _table_state(spark: SparkSession, folder: str, stage: str) -> tuple:
    """What the dashboard finds in the two result tables of ``folder``."""
    totals = reports.dashboard_kpis(read_table(spark, folder, "product_stats")).first()
    products = read_table(spark, folder, "product_stats").count()
    counts = [totals[c] for c in ("total_reviews", "positive_count", "negative_count")]
    return (stage, products == 0, products, read_table(spark, folder, "review_history").count(), *counts)


def first_start(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start without result tables: create them, report, store the whole topic and report again.

    One row before and one after: whether the dashboard still waits for data,
    the rows of both tables, and the total, positive and negative reviews.
    """
    folder = workspace.new_folder(spark, "first-start")
    stats, history = (read_or_create(spark, folder, name, folder) for name in ("product_stats", "review_history"))
    before = _table_state(spark, folder, "before")
    store = sj.run_store_stream(spark, _topic(spark, tables_dir), os.path.join(folder, "live"), outputs=LIVE_TABLES)
    store.read("review_history").select(*history.columns).write.mode("append").parquet(table_path(folder, "review_history"))
    sj.current_stats(store).select(*stats.columns).write.mode("append").parquet(table_path(folder, "product_stats"))
    columns = "stage string, waiting boolean, products long, history_rows long, total_reviews long, positive_count long, negative_count long"
    return spark.createDataFrame([before, _table_state(spark, folder, "after")], columns)
