"""The live scoring-and-storing job as one Structured Streaming query.

    review topic -> decode -> keep valid -> drop archive copies -> score
      -> foreachBatch: history rows, what the batch adds to each product's
         counters, its first reviews and the batch log, committed
         together under the batch id

What a batch adds is a partial aggregate that can be merged in any order, so
product_stats and the spike events don't depend on how the topic is cut into
batches, and a product with very many reviews is no single task.

Restarting from the checkpoint resumes the source offsets and the copy
filter, and the committed counters stay, so a stopped and restarted run ends
with the same tables as one uninterrupted run; a batch that Spark replays
after a crash finds its marker and writes nothing twice.
"""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from revsense import schemas
from revsense.functions.text import is_negative_standin
from revsense.operators import history as hist
from revsense.operators import messages as msg
from revsense.operators import model as mdl
from revsense.operators import stats
from revsense.plans.store import BatchStore
from revsense.streaming.copies import drop_copies

_ARRIVAL = [
    T.StructField("broker_ts", T.TimestampType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
]
_IS_NEG = T.StructField("is_neg", T.IntegerType())
PRODUCT_CHANGES = T.StructType(
    [
        T.StructField("product_id", T.StringType()),
        T.StructField("new_total", T.LongType()),
        T.StructField("new_negative", T.LongType()),
        T.StructField("last", T.StructType([*_ARRIVAL, _IS_NEG])),
    ]
)
FIRST_REVIEWS = T.StructType([T.StructField("product_id", T.StringType()), *_ARRIVAL, _IS_NEG])
# Reviews per row of the batch log, so that a row stays small however large its batch is.
LOG_SIGNS = 100_000
BATCH_LOG = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("part", T.LongType()),
        T.StructField("reviews", T.LongType()),
        T.StructField("signs", T.StringType()),
    ]
)
STORE_TABLES = {
    "review_history": schemas.REVIEW_HISTORY,
    "product_changes": PRODUCT_CHANGES,
    "first_reviews": FIRST_REVIEWS,
    "batch_log": BATCH_LOG,
}


def scored_stream(envelopes: DataFrame, model: PipelineModel | None = None) -> DataFrame:
    """Valid, de-duplicated messages with ``is_neg`` from the model or the keyword scorer.

    Columns: partition, offset, broker_ts, product_id, review, event_time, is_neg.

    A copy is left out however late it arrives; the checkpointed state has
    one bit for each message.
    """
    parsed = msg.parse_envelopes(envelopes)
    valid = parsed.where(msg.is_valid(parsed)).select(
        "topic", "partition", "offset", "broker_ts", "product_id", "review", "event_time"
    )
    rows = drop_copies(valid).drop("topic")
    if model is None:
        return rows.withColumn("is_neg", is_negative_standin(F.col("review")))
    scored = mdl.predict(model, rows, "review")
    is_neg = F.when(F.col("prediction") == F.lit(1.0), F.lit(0)).otherwise(F.lit(1))
    return scored.select(
        "partition", "offset", "broker_ts", "product_id", "review", "event_time", is_neg.alias("is_neg")
    )


def _log_lines(batch: DataFrame, batch_id: int) -> DataFrame:
    """The batch's log: one sign per review in arrival order, ``LOG_SIGNS`` to a row, rows numbered by ``part``."""
    scored = batch.withColumn("prediction", (F.lit(1) - F.col("is_neg")).cast("double"))
    numbered = hist.number_in_arrival_order(scored, 0, materialize=False)
    sign = F.when(F.col("sentiment") == F.lit("positive"), F.lit("+")).otherwise(F.lit("-"))
    items = F.array_sort(F.collect_list(F.struct("id", sign.alias("s"))))
    lines = numbered.groupBy(F.floor(F.col("id") / F.lit(LOG_SIGNS)).alias("part"))
    return lines.agg(F.count(F.lit(1)).alias("reviews"), items.alias("items")).select(
        F.lit(batch_id).cast("long").alias("batch_id"),
        "part",
        "reviews",
        F.array_join(F.transform("items", lambda x: x.getField("s")), "").alias("signs"),
    )


class StoreWriter:
    """The foreachBatch sink: writes every table of a batch under one marker.

    ``last_stored_id`` is the largest id of the history that the store
    continues; ``outputs`` names the tables to write.
    """

    def __init__(self, store: BatchStore, last_stored_id: int = 0, outputs: frozenset = frozenset(STORE_TABLES)) -> None:
        self.store, self.outputs = store, outputs
        last = store.last_commit()
        self.batch, self.last_id = (last["batch"], last["last_id"]) if last else (-1, last_stored_id)

    def _rows(self, table: str, batch: DataFrame, batch_id: int) -> DataFrame:
        if table == "review_history":
            scored = batch.withColumn("prediction", (F.lit(1) - F.col("is_neg")).cast("double"))
            return hist.number_in_arrival_order(scored, self.last_id + 1, materialize=False)
        if table == "product_changes":
            return stats.batch_state(batch)
        if table == "first_reviews":
            return stats.first_reviews(batch)
        return _log_lines(batch, batch_id)

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= self.batch:  # replayed after a restart
            return
        batch = batch_df.persist()
        try:
            n = batch.count()
            rows = {table: self._rows(table, batch, batch_id) for table in self.outputs} if n else {}
            self.store.commit(batch_id, rows, self.last_id + n)
            self.batch, self.last_id = batch_id, self.last_id + n
        finally:
            batch.unpersist()


def open_store(spark: SparkSession, root: str) -> BatchStore:
    return BatchStore(spark, os.path.join(root, "tables"), STORE_TABLES)


def start_store_stream(
    spark: SparkSession,
    envelopes: DataFrame,
    root: str,
    *,
    last_stored_id: int = 0,
    model: PipelineModel | None = None,
    trigger: dict | None = None,
    query_name: str | None = None,
    outputs: frozenset | set | None = None,
) -> StreamingQuery:
    """Start the scoring-and-storing query; its checkpoint and tables live under ``root``.

    ``last_stored_id`` is the largest id of the stored history. ``trigger``
    is passed to ``DataStreamWriter.trigger`` (default: process what is
    available, then stop). ``outputs`` names the tables to write (default
    all four); ids and the commit log are kept either way.
    """
    wanted = frozenset(outputs or STORE_TABLES)
    scored = scored_stream(envelopes, model)
    writer = StoreWriter(open_store(spark, root), last_stored_id, wanted)
    w = scored.writeStream.foreachBatch(writer).option("checkpointLocation", os.path.join(root, "checkpoint"))
    if query_name:
        w = w.queryName(query_name)
    return w.trigger(**(trigger or {"availableNow": True})).start()


def run_store_stream(spark: SparkSession, envelopes: DataFrame, root: str, **kwargs) -> BatchStore:
    """Run the query until the available input is processed; returns its store."""
    q = start_store_stream(spark, envelopes, root, **kwargs)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return open_store(spark, root)


def current_stats(store: BatchStore, stored_stats: DataFrame | None = None) -> DataFrame:
    """product_stats now: the stored counters, if any, continued by all committed batches."""
    state = stats.merge_states(store.read("product_changes"))
    return stats.stats_of_state(state) if stored_stats is None else stats.upsert_state(stored_stats, state)


def current_spikes(store: BatchStore, stored_stats: DataFrame | None = None) -> DataFrame:
    """Spike events of all committed batches; stored counters count as earlier reviews."""
    return stats.negative_spike_events(store.read("first_reviews"), stored_stats)


def current_history(store: BatchStore, stored_history: DataFrame | None = None) -> DataFrame:
    """Stored history followed by every committed appended row."""
    appended = store.read("review_history")
    return appended if stored_history is None else stored_history.unionByName(appended)
