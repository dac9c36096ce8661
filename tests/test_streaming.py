"""Streaming jobs equal their batch counterparts for any cut into micro-batches."""

import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from revsense.operators import messages as msg
from revsense.operators import stats
from revsense import workspace
from revsense.sources import read_review_stream
from revsense.streaming import copies, weekly
from revsense.streaming import jobs as sjobs
from revsense.streaming import store_job as sj
from tests.helpers import tables_dir

STATS_COLS = ["product_id", "total_reviews", "positive_count", "negative_count", "positive_pct", "score", "alert",
              "last_updated"]


def bag(df, cols):
    return Counter(tuple(r) for r in df.select(*cols).collect())


def stage_files(spark, env, folder, cuts):
    """Write the archive as consecutive broker-time slices, one folder write per slice."""
    bounds = [None] + cuts + [None]
    for i in range(len(bounds) - 1):
        part = env
        if bounds[i] is not None:
            part = part.where(F.col("timestamp") >= F.lit(bounds[i]).cast("timestamp"))
        if bounds[i + 1] is not None:
            part = part.where(F.col("timestamp") < F.lit(bounds[i + 1]).cast("timestamp"))
        part.coalesce(1).write.mode("append").parquet(folder)


@pytest.fixture(scope="module")
def archive(spark):
    d = tables_dir("sf0.01")
    env = spark.read.parquet(f"{d}/review_messages.parquet")
    stored = spark.read.parquet(f"{d}/product_stats.parquet")
    return d, env, stored


CUTS = ["2025-03-15 00:00:00", "2025-03-24 12:00:00", "2025-04-10 00:00:00"]


def test_store_stream_in_batches_equals_batch_upsert(spark, archive):
    d, env, stored = archive
    root = workspace.new_folder(spark, "stream-test")
    src = os.path.join(root, "source")
    stage_files(spark, env, src, CUTS)
    stream = read_review_stream(spark, src, max_files_per_trigger=1)
    store = sj.run_store_stream(spark, stream, root, last_stored_id=1500)
    assert store.last_commit()["batch"] == 3
    scored = msg.valid_messages(env, with_text=False)
    want = stats.upsert_product_stats(stored, scored)
    assert bag(sj.current_stats(store, stored), STATS_COLS) == bag(want, STATS_COLS)
    # Spike events carried across batches from the stored counters equal one pass.
    history = sj.current_history(store)
    ids = sorted(r.id for r in history.select("id").collect())
    assert ids == list(range(1501, 1501 + scored.count()))


def test_restart_and_replay_change_nothing(spark, archive):
    d, env, _ = archive
    root = workspace.new_folder(spark, "stream-restart")
    src = os.path.join(root, "source")
    stage_files(spark, env, src, CUTS[:1])
    sj.run_store_stream(spark, read_review_stream(spark, src, max_files_per_trigger=1), root)
    stage_files(spark, env.where(F.col("timestamp") >= F.lit(CUTS[0]).cast("timestamp")), src, CUTS[1:])
    store = sj.run_store_stream(spark, read_review_stream(spark, src, max_files_per_trigger=1), root)
    scored = msg.valid_messages(env, with_text=False)
    events = bag(sj.current_spikes(store), ["partition", "offset", "total_reviews", "negative_count", "rate"])
    want = bag(stats.negative_spike_events(scored), ["partition", "offset", "total_reviews", "negative_count", "rate"])
    assert events == want
    # A replayed batch finds its marker and writes nothing.
    before = store.read("review_history").count()
    writer = sj.StoreWriter(store, 0)
    writer(spark.createDataFrame([], "x int"), store.last_commit()["batch"])
    assert store.read("review_history").count() == before
    assert before == scored.count()
    log = store.read("batch_log").collect()
    assert sum(r.reviews for r in log) == before
    assert all(len(r.signs) == r.reviews for r in log)


def test_counts_and_quarantine_streams(spark, archive):
    d, env, _ = archive
    root = workspace.new_folder(spark, "stream-counts-test")
    src = os.path.join(root, "source")
    stage_files(spark, env, src, CUTS)
    sjobs.start_count_stream(read_review_stream(spark, src, max_files_per_trigger=1), root).awaitTermination()
    got = sjobs.current_counts(spark, root)
    want = stats.product_review_counts(msg.valid_messages(env, with_text=False))
    cols = ["product_id", "total_reviews", "positive_count", "negative_count", "positive_pct", "score"]
    assert bag(got, cols) == bag(want, cols)
    q = sjobs.stream_invalid_messages(spark, d)
    assert bag(q, q.columns) == bag(msg.invalid_review_messages(env), q.columns)


def test_stream_scoring_equals_batch_scoring(spark, archive):
    from revsense.plans import model_jobs

    d, _, _ = archive
    model_jobs.train_sentiment_model(spark, d)
    streamed = sjobs.stream_score_reviews(spark, d)
    batch = model_jobs.score_review_messages(spark, d)
    cols = ["partition", "offset", "product_id", "review", "prediction"]
    assert bag(streamed, cols) == bag(batch, cols)


def test_live_trigger_picks_up_files_as_they_arrive(spark, archive):
    d, env, stored = archive
    root = workspace.new_folder(spark, "stream-live-test")
    src = os.path.join(root, "source")
    stage_files(spark, env, src, CUTS[:1])
    q = sj.start_store_stream(
        spark, read_review_stream(spark, src), root, last_stored_id=1500,
        trigger={"processingTime": "1 second"},
    )
    try:
        q.processAllAvailable()
        stage_files(spark, env.where(F.col("timestamp") >= F.lit(CUTS[0]).cast("timestamp")), src, [])
        q.processAllAvailable()
    finally:
        q.stop()
    store = sj.open_store(spark, root)
    assert store.last_commit()["batch"] >= 1
    want = stats.upsert_product_stats(stored, msg.valid_messages(env, with_text=False))
    assert bag(sj.current_stats(store, stored), STATS_COLS) == bag(want, STATS_COLS)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_streamed_history_equals_batch_append(spark, scale):
    from revsense.plans import message_jobs

    d = tables_dir(scale)
    cols = ["id", "product_id", "review", "sentiment", "timestamp"]
    assert bag(sjobs.stream_review_history(spark, d), cols) == bag(message_jobs.append_review_history(spark, d), cols)


def test_batch_log_counts_every_valid_message_once(spark, archive):
    d, _, _ = archive
    log = sjobs.stream_batch_summaries(spark, d).collect()
    valid = msg.valid_messages(spark.read.parquet(f"{d}/review_messages.parquet"), with_text=False).count()
    assert sum(r.reviews for r in log) == valid
    assert all(len(r.signs) == r.reviews and set(r.signs) <= {"+", "-"} for r in log)
    assert len({r.batch_id for r in log}) == len(log)


def test_log_of_a_large_batch_has_several_rows(spark, monkeypatch):
    monkeypatch.setattr(sj, "LOG_SIGNS", 40)
    rows = [(i % 3, i, 1_700_000_000 + i * 7 % 200, "p", "made up", int(i % 5 == 0)) for i in range(100)]
    batch = spark.createDataFrame(rows, "partition int, offset long, s long, product_id string, review string, is_neg int")
    lines = sj._log_lines(batch.withColumn("broker_ts", F.timestamp_seconds("s")), 3).orderBy("part").collect()
    signs = "".join("+-"[r[5]] for r in sorted(rows, key=lambda r: (r[2], r[0], r[1])))
    assert [(r.batch_id, r.part, r.reviews) for r in lines] == [(3, 0, 40), (3, 1, 40), (3, 2, 20)]
    assert "".join(r.signs for r in lines) == signs


def _weeks(messages):
    """Plain counts of every product and week of event time; far-off event times have no week."""
    found = {}
    for r in messages:
        week = int(r.event_time // (7 * 86400)) * 7 * 86400 if abs(r.at - r.event_time) <= 2 * 86400 else None
        n, neg = found.get((r.product_id, week), (0, 0))
        found[r.product_id, week] = (n + 1, neg + r.is_neg)
    return found


def test_weekly_counts_hold_every_dated_message_for_any_cut(spark, archive):
    d, env, _ = archive
    rows = msg.valid_messages(env, with_text=False).where(F.col("event_time").isNotNull())
    expected = _weeks(rows.select("product_id", "event_time", "is_neg", (F.unix_micros("broker_ts") / 1e6).alias("at")).collect())
    newest = env.agg(F.max("timestamp")).first()[0]
    seconds = env.agg(F.unix_micros(F.max("timestamp")) / 1e6).first()[0]

    def found(df):
        cols = [F.unix_seconds("window_start").alias("week"), "product_id", "reviews", "negative_count", "closed"]
        return {(r.product_id, r.week): (r.reviews, r.negative_count, r.closed) for r in df.select(*cols).collect()}

    want = {k: (*v, None if k[1] is None else k[1] + 9 * 86400 <= seconds) for k, v in expected.items()}
    assert found(sjobs.stream_weekly_counts(spark, d)) == want

    root = workspace.new_folder(spark, "stream-weeks-test")
    src = os.path.join(root, "source")
    stage_files(spark, env, src, CUTS[:2])
    stream = lambda: read_review_stream(spark, src, max_files_per_trigger=1)
    for q in weekly.start_week_streams(stream(), root):
        q.awaitTermination()
    written = bag(weekly.closed_weeks(spark, root), ["product_id", "window_start", "reviews"])
    stage_files(spark, env.where(F.col("timestamp") >= F.lit(CUTS[1]).cast("timestamp")), src, CUTS[2:])
    for q in weekly.start_week_streams(stream(), root):  # continues from its checkpoint
        q.awaitTermination()
    assert found(weekly.all_weeks(spark, root, newest)) == want
    assert written and not written - bag(weekly.closed_weeks(spark, root), ["product_id", "window_start", "reviews"])


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_clean_archive_holds_each_message_once(spark, scale):
    env = spark.read.parquet(f"{tables_dir(scale)}/review_messages.parquet")
    cols = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]
    clean = lambda df: Counter(tuple(bytes(v) if isinstance(v, bytearray) else v for v in r) for r in df.select(*cols).collect())
    want = clean(env.dropDuplicates(["topic", "partition", "offset"]))
    assert clean(sjobs.stream_message_archive(spark, tables_dir(scale))) == want


def test_late_copies_are_left_out_after_a_restart(spark, archive):
    _, env, _ = archive
    root = workspace.new_folder(spark, "stream-copies")
    src = os.path.join(root, "source")
    env = env.limit(500).persist()
    for part in (env, env.where("offset % 3 = 0")):
        part.write.mode("append").parquet(src)
        sjobs.start_archive_stream(read_review_stream(spark, src), root).awaitTermination()
    assert spark.read.parquet(os.path.join(root, "messages")).count() == env.select("topic", "partition", "offset").distinct().count()


def test_unseen_offsets_by_bitmap():
    seen = np.zeros(copies.BLOCK // 8, np.uint8)
    block = 7 * copies.BLOCK
    assert copies.unseen(np.array([3, 3, 9, 8]) + block, seen).tolist() == [True, False, True, True]
    assert copies.unseen(np.array([8, 10, 3, copies.BLOCK - 1]) + block, seen).tolist() == [False, True, False, True]


def test_store_jobs_start_without_tables(spark, tmp_path):
    os.symlink(f"{tables_dir('sf0.001')}/review_messages.parquet", tmp_path / "review_messages.parquet")
    messages = msg.valid_messages(spark.read.parquet(f"{tables_dir('sf0.001')}/review_messages.parquet"), with_text=False)
    want = stats.build_product_stats(messages)
    assert bag(sjobs.stream_to_tables(spark, str(tmp_path)), STATS_COLS) == bag(want, STATS_COLS)
    before, after = sjobs.first_start(spark, str(tmp_path)).orderBy(F.desc("stage")).collect()
    assert tuple(before) == ("before", True, 0, 0, 0, 0, 0)
    n, neg = messages.count(), messages.where("is_neg = 1").count()
    assert tuple(after) == ("after", False, want.count(), n, n, n - neg, neg)
