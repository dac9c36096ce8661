"""Per-product counters, running stats and the spike rule against a sequential model."""

from datetime import datetime, timedelta, timezone

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from revsense.functions import ALERT_TEXT
from revsense.operators import messages as msg
from revsense.operators import stats
from revsense.operators.prefix import running_totals, time_bucket
from revsense.operators.windows import windowed_spikes
from revsense.plans import message_jobs
from tests.helpers import tables_dir

T0 = datetime(2025, 3, 3, tzinfo=timezone.utc)
SCORED = "partition int, offset long, broker_ts timestamp, product_id string, is_neg int"


def sequential(events, base=None):
    """A review-by-review model of the product loop: per review (total, neg, prev, rate, fired) and final stats."""
    base = base or {}
    state = {}
    per_review = {}
    for part, off, ts, pid, neg in sorted(events, key=lambda e: (e[2], e[0], e[1])):
        t, n, prev = state.get(pid, (base.get(pid, (0, 0))[0], base.get(pid, (0, 0))[1], None))
        if prev is None:
            prev = n / t if t else 0.0
        t, n = t + 1, n + neg
        rate = n / t
        fired = t >= 5 and rate - prev > 0.15
        per_review[(part, off)] = (pid, t, n, prev, rate, fired)
        state[pid] = (t, n, rate)
    final = {}
    for (part, off), (pid, t, n, prev, rate, fired) in per_review.items():
        final[pid] = max(final.get(pid, (0,)), (t, n, fired))
    return per_review, final


def scored_frame(spark, seq: str, pid="X1", start=0, step=timedelta(seconds=1)):
    data = [(0, start + i, T0 + i * step, pid, 1 if c == "-" else 0) for i, c in enumerate(seq)]
    return spark.createDataFrame(data, SCORED)


@pytest.mark.parametrize(
    "seq,fires_at,active,pct,score",
    [
        ("+++-", [], False, 75.0, 0.5),
        ("++++-", [5], True, 80.0, 0.6),
        ("+++--", [5], True, 60.0, 0.2),
        ("+++++-", [6], True, 83.33, 0.6667),
        ("++++--", [5], False, 66.67, 0.3333),
        ("++++++-", [], False, 85.71, 0.7143),
        ("-----", [], False, 0.0, -1.0),
        ("++++++++++-----", [], False, 66.67, 0.3333),
    ],
)
def test_alert_sequences(spark, seq, fires_at, active, pct, score):
    df = scored_frame(spark, seq)
    events = stats.negative_spike_events(df).collect()
    assert sorted(e.total_reviews for e in events) == fires_at
    built = stats.build_product_stats(df).first()
    assert (built.alert == ALERT_TEXT) == active
    assert built.alert in ("", ALERT_TEXT)
    assert built.positive_pct == pct and built.score == score
    assert built.total_reviews == len(seq)


def test_reviews_spread_over_many_buckets_keep_order(spark):
    # 300 reviews of one product over many minutes and buckets, plus ties in
    # broker time broken by partition and offset.
    events = []
    for i in range(300):
        ts = T0 + timedelta(seconds=(i // 3) * 37)
        events.append((i % 3, 1000 + i, ts, "HOT", 1 if (i * 7) % 5 == 0 else 0))
    for i in range(40):
        events.append((1, 5000 + i, T0 + timedelta(seconds=i * 601), f"P{i % 4}", i % 2))
    df = spark.createDataFrame(events, SCORED)
    per_review, final = sequential(events)
    got = {(r.partition, r.offset): (r.product_id, r.total_reviews, r.prev_rate, r.rate, r.change)
           for r in stats.negative_rate_changes(df).collect()}
    assert got == {k: (v[0], v[1], v[3], v[4], v[4] - v[3]) for k, v in per_review.items()}
    fired = {(r.partition, r.offset) for r in stats.negative_spike_events(df).collect()}
    assert fired == {k for k, v in per_review.items() if v[5]}
    built = {r.product_id: (r.total_reviews, r.negative_count, r.alert != "") for r in stats.build_product_stats(df).collect()}
    assert built == final


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(0, 2), st.integers(0, 400), st.sampled_from(["A", "B", "C"]), st.integers(0, 1)),
                min_size=1, max_size=60, unique_by=lambda e: (e[0], e[1])))
def test_running_stats_equal_sequential_model(spark, evs):
    events = [(p, o, T0 + timedelta(seconds=o * 13), pid, neg) for p, o, pid, neg in evs]
    df = spark.createDataFrame(events, SCORED).repartition(3)
    per_review, final = sequential(events)
    got = {(r.partition, r.offset): (r.total_reviews, r.negative_count, r.positive_pct, r.score)
           for r in stats.running_product_stats(df, bucket_seconds=60).collect()}
    want = {k: (v[1], v[2], round((v[1] - v[2]) / v[1] * 100, 2), round(((v[1] - v[2]) - v[2]) / v[1], 4))
            for k, v in per_review.items()}
    assert got == want
    for r in stats.product_review_counts(df).collect():
        assert r.total_reviews == r.positive_count + r.negative_count
        assert -1.0 <= r.score <= 1.0


def test_prefix_totals_equal_single_window(spark):
    data = [(k, i, (i * 31) % 97) for k in ("a", "b") for i in range(500)]
    df = spark.createDataFrame(data, "k string, t long, v long")
    out = running_totals(
        df, by=["k"], buckets=[((df.t / 37).cast("long"), True)], order=[F.col("t").asc()], sums={"run": df.v}
    )
    got = {(r.k, r.t): (r.position, r.run) for r in out.collect()}
    for k in ("a", "b"):
        acc = 0
        for i in range(500):
            acc += (i * 31) % 97
            assert got[(k, i)] == (i + 1, acc)


def test_upsert_keeps_untouched_and_continues_rates(spark):
    stored = spark.createDataFrame(
        [("OLD", 10, 9, 1, 90.0, 0.8, "", T0), ("KEEP", 3, 3, 0, 100.0, 1.0, "x", T0)],
        "product_id string, total_reviews long, positive_count long, negative_count long, positive_pct double, "
        "score double, alert string, last_updated timestamp",
    )
    # OLD: 10 reviews with 1 negative (rate 0.1); one more negative -> 2/11, change 0.0818: no alert.
    # NEW: first-ever reviews "++++-" -> alert.
    new = spark.createDataFrame(
        [(0, 1, T0 + timedelta(days=1), "OLD", 1)]
        + [(0, 10 + i, T0 + timedelta(days=1, seconds=i), "NEW", 1 if i == 4 else 0) for i in range(5)],
        SCORED,
    )
    out = {r.product_id: r for r in stats.upsert_product_stats(stored, new).collect()}
    assert out["KEEP"].alert == "x" and out["KEEP"].total_reviews == 3
    assert (out["OLD"].total_reviews, out["OLD"].negative_count, out["OLD"].alert) == (11, 2, "")
    assert out["OLD"].score == round((9 - 2) / 11, 4)
    assert (out["NEW"].total_reviews, out["NEW"].alert) == (5, ALERT_TEXT)
    merged = {r.product_id: (r.total_reviews, r.positive_count, r.negative_count)
              for r in stats.merge_product_counts(stored, new).collect()}
    assert merged == {"OLD": (11, 9, 2), "KEEP": (3, 3, 0), "NEW": (5, 4, 1)}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_archive_jobs_equal_sequential_model(spark, scale):
    d = tables_dir(scale)
    decoded = msg.valid_messages(spark.read.parquet(f"{d}/review_messages.parquet"), with_text=False)
    events = [(r.partition, r.offset, r.broker_ts, r.product_id, r.is_neg) for r in decoded.collect()]
    per_review, final = sequential(events)
    fired = {(r.partition, r.offset) for r in message_jobs.negative_spike_events(spark, d).collect()}
    assert fired == {k for k, v in per_review.items() if v[5]}
    built = {r.product_id: (r.total_reviews, r.negative_count, r.alert != "")
             for r in message_jobs.build_product_stats(spark, d).collect()}
    assert built == final
    running = message_jobs.running_product_stats(spark, d)
    assert running.count() == len(events)


def test_spike_messages_format(spark):
    df = scored_frame(spark, "+++--")
    m = stats.spike_alert_messages(stats.negative_spike_events(df)).first()
    assert m.message == "🚨 ALERT [X1]: Negative spike! 25% → 40% negative rate"


def test_windowed_spikes_catch_late_rise(spark):
    week = timedelta(days=7)
    start = datetime(2025, 3, 6, tzinfo=timezone.utc)  # a window start (epoch-aligned, Thursday)
    data = []
    for i in range(10):
        data.append((0, i, start + timedelta(hours=i), "X1", 0, (start + timedelta(hours=i)).timestamp()))
    for i in range(5):
        t = start + week + timedelta(hours=i)
        data.append((0, 100 + i, t, "X1", 1, t.timestamp()))
    df = spark.createDataFrame(data, SCORED + ", event_time double")
    assert stats.negative_spike_events(df).count() == 0
    got = windowed_spikes(df).collect()
    assert len(got) == 1 and got[0].prev_rate == 0.0 and got[0].rate == 1.0 and got[0].reviews == 5


def test_adjacent_window_pairs_equal_brute_force(spark):
    import random

    from revsense.operators.windows import compare_adjacent_windows

    rng = random.Random(7)
    week = timedelta(days=7)
    start = datetime(2025, 1, 2, tzinfo=timezone.utc)
    rows = []
    for p in range(12):
        weeks = sorted(rng.sample(range(30), rng.randint(1, 20)))  # gaps make some windows non-adjacent
        for w in weeks:
            n = rng.randint(1, 12)
            neg = rng.randint(0, n)
            rows.append((f"P{p}", start + w * week, n, neg, neg / n))
    counts = spark.createDataFrame(rows, "product_id string, window_start timestamp, reviews long, "
                                         "negative_count long, negative_rate double")
    by_key = {(r[0], r[1]): r for r in rows}
    want = set()
    for (p, ws), r in by_key.items():
        prev = by_key.get((p, ws - week))
        if prev and r[2] >= 5 and prev[2] >= 5 and r[4] - prev[4] > 0.15:
            want.add((p, ws, r[2], prev[4], r[4]))
    got = {
        (r.product_id, r.window_start.replace(tzinfo=timezone.utc), r.reviews, r.prev_rate, r.rate)
        for r in compare_adjacent_windows(counts).collect()
    }
    assert got == want and want


def test_time_bucket_is_epoch_aligned(spark):

    r = spark.range(1).select(time_bucket(F.lit(datetime(1970, 1, 1, 0, 2, 30, tzinfo=timezone.utc)), 60).alias("b")).first()
    assert r.b == 2


def test_daily_sentiment_equals_python_grouping(spark, sf001):
    from collections import Counter

    d = sf001
    decoded = msg.valid_messages(spark.read.parquet(f"{d}/review_messages.parquet"), with_text=False).collect()
    want = Counter()
    neg = Counter()
    for r in decoded:
        day = int(r.broker_ts.timestamp() // 86400)
        want[(r.product_id, day)] += 1
        neg[(r.product_id, day)] += r.is_neg
    got = message_jobs.daily_product_sentiment(spark, d).collect()
    assert len(got) == len(want)
    for r in got:
        k = (r.product_id, int(r.day_start.timestamp() // 86400))
        assert r.day_start.timestamp() % 86400 == 0
        assert (r.reviews, r.negative_count) == (want[k], neg[k])
        assert r.negative_share == neg[k] / want[k]


def test_scorer_agreement_counts(spark):
    df = spark.createDataFrame(
        [("A", 1.0, 0), ("A", 0.0, 1), ("A", 1.0, 1), ("B", 0.0, 0)], "product_id string, prediction double, is_neg int"
    )
    got = {r.product_id: (r.reviews, r.model_negative, r.keyword_negative, r.agree) for r in stats.scorer_agreement(df).collect()}
    assert got == {"A": (3, 1, 2, 2), "B": (1, 1, 0, 0)}


def test_top_k_per_group_equals_full_ranking(spark):
    from pyspark.sql import Window

    from revsense.operators.ranking import top_k_per_group

    data = [(g, f"p{i:04d}", (i * 37 + g) % 101) for g in range(3) for i in range(700)]
    df = spark.createDataFrame(data, "g int, p string, v int")
    order = [F.col("v").desc(), F.col("p").asc()]
    got = {(r.g, r.rank, r.p) for r in top_k_per_group(df, ["g"], order, 25, "p", salts=8).collect()}
    full = df.withColumn("rank", F.row_number().over(Window.partitionBy("g").orderBy(*order))).where("rank <= 25")
    assert got == {(r.g, r.rank, r.p) for r in full.collect()}


def test_weekly_top_negative_products(spark, sf001):
    out = message_jobs.weekly_top_negative_products(spark, sf001).collect()
    by_week = {}
    for r in out:
        by_week.setdefault(r.window_start, []).append(r)
        assert r.reviews >= 20
    for rows in by_week.values():
        rows.sort(key=lambda r: r.rank)
        assert [r.rank for r in rows] == list(range(1, len(rows) + 1))
        shares = [r.negative_share for r in rows]
        assert shares == sorted(shares, reverse=True)
        assert len(rows) <= 10


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_event_time_lag_equals_python(spark, scale):
    from collections import defaultdict

    from revsense.operators.windows import EVENT_TIME_SLACK_SECONDS, FAR_SECONDS, event_time_lag

    d = tables_dir(scale)
    scored = msg.valid_messages(spark.read.parquet(f"{d}/review_messages.parquet"), with_text=False)
    lags = defaultdict(list)
    for r in scored.collect():
        if r.event_time is not None:
            lags[int(r.broker_ts.timestamp() // 86400)].append(r.broker_ts.timestamp() - r.event_time)
    got = {int(r.day_start.timestamp() // 86400): r for r in event_time_lag(scored).collect()}
    assert set(got) == set(lags)
    for day, xs in lags.items():
        r, xs = got[day], sorted(xs)
        assert r.messages == len(xs)
        assert r.max_lag_seconds == pytest.approx(xs[-1], abs=1e-3)
        trusted = [x for x in xs if abs(x) <= EVENT_TIME_SLACK_SECONDS]
        assert r.late == sum(1 for x in trusted if x > FAR_SECONDS)
        assert r.untrusted == len(xs) - len(trusted)
        for p, v in ((0.5, r.median_lag_seconds), (0.95, r.p95_lag_seconds), (0.99, r.p99_lag_seconds)):
            # Fewer rows than the sketch's accuracy: the value is within one rank of the exact one.
            i = p * (len(xs) - 1)
            lo, hi = xs[max(0, int(i) - 1)], xs[min(len(xs) - 1, int(i) + 2)]
            assert lo - 1e-3 <= v <= hi + 1e-3


def test_windowed_counts_hold_every_review_whatever_the_unit(spark):
    from revsense.operators.windows import windowed_product_counts, windowed_spikes

    # Made-up event times in seconds, milliseconds and microseconds.
    rows = [("A", t, 0) for t in (1.7e9, 1.7e12, 1.7e15, -1.7e9)] + [("A", 1.7e15, 1)] * 6
    df = spark.createDataFrame(rows, "product_id string, event_time double, is_neg int")
    counts = windowed_product_counts(df)
    assert counts.groupBy().sum("reviews").first()[0] == len(rows)
    assert counts.where("window_start is null").first().reviews == 7
    assert windowed_spikes(df).count() == 0
