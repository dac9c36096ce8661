"""Archive jobs checked against plain-Python computations over the decoded messages."""

import json
from collections import Counter, defaultdict

import pytest

from revsense.operators import messages as msg
from revsense.plans import message_jobs, publish_jobs
from tests.helpers import tables_dir


def _neg(text):
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
    return int(any(w in low for w in ("bad", "broke", "refund")))


@pytest.fixture(scope="module")
def decoded(spark):
    d = tables_dir("sf0.01")
    rows = msg.decode_review_messages(spark.read.parquet(f"{d}/review_messages.parquet")).collect()
    return d, sorted(rows, key=lambda r: (r.broker_ts, r.partition, r.offset))


def test_batch_summaries(spark, decoded):
    d, rows = decoded
    want = defaultdict(list)
    for r in rows:
        micros = round(r.broker_ts.timestamp() * 1_000_000)
        want[micros // 2_000_000].append("-" if _neg(r.review) else "+")
    got = message_jobs.batch_summaries(spark, d).collect()
    assert len(got) == len(want)
    for r in got:
        k = round(r.batch_start.timestamp()) // 2
        assert r.reviews == len(want[k]) == len(r.signs)
        assert r.signs == "".join(want[k])


def test_windowed_counts(spark, decoded):
    d, rows = decoded
    want = Counter()
    neg = Counter()
    for r in rows:
        if r.event_time is None:
            continue
        start = int(r.event_time // (7 * 86400)) * 7 * 86400
        want[(r.product_id, start)] += 1
        neg[(r.product_id, start)] += _neg(r.review)
    got = message_jobs.windowed_product_counts(spark, d).selectExpr(
        "product_id", "unix_seconds(window_start) AS s", "reviews", "negative_count", "negative_rate"
    ).collect()
    assert {(r.product_id, r.s): (r.reviews, r.negative_count) for r in got} == {
        k: (v, neg[k]) for k, v in want.items()
    }


def test_append_history_ids(spark, decoded):
    d, rows = decoded
    out = message_jobs.append_review_history(spark, d)
    stored = spark.read.parquet(f"{d}/review_history.parquet")
    max_id = stored.agg({"id": "max"}).first()[0]
    new = out.where(f"id > {max_id}").orderBy("id").collect()
    assert [r.id for r in new] == list(range(max_id + 1, max_id + 1 + len(rows)))
    for r, src in zip(new, rows):
        assert (r.product_id, r.review) == (src.product_id, src.review)
        assert r.sentiment == ("negative" if _neg(src.review) else "positive")
    assert out.count() == stored.count() + len(rows)


def test_rekey_and_replay_round_trip(spark, decoded):
    d, rows = decoded
    by_key = {(r.partition, r.offset): r for r in rows}
    for r in publish_jobs.rekey_review_topic(spark, d).collect():
        v = json.loads(bytes(r.value).decode("utf-8"))
        src = by_key[(r.partition, r.offset)]
        assert (v["product_id"], v["review"], v["timestamp"]) == (src.product_id, src.review, src.event_time)
    hist = {r.id: r for r in spark.read.parquet(f"{d}/review_history.parquet").collect()}
    replay = publish_jobs.republish_review_history(spark, d).collect()
    assert len(replay) == len(hist)
    for r in replay:
        v = json.loads(bytes(r.value).decode("utf-8"))
        src = hist[r.id]
        assert (v["product_id"], v["review"]) == (src.product_id, src.review)
        assert v["timestamp"] == src.timestamp.timestamp()
