"""Decoding the review topic: validity, reasons, copies, odd values."""

from datetime import datetime, timezone

from pyspark.sql import functions as F

from revsense import schemas
from revsense.operators import messages as msg
from tests.helpers import rows

TS = datetime(2025, 3, 3, tzinfo=timezone.utc)

# Made-up message values covering every decoding rule, with the expected
# (product_id, review, event_time) or the rejection reason.
CASES = [
    (b'{"product_id":"A","review":"ok","timestamp":1.5}', ("A", "ok", 1.5), None),
    (b'{"product_id":7,"review":"ok"}', ("7", "ok", None), None),
    (b'{"product_id":"A","review":"ok","timestamp":"x"}', ("A", "ok", None), None),
    (b'{"product_id":"A","review":"ok","timestamp":"NaN"}', ("A", "ok", None), None),
    (b'{"product_id":"A","review":""}', ("A", "", None), None),
    (b'{"product_id":"A","review":" \\u00a0\\t"}', ("A", " \xa0\t", None), None),
    (b'{"product_id":"A","review":{"a": 1},"z":1}', ("A", '{"a":1}', None), None),
    (b'{"product_id":"b0x ","review":"caf\xc3\xa9"}', ("b0x ", "caf\xe9", None), None),
    (b'{"product_id":"A","review":"o\xffk"}', ("A", "o�k", None), None),
    (b'{"product_id":"A"}', None, "missing_review"),
    (b'{"product_id":"A","review":null}', None, "missing_review"),
    (b'{"Product_ID":"A","review":"ok"}', None, "missing_product_id"),
    (b'{"product_id":"A","review":"ok","x":1,"x":2,"n":{"y":1,"y":2}}', ("A", "ok", None), None),
    (b'{"product_id":"A","review":"ok","review":"last"}', ("A", "last", None), None),
    (b"{}", None, "missing_product_id"),
    (b"{bad", None, "malformed"),
    (b'{"product_id":"A","review":"ok"', None, "malformed"),
    (b"[]", None, "malformed"),
    (b'{"product_id":"A","review":"ok"} and more', None, "malformed"),
    (b'{"product_id":"A","review":"ok"}{"product_id":"B","review":"no"}', None, "malformed"),
    (b'{"product_id":"A","review":"ok"},"#end"', None, "malformed"),
    (b'{"product_id":"A"},{"review":"ok"}', None, "malformed"),
    (b'[{"product_id":"A","review":"ok"}]', None, "malformed"),
    (b"{'product_id':'A','review':'ok'}", None, "malformed"),
    (b'{"product_id":"A","review":"a\nb"}', None, "malformed"),
    (b"null", None, "malformed"),
    (b"", None, "malformed"),
    (None, None, "malformed"),
]


def envelopes(spark, values, topic="product-reviews"):
    data = [(None, v, topic, 0, i, TS, 0) for i, v in enumerate(values)]
    return spark.createDataFrame(data, schemas.ENVELOPE)


def test_decode_and_reasons(spark):
    env = envelopes(spark, [c[0] for c in CASES])
    decoded = {r.offset: (r.product_id, r.review, r.event_time) for r in msg.decode_review_messages(env).collect()}
    bad = {r.offset: r.reason for r in msg.invalid_review_messages(env).collect()}
    for i, (_, expected, reason) in enumerate(CASES):
        if expected is not None:
            assert decoded[i] == expected, i
            assert i not in bad
        else:
            assert bad[i] == reason, i
            assert i not in decoded
    assert len(decoded) + len(bad) == len(CASES)


def test_copies_count_once_and_resends_twice(spark):
    v = b'{"product_id":"A","review":"fine","timestamp":1.0}'
    data = [
        (None, v, "product-reviews", 0, 10, TS, 0),
        (None, v, "product-reviews", 0, 10, TS, 0),  # archive copy
        (None, v, "product-reviews", 3, 99, TS, 0),  # producer re-send, new offset
        (None, b"{bad", "product-reviews", 1, 5, TS, 0),
        (None, b"{bad", "product-reviews", 1, 5, TS, 0),
        (None, v, "other-topic", 0, 11, TS, 0),
    ]
    env = spark.createDataFrame(data, schemas.ENVELOPE)
    assert msg.decode_review_messages(env).count() == 2
    assert msg.invalid_review_messages(env).count() == 1
    assert msg.valid_messages(env, with_text=False).count() == 2


def test_decode_covers_every_archived_message(spark, sf001):
    env = spark.read.parquet(f"{sf001}/review_messages.parquet")
    distinct = env.select("topic", "partition", "offset").distinct().count()
    good = msg.decode_review_messages(env)
    bad = msg.invalid_review_messages(env)
    assert good.count() + bad.count() == distinct
    assert good.join(bad, ["partition", "offset"]).count() == 0
    assert good.where(F.col("product_id").isNull() | F.col("review").isNull()).count() == 0


def test_valid_messages_keyword_flag(spark):
    env = envelopes(spark, [b'{"product_id":"A","review":"So BAD"}', b'{"product_id":"A","review":"nice"}'])
    got = rows(msg.valid_messages(env), ["offset", "is_neg"])
    assert got == [(0, 1), (1, 0)]


def test_daily_quality_counts_each_message_once_per_outcome(spark):
    from datetime import timedelta

    # Made-up payloads on two days: copies of one message, a re-send, and every rejection kind.
    good = b'{"product_id":"A","review":"fine"}'
    day2 = TS + timedelta(days=1, hours=23)
    data = [
        (None, good, "product-reviews", 0, 1, TS, 0),
        (None, good, "product-reviews", 0, 1, TS, 0),
        (None, good, "product-reviews", 1, 1, TS, 0),
        (None, b"{bad", "product-reviews", 0, 2, TS, 0),
        (None, b'{"review":"x"}', "product-reviews", 0, 3, day2, 0),
        (None, b'{"product_id":"A"}', "product-reviews", 0, 4, day2, 0),
        (None, good, "product-reviews", 0, 5, day2, 0),
        (None, good, "other-topic", 0, 6, day2, 0),
    ]
    env = spark.createDataFrame(data, schemas.ENVELOPE)
    got = {(r.day_start.replace(tzinfo=timezone.utc), r.status): (r.messages, r.share)
           for r in msg.daily_message_quality(env).collect()}
    d1, d2 = TS, TS + timedelta(days=1)
    assert got == {
        (d1, "valid"): (2, 2 / 3),
        (d1, "malformed"): (1, 1 / 3),
        (d2, "missing_product_id"): (1, 1 / 3),
        (d2, "missing_review"): (1, 1 / 3),
        (d2, "valid"): (1, 1 / 3),
    }


def test_daily_quality_equals_decoded_and_quarantined(spark, sf001):
    from collections import Counter

    env = spark.read.parquet(f"{sf001}/review_messages.parquet")
    want = Counter()
    for r in msg.decode_review_messages(env).collect():
        want[(int(r.broker_ts.timestamp() // 86400), "valid")] += 1
    for r in msg.invalid_review_messages(env).collect():
        want[(int(r.broker_ts.timestamp() // 86400), r.reason)] += 1
    got = msg.daily_message_quality(env).collect()
    assert {(int(r.day_start.timestamp() // 86400), r.status): r.messages for r in got} == dict(want)
    per_day = Counter()
    for r in got:
        per_day[r.day_start] += r.share
    assert all(abs(v - 1.0) < 1e-9 for v in per_day.values())
