"""Encoding messages and publishing them keyed by product, in order."""

import json
from datetime import datetime, timezone

from pyspark.sql import functions as F

from revsense.operators import messages as msg
from revsense.operators import publish as pub
from revsense import workspace
from revsense.plans import publish_jobs
from revsense.sources import read_topic_archive


def test_form_messages_round_trip(spark, sf001):
    subs = spark.read.parquet(f"{sf001}/form_submissions.parquet")
    out = publish_jobs.submit_form_reviews(spark, sf001)
    by_id = {r.submission_id: r for r in subs.collect()}
    assert out.count() == sum(1 for r in by_id.values() if r.review.strip())
    for r in out.collect():
        src = by_id[r.submission_id]
        v = json.loads(bytes(r.value).decode("utf-8"))
        assert set(v) == {"product_id", "review", "timestamp"}
        assert bytes(r.key).decode("utf-8") == v["product_id"] == src.product_id
        assert v["review"] == src.review.strip()
        micros = round(v["timestamp"] * 1_000_000)
        assert micros == round(src.submitted_at.timestamp() * 1_000_000)


def test_null_timestamp_is_written(spark):
    df = spark.createDataFrame([("A", "x", None)], "product_id string, review string, ts double")
    r = df.select(*pub.encode_messages(F.col("product_id"), F.col("review"), F.col("ts"))).first()
    assert json.loads(bytes(r.value)) == {"product_id": "A", "review": "x", "timestamp": None}


def test_publish_keeps_each_products_order(spark):
    t0 = datetime(2025, 1, 1, tzinfo=timezone.utc)
    hist = spark.createDataFrame(
        [(i, f"P{i % 3}", f"r{i}", "positive", t0) for i in range(200)],
        "id long, product_id string, review string, sentiment string, timestamp timestamp",
    ).repartition(7)
    folder = workspace.new_folder(spark, "publish-test")
    pub.publish(pub.history_messages(hist), archive_path=folder, partitions=4)
    stored = spark.read.parquet(folder)
    # Within every written file, each product's ids rise in file order.
    per_file = stored.select("source.*", F.col("_metadata.file_path").alias("f"), F.col("_metadata.row_index").alias("pos"))
    seen = {}
    for r in per_file.orderBy("f", "pos").collect():
        last = seen.get((r.f, r.product_id), -1)
        assert r.id > last
        seen[(r.f, r.product_id)] = r.id
    # A product is written by one writer only.
    assert per_file.groupBy("product_id").agg(F.countDistinct("f").alias("n")).where("n > 1").count() == 0
    assert stored.count() == 200
    # The archive decodes to every message, each product's in the order of its ids.
    decoded = msg.decode_review_messages(read_topic_archive(spark, folder))
    found = {}
    for r in decoded.orderBy("broker_ts", "partition", "offset").collect():
        found.setdefault(r.product_id, []).append(int(r.review[1:]))
    assert found == {f"P{k}": list(range(k, 200, 3)) for k in range(3)}


def test_rekey_values_parse_back(spark, sf001):
    out = publish_jobs.rekey_review_topic(spark, sf001)
    r = out.first()
    v = json.loads(bytes(r.value).decode("utf-8"))
    assert set(v) == {"product_id", "review", "timestamp"}
    assert bytes(r.key).decode("utf-8") == v["product_id"]
