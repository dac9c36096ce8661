"""Physical plans keep the scale properties the jobs are designed for."""

import re

from revsense.operators import messages as msg
from revsense.operators import stats
from revsense.operators.history import number_in_arrival_order
from revsense.plans import message_jobs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_running_stats_never_window_a_whole_product(spark, sf001):
    scored = msg.valid_messages(spark.read.parquet(f"{sf001}/review_messages.parquet"), with_text=False)
    plan = plan_text(stats.running_product_stats(scored))
    windows = re.findall(r"Window \[.*?\], \[(.*?)\], \[", plan)
    assert windows, plan
    for partition_spec in windows:
        assert "product_id" in partition_spec
    # The row-level window is partitioned by product and time bucket.
    assert any("_bucket0" in spec for spec in windows)
    assert "SinglePartition" not in plan


def test_current_state_jobs_are_partial_aggregates(spark, sf001):
    plan = plan_text(message_jobs.build_product_stats(spark, sf001))
    assert "Window" not in plan
    assert "partial_max(struct(" in plan and "partial_count" in plan


def test_only_bucket_totals_meet_in_one_partition(spark, sf001):
    decoded = msg.decode_review_messages(spark.read.parquet(f"{sf001}/review_messages.parquet"))
    scored = decoded.withColumn("prediction", decoded["offset"] % 2 * 1.0)
    plan = plan_text(number_in_arrival_order(scored, 1, materialize=False))
    # Each single-partition exchange feeds the window over per-bucket totals.
    for m in re.finditer(r"Exchange SinglePartition", plan):
        below = plan[m.end(): m.end() + 400]
        assert "HashAggregate" in below, below


def test_message_payload_is_parsed_once(spark, sf001):
    env = spark.read.parquet(f"{sf001}/review_messages.parquet")
    plan = plan_text(msg.decode_review_messages(env))
    assert plan.count("from_json(") == 1 and "parse_json" not in plan
