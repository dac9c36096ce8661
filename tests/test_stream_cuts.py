"""The streaming store job equals the batch jobs for any cut of the topic into files."""

import json
import os
from collections import Counter
from datetime import datetime, timedelta, timezone

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from revsense import schemas
from revsense.operators import messages as msg
from revsense.operators import stats
from revsense import workspace
from revsense.sources import read_review_stream
from revsense.streaming import store_job as sj

T0 = datetime(2025, 3, 3, tzinfo=timezone.utc)
COLS = ["product_id", "total_reviews", "positive_count", "negative_count", "positive_pct", "score", "alert",
        "last_updated"]


def envelope_rows(kinds):
    """Made-up topic messages: product, negative flag, with some archive copies."""
    rows = []
    for i, (pid, negative, copy) in enumerate(kinds):
        value = json.dumps({"product_id": pid, "review": "it broke" if negative else "fine", "timestamp": 1.0})
        row = (None, value.encode(), "product-reviews", i % 2, 100 + i, T0 + timedelta(seconds=i), 0)
        rows.append(row)
        if copy:
            rows.append(row)
    return rows


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    kinds=st.lists(st.tuples(st.sampled_from(["A", "B", "C"]), st.booleans(), st.booleans()), min_size=8, max_size=40),
    cuts=st.lists(st.integers(1, 39), min_size=1, max_size=3, unique=True),
    mixed=st.randoms(use_true_random=False),
)
def test_any_cut_order_and_restart_equals_batch(spark, kinds, cuts, mixed):
    rows = envelope_rows(kinds)
    mixed.shuffle(rows)  # later messages may come in earlier files
    env = spark.createDataFrame(rows, schemas.ENVELOPE)
    root = workspace.new_folder(spark, "stream-cuts")
    src = os.path.join(root, "source")
    bounds = sorted({c for c in cuts if c < len(rows)})
    pieces = [rows[a:b] for a, b in zip([0] + bounds, bounds + [len(rows)]) if rows[a:b]]
    half = max(1, len(pieces) // 2)
    for piece in pieces[:half]:
        spark.createDataFrame(piece, schemas.ENVELOPE).coalesce(1).write.mode("append").parquet(src)
    sj.run_store_stream(spark, read_review_stream(spark, src, max_files_per_trigger=1), root)
    for piece in pieces[half:]:
        spark.createDataFrame(piece, schemas.ENVELOPE).coalesce(1).write.mode("append").parquet(src)
    store = sj.run_store_stream(spark, read_review_stream(spark, src, max_files_per_trigger=1), root)

    scored = msg.valid_messages(env, with_text=False)
    want = Counter(tuple(r) for r in stats.build_product_stats(scored).select(*COLS).collect())
    got = Counter(tuple(r) for r in sj.current_stats(store).select(*COLS).collect())
    assert got == want
    ev_cols = ["partition", "offset", "total_reviews", "negative_count", "prev_rate", "rate"]
    assert Counter(tuple(r) for r in sj.current_spikes(store).select(*ev_cols).collect()) == Counter(
        tuple(r) for r in stats.negative_spike_events(scored).select(*ev_cols).collect()
    )
    ids = sorted(r.id for r in store.read("review_history").collect())
    assert ids == list(range(1, scored.count() + 1))
