"""The batch store: tables are created empty, and a marker makes the rows of a batch visible together."""

import os
from collections import Counter

from pyspark.sql import types as T

from revsense import workspace
from revsense.plans.store import BatchStore

SCHEMA = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.LongType())])


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_batches_appear_with_their_marker(spark, monkeypatch):
    root = workspace.new_folder(spark, "store-test")
    store = BatchStore(spark, root, {"t": SCHEMA, "u": SCHEMA})
    frame = lambda *rows: spark.createDataFrame(rows, SCHEMA)
    assert store.read("t").count() == 0 and store.last_commit() is None
    assert store.read("t").schema == SCHEMA and os.path.isdir(os.path.join(root, "t"))
    store.commit(0, {"t": frame(("a", 1), ("a", 1)), "u": frame(("x", 1))}, 2)

    # A batch that fails between its tables leaves nothing visible, and its repetition counts once.
    plain = BatchStore._append
    monkeypatch.setattr(BatchStore, "_append", lambda self, name, rows: 1 / 0 if name == "u" else plain(self, name, rows))
    try:
        store.commit(1, {"t": frame(("lost", 1)), "u": frame(("lost", 1))}, 3)
    except ZeroDivisionError:
        pass
    monkeypatch.undo()
    assert bag(store.read("t")) == {("a", 1): 2} and store.last_commit()["batch"] == 0
    store.commit(1, {"t": frame(("b", 2))}, 3)

    again = BatchStore(spark, root, {"t": SCHEMA, "u": SCHEMA})  # existing rows stay
    assert bag(again.read("t")) == {("a", 1): 2, ("b", 2): 1} and bag(again.read("u")) == {("x", 1): 1}
    assert (again.last_commit()["batch"], again.last_commit()["last_id"]) == (1, 3)


def test_no_read_lists_markers_in_the_driver(spark):
    store = BatchStore(spark, workspace.new_folder(spark, "store-plan"), {"t": SCHEMA})
    plan = store.read("t")._jdf.queryExecution().executedPlan().toString()
    assert "LeftSemi" in plan and plan.count("Scan parquet") == 2
