"""What each of several filters removes, for every order in which they may run.

A row fails some set of filters. In a given order, the first of them removes
it. All orders that begin alike follow each other in lexicographic order, so
the orders in which one filter removes the rows of one set at one step form
intervals of ranks. Counts are added where an interval begins and subtracted
where it ends; running sums over the ranks then give the rows removed in every
order, without applying any order to any row.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

MOST_FILTERS = 7


def rank(prefix: tuple[int, ...], n: int) -> int:
    """Lexicographic rank of the first order of ``n`` filters that begins with ``prefix`` (its Lehmer code)."""
    smaller = (x - sum(y < x for y in prefix[:i]) for i, x in enumerate(prefix))
    return sum(count * factorial(n - 1 - i) for i, count in enumerate(smaller))


def removal_intervals(n: int) -> list[tuple[int, int, int, int]]:
    """(failed filters as bits, step, first rank, rank after the last) of every removal."""
    found = []
    for step in range(1, n + 1):
        for prefix in permutations(range(n), step):
            start = rank(prefix, n)
            passed = sum(1 << x for x in prefix[:-1])
            for failed in range(1 << n):
                if failed >> prefix[-1] & 1 and not failed & passed:
                    found.append((failed, step, start, start + factorial(n - step)))
    return found


def _orders(spark: SparkSession, names: list[str]) -> DataFrame:
    """``rank``, ``filter_order``, ``step`` and the place and name of the filter at that step."""
    rows = [
        (at, "".join(names[x] for x in order), step, x)
        for at, order in enumerate(permutations(range(len(names))))
        for step, x in enumerate(order, 1)
    ]
    return spark.createDataFrame(rows, "rank int, filter_order string, step int, filter int")


def audit(rows: DataFrame, part: str, filters: dict[str, Column], weights: dict[str, Column]) -> DataFrame:
    """One row per value of ``part``, order of the filters, and step.

    ``filters`` names the condition under which a row fails each filter, at
    most ``MOST_FILTERS`` of them; a null condition is no failure. Returned
    counts: ``kept`` after the step, ``removed`` by it, ``redundant`` (failing
    its filter but removed before), ``unique_fails`` (failing its filter
    only), ``shapley`` (removed by its filter over all orders together) and,
    for each of ``weights``, its sum over the removed rows. A null part stays
    a part of its own; no rows give no result.
    """
    spark, names, n = rows.sparkSession, list(filters), len(filters)
    if not 1 <= n <= MOST_FILTERS:
        raise ValueError(f"from 1 to {MOST_FILTERS} filters can be compared")
    failed = sum((F.when(x, 1 << i).otherwise(0) for i, x in enumerate(filters.values())), F.lit(0))
    counted = rows.select(F.col(part).alias("part"), failed.alias("failed"), *[w.alias(k) for k, w in weights.items()])
    sums = [F.count("*").alias("removed"), *[F.coalesce(F.sum(k), F.lit(0)).cast("long").alias(k) for k in weights]]
    measures = ["removed", *weights]
    # From here on there are at most 2**n rows for each part.
    counted = counted.groupBy("part", "failed").agg(*sums)

    intervals = spark.createDataFrame(removal_intervals(n), "failed int, step int, start int, stop int")
    spans = counted.join(F.broadcast(intervals), "failed")
    edges = [
        spans.select("part", "step", F.col(at).alias("rank"), *[(sign * F.col(m)).alias(m) for m in measures])
        for at, sign in (("start", 1), ("stop", -1))
    ]
    steps = F.explode(F.sequence(F.lit(1), F.lit(n))).alias("step")
    ranks = F.explode(F.sequence(F.lit(0), F.lit(factorial(n) - 1))).alias("rank")
    parts = counted.groupBy("part").agg(F.sum("removed").alias("total"))
    none = parts.select("part", steps).select("part", "step", ranks, *[F.lit(0).cast("long").alias(m) for m in measures])
    changes = edges[0].union(edges[1]).union(none).groupBy("part", "step", "rank").agg(*[F.sum(m).alias(m) for m in measures])
    upto = Window.partitionBy("part", "step").orderBy("rank").rowsBetween(Window.unboundedPreceding, 0)
    removed = changes.select("part", "step", "rank", *[F.sum(m).over(upto).alias(m) for m in measures])
    removed = removed.join(F.broadcast(_orders(spark, names)), ["rank", "step"])

    single = [F.struct(F.lit(i).alias("filter"), (F.col("failed").bitwiseAND(1 << i) > 0).alias("fails")) for i in range(n)]
    alone = F.col("failed") == F.element_at(F.array(*[F.lit(1 << i) for i in range(n)]), F.col("f.filter") + 1)
    by_filter = (
        counted.select("part", "failed", "removed", F.explode(F.array(*single)).alias("f"))
        .groupBy("part", F.col("f.filter").alias("filter"))
        .agg(
            F.sum(F.when(F.col("f.fails"), F.col("removed")).otherwise(0)).alias("fails"),
            F.sum(F.when(alone, F.col("removed")).otherwise(0)).alias("unique_fails"),
        )
    )
    known = by_filter.join(parts, by_filter["part"].eqNullSafe(parts["part"])).select(by_filter["*"], "total")
    known = known.withColumnRenamed("part", "of").withColumnRenamed("filter", "which")
    found = removed.join(known, removed["part"].eqNullSafe(known["of"]) & (removed["filter"] == known["which"]))
    earlier = Window.partitionBy("part", "rank").orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    return found.select(
        "part",
        "filter_order",
        "step",
        (F.col("total") - F.sum("removed").over(earlier)).alias("kept"),
        "removed",
        (F.col("fails") - F.col("removed")).alias("redundant"),
        "unique_fails",
        *weights,
        F.sum("removed").over(Window.partitionBy("part", "filter")).alias("shapley"),
    )


def first_with_text(docs: DataFrame, key: str) -> DataFrame:
    """``doc_id`` and ``key`` of the smallest id among the documents that share a ``key``."""
    return docs.groupBy(key).agg(F.min("doc_id").alias("doc_id")).select("doc_id", key)
