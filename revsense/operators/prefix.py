"""Running counts in a total order without putting a whole group in one task.

A window ``partitionBy(key).orderBy(t)`` sends every row of a key to one
task, so one hot product (a third of all reviews) would be sorted and
buffered by a single executor. Instead the rows are cut into buckets that
follow the order (for example one minute of broker time per product):

1. count and sum every (key, bucket) - a partial aggregate;
2. prefix-sum those bucket totals per key - a window over at most
   (time span / bucket width) rows per key, independent of data volume;
3. number the rows inside each (key, bucket) and add the bucket's offset.

Step 3 is a window over one bucket, whose size is bounded by the rate of a
key times the bucket width. The result equals a single ordered window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revsense.workspace import stage_table


def time_bucket(ts: Column, seconds: int) -> Column:
    """Index of the ``seconds``-wide interval, aligned to the epoch, holding ``ts``.

    Integer arithmetic only: the microseconds minus their non-negative
    remainder divide exactly, so no rounding can move a row across a
    bucket boundary.
    """
    micros = F.unix_micros(ts)
    width = F.lit(seconds * 1_000_000).cast("long")
    return ((micros - F.pmod(micros, width)) / width).cast("long")


def running_totals(
    df: DataFrame,
    *,
    by: Sequence[str],
    buckets: Sequence[tuple[Column, bool]],
    order: Sequence[Column],
    sums: dict[str, Column] | None = None,
    position: str = "position",
    materialize: bool = True,
) -> DataFrame:
    """Add a 1-based ``position`` and running sums in ``order`` within ``by``.

    ``buckets`` are (expression, ascending) pairs whose order must agree
    with ``order``: a row in an earlier bucket always comes earlier. Each
    entry of ``sums`` adds a column with the inclusive running sum of that
    expression. Bucket values must not be NULL. ``order`` must refer to
    columns by name (``F.col``), since the input may be re-read from storage.

    The input is read twice (bucket totals, then rows). With
    ``materialize`` it is first written once as a Parquet table under the
    session's work root, so an expensive input (JSON decoding, a shuffle)
    is not computed twice and the bucket-total pass reads only the columns
    it needs; pass False for an input that is already cached or cheap to
    read.
    """
    sums = sums or {}
    bnames = [f"_bucket{i}" for i in range(len(buckets))]
    keys = list(by) + bnames
    src = [f"_v_{name}" for name in sums]
    staged = df.select(
        "*",
        *[expr.alias(n) for (expr, _), n in zip(buckets, bnames)],
        *[expr.alias(s) for expr, s in zip(sums.values(), src)],
    )
    if materialize and not df.isStreaming:
        staged = stage_table(staged, "running-input")

    totals = staged.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_bucket_n"),
        *[F.sum(s).alias(f"_bucket_{s}") for s in src],
    )
    earlier = (
        Window.partitionBy(*by)
        .orderBy(*[F.col(n).asc() if asc else F.col(n).desc() for (_, asc), n in zip(buckets, bnames)])
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = totals.select(
        *keys,
        F.coalesce(F.sum("_bucket_n").over(earlier), F.lit(0)).alias("_off_n"),
        *[F.coalesce(F.sum(f"_bucket_{s}").over(earlier), F.lit(0)).alias(f"_off_{s}") for s in src],
    )

    within = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    joined = staged.join(offsets, keys)
    out_cols = [F.col(c) for c in df.columns]
    out_cols.append((F.col("_off_n") + F.count(F.lit(1)).over(within)).alias(position))
    for name, s in zip(sums, src):
        out_cols.append((F.col(f"_off_{s}") + F.sum(s).over(within)).alias(name))
    return joined.select(*out_cols)
