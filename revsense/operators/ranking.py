"""Top-k per group without sorting a whole group in one task.

A window ``partitionBy(group).orderBy(score)`` sorts every row of a group
in one task. Here each group is first cut into salt buckets by a hash of a
row key; each bucket keeps its own top k (a window over 1/salts of the
group), and the final ranking sorts at most ``salts * k`` survivors per
group. The result equals a single ranking whenever the order is total.

For the rows with the smallest values of a 64-bit hash, a plain
``orderBy(hash).limit(n)`` sends up to n rows from every task to one merge
task. ``lowest_hash_cutoffs`` instead counts, in one distributed pass, how
many rows fall under each of a ladder of doubling hash cutoffs; filtering on the
first cutoff that keeps at least n rows leaves about 2n rows in all (the
hash is uniform), and the top-n of those is the same as the top-n of all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_SALTS = 64
# Cutoffs at 2^-64, 2^-63, ..., 1 of the signed 64-bit hash range: h is under
# cutoff number j exactly when h + 2^63, read as unsigned, has at most j bits.
HASH_CUTOFFS = [-(2**63) + (1 << j) - 1 for j in range(65)]


def _bit_length_unsigned(h: Column) -> Column:
    """Bits of ``h + 2^63`` read as an unsigned 64-bit number (0 .. 64)."""
    u = h.bitwiseXOR(F.lit(-(2**63)))
    return F.when(u == F.lit(0), F.lit(0)).otherwise(F.length(F.bin(u)))


def lowest_hash_cutoffs(df: DataFrame, h: Column, group: str | None = None) -> dict:
    """Rows with ``h`` at or below each of ``HASH_CUTOFFS``, per value of ``group``.

    Returns {group value: [count per cutoff]} (key None without a group).
    One aggregation of a bit-length histogram with partial counts per task;
    at most 65 small rows per group reach the driver.
    """
    g = F.col(group) if group else F.lit(None)
    hist = df.select(g.alias("_g"), _bit_length_unsigned(h).alias("_bits")).groupBy("_g", "_bits").count()
    out: dict = {}
    for r in hist.collect():
        out.setdefault(r["_g"], [0] * len(HASH_CUTOFFS))[r["_bits"]] += r["count"]
    for counts in out.values():
        for j in range(1, len(counts)):
            counts[j] += counts[j - 1]
    return out


def cutoff_keeping(counts: list[int] | None, n: int) -> int:
    """The smallest cutoff under which at least ``n`` rows fall (all rows if fewer exist)."""
    for t, c in zip(HASH_CUTOFFS, counts or []):
        if c >= n:
            return t
    return HASH_CUTOFFS[-1]


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    k: int,
    key_col: str,
    salts: int = DEFAULT_SALTS,
    rank_col: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of every group in ``order``, with their 1-based rank.

    ``order`` must be a total order within a group (end it with a unique
    key) for the result to be repeatable.
    """
    salt = F.pmod(F.xxhash64(F.col(key_col)), F.lit(salts))
    per_salt = Window.partitionBy(*group_cols, "_salt").orderBy(*order)
    survivors = (
        df.withColumn("_salt", salt)
        .withColumn("_salt_rank", F.row_number().over(per_salt))
        .where(F.col("_salt_rank") <= k)
        .drop("_salt", "_salt_rank")
    )
    per_group = Window.partitionBy(*group_cols).orderBy(*order)
    return survivors.withColumn(rank_col, F.row_number().over(per_group).cast("long")).where(F.col(rank_col) <= k)
