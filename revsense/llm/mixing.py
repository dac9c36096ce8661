"""Mix sources to target weights by capped water-filling.

Every source gets its weight's share of the mix, but no source more than
``epochs`` times its size: what it can't give is shared among the others by
weight, until none is above. Then whole repetitions are taken, and of the
fraction that is left so many documents, in a seeded order, as come nearest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revsense.workspace import stage_table

# Documents of one source are put in order in so many groups by their hash.
GROUPS = 4096


def targets(sources: DataFrame, total: Column, epochs: float = 2.0) -> DataFrame:
    """Add ``target`` to ``sources``, one row per source with ``size`` and ``weight``.

    A source is full when the water level, times its weight, reaches its cap.
    Sources fill up in the order of cap by weight, so the level follows from
    the caps of those before and the weights of those after. Sizes and
    weights must not be negative; a source of weight 0 gets nothing.
    """
    cap = F.col("size") * epochs
    rows = sources.withColumn("cap", cap).withColumn("full_at", F.when(F.col("weight") > 0, F.col("cap") / F.col("weight")))
    order = Window.orderBy("full_at", "weight", "size")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("full_at", "weight", "size").rowsBetween(0, Window.unboundedFollowing)
    usable = rows.where("weight > 0").withColumn(
        "level", (total - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(everything)
    )
    # The first source that isn't full sets the level for itself and all after it.
    settled = F.first(F.when(F.col("level") < F.col("full_at"), F.col("level")), ignorenulls=True)
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    usable = usable.withColumn("target", F.coalesce(settled.over(upto) * F.col("weight"), F.col("cap")))
    nothing = rows.where("weight <= 0 or weight is null").withColumn("level", F.lit(0.0)).withColumn("target", F.lit(0.0))
    return usable.unionByName(nothing).drop("cap", "full_at", "level")


def repetitions(docs: DataFrame, sources: DataFrame, seed: int = 11) -> DataFrame:
    """Add ``times``, how often the mix takes each document, to ``docs``.

    ``docs`` has doc_id, source and size, ``sources`` source, source_size and
    target. The order within a source follows a seeded hash of the id, so runs
    agree. Sums over groups of hashes come first and only then those within a
    group, so that no task holds a whole source. Null sources are one source.
    """
    place = F.xxhash64("doc_id", F.lit(seed))
    rows = docs.withColumn("place", place).withColumn("bucket", F.pmod(F.shiftright("place", 32), F.lit(GROUPS)))
    sums = rows.groupBy("source", "bucket").agg(F.sum("size").alias("held"))
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.withColumn("before", F.coalesce(F.sum("held").over(earlier), F.lit(0))).drop("held")
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    shares = sources.withColumn("whole", whole).withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))
    offsets = (
        sums.join(shares, sums["source"].eqNullSafe(shares["source"]))
        .select(sums["source"].alias("of"), F.col("bucket").alias("group"), "before", "whole", "rest", "source_size", "target")
    )
    within = Window.partitionBy("source", "bucket").orderBy("place", "doc_id")
    found = rows.join(offsets, rows["source"].eqNullSafe(offsets["of"]) & (rows["bucket"] == offsets["group"]))
    reached = F.col("before") + F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0))
    # A document at the edge is taken if more than half of it still fits.
    more = (reached - F.col("size") / 2 < F.col("rest")).cast("long")
    return found.withColumn("times", F.col("whole") + more).drop("place", "bucket", "of", "group", "before", "whole", "rest")


def words(text: Column) -> Column:
    """Number of words between ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def mix(docs: DataFrame, weights: tuple[float, ...] = (3.0, 1.0, 2.0), share: float = 1.5, epochs: float = 2.0) -> DataFrame:
    """How often a mix of ``share`` times all words takes each document.

    ``docs`` needs doc_id, source and text. Sources in the order of their code
    points, null last, get the ``weights`` in turn. Returns doc_id, source,
    size, source_size, target and times. Texts stay where they are.
    """
    sizes = stage_table(docs.select("doc_id", "source", words(F.col("text")).alias("size")), "document-sizes")
    sources = sizes.groupBy("source").agg(F.sum("size").alias("size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int"))
    sources = sources.withColumn("weight", weight)
    total = F.lit(float(share * (sizes.agg(F.sum("size")).first()[0] or 0)))
    filled = targets(sources, total, epochs).select("source", F.col("size").alias("source_size"), "target")
    return repetitions(sizes, stage_table(filled, "source-targets"))
