"""When each product's spike alert was raised, how long it stayed on and when it was cleared."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revsense.functions import prev_rate_before_last, spike_fires
from revsense.functions.metrics import SPIKE_LAST_REVIEW
from revsense.operators.stats import first_reviews


def alert_periods(scored: DataFrame, stored: DataFrame) -> DataFrame:
    """One row per unbroken run of alerting states of a product.

    A product's states are its row in ``stored``, if any, then one after each
    of its reviews in ``scored``. The spike rule can't fire after a product's
    sixth review, so a run has ended by the seventh state after the stored
    one; only so many reviews of a product are looked at. ``cleared_at`` is
    null for a run that no later state ended.
    """
    first = first_reviews(scored, SPIKE_LAST_REVIEW + 1)
    arrival = F.struct("broker_ts", "partition", "offset")
    reviews = first.select("product_id", F.col("broker_ts").alias("at"), arrival.alias("arrival"), "is_neg")
    none = F.lit(None)
    before = stored.select(
        "product_id",
        F.col("last_updated").alias("at"),
        none.cast(reviews.schema["arrival"].dataType).alias("arrival"),
        none.cast("int").alias("is_neg"),
        F.col("total_reviews").alias("old_total"),
        F.col("negative_count").alias("old_negative"),
        (F.col("alert") != F.lit("")).alias("stored_on"),
    )
    order = Window.partitionBy("product_id").orderBy(F.col("arrival").asc_nulls_first())
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    states = before.unionByName(reviews, allowMissingColumns=True)
    counted = states.select(
        "product_id",
        "at",
        "arrival",
        "is_neg",
        "stored_on",
        (F.count("is_neg").over(upto) + F.coalesce(F.sum("old_total").over(upto), F.lit(0))).alias("total"),
        F.coalesce(F.sum(F.coalesce("is_neg", "old_negative")).over(upto), F.lit(0)).alias("neg"),
    )
    total, neg = F.col("total"), F.col("neg")
    fires = spike_fires(total, F.try_divide(neg.cast("double"), total.cast("double")), prev_rate_before_last(neg, total, F.col("is_neg")))
    marked = counted.select("product_id", "at", "arrival", F.coalesce("stored_on", fires).alias("on"))
    starts = F.col("on") & ~F.lag("on", 1, False).over(order)
    runs = marked.withColumn("starts", starts).select(
        "product_id",
        F.struct("arrival", "at").alias("state"),
        "on",
        F.when(~F.lead("on").over(order), F.lead("at").over(order)).alias("next_off"),
        F.sum(F.col("starts").cast("long")).over(upto).alias("period"),
    )
    return (
        runs.where("on")
        .groupBy("product_id", "period")
        .agg(
            F.min("state")["at"].alias("raised_at"),
            F.max("state")["at"].alias("last_alert_at"),
            F.count("*").alias("states"),
            F.max("next_off").alias("cleared_at"),
        )
    )
