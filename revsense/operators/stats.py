"""Per-product counters, running statistics and the negative-spike rule.

Input rows are scored reviews: ``product_id``, ``is_neg`` (1 negative,
0 positive) and the arrival-order columns ``broker_ts``, ``partition``,
``offset``. Everything that only needs a product's current state is a
partial aggregate (count, sum, max), so a hot product costs no more
than any other; only the per-review outputs need ordered running totals,
and those go through :mod:`revsense.operators.prefix`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revsense.functions import (
    alert_for,
    negative_pct,
    positive_pct,
    prev_rate_before_last,
    product_score,
    spike_fires,
    whole_percent,
)
from revsense.functions.metrics import SPIKE_LAST_REVIEW
from revsense.operators.prefix import running_totals, time_bucket
from revsense.operators.ranking import top_k_per_group

STATS_COLUMNS = [
    "product_id",
    "total_reviews",
    "positive_count",
    "negative_count",
    "positive_pct",
    "score",
    "alert",
    "last_updated",
]

# Width of the broker-time buckets that split a product's reviews for the
# running totals; one minute bounds a bucket by a product's per-minute rate.
DEFAULT_BUCKET_SECONDS = 60


def _arrival() -> list[Column]:
    return [F.col("broker_ts").asc(), F.col("partition").asc(), F.col("offset").asc()]


def product_counts(scored: DataFrame) -> DataFrame:
    """total_reviews, positive_count, negative_count per product_id."""
    return scored.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("total_reviews"),
        (F.count(F.lit(1)) - F.sum("is_neg")).alias("positive_count"),
        F.sum("is_neg").alias("negative_count"),
    )


def product_review_counts(scored: DataFrame) -> DataFrame:
    """Counters and metrics per product over all scored reviews."""
    c = product_counts(scored)
    total, pos, neg = F.col("total_reviews"), F.col("positive_count"), F.col("negative_count")
    return c.select(
        "product_id",
        "total_reviews",
        "positive_count",
        "negative_count",
        positive_pct(pos, total).alias("positive_pct"),
        product_score(pos, neg, total).alias("score"),
        (neg.cast("double") / total.cast("double")).alias("negative_rate"),
        negative_pct(neg, total).alias("negative_pct"),
    )


def running_counts(scored: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Each review with its product's counters up to and including it.

    Adds total_reviews (1-based position within the product) and
    negative_count, in arrival order.
    """
    return running_totals(
        scored,
        by=["product_id"],
        buckets=[(time_bucket(F.col("broker_ts"), bucket_seconds), True)],
        order=_arrival(),
        sums={"negative_count": F.col("is_neg").cast("long")},
        position="total_reviews",
    )


def running_product_stats(scored: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """A product's counters, positive share and score after each of its reviews."""
    r = running_counts(scored, bucket_seconds)
    total, neg = F.col("total_reviews"), F.col("negative_count")
    pos = total - neg
    return r.select(
        "partition",
        "offset",
        "product_id",
        "total_reviews",
        pos.alias("positive_count"),
        "negative_count",
        positive_pct(pos, total).alias("positive_pct"),
        product_score(pos, neg, total).alias("score"),
    )


def _rate_changes(scored: DataFrame, bucket_seconds: int) -> DataFrame:
    r = running_counts(scored, bucket_seconds)
    total, neg = F.col("total_reviews"), F.col("negative_count")
    rate = neg.cast("double") / total.cast("double")
    prev = prev_rate_before_last(neg, total, F.col("is_neg"))
    return r.select(
        "partition",
        "offset",
        "product_id",
        "total_reviews",
        "negative_count",
        rate.alias("rate"),
        prev.alias("prev_rate"),
        (rate - prev).alias("change"),
    )


def negative_rate_changes(scored: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Cumulative negative rate after each review, the rate one review earlier and the change."""
    return _rate_changes(scored, bucket_seconds).select(
        "partition", "offset", "product_id", "total_reviews", "rate", "prev_rate", "change"
    )


def first_reviews(scored: DataFrame, n: int = SPIKE_LAST_REVIEW) -> DataFrame:
    """Each product's earliest reviews, by default those at which the spike rule can fire.

    The n-th review moves the rate by at most 1/n, so later ones never fire.
    Spark applies such a limit before it shuffles, so a hot product is small.
    """
    order = Window.partitionBy("product_id").orderBy(*_arrival())
    rows = scored.select("partition", "offset", "broker_ts", "product_id", "is_neg")
    return rows.withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= n).drop("_n")


def negative_spike_events(scored: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Every review at which the spike rule fires (at least 5 reviews, rate up > 0.15).

    The counters in ``stored`` count as earlier reviews.
    """
    first = first_reviews(scored)
    upto = Window.partitionBy("product_id").orderBy(*_arrival()).rowsBetween(Window.unboundedPreceding, 0)
    total, neg = F.count(F.lit(1)).over(upto), F.sum("is_neg").over(upto).cast("long")
    if stored is not None:
        base = stored.select("product_id", F.col("total_reviews").alias("_total"), F.col("negative_count").alias("_neg"))
        first = first.join(base, "product_id", "left")
        total, neg = total + F.coalesce("_total", F.lit(0)), neg + F.coalesce("_neg", F.lit(0))
    counted = first.withColumn("total_reviews", total).withColumn("negative_count", neg)
    total, neg = F.col("total_reviews"), F.col("negative_count")
    rates = counted.withColumn("prev_rate", prev_rate_before_last(neg, total, F.col("is_neg"))).withColumn(
        "rate", neg.cast("double") / total.cast("double")
    )
    return rates.where(spike_fires(total, F.col("rate"), F.col("prev_rate"))).select(
        "partition", "offset", "product_id", "total_reviews", "negative_count", "prev_rate", "rate"
    )


def spike_alert_messages(events: DataFrame) -> DataFrame:
    """The console alert line of each spike event."""
    msg = F.concat(
        F.lit("🚨 ALERT ["),
        F.col("product_id"),
        F.lit("]: Negative spike! "),
        whole_percent(F.col("prev_rate")),
        F.lit(" → "),
        whole_percent(F.col("rate")),
        F.lit(" negative rate"),
    )
    return events.select("partition", "offset", "product_id", msg.alias("message"))


def batch_state(scored: DataFrame) -> DataFrame:
    """What a set of new reviews contributes per product.

    new_total, new_negative and ``last`` (arrival key and is_neg of the latest
    review) - all partial aggregates, which :func:`merge_states` can combine.
    """
    return scored.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("new_total"),
        F.sum("is_neg").alias("new_negative"),
        F.max(F.struct("broker_ts", "partition", "offset", "is_neg")).alias("last"),
    )


def merge_states(states: DataFrame) -> DataFrame:
    """One state per product from those of several sets of reviews, in any order."""
    return states.groupBy("product_id").agg(
        F.sum("new_total").alias("new_total"), F.sum("new_negative").alias("new_negative"), F.max("last").alias("last")
    )


def stats_rows(
    product_id: Column,
    total: Column,
    neg: Column,
    last_neg: Column,
    last_ts: Column,
) -> list[Column]:
    """The product_stats columns for a product whose latest review is known.

    The alert is decided by the latest review alone: the rate after it
    against the rate one review before (stored counters count as the
    earlier reviews, so a first new review compares with the stored rate).
    """
    pos = total - neg
    rate = neg.cast("double") / total.cast("double")
    prev = prev_rate_before_last(neg, total, last_neg)
    return [
        product_id.alias("product_id"),
        total.alias("total_reviews"),
        pos.alias("positive_count"),
        neg.alias("negative_count"),
        positive_pct(pos, total).alias("positive_pct"),
        product_score(pos, neg, total).alias("score"),
        alert_for(spike_fires(total, rate, prev)).alias("alert"),
        last_ts.alias("last_updated"),
    ]


def build_product_stats(scored: DataFrame) -> DataFrame:
    """The product_stats table from scored reviews alone."""
    return stats_of_state(batch_state(scored))


def stats_of_state(state: DataFrame) -> DataFrame:
    """The product_stats rows of products without stored counters."""
    return state.select(
        *stats_rows(
            F.col("product_id"),
            F.col("new_total"),
            F.col("new_negative"),
            F.col("last.is_neg"),
            F.col("last.broker_ts"),
        )
    )


def merge_product_counts(stored: DataFrame, scored: DataFrame) -> DataFrame:
    """Stored counters plus the counts of new reviews, for every product in either."""
    new = product_counts(scored).select(
        "product_id",
        F.col("total_reviews").alias("n_total"),
        F.col("positive_count").alias("n_pos"),
        F.col("negative_count").alias("n_neg"),
    )
    old = stored.select("product_id", "total_reviews", "positive_count", "negative_count")
    j = old.join(new, "product_id", "full")
    pos = F.coalesce("positive_count", F.lit(0)) + F.coalesce("n_pos", F.lit(0))
    neg = F.coalesce("negative_count", F.lit(0)) + F.coalesce("n_neg", F.lit(0))
    return j.select(
        "product_id",
        (pos + neg).alias("total_reviews"),
        pos.alias("positive_count"),
        neg.alias("negative_count"),
    )


def upsert_product_stats(stored: DataFrame, scored: DataFrame) -> DataFrame:
    """The whole product_stats table after new scored reviews."""
    return upsert_state(stored, batch_state(scored))


def upsert_state(stored: DataFrame, state: DataFrame) -> DataFrame:
    """The whole product_stats table after the reviews that ``state`` sums up.

    Touched products get new counters, metrics, alert and time; new
    products are inserted; every other stored row is kept unchanged.
    """
    old = stored.select(*[F.col(c).alias(f"old_{c}") if c != "product_id" else F.col(c) for c in STATS_COLUMNS])
    j = old.join(state, "product_id", "full")
    touched = F.col("new_total").isNotNull()
    total = F.coalesce("old_total_reviews", F.lit(0)) + F.col("new_total")
    neg = F.coalesce("old_negative_count", F.lit(0)) + F.col("new_negative")
    fresh = stats_rows(F.col("product_id"), total, neg, F.col("last.is_neg"), F.col("last.broker_ts"))
    out = []
    for name, expr in zip(STATS_COLUMNS, fresh):
        if name == "product_id":
            out.append(F.col("product_id"))
        else:
            out.append(F.when(touched, expr).otherwise(F.col(f"old_{name}")).alias(name))
    return j.select(*out)


def product_last_updated(history: DataFrame) -> DataFrame:
    """Latest stored time and number of stored reviews per product."""
    return history.groupBy("product_id").agg(
        F.max("timestamp").alias("last_updated"),
        F.count(F.lit(1)).alias("reviews"),
    )


def lookup_product_counts(stats: DataFrame, product_id: str) -> DataFrame:
    """One product's three counters (no row if it is absent)."""
    return stats.where(F.col("product_id") == F.lit(product_id)).select(
        "product_id", "total_reviews", "positive_count", "negative_count"
    )


DAY_SECONDS = 24 * 3600


def daily_product_sentiment(scored: DataFrame) -> DataFrame:
    """Reviews, negatives and negative share per product and UTC day of broker time.

    The day is an epoch-aligned bucket of broker time, so the result does
    not depend on the session time zone.
    """
    day = F.timestamp_seconds(time_bucket(F.col("broker_ts"), DAY_SECONDS) * F.lit(DAY_SECONDS))
    g = scored.groupBy("product_id", day.alias("day_start")).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.sum("is_neg").cast("long").alias("negative_count"),
    )
    return g.withColumn(
        "negative_share", F.col("negative_count").cast("double") / F.col("reviews").cast("double")
    )


def scorer_agreement(scored: DataFrame) -> DataFrame:
    """Per product: how often the model's prediction and the keyword scorer agree.

    Input columns: product_id, prediction (model, 1.0 positive), is_neg
    (keyword scorer, 1 negative).
    """
    model_neg = F.when(F.col("prediction") == F.lit(1.0), F.lit(0)).otherwise(F.lit(1))
    g = scored.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.sum(model_neg).cast("long").alias("model_negative"),
        F.sum("is_neg").cast("long").alias("keyword_negative"),
        F.count_if(model_neg == F.col("is_neg")).cast("long").alias("agree"),
    )
    return g.withColumn("agreement", F.col("agree").cast("double") / F.col("reviews").cast("double"))


WEEK_SECONDS = 7 * DAY_SECONDS


def weekly_top_negative_products(scored: DataFrame, k: int = 10, min_reviews: int = 20) -> DataFrame:
    """Per seven-day window of broker time, the ``k`` products with the highest negative share.

    Only products with at least ``min_reviews`` reviews in the window are
    ranked; ties go to more reviews, then to the smaller product id. Windows
    are epoch-aligned like every other seven-day window here.
    """
    week = F.timestamp_seconds(time_bucket(F.col("broker_ts"), WEEK_SECONDS) * F.lit(WEEK_SECONDS))
    counts = scored.groupBy(week.alias("window_start"), "product_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.sum("is_neg").cast("long").alias("negative_count"),
    )
    ranked = counts.where(F.col("reviews") >= min_reviews).withColumn(
        "negative_share", F.col("negative_count").cast("double") / F.col("reviews").cast("double")
    )
    return top_k_per_group(
        ranked,
        ["window_start"],
        [F.col("negative_share").desc(), F.col("reviews").desc(), F.col("product_id").asc()],
        k,
        "product_id",
    ).select("window_start", "rank", "product_id", "reviews", "negative_count", "negative_share")
