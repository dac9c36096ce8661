"""Event-time windows per product and the windowed spike detector.

The per-review spike rule can only fire at a product's 5th or 6th review,
because one review moves an established product's cumulative rate by at
most 1/n. Comparing adjacent event-time windows catches a rise in negative
reviews at any age. Windows are tumbling and aligned to the Unix epoch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revsense.functions import SPIKE_MIN_REVIEWS, SPIKE_THRESHOLD

WEEK = "7 days"
WEEK_SECONDS = 7 * 24 * 3600
# An event time further than this from the broker time is an error, such as milliseconds for seconds.
EVENT_TIME_SLACK_SECONDS = 30 * 24 * 3600
# The stream counts event times up to this far from the broker time and sets the others aside.
FAR_SECONDS = 2 * 24 * 3600
# Rank accuracy of the lag percentiles (rank error at most rows / accuracy).
LAG_ACCURACY = 10_000
# Largest magnitude of whole epoch seconds that 64-bit microseconds, and so a TIMESTAMP, can hold.
MAX_EPOCH_SECONDS = (2**63 - 1) // 1_000_000


def window_start(event_time: Column, seconds: int = WEEK_SECONDS) -> Column:
    """Start of the epoch-aligned window that holds ``event_time``, in epoch seconds.

    Event times are taken as given, late or far off. NULL where no TIMESTAMP
    can hold the start (beyond about 290,000 years).
    """
    within = F.abs(event_time) <= F.lit(float(MAX_EPOCH_SECONDS + seconds))
    whole = F.when(within, F.floor(event_time)).cast("long")
    start = whole - F.pmod(whole, F.lit(seconds).cast("long"))
    return F.timestamp_micros(F.when(F.abs(start) <= F.lit(MAX_EPOCH_SECONDS), start) * F.lit(1_000_000))


def windowed_product_counts(scored: DataFrame, seconds: int = WEEK_SECONDS) -> DataFrame:
    """Reviews, negatives and negative rate per product and event-time window.

    Reviews whose event time no TIMESTAMP can hold, such as one sent in
    microseconds, are counted in a row with a NULL ``window_start``.
    """
    w = scored.where(F.col("event_time").isNotNull())
    w = w.withColumn("window_start", window_start(F.col("event_time"), seconds))
    g = w.groupBy("product_id", "window_start").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.sum("is_neg").cast("long").alias("negative_count"),
    )
    return g.select(
        "product_id",
        "window_start",
        "reviews",
        "negative_count",
        (F.col("negative_count").cast("double") / F.col("reviews").cast("double")).alias("negative_rate"),
    )


def compare_adjacent_windows(
    counts: DataFrame,
    window_seconds: int = WEEK_SECONDS,
    min_reviews: int = SPIKE_MIN_REVIEWS,
    threshold: float = SPIKE_THRESHOLD,
) -> DataFrame:
    """Windows whose negative rate rose by more than ``threshold`` over the one just before.

    Both windows need ``min_reviews``; windows that are not adjacent are never
    compared. Each window is emitted twice, as itself and as the "previous"
    of the window after it, and one aggregation on (product, window start)
    pairs them up: the counts are read once, and grouping on the window as
    well as the product keeps a product's windows spread over tasks.
    """
    step = F.make_interval(secs=F.lit(window_seconds))
    rate = F.col("negative_rate")
    cur = F.struct(
        F.col("window_start").alias("start"), F.lit(True).alias("is_cur"), F.col("reviews").alias("n"), rate.alias("r")
    )
    nxt = F.struct(
        (F.col("window_start") + step).alias("start"),
        F.lit(False).alias("is_cur"),
        F.col("reviews").alias("n"),
        rate.alias("r"),
    )
    dated = counts.where((F.col("reviews") >= min_reviews) & F.col("window_start").isNotNull())
    both = dated.select(
        "product_id", F.inline(F.array(cur, nxt))
    )
    paired = both.groupBy("product_id", F.col("start").alias("window_start")).agg(
        F.max(F.when(F.col("is_cur"), F.col("n"))).alias("reviews"),
        F.max(F.when(~F.col("is_cur"), F.col("r"))).alias("prev_rate"),
        F.max(F.when(F.col("is_cur"), F.col("r"))).alias("rate"),
    )
    return paired.where((F.col("rate") - F.col("prev_rate")) > F.lit(threshold)).select(
        "product_id", "window_start", "reviews", "prev_rate", "rate"
    )


def windowed_spikes(scored: DataFrame, window_seconds: int = WEEK_SECONDS) -> DataFrame:
    """Adjacent-window negative spikes per product."""
    return compare_adjacent_windows(windowed_product_counts(scored, window_seconds), window_seconds)


def event_time_lag(
    scored: DataFrame,
    far_seconds: int = FAR_SECONDS,
    slack_seconds: int = EVENT_TIME_SLACK_SECONDS,
    accuracy: int = LAG_ACCURACY,
) -> DataFrame:
    """Per UTC day of broker time: how far behind their event time messages arrive.

    ``lag_seconds = broker time - event time``. Columns: day_start, messages
    (with an event time), median/p95/p99 lag from a mergeable quantile
    sketch (partial per task), max lag, ``late`` (arriving more than
    ``far_seconds`` after their event time, so that the stream of weekly counts
    sets them aside) and ``untrusted`` (event time more than the slack away
    from broker time). Read it to choose that distance: a p99 well below it
    means few are set aside.
    """
    lag = (F.unix_micros(F.col("broker_ts")).cast("double") / F.lit(1e6)) - F.col("event_time")
    rows = scored.where(F.col("event_time").isNotNull()).select("broker_ts", lag.alias("lag"))
    trusted = F.abs(F.col("lag")) <= F.lit(float(slack_seconds))
    q = F.percentile_approx("lag", [0.5, 0.95, 0.99], accuracy)
    g = rows.groupBy(F.window("broker_ts", "1 day").alias("d")).agg(
        F.count(F.lit(1)).alias("messages"),
        q.alias("q"),
        F.max("lag").alias("max_lag_seconds"),
        F.count_if(trusted & (F.col("lag") > F.lit(float(far_seconds)))).alias("late"),
        F.count_if(~trusted).alias("untrusted"),
    )
    return g.select(
        F.col("d.start").alias("day_start"),
        "messages",
        F.col("q")[0].alias("median_lag_seconds"),
        F.col("q")[1].alias("p95_lag_seconds"),
        F.col("q")[2].alias("p99_lag_seconds"),
        "max_lag_seconds",
        "late",
        "untrusted",
    )
