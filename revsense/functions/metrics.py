"""Per-product metrics and the negative-spike rule as Column expressions.

All rates are plain double divisions so that the spike comparison sees the
same binary values as a sequential implementation would (0.4 - 0.25 is
0.15000000000000002, which is above 0.15).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from revsense.functions.rounding import pyround

# Text stored in ``product_stats.alert`` while a spike is active.
ALERT_TEXT = "⚠️ Negative spike detected!"
# The spike rule: at least this many reviews ...
SPIKE_MIN_REVIEWS = 5
# ... and the cumulative negative rate up by more than this in one review.
SPIKE_THRESHOLD = 0.15
# The n-th review moves the rate by at most 1/n, so the rule fires up to this one only.
SPIKE_LAST_REVIEW = int(1 / SPIKE_THRESHOLD)


def positive_pct(pos: Column, total: Column) -> Column:
    """``round((pos / total) * 100, 2)``; NULL when total is 0."""
    return pyround(F.try_divide(pos.cast("double"), total.cast("double")) * F.lit(100.0), 2)


def product_score(pos: Column, neg: Column, total: Column) -> Column:
    """``round((pos - neg) / total, 4)``, within -1 and 1; NULL when total is 0."""
    return pyround(F.try_divide((pos - neg).cast("double"), total.cast("double")), 4)


def negative_pct(neg: Column, total: Column) -> Column:
    """``round(neg / total * 100, 1)``, 0.0 when total is 0."""
    return F.coalesce(
        pyround(F.try_divide(neg.cast("double"), total.cast("double")) * F.lit(100.0), 1),
        F.lit(0.0),
    )


def prev_rate_before_last(neg: Column, total: Column, last_neg: Column) -> Column:
    """Negative rate one review before the latest one.

    With ``total`` reviews of which ``neg`` are negative and the latest one
    negative when ``last_neg`` is 1, the rate before it is
    ``(neg - last_neg) / (total - 1)``, or 0.0 for a first review. The same
    integers divide as in a review-by-review loop, so the double is identical.
    """
    return F.when(total <= 1, F.lit(0.0)).otherwise(
        (neg - last_neg).cast("double") / (total - 1).cast("double")
    )


def spike_fires(total: Column, rate: Column, prev_rate: Column) -> Column:
    """The negative-spike rule for one review."""
    return (total >= F.lit(SPIKE_MIN_REVIEWS)) & ((rate - prev_rate) > F.lit(SPIKE_THRESHOLD))


def alert_for(fires: Column) -> Column:
    """Alert text when the rule fired on the product's latest review, else ''."""
    return F.when(fires, F.lit(ALERT_TEXT)).otherwise(F.lit(""))
