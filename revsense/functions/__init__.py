"""Column expressions shared by the batch and streaming jobs."""

from revsense.functions.metrics import (
    ALERT_TEXT,
    SPIKE_MIN_REVIEWS,
    SPIKE_THRESHOLD,
    alert_for,
    negative_pct,
    positive_pct,
    prev_rate_before_last,
    product_score,
    spike_fires,
)
from revsense.functions.rounding import fixed, pyround, whole_percent
from revsense.functions.text import (
    ARRIVAL_ORDER,
    PY_WHITESPACE,
    ascii_lower,
    is_negative_standin,
    standin_sentiment,
    strip_py_whitespace,
)

__all__ = [
    "ALERT_TEXT",
    "ARRIVAL_ORDER",
    "PY_WHITESPACE",
    "SPIKE_MIN_REVIEWS",
    "SPIKE_THRESHOLD",
    "alert_for",
    "ascii_lower",
    "fixed",
    "is_negative_standin",
    "negative_pct",
    "positive_pct",
    "prev_rate_before_last",
    "product_score",
    "pyround",
    "spike_fires",
    "standin_sentiment",
    "strip_py_whitespace",
    "whole_percent",
]
