"""Shared test helpers: where the test tables are and how to compare rows."""

import os

DATA_DIR = os.environ["TEST_DATA_DIR"]
TABLES = ["review_messages", "review_history", "product_stats", "training_reviews", "form_submissions",
          "fallback_examples"]


def tables_dir(scale: str) -> str:
    """The folder of one test scale (sf0.001, sf0.01, sf0.1 or odd)."""
    return os.path.join(DATA_DIR, scale)


def rows(df, cols=None):
    """A DataFrame's rows as a sorted list of tuples (timestamps naive UTC)."""
    cols = cols or df.columns
    return sorted((tuple(_norm(v) for v in r) for r in df.select(*cols).collect()), key=repr)


def _norm(v):
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, bytearray):
        return bytes(v)
    return v
