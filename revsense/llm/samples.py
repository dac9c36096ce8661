"""A bounded, repeatable sample of labelled rows for fitting a classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, seed: int = 7) -> DataFrame:
    """``text`` and ``label`` of at most ``rows`` documents with a label.

    ``labels`` has ``doc_id`` and the column ``label``. The documents with
    the smallest hashes are taken, so the same ones at every run. Only ids
    and labels are ordered; the sample is small enough to broadcast by its
    bound, and texts stay where they are.
    """
    chosen = (
        labels.where(F.col(label).isNotNull())
        .select("doc_id", F.col(label).alias("label"))
        .orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id", "label")
        .limit(rows)
    )
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")
