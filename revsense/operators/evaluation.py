"""Area under the ROC curve of a score against binary labels.

MLlib's evaluator sorts the (score, label) pairs with a distributed range
sort and integrates the curve from per-partition prefix counts, so it does
not gather the scores anywhere. ``num_bins=0`` keeps one curve point per
distinct score, which gives the exact value with ties counted one half;
the default of 1,000 bins groups score-sorted rows into at most 1,000
points.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revsense.operators.model import area_under_roc

AUC_SCHEMA = T.StructType(
    [
        T.StructField("auc", T.DoubleType()),
        T.StructField("n_pos", T.LongType()),
        T.StructField("n_neg", T.LongType()),
    ]
)


def auc_table(spark: SparkSession, scored: DataFrame, score_col: str, label_col: str = "label",
              num_bins: int = 0) -> DataFrame:
    """One row: auc, n_pos, n_neg over rows labelled exactly 0.0 or 1.0.

    ``auc`` is NULL when either class is empty.
    """
    rows = scored.where(F.col(label_col).isin(0.0, 1.0)).select(
        F.col(score_col).cast("double").alias("score"), F.col(label_col).cast("double").alias("label")
    )
    counts = rows.agg(
        F.count_if(F.col("label") == F.lit(1.0)).alias("pos"),
        F.count_if(F.col("label") == F.lit(0.0)).alias("neg"),
    ).first()
    n_pos, n_neg = int(counts["pos"]), int(counts["neg"])
    auc = None
    if n_pos and n_neg:
        auc = float(area_under_roc(rows, num_bins=num_bins, score_col="score", label_col="label"))
    return spark.createDataFrame([(auc, n_pos, n_neg)], AUC_SCHEMA)
