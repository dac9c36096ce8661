"""The sentiment model: MLlib pipeline, versioned saving, loading and scoring.

Text -> Tokenizer -> StopWordsRemover -> HashingTF(10,000) -> IDF ->
LogisticRegression(maxIter=20, regParam=0.01). Every stage is fitted on
the training side only.

Saved models are never overwritten in place: each save writes a new
version folder under the model root and then records it in a small
``_versions`` index; loading takes the newest recorded version. A reader
never sees a half-written model, saving replaces the earlier model
without deleting anything, and every step goes through Spark's file
system layer, so the root may be local, HDFS or an object store.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import IDF, HashingTF, StopWordsRemover, Tokenizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revsense.operators.features import NUM_FEATURES

MAX_ITER = 20
REG_PARAM = 0.01
TEXT_COL = "text"


class ModelNotFound(FileNotFoundError):
    """No saved sentiment model under the given root."""


def feature_stages(num_features: int = NUM_FEATURES, text_col: str = TEXT_COL) -> list:
    return [
        Tokenizer(inputCol=text_col, outputCol="words"),
        StopWordsRemover(inputCol="words", outputCol="filtered"),
        HashingTF(inputCol="filtered", outputCol="rawFeatures", numFeatures=num_features),
        IDF(inputCol="rawFeatures", outputCol="features"),
    ]


def classifier(max_iter: int = MAX_ITER, reg_param: float = REG_PARAM) -> LogisticRegression:
    return LogisticRegression(maxIter=max_iter, regParam=reg_param, featuresCol="features", labelCol="label")


def sentiment_pipeline(
    num_features: int = NUM_FEATURES, max_iter: int = MAX_ITER, reg_param: float = REG_PARAM
) -> Pipeline:
    return Pipeline(stages=feature_stages(num_features) + [classifier(max_iter, reg_param)])


def fit(train: DataFrame, **params) -> PipelineModel:
    """Fit every stage on ``train`` (label, text); NULL texts must be removed first."""
    return sentiment_pipeline(**params).fit(train.select("label", TEXT_COL))


def predict(model: PipelineModel, df: DataFrame, text_col: str = "review") -> DataFrame:
    """Add ``prediction`` (and ``rawPrediction``) by scoring ``text_col``.

    The model reads a column named ``text``; the input column is aliased to
    it and the intermediate feature columns are dropped.
    """
    renamed = df.withColumnRenamed(text_col, TEXT_COL) if text_col != TEXT_COL else df
    out = model.transform(renamed).drop("words", "filtered", "rawFeatures", "features", "probability")
    return out.withColumnRenamed(TEXT_COL, text_col) if text_col != TEXT_COL else out


def area_under_roc(predictions: DataFrame, num_bins: int = 1000, score_col: str = "rawPrediction",
                   label_col: str = "label") -> float:
    """Area under the ROC curve; ``num_bins=0`` gives the exact value."""
    ev = BinaryClassificationEvaluator(rawPredictionCol=score_col, labelCol=label_col, numBins=num_bins)
    return ev.evaluate(predictions)


def _versions(root: str) -> str:
    return os.path.join(root, "_versions")


def save(model: PipelineModel, root: str) -> str:
    """Save as the newest version under ``root``; returns the version folder.

    The model is written completely before its name is added to the
    ``_versions`` index, so a reader never picks up a half-written model.
    """
    version = f"v-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    path = os.path.join(root, version)
    model.write().save(path)
    spark = SparkSession.getActiveSession()
    spark.createDataFrame([(version,)], "version string").coalesce(1).write.mode("append").json(_versions(root))
    return path


def latest_version(root: str) -> str | None:
    """The newest completely saved version under ``root``, or None."""
    spark = SparkSession.getActiveSession()
    try:
        newest = spark.read.schema("version string").json(_versions(root)).agg(F.max("version")).first()[0]
    except AnalysisException:
        return None
    return os.path.join(root, newest) if newest else None


def load(root: str) -> PipelineModel:
    """The newest saved model under ``root``; raises :class:`ModelNotFound` if there is none."""
    path = latest_version(root)
    if path is None:
        raise ModelNotFound(f"no saved sentiment model under {root}; train one first")
    return PipelineModel.load(path)


def shown_text(text: F.Column, width: int = 55) -> F.Column:
    """Text cut for display: longer than ``width`` becomes ``width - 3`` characters and '...'."""
    return F.when(F.char_length(text) <= width, text).otherwise(
        F.concat(F.substring(text, 1, width - 3), F.lit("..."))
    )
