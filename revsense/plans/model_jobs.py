"""Jobs that prepare the labelled corpus, build text features, train and score.

The model of a folder of tables lives under the work root in a folder
derived from the tables' location; scoring jobs train it first when no
saved version exists, and :func:`revsense.operators.model.load` raises
when asked for a model that was never saved.
"""

from __future__ import annotations

import hashlib
import os

from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revsense.operators import corpus as cp
from revsense.operators import features as ft
from revsense.operators import messages as msg
from revsense.operators import model as mdl
from revsense.operators.evaluation import auc_table
from revsense.functions import is_negative_standin
from revsense.operators.history import sentiment_label
from revsense.operators.stats import scorer_agreement
from revsense import workspace
from revsense.sources import read_table, read_topic_archive, table_path
from revsense.sources.corpus import read_labelled_text, read_training_corpus

TRAINING_SUMMARY = T.StructType(
    [
        T.StructField("n_rows", T.LongType()),
        T.StructField("n_rejected", T.LongType()),
        T.StructField("n_train", T.LongType()),
        T.StructField("n_test", T.LongType()),
        T.StructField("auc", T.DoubleType()),
    ]
)
FALLBACK_SUMMARY = T.StructType([f for f in TRAINING_SUMMARY.fields if f.name != "n_rejected"])


def model_root(spark: SparkSession, tables_dir: str, kind: str = "sentiment") -> str:
    """Where the model trained from ``tables_dir`` is kept."""
    key = hashlib.sha1(os.path.abspath(tables_dir).encode()).hexdigest()[:12]
    return workspace.stable_folder(spark, "models", kind, key)


def _corpus_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cp.training_rows(read_training_corpus(spark, table_path(tables_dir, "training_reviews")))


def _examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_labelled_text(spark, table_path(tables_dir, "fallback_examples"))


def load_training_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(label, text) of every corpus row with text; label = polarity - 1."""
    return _corpus_rows(spark, tables_dir)


def corpus_or_fallback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus rows, or the fallback examples repeated 200 times when it is empty."""
    return cp.corpus_or_fallback(_corpus_rows(spark, tables_dir), _examples(spark, tables_dir))


def build_fallback_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fallback examples tagged by label and repeated 200 times."""
    return cp.build_fallback_corpus(_examples(spark, tables_dir))


def cap_training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """At most 60,000 corpus rows, the same ones on every run."""
    return cp.cap_rows(_corpus_rows(spark, tables_dir))


def balanced_training_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Equally many positive and negative corpus rows, at most 60,000 in all."""
    return cp.balanced_sample(_corpus_rows(spark, tables_dir))


def split_training_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every corpus row with its side of the repeatable 80/20 split."""
    return cp.split_corpus(_corpus_rows(spark, tables_dir))


def _history_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ft.tokenize(read_table(spark, tables_dir, "review_history").select("id", "review"), "review")


def tokenize_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every stored review."""
    return _history_words(spark, tables_dir).select("id", "words")


def remove_stop_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every stored review without English stop words."""
    return ft.remove_stop_words(_history_words(spark, tables_dir)).select("id", "words", "filtered")


def hashed_term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts per hash bucket of every stored review."""
    return ft.hashed_term_counts(_history_words(spark, tables_dir))


def idf_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inverse document frequency of all 10,000 buckets over the stored reviews."""
    return ft.idf_weights(_history_words(spark, tables_dir))


def labelled_split(spark: SparkSession, tables_dir: str, max_rows: int | None = None) -> tuple[DataFrame, int]:
    """Binary-labelled corpus (or the fallback) with ``is_train``, and the rejected count."""
    rows = _corpus_rows(spark, tables_dir)
    ok = cp.binary_labels()
    counts = rows.agg(F.count_if(ok).alias("ok"), F.count_if(~F.coalesce(ok, F.lit(False))).alias("bad")).first()
    if counts["ok"]:
        corpus = rows.where(ok)
    else:
        corpus = cp.replicate_rows(_examples(spark, tables_dir), cp.FALLBACK_REPEATS).select("label", "text")
    if max_rows:
        corpus = cp.cap_rows(corpus, max_rows)
    return cp.split_corpus(corpus), int(counts["bad"])


def _fit_and_measure(split: DataFrame, root: str) -> tuple[int, int, float | None]:
    split = split.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        c = split.agg(
            F.count_if(F.col("is_train")).alias("train"),
            F.count_if(~F.col("is_train")).alias("test"),
            F.count_if(~F.col("is_train") & (F.col("label") == F.lit(1.0))).alias("test_pos"),
            F.count_if(~F.col("is_train") & (F.col("label") == F.lit(0.0))).alias("test_neg"),
        ).first()
        model = mdl.fit(split.where(F.col("is_train")))
        auc = None
        if c["test_pos"] and c["test_neg"]:
            auc = mdl.area_under_roc(model.transform(split.where(~F.col("is_train"))))
        mdl.save(model, root)
        return int(c["train"]), int(c["test"]), auc
    finally:
        split.unpersist()


def train_sentiment_model(spark: SparkSession, tables_dir: str, max_rows: int | None = None,
                          root: str | None = None) -> DataFrame:
    """Train on the labelled corpus, measure AUC on the hold-out side and save the model.

    Rows with NULL text are dropped; labels other than 0.0 and 1.0 are
    rejected and counted. With no usable row the fallback examples,
    repeated 200 times, are the corpus.
    """
    split, rejected = labelled_split(spark, tables_dir, max_rows)
    n_train, n_test, auc = _fit_and_measure(split, root or model_root(spark, tables_dir))
    return spark.createDataFrame([(n_train + n_test, rejected, n_train, n_test, auc)], TRAINING_SUMMARY)


def train_fallback_model(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Train, evaluate and save the model on the fallback examples repeated 200 times."""
    corpus = cp.replicate_rows(_examples(spark, tables_dir), cp.FALLBACK_REPEATS).select("label", "text")
    n_train, n_test, auc = _fit_and_measure(
        cp.split_corpus(corpus), root or model_root(spark, tables_dir, "sentiment-fallback")
    )
    return spark.createDataFrame([(n_train + n_test, n_train, n_test, auc)], FALLBACK_SUMMARY)


def saved_model(spark: SparkSession, tables_dir: str):
    """The newest saved model of ``tables_dir``; raises ``ModelNotFound`` if none was trained."""
    return mdl.load(model_root(spark, tables_dir))


def fit_sentiment_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the feature stages and the logistic regression on the training side; one summary row.

    Columns: n_train, iterations, intercept, nonzero_coefficients,
    final_objective, train_auc.
    """
    split, _ = labelled_split(spark, tables_dir)
    train = split.where(F.col("is_train")).select("label", "text")
    features = Pipeline(stages=mdl.feature_stages()).fit(train)
    vectors = features.transform(train).select("label", "features").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        lr = mdl.classifier().fit(vectors)
        s = lr.summary
        row = (
            int(vectors.count()),
            int(s.totalIterations),
            float(lr.intercept),
            int(lr.coefficients.numNonzeros()),
            float(s.objectiveHistory[-1]) if s.objectiveHistory else None,
            float(s.areaUnderROC),
        )
    finally:
        vectors.unpersist()
    schema = "n_train long, iterations long, intercept double, nonzero_coefficients long, final_objective double, train_auc double"
    return spark.createDataFrame([row], schema)


def tfidf_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sparse TF-IDF vectors of the stored reviews, with IDF fitted on the corpus' training side."""
    split, _ = labelled_split(spark, tables_dir)
    stages = Pipeline(stages=mdl.feature_stages()).fit(split.where(F.col("is_train")).select("text"))
    reviews = read_table(spark, tables_dir, "review_history").select("id", F.col("review").alias("text"))
    return stages.transform(reviews).select("id", "features")


def sample_predictions(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Ten test-side rows with shortened text, label and the saved model's prediction."""
    model = saved_model(spark, tables_dir)
    split, _ = labelled_split(spark, tables_dir)
    test = split.where(~F.col("is_train"))
    picked = test.orderBy(cp.content_hash(cp.DEFAULT_SEED, "label", "text"), "text", "label").limit(n)
    scored = mdl.predict(model, picked, "text")
    return scored.select(mdl.shown_text(F.col("text")).alias("text_shown"), "label", "prediction")


def score_review_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every valid archived message with the saved model."""
    model = saved_model(spark, tables_dir)
    return score_messages(model, read_topic_archive(spark, table_path(tables_dir, "review_messages")))


def model_keyword_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product, how often the saved model agrees with the keyword scorer on archived reviews.

    A falling agreement on obvious complaints ('bad', 'broke', 'refund') is
    an early sign that the model drifted from the reviews it scores.
    """
    model = saved_model(spark, tables_dir)
    scored = score_messages(model, read_topic_archive(spark, table_path(tables_dir, "review_messages")))
    return scorer_agreement(scored.withColumn("is_neg", is_negative_standin(F.col("review"))))


def score_messages(model, envelopes: DataFrame) -> DataFrame:
    """Decode, validate and score envelopes: partition, offset, product_id, review, event_time, prediction, sentiment."""
    decoded = msg.decode_review_messages(envelopes)
    scored = mdl.predict(model, decoded, "review")
    return scored.select(
        "partition",
        "offset",
        "product_id",
        "review",
        "event_time",
        "prediction",
        sentiment_label(F.col("prediction")).alias("sentiment"),
    )


def evaluate_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact AUC of text length (in code points) as a score against the corpus labels."""
    rows = _corpus_rows(spark, tables_dir).withColumn("score", F.char_length("text"))
    return auc_table(spark, rows, "score", num_bins=0)


def evaluate_auc_binned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same AUC from a curve of at most 1,000 points, the evaluator's default."""
    rows = _corpus_rows(spark, tables_dir).withColumn("score", F.char_length("text"))
    return auc_table(spark, rows, "score", num_bins=1000)


# DuckDB SQL over the stored tables that states what the corpus jobs return.

LOAD_TRAINING_CORPUS_SQL = """
SELECT CAST(polarity - 1 AS DOUBLE) AS label, text FROM training_reviews WHERE text IS NOT NULL
"""

CORPUS_OR_FALLBACK_SQL = """
WITH c AS (SELECT CAST(polarity - 1 AS DOUBLE) AS label, text FROM training_reviews WHERE text IS NOT NULL)
SELECT label, text, 'corpus' AS source FROM c
UNION ALL
SELECT f.label, f.text, 'fallback' AS source
FROM fallback_examples f, (SELECT unnest(range(200)) AS copy) r
WHERE NOT EXISTS (SELECT 1 FROM c)
"""

BUILD_FALLBACK_CORPUS_SQL = """
SELECT e.label, e.text, r.copy
FROM (SELECT 1.0 AS label, text FROM fallback_examples WHERE label = 1.0
      UNION ALL
      SELECT 0.0 AS label, text FROM fallback_examples WHERE label = 0.0) e,
     (SELECT CAST(unnest(range(200)) AS BIGINT) AS copy) r
"""

# Rank-sum AUC with mean ranks for ties, of text length against the label.
EVALUATE_AUC_SQL = """
WITH r AS (
  SELECT CAST(polarity - 1 AS DOUBLE) AS label, length(text) AS s
  FROM training_reviews WHERE text IS NOT NULL AND polarity IN (1, 2)
), ranked AS (
  SELECT label, rank() OVER (ORDER BY s) + (count(*) OVER (PARTITION BY s) - 1) / 2.0 AS mean_rank FROM r
), n AS (
  SELECT sum(CASE WHEN label = 1.0 THEN mean_rank ELSE 0 END) AS rank_sum,
         CAST(count(*) FILTER (WHERE label = 1.0) AS BIGINT) AS n_pos,
         CAST(count(*) FILTER (WHERE label = 0.0) AS BIGINT) AS n_neg
  FROM ranked
)
SELECT CASE WHEN n_pos = 0 OR n_neg = 0 THEN NULL
            ELSE (rank_sum - n_pos * (n_pos + 1) / 2.0) / (n_pos * n_neg) END AS auc,
       n_pos, n_neg
FROM n
"""
