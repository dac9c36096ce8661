"""Training, saving, loading and scoring the sentiment model; AUC."""

import pytest
from pyspark.sql import functions as F

from revsense.operators import corpus as cp
from revsense.operators import model as mdl
from revsense.operators.evaluation import auc_table
from revsense import workspace
from revsense.plans import model_jobs
from revsense.streaming import jobs as stream_jobs


@pytest.fixture(scope="module")
def trained(spark, sf001):
    model_jobs.train_sentiment_model(spark, sf001)


def brute_auc(pairs):
    pos = [s for s, y in pairs if y == 1.0]
    neg = [s for s, y in pairs if y == 0.0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_exact_auc_equals_pairwise_count(spark):
    pairs = [(float(i % 7), float((i * 3) % 2)) for i in range(120)] + [(2.0, 1.0)] * 5
    df = spark.createDataFrame(pairs, "s double, label double")
    r = auc_table(spark, df, "s", num_bins=0).first()
    assert r.auc == pytest.approx(brute_auc(pairs), abs=1e-12)
    binned = auc_table(spark, df, "s", num_bins=1000).first()
    assert abs(binned.auc - r.auc) < 0.01


def test_auc_null_with_one_class(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 1.0)], "s double, label double")
    r = auc_table(spark, df, "s").first()
    assert r.auc is None and (r.n_pos, r.n_neg) == (2, 0)


def test_corpus_auc_matches_pairwise(spark, sf001):
    rows = model_jobs.load_training_corpus(spark, sf001).where(F.col("label").isin(0.0, 1.0))
    pairs = [(float(len(r.text)), r.label) for r in rows.collect()]
    got = model_jobs.evaluate_auc(spark, sf001).first()
    assert got.auc == pytest.approx(brute_auc(pairs), abs=1e-12)


def test_train_save_load_predict(spark, sf001):
    root = workspace.new_folder(spark, "model-test")
    summary = model_jobs.train_sentiment_model(spark, sf001, root=root).first()
    assert summary.n_train + summary.n_test == summary.n_rows
    assert summary.n_rejected >= 0
    assert summary.auc > 0.8
    with pytest.raises(mdl.ModelNotFound):
        mdl.load(root + "-absent")
    model = mdl.load(root)
    split, _ = model_jobs.labelled_split(spark, sf001)
    test = split.where(~F.col("is_train"))
    a = {(r.text, r.prediction) for r in mdl.predict(model, test, "text").collect()}
    # Saving again adds a newer version; loading takes it and predicts the same.
    mdl.save(model, root)
    b = {(r.text, r.prediction) for r in mdl.predict(mdl.load(root), test, "text").collect()}
    assert a == b
    # Equal texts always get equal predictions.
    assert len({t for t, _ in a}) == len(a)


def test_model_reproduces_separable_labels(spark, sf001):
    examples = spark.read.parquet(f"{sf001}/fallback_examples.parquet")
    corpus = cp.replicate_rows(examples, 20).select("label", "text")
    model = mdl.fit(corpus)
    wrong = mdl.predict(model, examples, "text").where(F.col("prediction") != F.col("label")).count()
    assert wrong == 0


def test_scoring_stops_without_a_model(spark, tmp_path):
    for job in (model_jobs.score_review_messages, stream_jobs.stream_score_reviews, stream_jobs.score_and_store_stream):
        with pytest.raises(mdl.ModelNotFound):
            job(spark, str(tmp_path))


def test_sample_predictions_shape(spark, sf001, trained):
    out = model_jobs.sample_predictions(spark, sf001).collect()
    assert len(out) == 10
    assert all(len(r.text_shown) <= 55 for r in out)
    assert all(r.prediction in (0.0, 1.0) for r in out)
    again = model_jobs.sample_predictions(spark, sf001).collect()
    assert sorted(out, key=repr) == sorted(again, key=repr)


def test_score_messages_labels(spark, sf001, trained):
    out = model_jobs.score_review_messages(spark, sf001)
    bad = out.where(~(((F.col("prediction") == 1.0) & (F.col("sentiment") == "positive"))
                      | ((F.col("prediction") == 0.0) & (F.col("sentiment") == "negative"))))
    assert bad.count() == 0
    per_text = out.groupBy("review").agg(F.countDistinct("prediction").alias("n"))
    assert per_text.where("n > 1").count() == 0
