"""Tokens, hashed term counts and IDF against MLlib's own stages."""

import numpy as np
import pytest
from pyspark.ml.feature import IDF, HashingTF

from revsense.operators import features as ft
from revsense.plans import model_jobs


def test_hashed_counts_stay_in_the_engine(spark, sf001, capsys):
    model_jobs.hashed_term_counts(spark, sf001).explain()
    assert "Python" not in capsys.readouterr().out


@pytest.mark.parametrize(
    "text,words",
    [("It is NOT good", ["it", "is", "not", "good"]), ("A  b, c! ", ["a", "", "b,", "c!"]),
     (" x\ny", ["", "x", "y"]), ("", [""]), (" ", [])],
)
def test_tokenizer_cases(spark, text, words):
    df = spark.createDataFrame([(text,)], "t string")
    assert ft.tokenize(df, "t").first().words == words


def test_stop_words_drop_negation(spark):
    df = ft.tokenize(spark.createDataFrame([("It is NOT good",)], "t string"), "t")
    assert ft.remove_stop_words(df).first().filtered == ["good"]


def test_term_counts_and_idf_equal_mllib(spark, sf001):
    words = model_jobs.tokenize_reviews(spark, sf001)
    tf = HashingTF(inputCol="words", outputCol="v", numFeatures=10000).transform(words)
    want = {(r.id, int(i), int(c)) for r in tf.collect() for i, c in zip(r.v.indices, r.v.values)}
    got = {(r.id, r.bucket, r.tf) for r in model_jobs.hashed_term_counts(spark, sf001).collect()}
    assert got == want
    idf_model = IDF(inputCol="v", outputCol="f").fit(tf)
    idf = {r.bucket: (r.df, r.idf) for r in model_jobs.idf_weights(spark, sf001).collect()}
    assert len(idf) == 10000
    assert [idf[b][0] for b in range(10000)] == list(idf_model.docFreq)
    np.testing.assert_allclose([idf[b][1] for b in range(10000)], idf_model.idf.toArray(), rtol=1e-12)
