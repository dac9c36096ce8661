"""Rounding, white space and keyword scoring expressions."""

import pytest
from pyspark.sql import functions as F

from revsense.functions import (
    PY_WHITESPACE,
    is_negative_standin,
    positive_pct,
    product_score,
    pyround,
    strip_py_whitespace,
    whole_percent,
)


def test_whitespace_set_is_pythons():
    expected = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())
    assert PY_WHITESPACE == expected


@pytest.mark.parametrize(
    "pos,total,pct,score",
    [
        (1, 32, 3.12, -0.9375),  # Spark round gives 3.13
        (23, 160, 14.37, -0.7125),  # multiplying before dividing gives 14.38
        (33, 64, 51.56, 0.0312),  # round gives 0.0313 for the score
        (161, 320, 50.31, 0.0063),  # bround gives 0.0062
        (1, 6, 16.67, -0.6667),
        (0, 5, 0.0, -1.0),
    ],
)
def test_metrics_round_like_python(spark, pos, total, pct, score):
    df = spark.createDataFrame([(pos, total - pos, total)], "pos long, neg long, total long")
    r = df.select(
        positive_pct(F.col("pos"), F.col("total")).alias("pct"),
        product_score(F.col("pos"), F.col("neg"), F.col("total")).alias("score"),
    ).first()
    assert r.pct == pct == round((pos / total) * 100, 2)
    assert r.score == score == round((pos - (total - pos)) / total, 4)


def test_pyround_matches_python_on_many_ratios(spark):
    pairs = [(p, t) for t in range(1, 161) for p in range(0, t + 1)]
    df = spark.createDataFrame(pairs, "p long, t long")
    got = df.select(
        "p",
        "t",
        pyround((F.col("p") / F.col("t")) * F.lit(100.0), 2).alias("a"),
        pyround((F.col("p") - (F.col("t") - F.col("p"))) / F.col("t"), 4).alias("b"),
        pyround((F.col("p") / F.col("t")) * F.lit(100.0), 1).alias("c"),
    ).collect()
    for r in got:
        assert r.a == round((r.p / r.t) * 100, 2)
        assert r.b == round((r.p - (r.t - r.p)) / r.t, 4)
        assert r.c == round(r.p / r.t * 100, 1)


def test_no_negative_zero(spark):
    r = spark.range(1).select(pyround(F.lit(-0.0001), 2).alias("x")).first()
    assert str(r.x) == "0.0"


@pytest.mark.parametrize("rate,text", [(0.2, "20%"), (0.125, "12%"), (1 / 6, "17%"), (0.0, "0%"), (1.0, "100%")])
def test_whole_percent(spark, rate, text):
    r = spark.range(1).select(whole_percent(F.lit(rate)).alias("x")).first()
    assert r.x == text == f"{rate:.0%}"


def test_strip_matches_python(spark):
    # Made-up form inputs with every kind of surrounding white space.
    texts = ["  ok  ", "\x0b\x1f", "　間　", "\xa0a b\r\n", "", "\t\n", "in  side", " x "]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.s for r in df.select(strip_py_whitespace(F.col("t")).alias("s")).collect()]
    assert got == [t.strip() for t in texts]


def test_keyword_scorer_ascii_case_only(spark):
    texts = ["BAD lamp", "it Broke", "Refund please", "badly made", "great", "", "it bro\u212ae",
             "\uff22\uff21\uff24", "not bad at all"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.n for r in df.select(is_negative_standin(F.col("t")).alias("n")).collect()]
    expected = [int(any(w in "".join(c.lower() if "A" <= c <= "Z" else c for c in t) for w in ("bad", "broke", "refund")))
                for t in texts]
    assert got == expected
    assert got[6] == 0  # the Kelvin sign (U+212A) is not an ASCII k
