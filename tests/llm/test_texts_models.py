"""Classifiers: held-out accuracy on texts made up for the test, and odd rows."""

import random

import numpy as np
import pytest

from revsense.llm import language, quality, texts, toxicity

ODD = [(1, None), (2, ""), (3, "  \n"), (4, "!!! 123"), (5, "wort " * 300_000), (5, "x" * 1_200_000)]


def _words(rng, syllables, n):
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n))


def _rows(make, n, seed):
    rng = random.Random(seed)
    return [(make(rng, i % 2), i % 2) for i in range(n)]


def _accuracy(rows, column):
    return np.mean([(r[column] >= 0.5) == bool(r["label"]) for r in rows])


def test_quality_tells_junk_from_prose(spark):
    make = lambda rng, good: _words(rng, ["ba", "ke", "lo"], 40) if good else _words(rng, ["ba", "ke"], 40).replace(" ", "%%% ")
    model = quality.fit(spark.createDataFrame(_rows(make, 200, 1), "text string, label int"))
    held = spark.createDataFrame(_rows(make, 60, 2), "text string, label int")
    assert _accuracy(quality.score(held, model).collect(), "score") == 1


def test_toxicity_finds_one_marked_word_in_a_long_text(spark):
    def make(rng, toxic):
        words = _words(rng, ["ba", "ke", "lo", "mi"], 120).split()
        for _ in range(4 * toxic):
            words[rng.randrange(len(words))] = rng.choice(["zorkx", "vrukz"])
        return " ".join(words)

    model = toxicity.fit(spark.createDataFrame(_rows(make, 300, 1), "text string, label int"))
    held = spark.createDataFrame(_rows(make, 60, 2), "text string, label int")
    assert _accuracy(toxicity.score(held, model).collect(), "score") >= 0.95


def test_windows_are_spread_over_the_whole_of_a_long_text():
    import pyarrow as pa

    given = pa.array(["begin " * 300_000 + "end " * 300_000, None, "short text"])
    long, none, short = toxicity._some_windows(24)(given)[0].to_pylist()
    assert len(long) == 24 and sum(b"end" in x for x in long) == 12 and none == [] and short == [b"short text"]


def test_language_by_bytes(spark):
    make = lambda rng, k: _words(rng, [["the", "ing", "and"], ["été", "que", "eux"]][k], 40)
    named = lambda rows: [(t, ["en", "fr"][k]) for t, k in rows]
    model = language.fit(spark.createDataFrame(named(_rows(make, 120, 1)), "text string, label string"))
    held = language.predict(spark.createDataFrame(named(_rows(make, 40, 2)), "text string, label string"), model)
    assert all(r["lang_pred"] == r["label"] for r in held.collect())


def test_odd_texts_and_clashing_columns(spark):
    sample = spark.createDataFrame([("good words here", 1), ("bad", 0)], "text string, label int")
    docs = spark.createDataFrame([(i, t, "kept", 9.0) for i, t in ODD], "doc_id int, text string, c0 string, score double")
    for module in (quality, toxicity):
        rows = module.score(docs, module.fit(sample)).drop("text").collect()
        assert len(rows) == len(ODD) and all(0 <= r["score"] <= 1 and r["c0"] == "kept" for r in rows)
        assert module.score(docs.limit(0), module.fit(sample.limit(0))).count() == 0
    named = sample.selectExpr("text", "cast(label as string) as label")
    rows = language.predict(docs, language.fit(named)).drop("text").collect()
    assert [r["lang_pred"] for r in rows][:4] == ["und"] * 4 and rows[4]["lang_pred"] != "und"
    assert language.predict(docs, language.fit(named.limit(0))).where("lang_pred != 'und'").count() == 0


@pytest.mark.parametrize("limit", [8, 50, 1000])
def test_blocks_hold_every_byte_once(limit):
    import pyarrow as pa

    given = ["", "a bc def", None, "é" * 30, "one two three four five", ""]
    data, starts = texts.flat_texts(pa.array(given))
    found = [b""] * len(given)
    for owner, cuts, block in texts.blocks(data, starts, limit):
        for i, a, b in zip(owner, cuts[:-1], cuts[1:], strict=True):
            found[i] += block[a:b].tobytes()
    assert found == [(t or "").encode() for t in given]
