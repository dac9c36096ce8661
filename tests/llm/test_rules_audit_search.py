"""Quality rules, the audit of filters and ranked search against brute force, on rows made up for the test."""

import math
import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from revsense.llm import filter_audit, quality_rules, ranked_search

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [None, "", " \n\t", "a", "A b", "x\ny\nx\n\n \nx", "é é é é", "| # | #", "a b c", "w " * 300_000]


def _texts(seed, n):
    rng = random.Random(seed)
    vocabulary = ["the", "The", "of", "über", "x1", "日本", "#a", "b|", *(f"w{i}" for i in range(60))]
    return ["".join(x + rng.choice("   \n\t,") for x in rng.choices(vocabulary, k=rng.randint(0, 90))) for _ in range(n)]


def _statistics(text):
    text = text or ""
    words = WORD.findall(text)
    windows = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(windows)
    repeated = {i + j for i, x in enumerate(windows) if counts[x] > 1 for j in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated),
        len(re.findall("[A-Z]", text)),
        len(re.findall(r"[!-/:-@\[-`{-~]", text)),
    )


def test_statistics_equal_plain_counts(spark):
    rows = list(enumerate(_texts(1, 60) + ODD))
    docs = spark.createDataFrame([(i, t, "kept", "old") for i, t in rows], "doc_id int, text string, c0 string, n_words string")
    found = quality_rules.statistics(docs)
    assert found.columns == ["doc_id", "text", "c0", *quality_rules.STATISTICS]
    held = {r["doc_id"]: tuple(r)[1:] for r in found.drop("text", "c0").collect()}
    assert held == {i: _statistics(t) for i, t in rows}
    assert quality_rules.statistics(docs.limit(0)).count() == 0


def _sample(spark, rows):
    names = ["n_words", "n_symbols", "n_capitals", "word_chars", "n_dup_lines", "n_repeat_words", "n_marks"]
    return spark.createDataFrame(rows, "label int, " + ", ".join(f"{x} long" for x in names))


def test_rules_find_planted_thresholds(spark):
    rng = random.Random(4)
    rows = []
    for _ in range(900):
        symbols, capitals, chars = rng.randint(0, 60), rng.randint(0, 300), rng.randint(400, 600)
        bad = symbols > 40 or (symbols > 20 and capitals > chars // 2)
        rows.append((int(not bad), 100, symbols, capitals, chars, 0, rng.randint(0, 9), rng.randint(0, 50)))
    sample = _sample(spark, rows)
    rules = quality_rules.learn(sample)
    kept = sample.select("label", quality_rules.verdict(rules).alias("kept")).collect()
    assert np.mean([r["kept"] == bool(r["label"]) for r in kept]) > 0.97
    assert 2 <= len(rules) <= 12 and all("reject if" in str(r) for r in rules)
    assert [str(r) for r in quality_rules.learn(sample.repartition(3, "n_symbols"))] == [str(r) for r in rules]


def test_no_rules_without_two_kinds_of_rows(spark):
    for rows in ([], [(1, 9, 0, 0, 9, 0, 0, 0)] * 20, [(0, 9, 0, 0, 9, 0, 0, 0)] * 20, [(None, 9, 0, 0, 9, 0, 0, 0), (0, 0, 0, 0, 0, 0, 0, 0)]):
        sample = _sample(spark, rows)
        rules = quality_rules.learn(sample)
        assert rules == [] and sample.where(~quality_rules.verdict(rules)).isEmpty()


def test_audit_equals_running_every_order(spark):
    rng = random.Random(6)
    rows = [(rng.choice(["a", "b", None]), *(rng.random() < 0.4 for _ in "PQRS"), rng.randint(0, 1)) for _ in range(200)]
    frame = spark.createDataFrame(rows, "part string, P boolean, Q boolean, R boolean, S boolean, good int")
    found = filter_audit.audit(frame, "part", {x: F.col(x) for x in "PQRS"}, {"good_lost": F.col("good")})
    expected, totals = {}, Counter()
    for part in ("a", "b", None):
        for order in permutations("PQRS"):
            left = [r for r in rows if r[0] == part]
            for step, name in enumerate(order, 1):
                at = 1 + "PQRS".index(name)
                gone = [r for r in left if r[at]]
                left = [r for r in left if not r[at]]
                fails = sum(r[at] for r in rows if r[0] == part)
                alone = sum(r[at] and sum(r[1:5]) == 1 for r in rows if r[0] == part)
                totals[part, name] += len(gone)
                expected[part, "".join(order), step] = [len(left), len(gone), fails - len(gone), alone, sum(r[5] for r in gone)]
    for (part, order, step), values in expected.items():
        values.append(totals[part, order[step - 1]])
    assert {tuple(r)[:3]: list(r)[3:] for r in found.collect()} == expected
    assert filter_audit.audit(frame.limit(0), "part", {"P": F.col("P")}, {}).count() == 0


def test_audit_takes_null_conditions_as_passed(spark):
    frame = spark.createDataFrame([("a", None), ("a", True)], "part string, x boolean")
    assert [tuple(r) for r in filter_audit.audit(frame, "part", {"X": F.col("x")}, {}).collect()] == [("a", "X", 1, 1, 1, 0, 1, 1)]
    with pytest.raises(ValueError):
        filter_audit.audit(frame, "part", {str(i): F.col("x") for i in range(8)}, {})


def _ranking(docs, items, k):
    find = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    counted = [(i, Counter(find(t))) for i, t in docs]
    n_docs, n_words = sum(bool(c) for _, c in counted), sum(c.total() for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    terms = {}
    for item, text in items:
        terms.setdefault(item, set()).update(find(text))
    found = []
    for item, wanted in terms.items():
        scores = []
        for i, c in counted:
            long = 50 + 50 * c.total() * n_docs // max(n_words, 1)
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * long))
                for t in wanted
            )
            scores += [(-score, i)] * (score > 0)
        found += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found, key=str)


@pytest.mark.parametrize("block", [4096, 7])
def test_search_equals_scoring_every_pair(spark, monkeypatch, block):
    monkeypatch.setattr(ranked_search, "BLOCK_ITEMS", block)
    texts = _texts(2, 400)
    docs = list(enumerate(texts + texts[:40] + ODD))
    items = [(i, t[:80]) for i, t in enumerate(_texts(3, 20))] + [(20, None), (21, "nowhere"), (3, "w1 W2"), (None, "über")]
    frame = spark.createDataFrame([(i, t, 0, "x") for i, t in docs], "doc_id long, text string, n int, places string")
    wanted = spark.createDataFrame(items, "item_id int, text string")
    found = ranked_search.search(frame, wanted, k=5)
    assert sorted(map(tuple, found.collect()), key=str) == _ranking(docs, items, 5)


def test_search_of_nothing(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id int, text string")
    assert ranked_search.search(docs.limit(0), items).count() == ranked_search.search(docs, items.limit(0)).count() == 0


def test_search_leaves_out_batches_that_cannot_matter():
    rng = np.random.default_rng(1)
    weights, values = np.zeros((8, 40)), np.zeros((512, 40))
    for i in range(8):
        weights[i, 5 * i : 5 * i + 5] = 10
    for i in range(512):
        values[i, 5 * (i % 8) : 5 * (i % 8) + 5] = rng.integers(1, 50, 5)
    search = ranked_search.Search(weights, np.zeros(8), 3)
    scored = []
    plain = search._score
    search._score = lambda items, ids, held: (scored.append(len(items.rows) * len(ids)), plain(items, ids, held))
    search.add(np.arange(512), values)
    exact = values @ weights.T
    assert all(sorted(search.scores[i]) == sorted(exact[:, i])[-3:] for i in range(8))
    assert sum(scored) < 512 * 8 / 2
