"""Complaint terms, alert periods, corrected counts and the reconciliation against plain Python."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import pytest

from revsense import schemas
from revsense.operators import corrections
from revsense.operators.alerts import alert_periods
from revsense.operators.complaints import complaint_terms
from tests.helpers import rows

START = datetime(2025, 3, 3, tzinfo=timezone.utc)
SCORED = "partition int, offset long, broker_ts timestamp, product_id string, is_neg int"


def test_complaint_terms_equal_a_plain_count(spark):
    rng = random.Random(1)
    words = ["Late", "late", "broken", "fine", "ÄRGER", "", "a,"]
    made = [
        (i, f"p{rng.randrange(4)}", " ".join(rng.choices(words, k=rng.randint(0, 6))), rng.choice(["negative", "positive", "?"]), START)
        for i in range(300)
    ]
    made += [(300, "only-bad", "x y", "negative", START), (301, "only-good", "x", "positive", START), (302, "p0", None, "negative", START)]
    expected = []
    by_product = defaultdict(list)
    for _, product, text, sentiment, _ in made:
        by_product[product].append((set((text or "").lower().split(" ")) - {""}, sentiment == "negative"))
    for product, reviews in by_product.items():
        bad, other = Counter(), Counter()
        for terms, negative in reviews:
            (bad if negative else other).update(terms)
        n_bad = sum(negative for _, negative in reviews)
        n_other = len(reviews) - n_bad
        excess = [(bad[t] / n_bad - (other[t] / n_other if n_other else 0.0), t) for t in bad]
        best = sorted(((-x, t) for x, t in excess if x > 0))[:3]
        expected += [(product, i, t, bad[t], other[t], -x) for i, (x, t) in enumerate(best, 1)]
    frame = spark.createDataFrame(made, schemas.REVIEW_HISTORY)
    assert rows(complaint_terms(frame, 3)) == sorted(expected, key=repr)


def _periods(stored, reviews):
    """The periods of one product, state by state."""
    total, neg, states = 0, 0, []
    if stored:
        total, neg = stored[0], stored[1]
        states.append((stored[2], stored[3]))
    for at, is_neg in reviews:
        before = neg / total if total else 0.0
        total, neg = total + 1, neg + is_neg
        states.append((total >= 5 and neg / total - before > 0.15, at))
    found, run = [], []
    for on, at in [*states, (False, None)]:
        if on:
            run.append(at)
        elif run:
            found.append((len(found) + 1, run[0], run[-1], len(run), at))
            run = []
    return found


def test_alert_periods_equal_a_sequential_model(spark):
    rng = random.Random(2)
    stored, reviews, expected = [], [], []
    for i in range(300):
        product = f"p{i}"
        before = None
        if i % 3:
            total = rng.randint(0, 7)
            before = (total, rng.randint(0, total), rng.random() < 0.3, START - timedelta(days=1))
            stored.append((product, total, total - before[1], before[1], 0.0, 0.0, "on" if before[2] else "", before[3]))
        times = [(START + timedelta(seconds=rng.randint(0, 20)), j) for j in range(rng.randint(0, 12))]
        signs = {x: int(rng.random() < 0.35) for x in times}
        reviews += [(0, 100 * i + j, at, product, signs[at, j]) for at, j in times]
        naive = lambda x: x and x.replace(tzinfo=None)
        for period in _periods(before, [(at, signs[at, j]) for at, j in sorted(times)]):
            expected.append((product, period[0], naive(period[1]), naive(period[2]), period[3], naive(period[4])))
    found = alert_periods(spark.createDataFrame(reviews, SCORED), spark.createDataFrame(stored, schemas.PRODUCT_STATS))
    assert rows(found) == sorted(expected, key=repr) and any(x[4] > 1 for x in expected)


def test_resends_and_spellings(spark):
    # Made-up messages: some are sent again within ten seconds, some later, and ids are spelled in several ways.
    rng = random.Random(3)
    made, offset = [], 0
    for i in range(400):
        product = rng.choice(["a1", "A1", " a1", "b", "B　", "ä", "Ä"])
        text = rng.choice(["bad", "good", "fine"])
        value = f'{{"product_id":"{product}","review":"{text}"}}'.encode()
        at = START + timedelta(seconds=rng.randint(0, 300), milliseconds=rng.choice([0, 500]))
        made.append((rng.choice([None, b"", b"k"]), value, "product-reviews", i % 3, offset := offset + 1, at, 0, product, text))
    last, kept = {}, []
    for m in sorted(made, key=lambda m: (m[5], m[3], m[4])):
        before = last.get((m[0], m[1]))
        kept.append((m, before is not None and m[5] - before <= timedelta(seconds=10)))
        last[m[0], m[1]] = m[5]
    groups = defaultdict(list)
    for m, resend in kept:
        name = "".join(c.lower() if c.isascii() else c for c in m[7].strip())
        groups[name].append((m[7], m[8] == "bad", resend))
    expected = []
    for messages in groups.values():
        uses = Counter({spelling: 0 for spelling, _, _ in messages})
        uses.update(spelling for spelling, _, resend in messages if not resend)
        name = min(uses, key=lambda s: (-uses[s], s.encode()))
        true = [bad for _, bad, resend in messages if not resend]
        expected.append((name, len(uses), len(true), len(true) - sum(true), sum(true), len(messages) - len(true)))
    frame = spark.createDataFrame([m[:7] for m in made] + [made[0][:7]], schemas.ENVELOPE)
    found = corrections.corrected_counts(corrections.product_spellings(corrections.mark_resends(frame)))
    assert rows(found) == sorted(expected, key=repr) and sum(x[5] for x in expected) > 10


def test_reconciliation_finds_a_half_written_batch(spark):
    stats = spark.createDataFrame([("a", 3, 2, 1, 0.0, 0.0, "", START), ("c", 1, 1, 0, 0.0, 0.0, "", START)], schemas.PRODUCT_STATS)
    made = [("a", "positive"), ("a", "negative"), ("a", "negative"), ("b", "positive"), ("b", "odd")]
    history = spark.createDataFrame([(i, p, "", s, START) for i, (p, s) in enumerate(made)], schemas.REVIEW_HISTORY)
    assert rows(corrections.reconcile_stats(stats, history)) == [
        ("a", 2, 1, 1, 2, 0, 1, False), ("b", 0, 0, 1, 1, 1, 1, False), ("c", 1, 0, 0, 0, 0, 0, True)
    ]
