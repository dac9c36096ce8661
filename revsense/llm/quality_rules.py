"""Readable quality rules, learned as a decision list from statistics of labelled texts.

Sequential covering: one rule at a time grows by the threshold that gains most
on two thirds of the labelled rows, is pruned on the last third, and takes the
rows it covers away from those that later rules learn from. The list becomes
one conditional expression of Spark, so it can be read, edited and stored.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from revsense.llm.texts import NOT_SPACE, add_columns, blocks, byte_codes, flat_texts, mixed, word_groups

STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks"]
WINDOW = 3

# Rates that rules compare with thresholds, each as (statistic, statistic that it is divided by).
RATES = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "repeated_lines_per_word": ("n_dup_lines", "n_words"),
    "word_length": ("word_chars", "n_words"),
    "capitals": ("n_capitals", "word_chars"),
    "marks": ("n_marks", "word_chars"),
}


def _members(characters: str) -> np.ndarray:
    inside = np.zeros(256, np.int64)
    inside[[ord(c) for c in characters]] = 1
    return inside


_BEGINS = np.ones(256, np.int64)
_BEGINS[0x80:0xC0] = 0  # the later bytes of a character
_COUNTED = {
    "word_chars": _BEGINS * NOT_SPACE,
    "n_symbols": _members("#*$%&|<>"),
    "n_capitals": _members("ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    "n_marks": _members("!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"),
}
_PLACES = np.array([3, 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def _repeated_lines(text: bytes) -> int:
    lines = [x for x in text.split(b"\n") if x.strip()]
    return len(lines) - len(set(lines))


def _statistics(column: pa.Array) -> list[pa.Array]:
    n = len(column)
    found = {name: np.zeros(n, np.int64) for name in STATISTICS}
    data, starts = flat_texts(column)
    for owner, cuts, block in blocks(data, starts):
        for name, counted in _COUNTED.items():
            np.add.at(found[name], owner, np.add.reduceat(counted[block], cuts[:-1]))
    found["n_dup_lines"][:] = [_repeated_lines(data[a:b].tobytes()) for a, b in zip(starts[:-1], starts[1:], strict=True)]
    for owner, words in word_groups(column, NOT_SPACE, byte_codes()):
        found["n_words"] += np.bincount(owner, minlength=n)
        size = max(0, len(words) - WINDOW + 1)
        names = owner[:size].astype(np.uint64) * _PLACES[WINDOW]
        for i in range(WINDOW):
            names += words[i : i + size] * _PLACES[i]
        at = np.flatnonzero(owner[:size] == owner[len(owner) - size :])
        _, name, count = np.unique(mixed(names[at]), return_inverse=True, return_counts=True)
        repeated = np.zeros(len(words), bool)
        for i in range(WINDOW):
            repeated[at[count[name] > 1] + i] = True
        found["n_repeat_words"] += np.bincount(owner[repeated], minlength=n)
    return [pa.array(found[name]) for name in STATISTICS]


def statistics(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Add counts over the whole of ``text`` to ``docs``, or to its columns in ``keep``.

    ``n_words`` (between ASCII white space), ``word_chars`` (their characters),
    ``n_symbols`` (of ``#*$%&|<>``), ``n_dup_lines`` (lines with a word that
    equal an earlier one), ``n_repeat_words`` (words inside a run of three that
    occurs twice or more), ``n_capitals`` and ``n_marks`` (A-Z and ASCII
    punctuation). A null or empty text has zeros. Columns of these names are
    replaced.
    """
    added = StructType()
    for name in STATISTICS:
        added.add(name, LongType())
    return add_columns(docs, "text", added, _statistics, keep)


@dataclass(frozen=True)
class Rule:
    """Texts whose rates meet all ``conditions``, each (rate, ">=" or "<=", threshold), are rejected."""

    conditions: tuple[tuple[str, str, float], ...]

    def covers(self, rates: dict[str, np.ndarray]) -> np.ndarray:
        met = np.ones(len(next(iter(rates.values()))), bool)
        for rate, sign, at in self.conditions:
            met &= rates[rate] >= at if sign == ">=" else rates[rate] <= at
        return met

    def expression(self) -> Column:
        met = F.lit(True)
        for rate, sign, at in self.conditions:
            top, bottom = RATES[rate]
            value = F.try_divide(F.col(top), F.col(bottom))
            met = met & (value >= at if sign == ">=" else value <= at)
        return met

    def __str__(self) -> str:
        return "reject if " + " and ".join(f"{rate} {sign} {at:.4g}" for rate, sign, at in self.conditions)


def _best_condition(rates: dict[str, np.ndarray], bad: np.ndarray) -> tuple[float, tuple[str, str, float] | None]:
    """The threshold with the highest gain: bad rows it keeps, times what it adds to their purity in bits."""
    before = np.log2(bad.mean())
    best: tuple[float, tuple[str, str, float] | None] = (0.0, None)
    for rate, values in rates.items():
        for sign in (">=", "<="):
            order = np.argsort(-values if sign == ">=" else values, kind="stable")
            ranked, hits = values[order], np.cumsum(bad[order])
            cut = np.flatnonzero(ranked[1:] != ranked[:-1])
            if not len(cut):
                continue
            held = hits[cut]
            gain = held * (np.log2(np.maximum(held, 1e-9) / (cut + 1)) - before)
            i = int(gain.argmax())
            if gain[i] > best[0]:
                best = float(gain[i]), (rate, sign, float(ranked[cut[i]] + ranked[cut[i] + 1]) / 2)
    return best


def _grown(rates: dict[str, np.ndarray], bad: np.ndarray, longest: int) -> Rule:
    conditions: list[tuple[str, str, float]] = []
    rows = np.arange(len(bad))
    while len(conditions) < longest and 0 < bad[rows].sum() < len(rows):
        _, condition = _best_condition({k: v[rows] for k, v in rates.items()}, bad[rows])
        if condition is None:
            break
        conditions.append(condition)
        rows = np.flatnonzero(Rule(tuple(conditions)).covers(rates))
    return Rule(tuple(conditions))


def _pruned(rule: Rule, rates: dict[str, np.ndarray], bad: np.ndarray) -> tuple[Rule, float]:
    """The first conditions of the rule that are purest on other rows, the fewest on a tie, and their precision there."""

    def precision(some: Rule) -> float:
        covered = some.covers(rates)
        return float(bad[covered].mean()) if covered.any() else 0.0

    shorter = [Rule(rule.conditions[:i]) for i in range(1, len(rule.conditions) + 1)]
    best = max(shorter, key=precision)
    return best, precision(best)


def learn(
    sample: DataFrame, precision: float = 0.9, most_rules: int = 12, longest: int = 4, seed: int = 5
) -> list[Rule]:
    """A decision list that tells bad rows (``label`` 0) from good ones.

    ``sample`` has the columns of ``statistics`` and ``label``, and a bounded
    number of rows, as their counts go to the driver. A rule is accepted if
    it reaches ``precision`` on rows that it did not grow on. Rows without a
    word or a label teach nothing; without bad or without good rows there is
    no rule.
    """
    rows = sample.where("n_words > 0 and label is not null").select("label", *STATISTICS).toPandas()
    rows = rows.sort_values(list(rows.columns))  # the order of rows in the table doesn't matter
    bad = rows["label"].to_numpy() == 0
    rates = {k: rows[a].to_numpy(float) / rows[b].to_numpy(float) for k, (a, b) in RATES.items()}
    left = np.random.default_rng(seed).permutation(len(rows))
    rules: list[Rule] = []
    while len(rules) < most_rules and 0 < bad[left].sum() < len(left):
        held = np.arange(len(left)) % 3 == 2
        grow, prune = left[~held], left[held]
        if not 0 < bad[grow].sum() < len(grow):
            break
        rule = _grown({k: v[grow] for k, v in rates.items()}, bad[grow], longest)
        if not rule.conditions:
            break
        rule, sure = _pruned(rule, {k: v[prune] for k, v in rates.items()}, bad[prune])
        if sure < precision:
            break
        rules.append(rule)
        left = left[~rule.covers({k: v[left] for k, v in rates.items()})]
    return rules


def verdict(rules: list[Rule]) -> Column:
    """Whether a text is kept: false at the first rule that covers it, true if none does.

    The expression needs the columns of ``statistics``.
    """
    kept = F.when(F.lit(False), F.lit(False))
    for rule in rules:
        kept = kept.when(rule.expression(), F.lit(False))
    return kept.otherwise(F.lit(True))
