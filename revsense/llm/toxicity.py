"""Toxicity: a bidirectional gated recurrent network with attention over words.

Each word enters as the sum of a vector of its own and the mean vector of its
character trigrams, so unseen spellings still carry meaning. The network reads
every window of ``WINDOW`` words, one beginning each ``STRIDE`` words, pools
its states by attention, and the most toxic window decides for the text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, StructType

from revsense.llm.recurrent import Adam, backward, forward, sigmoid, step
from revsense.llm.texts import add_columns, blocks, byte_codes, flat_texts, lower_ascii, run_hashes, runs

WINDOW = 16
STRIDE = 8
STATES = 8
WIDTH = 8
WORD_BITS = 15
TRIGRAM_BITS = 12

_KINDS = np.zeros(256, np.uint8)
_KINDS[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = 1


@dataclass(frozen=True)
class ToxicityModel:
    """The network's parameters by name, and the slope and offset that turn its output into a probability."""

    weights: dict[str, np.ndarray]
    slope: float = 1.0
    offset: float = 0.0


def _words(block: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Of each word: its part, begin, end and number; of each byte: the number of the trigram around it."""
    data = lower_ascii(block)
    begin, end = runs(_KINDS[data], starts)
    word = (run_hashes(byte_codes()[data], begin, end) >> np.uint64(64 - WORD_BITS)).astype(np.int64)
    padded = np.zeros(len(data) + 2, np.uint32)
    padded[1:-1] = data * _KINDS[data]
    around = (padded[:-2] * np.uint32(0x9E3779B1) + padded[1:-1] * np.uint32(0x85EBCA6B)) ^ (
        padded[2:] * np.uint32(0xC2B2AE35)
    )
    around = (around * np.uint32(0x27D4EB2F)) >> np.uint32(32 - TRIGRAM_BITS)
    return np.searchsorted(starts, begin, side="right") - 1, begin, end, word, around


def _means(rows: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Mean of ``rows[begin:end]`` for each word."""
    if not len(begin):
        return np.zeros((0, rows.shape[1]), np.float32)
    edges = np.stack([begin, end], 1).ravel()
    rows = np.concatenate([rows, np.zeros((1, rows.shape[1]), rows.dtype)])
    return np.add.reduceat(rows, edges, axis=0)[::2] / (end - begin)[:, None].astype(np.float32)


def _window_starts(part: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of each window: its part, first word and number of words. Together they hold every word."""
    first = np.searchsorted(part, np.arange(parts + 1))
    words = np.diff(first)
    count = np.where(words > 0, 1 + np.maximum(0, -(-(words - WINDOW) // STRIDE)), 0)
    owner = np.repeat(np.arange(parts), count)
    begin = first[owner] + STRIDE * (np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count))
    return owner, begin, np.minimum(WINDOW, first[owner + 1] - begin)


def _some_windows(per_text: int):
    """At most ``per_text`` windows of each text, spread evenly over it, as bytes."""

    def compute(column: pa.Array) -> list[pa.Array]:
        data, starts = flat_texts(column)
        found: list[list[bytes]] = [[] for _ in range(len(column))]
        count, seen = np.zeros(len(column), np.int64), np.zeros(len(column), np.int64)
        for owner, cuts, block in blocks(data, starts):  # a long text lies in several blocks
            np.add.at(count, owner[_window_starts(_words(block, cuts)[0], len(owner))[0]], 1)
        for owner, cuts, block in blocks(data, starts):
            part, begin, end, _, _ = _words(block, cuts)
            windows, first, length = _window_starts(part, len(owner))
            at = np.searchsorted(windows, np.arange(len(owner) + 1))
            for i, text in enumerate(owner):
                chosen = np.unique(np.linspace(0, count[text] - 1, per_text).astype(np.int64)) - seen[text] + at[i]
                for j in chosen[(chosen >= at[i]) & (chosen < at[i + 1])]:
                    found[text].append(block[begin[first[j]] : end[first[j] + length[j] - 1]].tobytes())
                seen[text] += at[i + 1] - at[i]
        return [pa.array(found, pa.list_(pa.binary()))]

    return compute


def _attended(w: dict[str, np.ndarray], states: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, ...]:
    """Attention over the steps of each window, the pooled states and the output."""
    looks = np.einsum("h,thb->tb", w["look"], states)
    looks[np.arange(len(states))[:, None] >= length[None, :]] = -1e9
    looks = np.exp(looks - looks.max(0))
    looks /= looks.sum(0)
    pooled = np.einsum("tb,thb->hb", looks, states)
    return looks, pooled, w["out"] @ pooled + w["bias"][0]


def fit(
    sample: DataFrame,
    share: float | None = None,
    per_text: int = 24,
    epochs: int = 6,
    batch: int = 512,
    seed: int = 5,
) -> ToxicityModel:
    """Learn from ``text`` and ``label`` (1 toxic, 0 not) of a bounded sample.

    Tasks cut at most ``per_text`` windows out of each text for the driver.
    A toxic text has harmless windows too: after the first epoch only those
    that now look nearly as toxic as its worst one stand for it. A third of
    the word vectors is left out at random, so that spelling counts as well.
    The whole texts of the sample are then scored to fit the probability of a
    text's most toxic window, given ``share``, that of toxic texts among all
    (by default as in the sample). Without rows every text with words scores 0.5.
    """
    schema = StructType().add("windows", ArrayType(BinaryType()))
    rows = add_columns(sample, "text", schema, _some_windows(per_text), keep=["label"]).collect()
    texts = sorted((float(r["label"]), [bytes(x) for x in r["windows"]]) for r in rows)
    pairs = [(x, y, i) for i, (y, windows) in enumerate(texts) for x in windows]
    rng, h = np.random.default_rng(seed), STATES
    w = {
        "word": np.zeros((1 << WORD_BITS, WIDTH), np.float32),
        "trigram": rng.normal(0, 0.3, (1 << TRIGRAM_BITS, WIDTH)).astype(np.float32),
        "look": np.zeros(2 * h, np.float32),
        "out": np.zeros(2 * h, np.float32),
        "bias": np.zeros(1, np.float32),
    }
    for side in ("ahead", "back"):
        w[f"{side}_in"] = rng.normal(0, 0.5, (3 * h, WIDTH)).astype(np.float32)
        w[f"{side}_own"] = rng.normal(0, 0.3, (3 * h, h)).astype(np.float32)
    if not pairs:
        return ToxicityModel(w)
    w["out"] += rng.normal(0, 0.3, 2 * h).astype(np.float32)
    labels, source = np.array([y for _, y, _ in pairs], np.float32), np.array([i for _, _, i in pairs])
    outputs, adam = np.zeros(len(pairs), np.float32), Adam(w, 0.01)
    for _ in range(epochs):
        worst = np.full(len(texts), -np.inf, np.float32)
        np.maximum.at(worst, source, outputs)
        order = rng.permutation(np.flatnonzero((labels == 0) | (outputs >= worst[source] - 1)))
        for i in range(0, len(order), batch):
            chosen = order[i : i + batch]
            windows = [pairs[j][0] for j in chosen]
            starts = np.concatenate([[0], np.cumsum([len(x) for x in windows])])
            part, begin, end, word, around = _words(np.frombuffer(b"".join(windows), np.uint8), starts)
            first = np.searchsorted(part, np.arange(len(windows) + 1))
            length = np.minimum(WINDOW, np.diff(first))
            used = (rng.random(len(word)) > 0.33).astype(np.float32)[:, None]
            vectors = w["word"][word] * used + _means(w["trigram"][around], begin, end)
            at = first[:-1][None, :] + np.arange(WINDOW)[:, None]
            at[np.arange(WINDOW)[:, None] >= length[None, :]] = len(vectors)
            x = np.concatenate([vectors, np.zeros((1, WIDTH), np.float32)])[at].transpose(0, 2, 1)
            ahead, ahead_saved = forward(w["ahead_own"], w["ahead_in"] @ x)
            back, back_saved = forward(w["back_own"], w["back_in"] @ x[::-1])
            states = np.concatenate([ahead[1:], back[:0:-1]], 1)
            looks, pooled, out = _attended(w, states, length)
            outputs[chosen] = out
            error = (sigmoid(out) - labels[chosen]) / len(chosen)
            into = w["out"][:, None] * error
            pull = np.einsum("thb,hb->tb", states, into)
            pull = looks * (pull - (looks * pull).sum(0))
            wanted = looks[:, None, :] * into + w["look"][None, :, None] * pull[:, None, :]
            slopes = {
                "out": pooled @ error,
                "bias": np.array([error.sum()]),
                "look": np.einsum("tb,thb->h", pull, states),
            }
            down, slopes["ahead_own"] = backward(w["ahead_own"], ahead, ahead_saved, wanted[:, :h])
            up, slopes["back_own"] = backward(w["back_own"], back, back_saved, wanted[::-1, h:])
            slopes["ahead_in"] = np.einsum("tgb,tdb->gd", down, x)
            slopes["back_in"] = np.einsum("tgb,tdb->gd", up, x[::-1])
            each = (w["ahead_in"].T @ down + (w["back_in"].T @ up)[::-1]).transpose(0, 2, 1).reshape(-1, WIDTH)
            of_word = np.zeros((len(vectors) + 1, WIDTH), np.float32)
            of_word[at.ravel()] = each
            of_word = of_word[:-1]
            of_byte = np.repeat(of_word / (end - begin)[:, None], end - begin, axis=0)
            inside = around[_inside(begin, end)]
            slopes["word"] = np.stack([np.bincount(word, c, 1 << WORD_BITS) for c in (of_word * used).T], 1)
            slopes["trigram"] = np.stack([np.bincount(inside, c, 1 << TRIGRAM_BITS) for c in of_byte.T], 1)
            adam.update(slopes)
    scored = score(sample, ToxicityModel(w), keep=["label"]).where(F.col("score") > 0).collect()
    peak = np.array([r["score"] for r in scored])
    peak = np.log(np.clip(peak, 1e-7, 1 - 1e-7) / (1 - np.clip(peak, 1e-7, 1 - 1e-7)))
    labels = np.array([float(r["label"]) for r in scored])
    slope, offset = _calibrated(peak, labels)
    if share is not None and 0 < share < 1 and 0 < labels.mean() < 1:
        offset += np.log(share / (1 - share)) - np.log(labels.mean() / (1 - labels.mean()))
    return ToxicityModel(w, slope, float(offset))


def _inside(begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The positions from each begin to its end, one after another."""
    length = end - begin
    return np.arange(length.sum()) + np.repeat(begin - (np.cumsum(length) - length), length)


def _calibrated(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve through ``x`` and ``y``, by Newton's method."""
    at = np.zeros(2)
    rows = np.stack([x, np.ones_like(x)], 1)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(rows @ at, -30, 30)))
        slope = rows.T @ (p - y) + 1e-2 * at
        at = at - np.linalg.solve(rows.T @ (rows * (p * (1 - p))[:, None]) + 1e-2 * np.eye(2), slope)
    return float(at[0]), float(at[1])


def _outputs(w: dict[str, np.ndarray], gates: dict[str, np.ndarray], begin: np.ndarray, length: np.ndarray):
    """The network's output for each window."""
    at = begin[None, :] + np.arange(WINDOW)[:, None]
    at[np.arange(WINDOW)[:, None] >= length[None, :]] = len(gates["ahead"]) - 1
    h, n = STATES, len(begin)
    states, inputs = np.empty((WINDOW, 2 * h, n), np.float32), np.empty((3 * h, n), np.float32)
    for side, order, rows in (("ahead", range(WINDOW), slice(0, h)), ("back", range(WINDOW - 1, -1, -1), slice(h, 2 * h))):
        state = np.zeros((h, n), np.float32)
        for t in order:
            np.copyto(inputs, gates[side].take(at[t], axis=0).T)
            step(w[f"{side}_own"], inputs, state)
            states[t, rows] = state
    return _attended(w, states, length)[2]


def score(docs: DataFrame, model: ToxicityModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``score``, from 0 to 1, higher for more toxic text.

    Every word of every text lies in a window. A text without any word, or
    a null one, gets score 0. An existing column ``score`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(column: pa.Array) -> list[pa.Array]:
        known = shared.value
        w = known.weights
        data, starts = flat_texts(column)
        peak = np.full(len(column), -np.inf)
        for owner, cuts, block in blocks(data, starts):
            part, begin, end, word, around = _words(block, cuts)
            vectors = w["word"].take(word, axis=0) + _means(w["trigram"].take(around, axis=0), begin, end)
            vectors = np.concatenate([vectors, np.zeros((1, WIDTH), np.float32)])
            gates = {side: vectors @ w[f"{side}_in"].T for side in ("ahead", "back")}
            windows, first, length = _window_starts(part, len(owner))
            for i in range(0, len(windows), 4096):
                some = slice(i, i + 4096)
                np.maximum.at(peak, owner[windows[some]], _outputs(w, gates, first[some], length[some]))
        logit = np.clip(known.slope * np.where(np.isfinite(peak), peak, 0) + known.offset, -30, 30)
        return [pa.array(np.where(np.isfinite(peak), 1 / (1 + np.exp(-logit)), 0.0))]

    return add_columns(docs, text, StructType().add("score", DoubleType()), compute, keep)
