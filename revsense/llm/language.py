"""Language identification: a bidirectional gated recurrent network over bytes.

The network labels every byte of a text with a probability for each language.
Texts are read whole, in windows of ``WINDOW`` bytes that don't overlap, and
the probabilities of all positions are averaged for the document.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, StringType, StructType

from revsense.llm.recurrent import Adam, backward, forward, step
from revsense.llm.texts import add_columns, blocks, flat_texts

WINDOW = 64
STATES = 8
UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageModel:
    """The languages and the network's parameters by name."""

    languages: list[str]
    weights: dict[str, np.ndarray]


def _steps(data: np.ndarray, begin: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Bytes of each window by (step, window); 0 beyond a window's length."""
    at = np.arange(WINDOW)[:, None]
    found = data[np.minimum(begin[None, :] + at, len(data) - 1)]
    found[at >= length[None, :]] = 0
    return found


def _some_windows(per_text: int):
    """At most ``per_text`` windows of each text, spread evenly over it."""

    def compute(column: pa.Array) -> list[pa.Array]:
        data, starts = flat_texts(column)
        found = []
        for a, b in zip(starts[:-1], starts[1:], strict=True):
            begins = np.unique(np.linspace(a, max(a, b - WINDOW), per_text).astype(np.int64)) if b > a else []
            found.append([data[i : min(b, i + WINDOW)].tobytes() for i in begins])
        return [pa.array(found, pa.list_(pa.binary()))]

    return compute


def fit(sample: DataFrame, per_text: int = 16, epochs: int = 3, batch: int = 256, seed: int = 3) -> LanguageModel:
    """Learn from ``text`` and ``label`` (the language) of a bounded sample.

    Tasks cut at most ``per_text`` windows out of each text and only those
    reach the driver. Languages weigh alike, however many texts they have.
    Without rows the model knows no language and answers ``und``.
    """
    schema = StructType().add("windows", ArrayType(BinaryType()))
    rows = add_columns(sample, "text", schema, _some_windows(per_text), keep=["label"]).collect()
    pairs = sorted((bytes(w), r["label"]) for r in rows for w in r["windows"])
    languages = sorted({label for _, label in pairs})
    if not pairs:
        return LanguageModel([], {})
    length = np.array([len(w) for w, _ in pairs])
    data = np.frombuffer(b"".join(w for w, _ in pairs), np.uint8)
    begin = np.cumsum(length) - length
    labels = np.array([languages.index(label) for _, label in pairs])
    share = len(pairs) / (len(languages) * np.bincount(labels))

    rng, h, k = np.random.default_rng(seed), STATES, len(languages)
    w = {}
    for side in ("ahead", "back"):
        w[f"{side}_in"] = rng.normal(0, 0.3, (256, 3 * h)).astype(np.float32)
        w[f"{side}_own"] = rng.normal(0, 0.3, (3 * h, h)).astype(np.float32)
        w[f"{side}_out"] = rng.normal(0, 0.3, (k, h)).astype(np.float32)
    w["bias"] = np.zeros((k, 1), np.float32)
    adam = Adam(w)
    for _ in range(epochs):
        order = rng.permutation(len(pairs))
        for i in range(0, len(order), batch):
            chosen = order[i : i + batch]
            x = _steps(data, begin[chosen], length[chosen])
            logits, runs = w["bias"][None], {}
            for side, seen in (("ahead", x), ("back", x[::-1])):
                inputs = np.ascontiguousarray(w[f"{side}_in"][seen].transpose(0, 2, 1))
                states, saved = forward(w[f"{side}_own"], inputs)
                runs[side] = (seen, states, saved)
                own = w[f"{side}_out"] @ states[1:]
                logits = logits + (own if side == "ahead" else own[::-1])
            p = np.exp(logits - logits.max(1, keepdims=True))
            p /= p.sum(1, keepdims=True)
            p[:, labels[chosen], np.arange(len(chosen))] -= 1
            within = np.arange(WINDOW)[:, None] < length[chosen][None, :]
            p *= (within * share[labels[chosen]] / within.sum())[:, None, :]
            p = p.astype(np.float32)
            slopes = {"bias": p.sum((0, 2))[:, None]}
            for side, (seen, states, saved) in runs.items():
                own = p if side == "ahead" else p[::-1]
                slopes[f"{side}_out"] = np.einsum("tkb,thb->kh", own, states[1:])
                inputs, slopes[f"{side}_own"] = backward(w[f"{side}_own"], states, saved, w[f"{side}_out"].T @ own)
                flat = inputs.transpose(0, 2, 1).reshape(-1, 3 * h)
                slopes[f"{side}_in"] = np.stack([np.bincount(seen.ravel(), c, 256) for c in flat.T], 1)
            adam.update(slopes)
    return LanguageModel(languages, w)


def _position_sums(model: LanguageModel, x: np.ndarray, length: np.ndarray) -> np.ndarray:
    """For each window, the sum over its positions of each language's probability."""
    w, (steps, n), h = model.weights, x.shape, STATES
    logits = np.empty((steps, len(model.languages), n), np.float32)
    inputs = np.empty((3 * h, n), np.float32)
    for side, order in (("ahead", range(steps)), ("back", range(steps - 1, -1, -1))):
        state = np.zeros((h, n), np.float32)
        for t in order:
            np.copyto(inputs, w[f"{side}_in"].take(x[t], axis=0).T)
            step(w[f"{side}_own"], inputs, state)
            if side == "ahead":
                np.matmul(w["ahead_out"], state, out=logits[t])
            else:
                logits[t] += w["back_out"] @ state
    logits += w["bias"]
    np.exp(np.clip(logits, -40, 40, out=logits), out=logits)
    logits *= (np.arange(steps)[:, None] < length[None, :])[:, None, :] / logits.sum(1, keepdims=True)
    return logits.sum(0)


def predict(docs: DataFrame, model: LanguageModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred`` and its probability ``score``.

    A null text, or one without any letter, is ``und`` with score 0. Existing
    columns of those names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(column: pa.Array) -> list[pa.Array]:
        known = shared.value
        data, starts = flat_texts(column)
        letters = pc.fill_null(pc.match_substring_regex(column, r"\p{L}"), False).to_numpy(zero_copy_only=False)
        if not known.languages:
            letters = np.zeros(len(column), bool)
        total = np.zeros((len(column), max(1, len(known.languages))))
        for owner, cuts, block in blocks(data, starts) if letters.any() else ():
            count = -(-np.diff(cuts) // WINDOW)
            part = np.repeat(np.arange(len(owner)), count)
            begin = cuts[part] + WINDOW * (np.arange(len(part)) - np.repeat(np.cumsum(count) - count, count))
            length = np.minimum(WINDOW, cuts[part + 1] - begin)
            for i in range(0, len(part), 2048):
                some = slice(i, i + 2048)
                sums = _position_sums(known, _steps(block, begin[some], length[some]), length[some])
                np.add.at(total, owner[part[some]], sums.T)
        share = total / np.maximum(1, total.sum(1, keepdims=True))
        best = share.argmax(1)
        names = np.array([*known.languages, UNDETERMINED], object)
        return [
            pa.array(names[np.where(letters, best, len(known.languages))], pa.string()),
            pa.array(np.where(letters, np.minimum(1, share[np.arange(len(best)), best]), 0.0)),
        ]

    schema = StructType().add("lang_pred", StringType()).add("score", DoubleType())
    return add_columns(docs, text, schema, compute, keep)
