"""Text quality: logistic regression on hashed word n-grams.

Words are runs of letters and digits or runs of symbols, as written. Each
word and each pair of neighbours falls into one of ``BUCKETS`` features. The
weights are learned by follow-the-regularised-leader updates, which keep
rare features at exactly zero, and a text's score is a sparse dot product.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DoubleType, FloatType, IntegerType, StructType

from revsense.llm.texts import add_columns, blocks, byte_codes, flat_texts, run_hashes, runs

BITS = 18
BUCKETS = 1 << BITS

_KINDS = np.full(256, 2, np.uint8)
_KINDS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = 1
_KINDS[[9, 10, 11, 12, 13, 32]] = 0


@dataclass(frozen=True)
class QualityModel:
    """``weights`` of the features and the ``bias``."""

    weights: np.ndarray
    bias: float


def _features(block: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The part and the bucket of every word and every pair of neighbours."""
    begin, end = runs(_KINDS[block], starts)
    words = run_hashes(byte_codes()[block], begin, end)
    part = np.searchsorted(starts, begin, side="right") - 1
    near = part[1:] == part[:-1]
    pairs = (words[:-1] * np.uint64(3) + words[1:])[near] * np.uint64(0x9E3779B97F4A7C15)
    shift = np.uint64(64 - BITS)
    return np.concatenate([part, part[1:][near]]), np.concatenate([words >> shift, pairs >> shift]).astype(np.int64)


def _count(column: pa.Array) -> list[pa.Array]:
    """Buckets and values of each text, for fitting."""
    data, starts = flat_texts(column)
    found: list[list[np.ndarray]] = [[] for _ in range(len(column))]
    for owner, cuts, block in blocks(data, starts):
        part, bucket = _features(block, cuts)
        order = np.argsort(part, kind="stable")
        at = np.searchsorted(part[order], np.arange(len(owner) + 1))
        for i, text in enumerate(owner):
            found[text].append(bucket[order[at[i] : at[i + 1]]])
    buckets, values = [], []
    for each in found:
        ids, counts = np.unique(np.concatenate(each) if each else np.zeros(0, np.int64), return_counts=True)
        buckets.append(ids.astype(np.int32))
        values.append((counts / np.sqrt(max(1, counts.sum()))).astype(np.float32))
    return [pa.array(buckets, pa.list_(pa.int32())), pa.array(values, pa.list_(pa.float32()))]


def fit(
    sample: DataFrame,
    epochs: int = 2,
    alpha: float = 0.1,
    beta: float = 1.0,
    l1: float = 0.3,
    l2: float = 1.0,
) -> QualityModel:
    """Learn from ``text`` and ``label`` (1 good, 0 bad) of a bounded sample.

    Tasks turn texts into sparse counts, at most ``BUCKETS`` a text; only
    those reach the driver. Without rows every text scores 0.5.
    """
    schema = StructType().add("buckets", ArrayType(IntegerType())).add("values", ArrayType(FloatType()))
    table = add_columns(sample, "text", schema, _count, keep=["label"]).toArrow()
    labels = table.column("label").to_numpy().astype(float)
    rows = [
        (b.values.to_numpy(), v.values.to_numpy())
        for b, v in zip(table.column("buckets"), table.column("values"), strict=True)
    ]
    z, n = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)
    rng = np.random.default_rng(1)
    order = np.lexsort([[len(r[0]) for r in rows], [float(r[1].sum()) for r in rows], labels]) if rows else []

    def weights(zs: np.ndarray, ns: np.ndarray) -> np.ndarray:
        return -np.sign(zs) * np.maximum(np.abs(zs) - l1, 0) / ((beta + np.sqrt(ns)) / alpha + l2)

    for _ in range(epochs):
        for i in rng.permutation(order):
            at, x = np.append(rows[i][0], BUCKETS), np.append(rows[i][1], 1.0)
            zs, ns = z[at], n[at]
            w = weights(zs, ns)
            g = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - labels[i]) * x
            more = ns + g * g
            z[at] = zs + g - (np.sqrt(more) - np.sqrt(ns)) / alpha * w
            n[at] = more
    w = weights(z, n)
    return QualityModel(w[:-1].astype(np.float32), float(w[-1]))


def score(docs: DataFrame, model: QualityModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``score``, from 0 to 1, higher for better text.

    Whole texts are read. A null or empty text gets the score of a text
    without words, that of the bias. An existing column ``score`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(column: pa.Array) -> list[pa.Array]:
        known = shared.value
        data, starts = flat_texts(column)
        total, count = np.zeros(len(column)), np.zeros(len(column))
        for owner, cuts, block in blocks(data, starts):
            part, bucket = _features(block, cuts)
            np.add.at(total, owner, np.bincount(part, known.weights[bucket], len(owner)))
            np.add.at(count, owner, np.bincount(part, minlength=len(owner)))
        logit = total / np.sqrt(np.maximum(1, count)) + known.bias
        return [pa.array(1 / (1 + np.exp(-np.clip(logit, -30, 30))))]

    return add_columns(docs, text, StructType().add("score", DoubleType()), compute, keep)
