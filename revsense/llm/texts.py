"""Whole texts as flat byte arrays, the form that the numpy models read.

A Spark task receives Arrow batches. The texts of a batch already lie one
after another in one buffer, so words are found and hashed for all of them
at once. Blocks bound the memory that a task needs: a text longer than a
block is cut at white space and its parts are pooled by the caller.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BLOCK = 1 << 20
# Rows of whole texts that Spark sends to Python at once inside ``short_batches``.
BATCH_ROWS = 1000
_FACTOR = 0x9E3779B97F4A7C15


def add_columns(
    df: DataFrame,
    text: str,
    added: StructType,
    compute: Callable[[pa.Array], Sequence[pa.Array]],
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """The columns of ``df`` (or those in ``keep``) and those that ``compute`` makes from ``text``.

    ``compute`` gets the texts of one batch and returns an array for each
    field of ``added``. A column of ``df`` with the name of an added one is
    replaced. Rows keep their partition, so nothing is shuffled.
    """
    names = [c for c in (df.columns if keep is None else keep) if c not in added.names]
    quoted = lambda c: F.col("`" + c.replace("`", "``") + "`")
    source = df.select(
        *[quoted(c).alias(f"c{i}") for i, c in enumerate(names)],
        quoted(text).cast("string").alias("text"),
    )
    schema = StructType([f for f in source.schema.fields[:-1]])
    for i, field in enumerate(added.fields):
        schema.add(f"a{i}", field.dataType)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch = arrays = None
        for batch in batches:
            arrays = [*batch.columns[:-1], *compute(batch.column(batch.num_columns - 1))]
            yield pa.RecordBatch.from_arrays(arrays, names=schema.names)
        del batch, arrays
        release_memory()

    return source.mapInArrow(run, schema).toDF(*names, *added.names)


@contextmanager
def short_batches(spark: SparkSession) -> Iterator[None]:
    """Whole texts are long rows, so fewer of them are sent to Python at once while this lasts."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(min(int(before), BATCH_ROWS) if int(before) > 0 else BATCH_ROWS))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def release_memory() -> None:
    """Give freed memory back to the system at the end of a task, as its Python worker lives on."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc only
    if trim:
        trim(0)


def flat_texts(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, and where each begins, with the end of the last. Null: empty."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    starts = np.frombuffer(offsets, np.int64 if wide else np.int32)
    starts = starts[column.offset : column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[starts[0] : starts[-1]], starts - starts[0]


def blocks(
    data: np.ndarray, starts: np.ndarray, limit: int = BLOCK
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Cut a batch of texts into blocks of at most ``limit`` bytes.

    Yields, for each block, the text that each of its parts belongs to,
    where the parts begin (with the end of the last), and the bytes. Empty
    texts have no part. Only texts longer than ``limit`` have several.
    """
    cuts = [starts]
    for i in np.flatnonzero(np.diff(starts) > limit):
        at = starts[i]
        while starts[i + 1] - at > limit:
            spaces = np.flatnonzero(data[at + limit // 2 : at + limit] <= 32)
            at += limit // 2 + spaces[-1] + 1 if len(spaces) else limit
            cuts.append(np.array([at]))
    ends = np.unique(np.concatenate(cuts))
    owner = np.searchsorted(starts[1:], ends[:-1], side="right")
    i = 0
    while i < len(ends) - 1:
        j = max(i + 1, int(np.searchsorted(ends, ends[i] + limit, side="right")) - 1)
        yield owner[i:j], ends[i : j + 1] - ends[i], data[ends[i] : ends[j]]
        i = j


def runs(kinds: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of each run of one kind of byte inside a part; kind 0 separates runs."""
    edge = np.ones(len(kinds) + 1, bool)
    np.not_equal(kinds[1:], kinds[:-1], out=edge[1:-1])
    edge[starts] = True
    at = np.flatnonzero(edge)
    kept = kinds[at[:-1]] != 0
    return at[:-1][kept], at[1:][kept]


@cache
def byte_codes(seed: int = 0) -> np.ndarray:
    """A random 64-bit number for each byte value."""
    return np.random.default_rng(seed).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)


_powers: dict[str, np.ndarray] = {}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of an odd number modulo 2**64, and their inverses."""
    if len(_powers.get("up", ())) < n:
        size = max(n, BLOCK + 1)
        for name, factor in (("up", _FACTOR), ("down", pow(_FACTOR, -1, 1 << 64))):
            steps = np.full(size, factor, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"][:n], _powers["down"][:n]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values evenly; different values stay different."""
    values = values ^ (values >> np.uint64(31))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(29)
    values *= np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(32))


def run_hashes(codes: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of ``codes[begin:end]`` for each pair, equal for equal contents.

    One running sum of code times power serves all runs: the difference of
    two sums, divided by the power at the begin, doesn't depend on where
    the run lies.
    """
    up, down = powers(len(codes) + 1)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * up[:-1], out=sums[1:])
    return mixed((sums[end] - sums[begin]) * down[begin])


def word_groups(
    column: pa.Array, inside: np.ndarray, codes: np.ndarray, most: int = 1 << 20
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Text and hash of every word, for groups of whole texts with about ``most`` words.

    ``inside`` is 1 for the byte values that words are made of, ``codes`` has
    the number that stands for each byte value in the hashes.
    """
    data, starts = flat_texts(column)
    held: list[tuple[np.ndarray, np.ndarray]] = []
    last = -1
    for owner, cuts, block in blocks(data, starts):
        if held and owner[0] != last and sum(len(x) for x, _ in held) > most:
            yield np.concatenate([x for x, _ in held]), np.concatenate([y for _, y in held])
            held = []
        begin, end = runs(inside[block], cuts)
        held.append((owner[np.searchsorted(cuts, begin, side="right") - 1], run_hashes(codes[block], begin, end)))
        last = owner[-1]
    if held:
        yield np.concatenate([x for x, _ in held]), np.concatenate([y for _, y in held])


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    return _LOWER[data]


_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
# All bytes but ASCII white space.
NOT_SPACE = np.ones(256, np.uint8)
NOT_SPACE[[0x20, *range(9, 14)]] = 0
