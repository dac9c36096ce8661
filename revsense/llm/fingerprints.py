"""Document fingerprints by locally consistent parsing.

A text is cut into phrases, the phrases get names, and the row of names is cut
again, ``LEVELS`` times in all. Where to cut is decided by deterministic coin
tossing: each symbol is compared with the one before it, which gives labels
from a tiny alphabet after a few rounds, and phrases begin at the local maxima
of these labels. A cut so depends on a few symbols around it only, and equal
stretches of two texts get equal names inside, wherever they stand.

A fingerprint holds the smallest ``KEPT`` names of the upper levels.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from revsense.llm.texts import add_columns, blocks, byte_codes, flat_texts, mixed, run_hashes

LEVELS = 3
KEPT = 64
_DIGITS = 8


def _tossed(symbols: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Small labels from symbols of which no two neighbours are equal; neighbours stay different.

    A label is the place of the lowest bit in which a symbol differs from the
    one before it, and that bit. The ``first`` symbol of each part counts as
    different in its lowest bit, so that no part depends on another.
    """
    labels = symbols
    for _ in range(4):
        kind = labels.dtype.type
        before = np.empty_like(labels)
        before[1:] = labels[:-1]
        before[first] = labels[first] ^ kind(1)
        changed = labels ^ before
        place = np.bitwise_count((changed & (~changed + kind(1))) - kind(1))
        labels = (2 * place + ((labels >> place.astype(labels.dtype)) & kind(1)).astype(np.uint8)).astype(np.uint8)
    return labels


def _phrases(symbols: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names of the phrases of each part of a row of 64-bit symbols, and where the parts begin now.

    Repeats of one symbol become one symbol first, named by their number.
    """
    n = len(symbols)
    first = np.ones(n, bool)
    np.not_equal(symbols[1:], symbols[:-1], out=first[1:])
    first[starts[:-1]] = True
    at = np.flatnonzero(first)
    length = np.diff(np.append(at, n))
    once = symbols[at]
    many = length > 1
    once[many] = mixed(once[many] + length[many].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    starts = np.searchsorted(at, starts)

    labels = _tossed(once, starts[:-1])
    after = np.zeros_like(labels)
    after[:-1] = labels[1:]
    after[starts[1:] - 1] = 0
    begins = labels >= after
    begins[1:] &= labels[1:] > labels[:-1]
    begins[starts[:-1]] = True
    begin = np.flatnonzero(begins)
    names = run_hashes(once, begin, np.append(begin[1:], len(once)))
    return names, np.searchsorted(begin, starts)


def phrase_names(column: pa.Array) -> list[np.ndarray]:
    """The distinct names of each text's phrases above the finest level, in order."""
    data, starts = flat_texts(column)
    found: list[list[np.ndarray]] = [[] for _ in range(len(column))]
    for owner, cuts, block in blocks(data, starts):
        symbols = byte_codes()[block]
        for level in range(LEVELS):
            symbols, cuts = _phrases(symbols, cuts)
            # The finest phrases are common to most texts.
            if level:
                for i, text in enumerate(owner):
                    found[text].append(symbols[cuts[i] : cuts[i + 1]])
    return [np.unique(np.concatenate(x)) if x else np.zeros(0, np.uint64) for x in found]


def _fingerprints(column: pa.Array) -> list[pa.Array]:
    shift = np.uint64(64 - 4 * _DIGITS)
    kept = [np.unique(x >> shift)[:KEPT].astype(">u4").tobytes().hex() for x in phrase_names(column)]
    return [pa.array(kept, pa.string())]


def fingerprint(docs: DataFrame, text: str = "text", name: str = "fingerprint", keep: list[str] | None = None) -> DataFrame:
    """Add the fingerprint of the whole of ``text`` as column ``name``, replacing one of that name.

    It is a row of 8-digit hexadecimal numbers, smallest first. Equal texts
    have equal fingerprints; that of a null or empty text is empty.
    """
    return add_columns(docs, text, StructType().add(name, StringType()), _fingerprints, keep)


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common phrases in two fingerprints, from 0 to 1; equal ones give 1.

    Of the smallest names in either, up to ``KEPT``, those in both are counted.
    """
    split = lambda x: F.regexp_extract_all(x, F.lit(f"[0-9a-f]{{{_DIGITS}}}"), F.lit(0))
    union = F.slice(F.array_sort(F.array_union(split(a), split(b))), 1, KEPT)
    both = F.size(F.array_intersect(F.array_intersect(union, split(a)), split(b)))
    return F.when(a == b, 1.0).otherwise(both / F.greatest(F.size(union), F.lit(1)))
