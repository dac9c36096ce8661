"""The best documents for each of many search items, by dual-tree search.

Documents become counts of the words that the items have. Two hierarchies hold
the largest value of every word below each node: one over the items, one over
the documents of a batch. The product of two nodes bounds every score between
them. Where it stays below the weakest of the ``k`` best scores that the items
of a node already have, the whole batch of pairs is left out; no other pair
is. Scores are whole numbers below 2**53, so floating point adds them exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from revsense.llm.texts import add_columns, byte_codes, lower_ascii, word_groups
from revsense.workspace import stage_table

# Items that are searched for in one pass over the documents.
BLOCK_ITEMS = 4096
ITEM_LEAF = 4
DOC_LEAF = 32
# Numbers that the values of one batch of documents may take, 64 MB.
BATCH_VALUES = 1 << 23
BATCH_DOCS = 2048
# One document in so many gives the scores that the search begins with.
SEEDS = 64

# Letters, digits and everything beyond ASCII make up words.
_INSIDE = np.zeros(256, np.uint8)
_INSIDE[[*b"0123456789", *range(65, 91), *range(97, 123), *range(128, 256)]] = 1


def _words(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    return word_groups(column, _INSIDE, byte_codes()[lower_ascii(np.arange(256))])


def _lists(owner: np.ndarray, n: int, *values: np.ndarray) -> list[pa.Array]:
    """``values``, sorted by ``owner``, as one list for each of ``n`` rows."""
    offsets = pa.array(np.searchsorted(owner, np.arange(n + 1)).astype(np.int32))
    return [pa.ListArray.from_arrays(offsets, pa.array(x)) for x in values]


def item_terms(items: DataFrame) -> DataFrame:
    """``item_id`` and hashed ``term``, once for each word of an item; rows of one id are one item."""

    def terms(column: pa.Array) -> list[pa.Array]:
        groups = [*_words(column), (np.zeros(0, np.int64), np.zeros(0, np.uint64))]
        owner, words = (np.concatenate(x) for x in zip(*groups, strict=True))
        return _lists(owner, len(column), words.view(np.int64))

    found = add_columns(items, "text", StructType().add("terms", ArrayType(LongType())), terms, keep=["item_id"])
    return found.select("item_id", F.explode("terms").alias("term")).distinct()


def term_counts(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """``doc_id``, ``n`` (words of the text), and ``places`` in the sorted ``vocabulary`` with their ``counts``."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(column: pa.Array) -> list[pa.Array]:
        known = shared.value
        n, found = np.zeros(len(column), np.int64), [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        for owner, words in _words(column):
            n += np.bincount(owner, minlength=len(column))
            place = np.minimum(np.searchsorted(known, words), max(len(known) - 1, 0))
            hit = known[place] == words if len(known) else np.zeros(len(words), bool)
            found.append(np.unique(owner[hit] * len(known) + place[hit], return_counts=True))
        names, counts = (np.concatenate(x) for x in zip(*found, strict=True))
        owner, place = np.divmod(names, max(len(known), 1))
        return [pa.array(n), *_lists(owner, len(column), place.astype(np.int64), counts.astype(np.int64))]

    added = StructType().add("n", LongType())
    added.add("places", ArrayType(LongType())).add("counts", ArrayType(LongType()))
    return add_columns(docs, "text", added, count, keep=["doc_id"])


@dataclass
class Node:
    """A group of rows with the largest value that any of them has in each column."""

    rows: np.ndarray
    largest: np.ndarray
    columns: np.ndarray
    parts: list[Node]


def tree(values: np.ndarray, rows: np.ndarray, leaf: int) -> Node:
    """A hierarchy over ``rows`` of ``values``, halved by the column that parts them best.

    Rows with and without the column that splits them most evenly, weighted by
    its values, go to different halves; rows that no column parts are cut in
    the middle.
    """
    held = values[rows]
    largest = held.max(axis=0)
    parts: list[Node] = []
    if len(rows) > leaf:
        has = held > 0
        share = has.mean(axis=0)
        best = int((share * (1 - share) * largest).argmax())
        side = has[:, best]
        if side.all() or not side.any():
            side = np.arange(len(rows)) < len(rows) // 2
        parts = [tree(values, rows[side], leaf), tree(values, rows[~side], leaf)]
    return Node(rows, largest, np.flatnonzero(largest), parts)


class Search:
    """The ``k`` best documents of each item among all that are given to ``add``.

    ``weights`` has a row for each item and a column for each word; ``least``
    holds scores that at least ``k`` documents of the whole table reach.
    """

    def __init__(self, weights: np.ndarray, least: np.ndarray, k: int) -> None:
        self.weights, self.k = weights, k
        self.items = tree(weights, np.arange(len(weights)), ITEM_LEAF)
        self.floor = np.maximum(least, 1.0)
        self.scores: list[np.ndarray] = [np.zeros(0)] * len(weights)
        self.ids: list[np.ndarray] = [np.zeros(0, np.int64)] * len(weights)

    def add(self, ids: np.ndarray, values: np.ndarray) -> None:
        """Compare a batch of documents, with their value for each word, with all items."""
        docs = tree(values, np.arange(len(ids)), DOC_LEAF)
        open_pairs = [(self.items, docs)]
        while open_pairs:
            items, some = open_pairs.pop()
            bound = items.largest[items.columns] @ some.largest[items.columns]
            if bound < self.floor[items.rows].min():
                continue
            if not items.parts and not some.parts:
                self._score(items, ids[some.rows], values[np.ix_(some.rows, items.columns)])
            elif items.parts and (not some.parts or len(items.rows) * DOC_LEAF >= len(some.rows) * ITEM_LEAF):
                open_pairs += [(part, some) for part in items.parts]
            else:
                open_pairs += [(items, part) for part in some.parts]

    def _score(self, items: Node, ids: np.ndarray, values: np.ndarray) -> None:
        scores = values @ self.weights[np.ix_(items.rows, items.columns)].T
        for item, column in zip(items.rows, scores.T, strict=True):
            good = column >= self.floor[item]
            if not good.any():
                continue
            held = np.concatenate([self.scores[item], column[good]])
            names = np.concatenate([self.ids[item], ids[good]])
            best = np.lexsort([names, -held])[: self.k]
            self.scores[item], self.ids[item] = held[best], names[best]
            if len(best) == self.k:
                self.floor[item] = max(self.floor[item], held[best[-1]])


def _batches(batch: pa.RecordBatch, width: int, scale: tuple[int, int]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and values of some documents at a time; ``scale`` has the number of documents and of all their words."""
    n_docs, n_words = scale
    ids, n = batch.column(0).to_numpy(), batch.column(1).to_numpy()
    places, counts = batch.column(2), batch.column(3)
    ends = places.offsets.to_numpy()
    place, count = places.values.to_numpy(), counts.values.to_numpy()
    long = 50 + 50 * n * n_docs // max(n_words, 1)
    step = max(1, min(BATCH_DOCS, BATCH_VALUES // max(width, 1)))
    for i in range(0, len(ids), step):
        j = min(i + step, len(ids))
        at = slice(ends[i], ends[j])
        row = np.repeat(np.arange(j - i), np.diff(ends[i : j + 1]))
        values = np.zeros((j - i, width))
        values[row, place[at]] = 1_000_000_000 * count[at] // (1000 * count[at] + 20 * long[i:j][row])
        yield ids[i:j], values


def _search(counts: DataFrame, weights: np.ndarray, least: np.ndarray, k: int, scale: tuple[int, int]) -> DataFrame:
    """``item`` (its row in ``weights``), ``doc_id`` and ``score`` of the best of each task."""
    shared = counts.sparkSession.sparkContext.broadcast((weights, least))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = Search(*shared.value, k)
        for batch in batches:
            for ids, values in _batches(batch, weights_width, scale):
                search.add(ids, values)
        item = np.repeat(np.arange(len(search.ids)), [len(x) for x in search.ids])
        columns = [item, np.concatenate([*search.ids, np.zeros(0, np.int64)]), np.concatenate([*search.scores, np.zeros(0)])]
        yield pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in columns], names=["item", "doc_id", "score"])

    weights_width = weights.shape[1]
    return counts.where("size(places) > 0").mapInArrow(run, "item bigint, doc_id bigint, score bigint")


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _block(docs: DataFrame, terms: DataFrame, k: int) -> DataFrame:
    """The search for one block of items; ``terms`` has item and term."""
    spark = docs.sparkSession
    pairs = terms.toPandas()
    vocabulary = np.unique(pairs["term"].to_numpy(np.int64).view(np.uint64))
    counts = stage_table(term_counts(docs, vocabulary), "term-counts")
    n_docs, n_words = counts.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = np.zeros(len(vocabulary))
    for place, df in counts.select(F.explode("places").alias("place")).groupBy("place").count().collect():
        held[place] = df
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in held], float)
    names, row = np.unique(pairs["item"].to_numpy(), return_inverse=True)
    weights = np.zeros((len(names), len(vocabulary)))
    column = np.searchsorted(vocabulary, pairs["term"].to_numpy(np.int64).view(np.uint64))
    weights[row, column] = weight[column]

    scale = (n_docs, n_words)
    few = counts.where(F.pmod(F.xxhash64("doc_id"), F.lit(SEEDS)) == 0)
    least = np.zeros(len(names))
    for item, score in _best(_search(few, weights, least, k, scale), k).where(F.col("rank") == k).select("item", "score").collect():
        least[item] = score
    best = _best(_search(counts, weights, least, k, scale), k)
    named = spark.createDataFrame([(i, int(x)) for i, x in enumerate(names)], "item bigint, number bigint")
    return best.join(F.broadcast(named), "item").select("number", "rank", "doc_id", "score")


def search(docs: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` documents with the highest score above 0 for each item: ``item_id``, ``rank``, ``doc_id``, ``score``.

    ``docs`` needs a whole-number doc_id and text, ``items`` item_id and text;
    other columns are ignored. Words are runs of letters, digits and non-ASCII
    characters, with A-Z in lower case. Rare words count more, and frequent
    ones in short documents. Equal scores are ranked by doc_id. Null or empty
    texts have no words; an item without a word that a document has finds
    nothing. Rows with equal item_id are one item, rows with equal doc_id are
    ranked each. Items are searched for in blocks of ``BLOCK_ITEMS``, each in
    one pass over the documents.
    """
    terms = item_terms(items)
    order = Window.orderBy(F.col("item_id").asc_nulls_first())
    numbered = terms.select("item_id").distinct().withColumn("number", F.row_number().over(order).cast("long") - 1)
    numbered = stage_table(numbered, "items")
    terms = terms.join(numbered, terms["item_id"].eqNullSafe(numbered["item_id"]))
    terms = stage_table(terms.select(F.col("number").alias("item"), "term"), "item-terms")
    found = docs.sparkSession.createDataFrame([], "number bigint, rank int, doc_id bigint, score bigint")
    for block in range(-(-numbered.count() // BLOCK_ITEMS)):
        found = found.union(_block(docs, terms.where(F.floor(F.col("item") / BLOCK_ITEMS) == block), k))
    return numbered.join(found, "number").select("item_id", "rank", "doc_id", "score")
