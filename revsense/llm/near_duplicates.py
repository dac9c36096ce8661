"""Near-duplicate documents by bottom-k sketches from one hash function.

A document is the set of its distinct five-word shingles. Its sketch keeps
the ``SKETCH`` smallest hashes of that set. Documents whose similarity reaches
the threshold share most of their sketch, so they must share one of its rarest
values: inverted lists over just those values find every document that may
have a partner. For these few the full sets are made, narrowed down in the
same way, and links are confirmed on the full sets.

Equal sets count as one document. In each list, the most typical member is
compared with all others first, then the least changed copy with those changed
at the same place. Only members that are still in different components, and
may be similar by their sizes and by what each lacks of that typical member,
are compared in pairs.
"""

from __future__ import annotations

from hashlib import blake2b
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructType

from revsense.llm.components import connected
from revsense.llm.texts import NOT_SPACE, add_columns, byte_codes, lower_ascii, mixed, short_batches, word_groups
from revsense.workspace import stage_table

SHINGLE = 5
SKETCH = 64
# The chance that a pair at the threshold shares fewer values of its sketches than asked for, at most.
MISSED = 3e-6
PERCENT = 85
# Document ids are broadcast up to this number, about 16 MB; beyond it they are joined by a shuffle.
BROADCAST_IDS = 1_000_000

# Names for the second member of a pair.
_OTHER = {"id": "b", "n": "m", "alone": "o", "component": "c"}
_PLACES = np.array([3, 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5], np.uint64)


def shingle_sets(column: pa.Array) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a text of fewer words is one shingle."""
    found = [np.zeros(0, np.uint64)] * len(column)
    for owner, words in word_groups(column, NOT_SPACE, byte_codes()[lower_ascii(np.arange(256))]):
        texts, first, count = np.unique(owner, return_index=True, return_counts=True)
        n = max(0, len(words) - SHINGLE + 1)
        sums = np.zeros(n, np.uint64)
        for i in range(SHINGLE):
            sums += words[i : i + n] * _PLACES[i]
        sums = mixed(sums)
        for text, at, size in zip(texts, first, count, strict=True):
            if size < SHINGLE:
                few = (words[at : at + size] * _PLACES[:size]).sum(dtype=np.uint64) + np.uint64(size)
                found[text] = mixed(np.array([few], np.uint64))
            else:
                each = np.sort(sums[at : at + size - SHINGLE + 1])
                found[text] = each[np.concatenate([[True], each[1:] != each[:-1]])]
    return found


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(x) for x in arrays])]).astype(np.int32)
    values = np.concatenate([*arrays, np.zeros(0, np.uint64)]).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


def _sketches(column: pa.Array) -> list[pa.Array]:
    sets = shingle_sets(column)
    names = [blake2b(x.tobytes(), digest_size=16).digest() for x in sets]
    return [pa.array([len(x) for x in sets], pa.int64()), pa.array(names, pa.binary()), _lists([x[:SKETCH] for x in sets])]


def sketch_shared(percent: int) -> int:
    """How many values the sketches of two sets share at least if the sets share ``percent`` of their union.

    Each of the ``SKETCH`` smallest values of the union is in both sets with
    that probability, and then in both sketches.
    """
    p, below, least = percent / 100, 0.0, 0
    while least < SKETCH:
        below += comb(SKETCH, least) * p**least * (1 - p) ** (SKETCH - least)
        if below > MISSED:
            break
        least += 1
    return max(1, least)


def _rarest_shared(sets: DataFrame, need: Column) -> DataFrame:
    """Of each set, the rarest values that a partner must share one of.

    ``sets`` has id, n and values. A partner shares at least ``need`` of the
    values. In any common order, it then shares one of the first
    ``size - need + 1``. The order is by the number of sets with the value;
    values of a single set come first and lead to no partner. Returns id, n,
    ``alone`` (values of no other set) and the shared ``values`` that remain.
    """
    rows = sets.select("id", "n", F.size("values").alias("size"), need.alias("need"), F.explode("values").alias("v"))
    counts = stage_table(rows.groupBy("v").count().where("count > 1"), "value-counts")
    shared = rows.join(counts, "v").groupBy("id", "n", "size", "need")
    shared = shared.agg(F.sort_array(F.collect_list(F.struct("count", "v"))).alias("found"))
    alone = F.col("size") - F.size("found")
    left = F.col("size") - F.col("need") + 1 - alone
    return shared.where(left > 0).select(
        "id", "n", alone.alias("alone"), F.slice("found", F.lit(1), left.cast("int"))["v"].alias("values")
    )


def _compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs a, b with what their full sets share, what their union holds, and what b lacks of a."""
    left = sets.select(F.col("id").alias("a"), F.col("values").alias("x"))
    right = sets.select(F.col("id").alias("b"), F.col("values").alias("y"))
    lacks = F.array_except("x", "y")
    found = pairs.join(right, "b").join(left, "a").select("a", "b", F.size("x").alias("n"), F.size("y").alias("m"), lacks.alias("lacks"))
    both = F.col("n") - F.size("lacks")
    return found.select("a", "b", both.alias("both"), (F.col("n") + F.col("m") - both).alias("union"), "lacks")


def _links(sets: DataFrame, percent: int) -> DataFrame:
    """Component of each set with a partner: id and component."""
    need = F.ceil(F.col("n") * percent / 100)
    members = _rarest_shared(sets, need).select("id", "n", "alone", F.explode("values").alias("v"))
    members = stage_table(members, "inverted-lists")

    def close(n: Column, alone: Column, m: Column, other: Column) -> Column:
        """Whether two sets may be similar enough, given their sizes and the values that no other set has."""
        return (100 + percent) * F.least(n - alone, m - other) >= percent * (n + m)

    # Heavily changed copies fit none of their list, not even a set of the smallest size that a partner may have.
    smallest = members.groupBy("v").agg(F.min("n").alias("low"))
    partner = F.greatest("low", need)
    members = members.join(smallest, "v").where(close(F.col("n"), F.col("alone"), partner, F.lit(0))).drop("low")
    members = stage_table(members, "possible-partners")
    ids = stage_table(members.select("id").distinct(), "members")
    alike = 100 * F.col("both") >= percent * F.col("union")

    # The most typical member of each list, with the fewest values of its own, is compared with all others.
    hubs = members.groupBy("v").agg(F.min_by(F.struct("id", "n", "alone"), F.struct("alone", "id")).alias("hub"))
    members = members.join(hubs, "v").where(F.col("id") != F.col("hub.id"))
    pairs = members.where(close(F.col("n"), F.col("alone"), F.col("hub.n"), F.col("hub.alone")))
    pairs = pairs.select(F.col("hub.id").alias("a"), F.col("id").alias("b")).distinct()
    stars = stage_table(_compared(pairs, sets), "stars")
    links = stars.where(alike).select("a", "b")

    # Copies changed at the same place lack the same values of the hub. There, the least changed one is the next hub.
    changed = stars.where(2 * F.col("both") >= F.col("union")).withColumn("size", F.size("lacks"))
    places = changed.select("a", "b", "size", "both", F.explode("lacks").alias("v"))
    least = places.groupBy("a", "v").agg(F.min_by("b", F.struct("size", "b")).alias("hub"))
    pairs = places.join(least, ["a", "v"]).where("b != hub").select(F.col("hub").alias("a"), "b").distinct()
    links = links.union(stage_table(_compared(pairs, sets).where(alike).select("a", "b"), "links"))
    known = stage_table(connected(ids, links), "components")

    # What is left may only link members of one list that lie in different components.
    lists = members.select("v", "id", "n", "alone", F.col("hub.id").alias("a")).join(known, "id")
    ends = lists.groupBy("v").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    lists = lists.join(ends.where("low < high").select("v"), "v")
    lists = lists.join(changed.select("a", F.col("b").alias("id"), "size"), ["a", "id"], "left")
    lists = stage_table(lists, "open-lists")
    apart = (F.col("id") < F.col("b")) & (F.col("component") != F.col("c"))

    # Two copies of a hub that were changed at different places each lack what the other still has of it.
    other = lists.select("v", *[F.col(x).alias(y) for x, y in _OTHER.items()], F.col("size").alias("s"))
    known_both = F.col("size").isNotNull() & F.col("s").isNotNull()
    lost, others_lost = (F.when(known_both, F.col(x)).otherwise(0) for x in ("s", "size"))
    pairs = lists.join(other, "v").where(apart)
    pairs = pairs.where(close(F.col("n"), F.col("alone") + lost, F.col("m"), F.col("o") + others_lost)).select("id", "b")

    # Those changed at the same place are found there. They share no more than either has of the hub, and what both added.
    sizes = lists.select("id", "n", "alone", "component").distinct()
    places = stage_table(places.withColumnRenamed("b", "id").join(sizes, "id"), "open-places")
    other = places.select("a", "v", *[F.col(x).alias(y) for x, y in _OTHER.items()], F.col("both").alias("p"))
    added = F.least(F.col("n") - F.col("alone") - F.col("both"), F.col("m") - F.col("o") - F.col("p"))
    shared = F.least("both", "p") + added
    same = places.join(other, ["a", "v"]).where(apart)
    same = same.where((100 + percent) * shared >= percent * (F.col("n") + F.col("m"))).select("id", "b")
    pairs = stage_table(pairs.union(same).distinct().withColumnRenamed("id", "a"), "open-pairs")
    found = stage_table(_compared(pairs, sets).where(alike).select("a", "b"), "links")
    return known if found.isEmpty() else connected(ids, links.union(found))


def components(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` and ``component_id``.

    Words are in lower case (A-Z) and end at ASCII white space. Two documents
    are linked if their sets share ``percent`` of their union; a component is
    named by its smallest ``doc_id``. A document without words is linked with
    nothing. ``docs`` needs doc_id and text; other columns are ignored.
    """
    schema = StructType().add("n", LongType()).add("name", BinaryType()).add("values", ArrayType(LongType()))
    with short_batches(docs.sparkSession):
        sketches = stage_table(add_columns(docs, "text", schema, _sketches, keep=["doc_id"]), "sketches")
    distinct = sketches.where("n > 0").groupBy("name").agg(F.min("doc_id").alias("id"))
    distinct = stage_table(distinct, "distinct-sets")
    firsts = sketches.join(distinct.select(F.col("id").alias("doc_id")), "doc_id", "left_semi")
    firsts = firsts.dropDuplicates(["doc_id"]).select(F.col("doc_id").alias("id"), "n", "values")
    whole = F.col("n") * 100 <= SKETCH * percent  # the sketches of all possible partners are their full sets
    need = F.when(whole, F.ceil(F.col("n") * percent / 100)).otherwise(sketch_shared(percent))
    maybe = stage_table(_rarest_shared(firsts, need).select(F.col("id").alias("doc_id")), "maybe-similar")
    small = maybe.limit(BROADCAST_IDS + 1).count() <= BROADCAST_IDS
    texts = docs.select("doc_id", "text").join(F.broadcast(maybe) if small else maybe, "doc_id")
    full = StructType().add("values", ArrayType(LongType()))
    sets = add_columns(texts, "text", full, lambda column: [_lists(shingle_sets(column))], keep=["doc_id"])
    sets = sets.select(F.col("doc_id").alias("id"), F.size("values").cast("long").alias("n"), "values")
    with short_batches(docs.sparkSession):
        sets = stage_table(sets, "shingle-sets")
    found = _links(sets, percent)
    named = distinct.join(found, "id", "left").select("name", F.coalesce("component", "id").alias("component_id"))
    return sketches.join(named, "name", "left").select(
        "doc_id",
        F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
    )
