"""Find passages of benchmark items in documents with a positional inverted index.

Everything is DataFrame functions. A phrase can only occur where its rarest
word does, so the index stores postings (word, document, position) of just
those words that are among the two rarest of some phrase. The posting lists,
shifted by the words' places in the phrase, are intersected, and what is left
is compared word by word with the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revsense.workspace import stage_table

PHRASE_WORDS = 10
# Document ids are broadcast up to this number, about 16 MB; beyond it they are joined by a shuffle.
BROADCAST_IDS = 1_000_000
# The same number of phrases is broadcast; beyond it, the postings of a word are cut into so many parts.
TERM_PARTS = 32

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """The words of a text: A-Z in lower case, split at ASCII characters other than letters and digits.

    An empty word stands first or last where the text begins or ends between words.
    """
    return F.split(F.translate(text, _UPPER, _LOWER), _BETWEEN)


def n_words(text: Column) -> Column:
    """Number of words of a text; null has none."""
    found = F.split(F.lower(text), _BETWEEN)
    ends = (F.get(found, F.lit(0)) == "").cast("long") + (F.element_at(found, -1) == "").cast("long")
    return F.greatest(F.coalesce(F.size(found) - ends, F.lit(0)), F.lit(0)).cast("long")


def phrases(items: DataFrame, length: int = PHRASE_WORDS) -> DataFrame:
    """Every run of ``length`` words of ``text`` with its ``item_id``; a shorter item is one phrase."""
    found = items.select("item_id", F.filter(words(F.col("text")), lambda x: x != "").alias("w"))
    found = found.where(F.size("w") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("w") - length + 1))
    return (
        found.select("item_id", "w", F.explode(starts).alias("at"))
        .select("item_id", F.slice("w", F.col("at"), F.lit(length)).alias("phrase"))
        .withColumn("phrase_id", F.xxhash64("phrase"))
        .distinct()
    )


def postings(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``place`` (from 0) and hashed ``term`` of every word of the documents.

    All letters are in lower case here, which is faster than A-Z alone and
    only adds candidates. The outer form keeps the optimiser from splitting
    each text again in a filter on the size of the result.
    """
    found = docs.select("doc_id", F.split(F.lower("text"), _BETWEEN).alias("w"))
    return found.select("doc_id", F.posexplode_outer("w").alias("place", "word")).select(
        "doc_id", "place", F.xxhash64("word").alias("term")
    )


def _join_terms(index: DataFrame, few: DataFrame) -> DataFrame:
    """Join postings with a table of terms or phrases, without putting a frequent word's into one task."""
    if few.limit(BROADCAST_IDS + 1).count() <= BROADCAST_IDS:
        return index.join(F.broadcast(few), "term")
    parts = F.explode(F.sequence(F.lit(0), F.lit(TERM_PARTS - 1)))
    index = index.withColumn("part", F.pmod(F.hash("doc_id"), F.lit(TERM_PARTS)))
    return index.join(few.withColumn("part", parts), ["term", "part"]).drop("part")


def rarest_terms(docs: DataFrame, wanted: DataFrame, exact: bool = True) -> DataFrame:
    """For each phrase, its rarest and second rarest word in the documents, with their places.

    Words are counted over all documents. For ``exact`` matches, phrases with
    a word that no document has are left out, as they can't occur. Otherwise
    their other words are ranked, if there are two.
    """
    terms = wanted.select("phrase_id", "phrase").distinct()
    terms = terms.select("phrase_id", F.size("phrase").alias("n"), F.posexplode("phrase").alias("place", "word"))
    terms = terms.select("phrase_id", "n", "place", F.xxhash64(F.lower("word")).alias("term"))
    counts = _join_terms(postings(docs).drop("place"), terms.select("term").distinct()).groupBy("term").count()
    ranked = (
        terms.join(counts, "term")
        .groupBy("phrase_id", "n")
        .agg(F.sort_array(F.collect_list(F.struct("count", "place", "term"))).alias("by_count"))
        .where(F.size("by_count") >= (F.col("n") if exact else F.least("n", F.lit(2))))
    )
    first, second = F.col("by_count")[0], F.get("by_count", F.lit(1))
    return ranked.select(
        "phrase_id",
        first["term"].alias("term"),
        first["place"].alias("place"),
        F.coalesce(second["term"], first["term"]).alias("next_term"),
        F.coalesce(second["place"], first["place"]).alias("next_place"),
    )


def _candidates(docs: DataFrame, wanted: DataFrame, slack: int = 0, exact: bool = True) -> DataFrame:
    """``phrase_id``, ``doc_id`` and ``start`` wherever the two rarest words stand as in the phrase."""
    rare = stage_table(rarest_terms(docs, wanted, exact), "rarest-terms")
    needed = rare.select("term").union(rare.select("next_term")).distinct()
    index = stage_table(_join_terms(postings(docs), needed), "postings")
    first = _join_terms(index.withColumnRenamed("place", "found"), rare).select(
        "phrase_id", "doc_id", (F.col("found") - F.col("place")).alias("start"), "next_term", "next_place"
    )
    if slack:
        first = first.select("*", F.explode(F.sequence(F.lit(-slack), F.lit(slack))).alias("off"))
    else:
        first = first.withColumn("off", F.lit(0))
    first = first.withColumn("expected", F.col("start") + F.col("next_place") + F.col("off"))
    second = index.select(F.col("term").alias("next_term"), "doc_id", F.col("place").alias("expected"))
    return first.join(second, ["next_term", "doc_id", "expected"]).select("phrase_id", "doc_id", "start").distinct()


def near_matches(docs: DataFrame, items: DataFrame, slack: int = 3, length: int = PHRASE_WORDS) -> DataFrame:
    """Proximity matches: ``item_id``, ``doc_id`` and ``start`` where the two rarest words of a
    phrase stand at most ``slack`` words further apart or closer than in the phrase."""
    wanted = stage_table(phrases(items, length), "phrases")
    found = _candidates(docs, wanted, slack, exact=False)
    return found.join(wanted, "phrase_id").select("item_id", "doc_id", "start").distinct()


def exact_matches(docs: DataFrame, items: DataFrame, length: int = PHRASE_WORDS) -> DataFrame:
    """Every occurrence of a phrase: ``doc_id``, ``start``, ``n`` (its words) and ``phrase_id``.

    Documents with equal ids count as one. Items or documents without words have no match.
    """
    wanted = stage_table(phrases(items, length), "phrases")
    return _exact(docs, wanted)


def _exact(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    found = stage_table(_candidates(docs, wanted), "candidates")
    ids = found.select("doc_id").distinct()
    small = ids.limit(BROADCAST_IDS + 1).count() <= BROADCAST_IDS
    texts = docs.select("doc_id", "text").join(F.broadcast(ids) if small else ids, "doc_id")
    texts = texts.select("doc_id", words(F.col("text")).alias("w"))
    spelled = found.join(wanted.select("phrase_id", "phrase").distinct(), "phrase_id")
    starts = spelled.groupBy("doc_id").agg(F.collect_list(F.struct("start", "phrase", "phrase_id")).alias("starts"))
    return (
        texts.join(starts, "doc_id")
        .select(
            "doc_id",
            F.explode(
                F.filter(
                    "starts",
                    lambda s: (s["start"] >= 0) & (F.slice("w", s["start"] + 1, F.size(s["phrase"])) == s["phrase"]),
                )
            ).alias("s"),
        )
        .select("doc_id", "s.start", F.size("s.phrase").alias("n"), "s.phrase_id")
        .distinct()
    )


def contaminated(docs: DataFrame, items: DataFrame, length: int = PHRASE_WORDS) -> DataFrame:
    """One row per document: ``n_words``, ``n_hit`` (words inside a match), and ``items`` that match.

    ``docs`` needs doc_id and text, ``items`` item_id and text; other columns
    are ignored. ``items`` holds the item ids as strings, sorted. A null or
    empty text has no words and no match.
    """
    wanted = stage_table(phrases(items, length), "phrases")
    found = stage_table(_exact(docs, wanted), "matches")
    earlier = Window.partitionBy("doc_id").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    spans = found.groupBy("doc_id", "start").agg(F.max(F.col("start") + F.col("n")).alias("end"))
    fresh = F.col("end") - F.greatest("start", F.coalesce(F.max("end").over(earlier), F.lit(0)))
    hit = (
        spans.select("doc_id", F.greatest(fresh, F.lit(0)).alias("fresh"))
        .groupBy("doc_id")
        .agg(F.sum("fresh").cast("long").alias("n_hit"))
    )
    matched = (
        found.select("doc_id", "phrase_id")
        .join(wanted.select("phrase_id", F.col("item_id").cast("string").alias("item")), "phrase_id")
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_set("item")).alias("items"))
    )
    counted = docs.select("doc_id", n_words(F.col("text")).alias("n_words"))
    return (
        counted.join(hit, "doc_id", "left")
        .join(matched, "doc_id", "left")
        .select(
            "doc_id",
            "n_words",
            F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
            F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        )
    )
