"""Preparing labelled text for training: labels, fallback, caps, samples, splits.

Row selection that must repeat across runs orders rows by a seeded hash of
their content instead of relying on file or partition order, so the same
seed picks the same rows however the input is partitioned. Rows with equal
content are interchangeable, so ties need no further order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revsense.operators.ranking import cutoff_keeping, lowest_hash_cutoffs

# Rows kept by the training cap, and repeats of each fallback example.
DEFAULT_CAP = 60_000
FALLBACK_REPEATS = 200
DEFAULT_SEED = 42
# Most rows a top-n may send to its single merge task before the cap
# filters by a hash cutoff first.
MERGE_ROWS_LIMIT = 2_000_000
TRAIN_FRACTION = 0.8
# Resolution of the hash split: a row trains when its hash falls in the
# first TRAIN_FRACTION of this many slots.
_SPLIT_SLOTS = 1_000_000


def polarity_to_label(corpus: DataFrame) -> DataFrame:
    """``label = polarity - 1`` as double (1 -> 0.0 negative, 2 -> 1.0 positive); unchecked."""
    return corpus.withColumn("label", (F.col("polarity") - F.lit(1)).cast("double"))


def training_rows(corpus: DataFrame) -> DataFrame:
    """(label, text) of every row with text; empty texts and NULL labels pass."""
    return polarity_to_label(corpus).where(F.col("text").isNotNull()).select("label", "text")


def binary_labels() -> Column:
    """True for rows whose label is exactly 0.0 or 1.0."""
    return F.col("label").isin(0.0, 1.0) & F.col("label").isNotNull()


def tag_examples(positive: DataFrame, negative: DataFrame) -> DataFrame:
    """Label one text set 1.0 and the other 0.0 and combine them."""
    return positive.select(F.lit(1.0).alias("label"), "text").unionByName(
        negative.select(F.lit(0.0).alias("label"), "text")
    )


def replicate_rows(df: DataFrame, times: int) -> DataFrame:
    """Every row ``times`` times, numbered by ``copy`` 0 .. times-1 (no join needed)."""
    return df.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(times - 1)))).withColumn(
        "copy", F.col("copy").cast("long")
    )


def build_fallback_corpus(examples: DataFrame, times: int = FALLBACK_REPEATS) -> DataFrame:
    """The fallback corpus: positive and negative examples tagged, combined and repeated."""
    positive = examples.where(F.col("label") == F.lit(1.0))
    negative = examples.where(F.col("label") == F.lit(0.0))
    return replicate_rows(tag_examples(positive, negative), times).select("label", "text", "copy")


def has_rows(df: DataFrame) -> bool:
    """Whether ``df`` has a row; reads at most one row."""
    return len(df.limit(1).take(1)) > 0


def corpus_or_fallback(corpus_rows: DataFrame, examples: DataFrame, times: int = FALLBACK_REPEATS) -> DataFrame:
    """The corpus if it has any row, else the fallback examples repeated; never mixed."""
    if has_rows(corpus_rows):
        return corpus_rows.select("label", "text", F.lit("corpus").alias("source"))
    fallback = replicate_rows(examples.select("label", "text"), times)
    return fallback.select("label", "text", F.lit("fallback").alias("source"))


def content_hash(seed: int, *cols: str) -> Column:
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])


def _lowest(df: DataFrame, h: Column, cutoff: int, n: int) -> DataFrame:
    return df.where(h <= F.lit(cutoff)).orderBy(h, "text", "label").limit(n)


def cap_rows(
    df: DataFrame, n: int = DEFAULT_CAP, seed: int = DEFAULT_SEED, merge_limit: int = MERGE_ROWS_LIMIT
) -> DataFrame:
    """At most ``n`` rows, the same ones on every run: the ``n`` smallest content hashes.

    A top-n sends up to n rows from every input partition to one merge
    task. While partitions x n stays within ``merge_limit`` that is the
    cheapest plan; beyond it a counting pass first finds a hash cutoff
    that keeps about 2n rows, so the merge stays bounded however many
    tasks read the corpus. Both give the same rows.
    """
    h = content_hash(seed, "label", "text")
    if df.rdd.getNumPartitions() * n <= merge_limit:
        return df.orderBy(h, "text", "label").limit(n)
    counts = lowest_hash_cutoffs(df, h).get(None)
    return _lowest(df, h, cutoff_keeping(counts, n), n)


def balanced_sample(df: DataFrame, n: int = DEFAULT_CAP, seed: int = DEFAULT_SEED) -> DataFrame:
    """Equally many rows of label 0.0 and 1.0, at most ``n`` in all.

    ``k = min(n // 2, rows of each label)``; each label's k rows are its k
    smallest content hashes. One counting pass gives both label totals and
    each label's hash cutoff, so no label's rows meet in one task.
    """
    rows = df.where(binary_labels()).select("label", "text")
    h = content_hash(seed, "label", "text")
    counts = lowest_hash_cutoffs(rows, h, "label")
    neg, pos = counts.get(0.0), counts.get(1.0)
    k = min(n // 2, neg[-1] if neg else 0, pos[-1] if pos else 0)
    parts = [
        _lowest(rows.where(F.col("label") == F.lit(v)), h, cutoff_keeping(c, k), k) for v, c in ((0.0, neg), (1.0, pos))
    ]
    return parts[0].unionByName(parts[1])


def train_flag(text: Column, seed: int = DEFAULT_SEED, fraction: float = TRAIN_FRACTION) -> Column:
    """True when a text belongs to the training side.

    The side depends only on the text and the seed, so equal texts share a
    side and the split ignores partitioning; each distinct text trains with
    probability ``fraction``.
    """
    slot = F.pmod(F.xxhash64(F.lit(seed), text), F.lit(_SPLIT_SLOTS))
    return slot < F.lit(int(fraction * _SPLIT_SLOTS))


def split_corpus(
    df: DataFrame, seed: int = DEFAULT_SEED, fraction: float = TRAIN_FRACTION, method: str = "hash"
) -> DataFrame:
    """Every row with ``is_train``.

    ``method="hash"`` (default) decides by the text, so equal texts share a
    side and the result ignores partitioning. ``method="random"`` is
    ``randomSplit``: per row, approximately ``fraction``, but it depends on
    the input's partitioning and may put equal texts on both sides.
    """
    if method == "hash":
        return df.withColumn("is_train", train_flag(F.col("text"), seed, fraction))
    if method == "random":
        train, test = df.randomSplit([fraction, 1.0 - fraction], seed=seed)
        return train.withColumn("is_train", F.lit(True)).unionByName(test.withColumn("is_train", F.lit(False)))
    raise ValueError(f"unknown split method {method!r}")


def split_sizes(split: DataFrame) -> DataFrame:
    """One row: rows of the corpus, of the training side and of the test side."""
    return split.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("is_train")).alias("n_train"),
        F.count_if(~F.col("is_train")).alias("n_test"),
    )
