"""Text features of the sentiment model: tokens, stop words, hashed counts, IDF.

All stages are MLlib's (``Tokenizer``, ``StopWordsRemover``, ``HashingTF``,
``IDF``). Per-bucket tables, term counts and document frequencies as rows, are
read from the vectors that ``HashingTF`` makes, so no per-token rows are
shuffled.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF, StopWordsRemover, Tokenizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUM_FEATURES = 10_000


def tokenize(df: DataFrame, text_col: str, out: str = "words") -> DataFrame:
    """Lower-case and split at ASCII white space, keeping punctuation (MLlib ``Tokenizer``).

    The text must not be NULL.
    """
    return Tokenizer(inputCol=text_col, outputCol=out).transform(df)


def remove_stop_words(df: DataFrame, words_col: str = "words", out: str = "filtered", stop_words=None) -> DataFrame:
    """Drop English stop words (MLlib's default list unless ``stop_words`` is given)."""
    remover = StopWordsRemover(inputCol=words_col, outputCol=out)
    if stop_words is not None:
        remover.setStopWords(list(stop_words))
    return remover.transform(df)


def _term_vectors(docs: DataFrame, words_col: str, num_features: int, *columns: Column) -> DataFrame:
    """``columns`` and ``tf``, a struct with the used bucket ``indices`` and their ``values``."""
    hashed = hashing_tf(num_features, words_col, "_tf").transform(docs)
    return hashed.select(*columns, F.unwrap_udt("_tf").alias("tf"))


def hashed_term_counts(docs: DataFrame, id_col: str = "id", words_col: str = "words",
                       num_features: int = NUM_FEATURES) -> DataFrame:
    """(id, bucket, tf): tokens per hash bucket per document, one row per used bucket."""
    per_doc = _term_vectors(docs, words_col, num_features, F.col(id_col).alias("id"))
    used = F.arrays_zip(F.col("tf.indices").alias("bucket"), F.col("tf.values").alias("tf"))
    return per_doc.select("id", F.explode(used).alias("p")).select(
        "id", F.col("p.bucket").alias("bucket"), F.col("p.tf").cast("long").alias("tf")
    )


def idf_weights(docs: DataFrame, words_col: str = "words", num_features: int = NUM_FEATURES) -> DataFrame:
    """(bucket, df, idf) for every bucket: ``idf = ln((N + 1) / (df + 1))``.

    Each document contributes its distinct buckets once; the per-bucket
    count is a partial aggregate of at most ``num_features`` rows per task.
    """
    n_docs = docs.count()
    used = _term_vectors(docs, words_col, num_features).select(F.explode("tf.indices").alias("bucket")).groupBy("bucket").agg(F.count(F.lit(1)).alias("df"))
    every = docs.sparkSession.range(num_features).select(F.col("id").cast("int").alias("bucket"))
    out = every.join(used, "bucket", "left").select("bucket", F.coalesce("df", F.lit(0)).cast("long").alias("df"))
    return out.select(
        "bucket",
        "df",
        F.log((F.lit(float(n_docs)) + F.lit(1.0)) / (F.col("df").cast("double") + F.lit(1.0))).alias("idf"),
    )


def hashing_tf(num_features: int = NUM_FEATURES, input_col: str = "filtered", output_col: str = "rawFeatures") -> HashingTF:
    return HashingTF(inputCol=input_col, outputCol=output_col, numFeatures=num_features)

