"""Jobs over a folder of corpus tables; each returns one row per document, page or conversation."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revsense.llm import (
    contamination,
    filter_audit,
    language,
    mixing,
    near_duplicates,
    page_templates,
    quality,
    quality_rules,
    ranked_search,
    token_files,
    toxicity,
)
from revsense.llm.samples import labelled_sample
from revsense.sources.tables import table_path
from revsense.workspace import new_folder, stage_table

# Labelled documents that a model is fitted on, at most.
QUALITY_SAMPLE = 3000
TOXICITY_SAMPLE = 4000
LANGUAGE_SAMPLE = 1500
RULES_SAMPLE = 6000


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of the folder, all of its rows."""
    return spark.read.parquet(table_path(tables_dir, name))


def held_out(folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold


def quality_model(spark: SparkSession, docs: DataFrame, tables_dir: str) -> quality.QualityModel:
    """The model that the labelled documents outside the held-out fold give."""
    labels = read(spark, tables_dir, "labels").where(~held_out(4, 2))
    return quality.fit(labelled_sample(docs, labels, "quality", QUALITY_SAMPLE))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document: doc_id, held_out, score and whether it is good enough to keep."""
    docs = read(spark, tables_dir, "documents")
    scored = quality.score(docs, quality_model(spark, docs, tables_dir), keep=["doc_id"])
    return scored.select(
        "doc_id", held_out(4, 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document: doc_id, held_out, score and whether it counts as toxic."""
    docs = read(spark, tables_dir, "documents")
    labels = read(spark, tables_dir, "labels").where(~held_out(5, 0))
    sample = [labelled_sample(docs, labels.where(F.col("toxic") == y), "toxic", TOXICITY_SAMPLE // 2) for y in (0, 1)]
    share = labels.agg(F.avg("toxic")).first()[0]
    model = toxicity.fit(sample[0].union(sample[1]), share)
    scored = toxicity.score(docs, model, keep=["doc_id"])
    return scored.select(
        "doc_id", held_out(5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document: doc_id, held_out, lang_pred and its probability."""
    docs = read(spark, tables_dir, "documents")
    model = language.fit(labelled_sample(docs, docs.where(~held_out(5, 0)), "lang", LANGUAGE_SAMPLE))
    found = language.predict(docs, model, keep=["doc_id"])
    return found.select("doc_id", held_out(5, 0).alias("held_out"), "lang_pred", "score")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Component of near-duplicates of every document, and whether it is the one to keep."""
    found = near_duplicates.components(read(spark, tables_dir, "documents"))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that lie in passages of benchmark items, and a digest of those items."""
    found = contamination.contaminated(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    return page_templates.extract(read(spark, tables_dir, "pages")).withColumn(
        "n_chars", F.char_length("text").cast("long")
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources takes, and its source's target."""
    mixed = mixing.mix(read(spark, tables_dir, "documents"))
    taken = (F.col("size") * F.col("times")).alias("taken")
    return mixed.select("doc_id", "size", "source_size", "target", taken)


def token_spans(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token ids and return, from the files, where each lies and its checksum."""
    folder = new_folder(spark, "token-files")
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_files.write(read(spark, tables_dir, "documents"), folder, path)
    return token_files.checksums(token_files.read(spark, folder))


def rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics of every document and whether the base rules and the learned rules keep it."""
    docs = read(spark, tables_dir, "documents")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    sample = labelled_sample(docs, read(spark, tables_dir, "labels"), "quality", RULES_SAMPLE)
    rules = quality_rules.learn(quality_rules.statistics(sample, keep=["label"]).where(~failed))
    return quality_rules.statistics(docs, keep=["doc_id"]).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & quality_rules.verdict(rules)).alias("kept"),
    )


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five filters remove from each source in every order: A short texts, B few distinct words,
    C many capitals, D symbols, E copies of an earlier document."""
    text = F.coalesce("text", F.lit(""))
    words = F.split("t", r"[\x20\x09-\x0D]+")
    ends = (F.get(words, F.lit(0)) == "").cast("int") + (F.element_at(words, -1) == "").cast("int")
    n = F.greatest(F.size(words) - ends, F.lit(0))
    distinct = F.size(F.array_distinct(words)) - F.greatest(F.get(words, F.lit(0)) == "", F.element_at(words, -1) == "").cast("int")
    docs = read(spark, tables_dir, "documents").select("doc_id", F.coalesce("source", F.lit("")).alias("part"), text.alias("t"))
    checked = docs.select(
        "doc_id",
        "part",
        F.unhex(F.sha2("t", 256)).alias("digest"),
        (n < 50).alias("short"),
        (100 * distinct < 65 * n).alias("repetitive"),
        (100 * F.regexp_count("t", F.lit("[A-Z]")) > 5 * F.char_length("t")).alias("capitals"),
        F.col("t").rlike("[#$%&*|]").alias("symbols"),
    )
    checked = stage_table(checked, "filter-checks")
    firsts = filter_audit.first_with_text(checked, "digest").withColumn("first", F.lit(True))
    labels = read(spark, tables_dir, "labels").groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    rows = checked.join(firsts, ["doc_id", "digest"], "left").join(labels, "doc_id", "left")
    filters = {
        "A": F.col("short"),
        "B": F.col("repetitive"),
        "C": F.col("capitals"),
        "D": F.col("symbols"),
        "E": F.col("first").isNull(),
    }
    weights = {"good_lost": (F.col("quality") == 1).cast("int"), "toxic_lost": (F.col("toxic") == 1).cast("int")}
    return filter_audit.audit(rows, "part", filters, weights)


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return ranked_search.search(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))
