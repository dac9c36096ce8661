"""From raw documents to a training mix as token ids, in five stages.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame, which is
stored and read again as the next one's documents. All stages but the last
return the columns of the documents they got.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revsense.llm import contamination, mixing, near_duplicates, quality, token_files
from revsense.llm.jobs import quality_model, read
from revsense.workspace import new_folder, stage_table


# Documents that share this part of their five-word shingles count as near-duplicates.
NEAR_PERCENT = 80
# Rows of ids that are sent to every task at most; larger tables are joined by a shuffle.
BROADCAST_ROWS = 1_000_000


def _small(table: DataFrame) -> DataFrame:
    """``table`` marked for broadcast if it has at most ``BROADCAST_ROWS`` rows, about 24 MB."""
    return F.broadcast(table) if table.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else table


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    found = _small(stage_table(ids, "dropped-ids"))
    return docs.join(found, "doc_id", "left_anti").select(*map(_quoted, docs.columns))


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that the quality classifier rejects.

    A null text is scored like an empty one; of several rows with one
    ``doc_id``, a rejected one rejects all.
    """
    scored = quality.score(docs, quality_model(spark, docs, tables_dir), keep=["doc_id"])
    return _without(docs, scored.where("score < 0.7").select("doc_id"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates. Texts without words have none."""
    found = near_duplicates.components(docs, NEAR_PERCENT).where(F.col("doc_id") != F.col("component_id"))
    return _without(docs, found.select("doc_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that hold passages of benchmark items."""
    found = contamination.exact_matches(docs, read(spark, tables_dir, "benchmark"))
    return _without(docs, found.select("doc_id").distinct())


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source gets its share of the mix.

    Of several rows with one ``doc_id``, all are taken as often as the first.
    """
    taken = mixing.mix(docs).groupBy("doc_id").agg(F.max("times").alias("times")).where("times > 0")
    copies = F.explode(F.sequence(F.lit(1).cast("long"), "times")).alias("copy")
    taken = _small(stage_table(taken, "repetitions")).select("doc_id", copies).alias("taken")
    rows = docs.alias("docs").join(taken, F.col("docs.doc_id") == F.col("taken.doc_id"))
    return rows.select("docs.*")


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write the mix as token ids and return it as read from the files."""
    folder = new_folder(spark, "token-files")
    token_files.write(docs, folder, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return token_files.read(spark, folder).select("doc_id", "start", "n_tokens", "tokens")


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix_sources),
    ("token files", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stage_table(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
