"""The review topic: live from Kafka, or from archived envelopes on files.

Both give the standard envelope (key, value, topic, partition, offset,
timestamp, timestampType), so everything downstream is shared.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from revsense import schemas

TOPIC = "product-reviews"


def read_topic_archive(spark: SparkSession, path: str) -> DataFrame:
    """Archived envelopes (a Parquet file or folder) as a batch DataFrame.

    Small archives with fewer file splits than cores are spread over all
    cores, because decoding the JSON payload dominates the cost.
    """
    from revsense.operators.messages import spread_for_parsing

    return spread_for_parsing(spark.read.schema(schemas.ENVELOPE).parquet(path))


def read_review_stream(
    spark: SparkSession,
    path: str | None = None,
    *,
    bootstrap_servers: str | None = None,
    topic: str = TOPIC,
    max_files_per_trigger: int | None = None,
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """The review topic as a streaming DataFrame of envelopes.

    With ``bootstrap_servers`` it subscribes to Kafka from the earliest
    offset (a restarted query continues from its checkpoint instead).
    Otherwise it reads archived envelope files from ``path``: a folder whose
    Parquet files arrive over time, or one Parquet file. The per-trigger
    limits bound the size of a micro-batch, which bounds the rows any one
    product can contribute to a batch.
    """
    if bootstrap_servers:
        reader = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribe", topic)
            .option("startingOffsets", "earliest")
            .option("failOnDataLoss", "true")
        )
        if max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
        return reader.load()
    if path is None:
        raise ValueError("either a path or bootstrap_servers is required")
    reader = spark.readStream.schema(schemas.ENVELOPE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if os.path.isfile(path):
        # A streaming file source watches a folder; keep to the one file.
        # One file is read by few tasks, so spread its rows over all cores
        # before the JSON decoding; a folder of many files needs no spreading.
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        stream = reader.parquet(os.path.dirname(path))
        return stream.repartition(spark.sparkContext.defaultParallelism)
    return reader.parquet(path)
