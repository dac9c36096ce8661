"""Parquet tables that a stream appends to, with one marker per micro-batch.

Spark's own file sink commits one table per query. The store job writes
several tables in each batch, which have to appear together, and continues the
ids of the history. So every row carries the attempt that wrote it, and a
marker, written last, names the attempt that counts for a batch and the last id
it gave. Readers join the markers as a table: rows of an attempt that failed
half-way have none and stay invisible. Nothing is overwritten or deleted.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MARKERS = T.StructType(
    [
        T.StructField("batch", T.LongType()),
        T.StructField("attempt", T.StringType()),
        T.StructField("last_id", T.LongType()),
    ]
)
_ATTEMPT = T.StructField("attempt", T.StringType())


def write_snapshot(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` to a new folder and return the stored copy.

    Reading back the written files cuts the lineage, so later steps never
    recompute the inputs, and no source path is ever overwritten.
    """
    df.write.mode("errorifexists").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


class BatchStore:
    """The tables under ``root``; those that don't exist yet are created empty, with their schema."""

    def __init__(self, spark: SparkSession, root: str, tables: dict[str, T.StructType]):
        self.spark, self.root = spark, root
        self.schemas = {"markers": MARKERS} | {k: T.StructType([*v.fields, _ATTEMPT]) for k, v in tables.items()}
        for name, schema in self.schemas.items():
            spark.createDataFrame([], schema).write.mode("ignore").parquet(os.path.join(root, name))

    def _table(self, name: str) -> DataFrame:
        return self.spark.read.schema(self.schemas[name]).parquet(os.path.join(self.root, name))

    def _append(self, name: str, rows: DataFrame) -> None:
        rows.select(*self.schemas[name].names).write.mode("append").parquet(os.path.join(self.root, name))

    def last_commit(self) -> Row | None:
        """The marker of the newest committed batch: batch, attempt, last_id."""
        return self._table("markers").orderBy(F.desc("batch")).first()

    def commit(self, batch: int, rows: dict[str, DataFrame], last_id: int) -> None:
        """Write the rows of one batch to their tables, then its marker, which makes them visible together."""
        attempt = uuid.uuid4().hex[:12]
        for name in sorted(rows):
            self._append(name, rows[name].withColumn("attempt", F.lit(attempt)))
        self._append("markers", self.spark.createDataFrame([(batch, attempt, last_id)], MARKERS).coalesce(1))

    def read(self, name: str) -> DataFrame:
        """The committed rows of a table."""
        return self._table(name).join(self._table("markers"), "attempt", "left_semi").drop("attempt")
