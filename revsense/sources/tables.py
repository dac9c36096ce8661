"""Stored tables as DataFrames, always with an explicit schema."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from revsense import schemas


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of tables (``NAME.parquet``)."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema.

    Parquet matches columns by name, so only the declared columns are read
    and the scan prunes everything else.
    """
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(tables_dir, name))


def _read_existing(spark: SparkSession, tables_dir: str, name: str) -> DataFrame | None:
    try:
        return read_table(spark, tables_dir, name)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_or_empty(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One stored table, or no rows in its schema if nothing has been written yet."""
    found = _read_existing(spark, tables_dir, name)
    return spark.createDataFrame([], schemas.TABLES[name]) if found is None else found


def read_or_create(spark: SparkSession, tables_dir: str, name: str, folder: str) -> DataFrame:
    """One stored table; if there is none yet, it is created empty in ``folder``. Existing rows are kept."""
    found = _read_existing(spark, tables_dir, name)
    if found is not None:
        return found
    spark.createDataFrame([], schemas.TABLES[name]).write.mode("ignore").parquet(table_path(folder, name))
    return read_table(spark, folder, name)
