"""The labelled training corpus and the fixed fallback examples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revsense import schemas


def read_training_corpus(spark: SparkSession, path: str, fmt: str = "parquet", multi_line: bool = False) -> DataFrame:
    """The labelled corpus as (polarity INT, title STRING, text STRING).

    ``fmt="csv"`` reads a headerless CSV by position with RFC 4180 quoting
    (a doubled quote inside a quoted field is a quote). ``multi_line`` allows
    line breaks in fields, but one task then reads a whole file. The schema is always explicit, so there is no inference pass.
    """
    reader = spark.read.schema(schemas.TRAINING_REVIEWS)
    if fmt == "csv":
        return reader.csv(
            path,
            header=False,
            escape='"',
            multiLine=multi_line,
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )
    return reader.parquet(path)


def read_labelled_text(spark: SparkSession, path: str) -> DataFrame:
    """A (label DOUBLE, text STRING) table such as the fallback examples."""
    return spark.read.schema(schemas.LABELLED_TEXT).parquet(path)
