"""Keeping every core busy on inputs that arrive in few splits."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread_small(df: DataFrame) -> DataFrame:
    """Spread a batch input that has fewer partitions than the cluster has cores.

    A large input has far more file splits than cores and is returned as it
    is. A small one (a single file or row group) is spread round-robin so
    that CPU-heavy row-wise work after it, such as JSON decoding, runs on
    every core. Round-robin spreading does not keep row order, so it is not
    used where an order-sensitive computation (model fitting) follows.
    Streaming inputs are returned as they are.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
