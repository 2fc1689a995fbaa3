"""Ordering helpers: total orders, top-k and a row number that scales past one partition."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import shared_dir


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows of a total order; planned as a distributed TakeOrderedAndProject."""
    return df.orderBy(*order).limit(k)


def row_number(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Number rows 1, 2, 3, ... in a total order, without gaps or ties.

    The rows are range-partitioned and sorted, checkpointed to the shared folder so the partition
    layout is fixed, and numbered as per-partition offsets plus a running number inside each partition.
    """
    shared_dir(df.sparkSession)
    sorted_df = df.orderBy(*order).withColumn("_pid", F.spark_partition_id()).checkpoint()
    sizes = sorted_df.groupBy("_pid").agg(F.count("*").alias("_n"))
    offsets = sizes.withColumn(
        "_off", F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))
    ).select("_pid", F.coalesce("_off", F.lit(0)).alias("_off"))
    inner = Window.partitionBy("_pid").orderBy(*order)
    return (sorted_df.join(F.broadcast(offsets), "_pid")
            .withColumn(name, (F.col("_off") + F.row_number().over(inner)).cast("int"))
            .drop("_pid", "_off"))
