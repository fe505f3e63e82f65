"""Helpers the corpus operators share: stored intermediates, seeded order and running totals."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paysentry.session import new_run_dir, ship_package


FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once to the cluster's shared folder and read it back.

    This cuts lineage, so later stages neither recompute it nor depend on the
    shuffle files of an executor that may be lost.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, job)
    before = spark.conf.get(FREE_SHUFFLES)
    spark.conf.set(FREE_SHUFFLES, "true")  # the table replaces the shuffle files that led to it
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def python_ready(spark: SparkSession) -> None:
    """Make this package importable inside Python workers, and bound the text they are sent at once."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "8m")
    ship_package(spark)


def seeded_position(seed: int | Column, *columns: str | Column) -> Column:
    """A reproducible pseudo-random position in [0, 1) for the given column values."""
    seed = seed if isinstance(seed, Column) else F.lit(seed)
    bits = F.shiftrightunsigned(F.xxhash64(seed, *columns), 11)
    return bits.cast("double") * F.lit(2.0 ** -53)


def running_total(df: DataFrame, group: list[str], position: str, value: Column,
                  ties: list[str], name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` up to each row, in order of ``position`` within ``group``.

    ``position`` must be spread evenly over [0, 1).  Rows are cut into about
    sqrt(n) equal ranges of it; each range is summed on its own and then starts
    from the total of the ranges before it, so no group, however large, has to
    pass through one task.  ``df`` is read three times and should be stored.
    """
    ranges = max(1, math.isqrt(df.count()))
    cut = df.withColumn("_range", F.floor(F.col(position) * ranges)).withColumn("_value", value)
    keys = [*group, "_range"]
    before = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (cut.groupBy(*keys).agg(F.sum("_value").alias("_total"))
               .select(*keys, F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_before")))
    within = (Window.partitionBy(*keys).orderBy(position, *ties)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (cut.join(offsets, keys)
            .withColumn(name, F.col("_before") + F.sum("_value").over(within))
            .drop("_range", "_value", "_before"))
