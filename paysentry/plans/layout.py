"""Jobs that write Silver transactions in several formats and layouts and describe the files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentry.functions.scalars import attach_row
from paysentry.operators import layout
from paysentry.operators.silver import SILVER_COLUMNS
from paysentry.plans import context as ctx
from paysentry.session import new_run_dir

FORMATS = ["csv", "json", "parquet"]
LAYOUT_FILES = 8
THRESHOLD = 1900

_LAYOUTS: dict[tuple[str, str, str], str] = {}


def _silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return ctx.transactions(spark, data_dir).select(*SILVER_COLUMNS)


def pruned_parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and average of amounts above 1900, reading only the amount column with the filter pushed down."""
    out = new_run_dir(spark, "pruned_scan")
    _silver(spark, data_dir).write.mode("overwrite").parquet(out)
    big = spark.read.parquet(out).where(F.col("amount") > THRESHOLD).select("amount")
    return big.agg(F.count(F.lit(1)).alias("transactions"),
                   F.round(F.avg("amount"), 6).cast("decimal(16,6)").alias("average_amount"))


def format_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver written in each format from the same partitions, so that all have equally many files."""
    silver = _silver(spark, data_dir)
    out = new_run_dir(spark, "format_footprint")
    parts = []
    for fmt in FORMATS:
        path = f"{out}/{fmt}"
        layout.write_format(silver, path, fmt)
        schema = silver.schema if fmt != "parquet" else None
        parts.append(layout.file_footprint(spark, path, fmt, schema).withColumn("format", F.lit(fmt)))
    sizes = reduce(DataFrame.unionByName, parts)
    pq = sizes.where(F.col("format") == "parquet").select(F.col("bytes").alias("_pq"))
    return attach_row(sizes, pq).select(
        "format", F.col("files").cast("bigint").alias("files"), F.col("rows").cast("bigint").alias("rows"),
        F.col("bytes").cast("bigint").alias("bytes"), (F.col("bytes") / F.col("_pq")).alias("ratio_to_parquet"))


def parquet_column_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_run_dir(spark, "column_stats")
    _silver(spark, data_dir).write.mode("overwrite").parquet(out)
    return layout.parquet_column_stats(spark, out)


def _layouts(spark: SparkSession, data_dir: str) -> str:
    """Silver written as 8 files twice: spread by a hash of the id, and clustered by amount range."""
    key = (spark.sparkContext.applicationId, data_dir, ctx.input_state(spark, data_dir))
    if key not in _LAYOUTS:
        out = new_run_dir(spark, "layouts")
        silver = _silver(spark, data_dir)
        (silver.repartition(LAYOUT_FILES, F.xxhash64("transaction_id")).write.mode("overwrite")
               .parquet(f"{out}/random"))
        (silver.repartitionByRange(LAYOUT_FILES, "amount", "transaction_id").write.mode("overwrite")
               .parquet(f"{out}/range"))
        _LAYOUTS[key] = out
    return _LAYOUTS[key]


def cluster_by_range(spark: SparkSession, data_dir: str) -> DataFrame:
    out = _layouts(spark, data_dir)
    parts = [layout.file_ranges(spark.read.parquet(f"{out}/{name}"), "amount").withColumn("layout", F.lit(name))
             for name in ["random", "range"]]
    return reduce(DataFrame.unionByName, parts).select("layout", "file", "rows", "min_amount", "max_amount")


def skippable_files(spark: SparkSession, data_dir: str) -> DataFrame:
    ranges = cluster_by_range(spark, data_dir)
    per_layout = ranges.groupBy("layout").agg(F.count(F.lit(1)).alias("files"),
                                              F.count_if(F.col("max_amount") <= THRESHOLD).alias("skippable"))
    out = _layouts(spark, data_dir)
    matching = reduce(DataFrame.unionByName, [
        spark.read.parquet(f"{out}/{name}").where(F.col("amount") > THRESHOLD)
             .agg(F.count(F.lit(1)).alias("rows_matching")).withColumn("layout", F.lit(name))
        for name in ["random", "range"]])
    return per_layout.join(matching, "layout").select("layout", "files", "skippable", "rows_matching")


def table_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_run_dir(spark, "table_detail")
    _silver(spark, data_dir).write.mode("overwrite").partitionBy("source_batch_id").parquet(out)
    return layout.table_detail(spark, out, ["source_batch_id"])
