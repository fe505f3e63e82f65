"""Shared Silver state for jobs over one data folder.

Many jobs start from the same Silver tables.  They are built once per Spark
application and state of the data folder's files, written as Parquet under the shared storage
folder, and read back, which cuts lineage and lets every later job scan the
materialised tables (with pushdown and pruning) instead of recomputing them.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from paysentry.operators import silver as silver_ops
from paysentry.session import ensure_utc, path_exists, storage_root
from paysentry.sources.tables import read_table

_BUILT: dict[tuple[str, str, str, str], str] = {}


def _folder(spark: SparkSession, data_dir: str) -> str:
    tag = hashlib.sha1(data_dir.encode()).hexdigest()[:10]
    return f"{storage_root(spark)}/silver-state/{spark.sparkContext.applicationId}-{tag}"


def input_state(spark: SparkSession, data_dir: str) -> str:
    """A digest of each input table's time, size and number of files, which changes when rows arrive.

    The file system adds up a table's files itself, so thousands of them take a few calls.
    """
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(data_dir)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    tables = []
    for table in fs.listStatus(root):
        held = fs.getContentSummary(table.getPath())
        tables.append(f"{table.getPath()} {table.getModificationTime()} {held.getLength()} {held.getFileCount()}")
    return hashlib.sha1("\n".join(sorted(tables)).encode()).hexdigest()[:10]


def _materialise(spark: SparkSession, data_dir: str, name: str, build) -> DataFrame:
    state = input_state(spark, data_dir)
    key = (spark.sparkContext.applicationId, data_dir, state, name)
    path = _BUILT.get(key)
    if path is None or not path_exists(spark, path + "/_SUCCESS"):
        path = f"{_folder(spark, data_dir)}-{state}/{name}"
        build().write.mode("overwrite").option("compression", "zstd").parquet(path)
        _BUILT[key] = path
    return spark.read.parquet(path)


def cached(spark: SparkSession, data_dir: str, name: str, build) -> DataFrame:
    """Build a derived table once per application and data folder, stored as Parquet."""
    return _materialise(spark, data_dir, name, build)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, data_dir, name)


def customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _materialise(spark, data_dir, "silver_customers",
                        lambda: silver_ops.silver_customers(table(spark, data_dir, "shoppers")))


def products(spark: SparkSession, data_dir: str) -> DataFrame:
    return _materialise(spark, data_dir, "silver_products",
                        lambda: silver_ops.silver_products(table(spark, data_dir, "goods")))


def classified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw payment rows with reason, record key and place among the versions of their key."""
    return _materialise(spark, data_dir, "classified_payments",
                        lambda: silver_ops.rank_versions(silver_ops.classified_payments(
                            table(spark, data_dir, "payments"), customers(spark, data_dir), products(spark, data_dir))))


def transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _materialise(spark, data_dir, "silver_transactions",
                        lambda: silver_ops.silver_from_versions(classified(spark, data_dir)))


def quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return _materialise(spark, data_dir, "silver_quarantine",
                        lambda: silver_ops.quarantine_from_versions(classified(spark, data_dir)))
