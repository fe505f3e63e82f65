"""File layout: write a table in several formats and layouts, and describe what was written.

File-level facts come from Spark's hidden ``_metadata`` column (path and size
of the file each row was read from), aggregated like any other column, or
from Parquet footers read on the executors, one task per group of files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paysentry.session import ship_package

CSV_OPTIONS = {"header": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
               "escape": '"'}


def write_format(df: DataFrame, path: str, fmt: str, files: int | None = None, mode: str = "overwrite") -> None:
    """Write ``df`` as CSV (with header), JSON Lines or Parquet: ``files`` files, or one per partition without a shuffle."""
    w = (df.repartition(files) if files else df).write.mode(mode)
    if fmt == "csv":
        w = w.options(**CSV_OPTIONS)
    w.format(fmt).save(path)


def read_format(spark: SparkSession, path: str, fmt: str, schema: T.StructType | None = None) -> DataFrame:
    r = spark.read
    if schema is not None:
        r = r.schema(schema)
    if fmt == "csv":
        r = r.options(**CSV_OPTIONS)
    return r.format(fmt).load(path)


def file_sizes(df: DataFrame) -> DataFrame:
    """Distinct data files behind a file-based DataFrame, with their sizes."""
    return df.select(F.col("_metadata.file_path").alias("file"),
                     F.col("_metadata.file_size").alias("size")).distinct()


def file_footprint(spark: SparkSession, path: str, fmt: str, schema: T.StructType | None = None) -> DataFrame:
    """One row: data files, rows read back and total bytes of the data files at ``path``."""
    df = read_format(spark, path, fmt, schema)
    per_file = df.groupBy(F.col("_metadata.file_path").alias("file")).agg(
        F.count(F.lit(1)).alias("rows"), F.max("_metadata.file_size").alias("size"))
    return per_file.agg(F.count(F.lit(1)).alias("files"), F.sum("rows").alias("rows"),
                        F.sum("size").alias("bytes"))


def file_ranges(df: DataFrame, col: str) -> DataFrame:
    """Rows and min/max of ``col`` per data file."""
    return df.groupBy(F.regexp_extract(F.col("_metadata.file_path"), r"([^/]+)$", 1).alias("file")).agg(
        F.count(F.lit(1)).alias("rows"), F.min(col).alias(f"min_{col}"), F.max(col).alias(f"max_{col}"))


FOOTER_SCHEMA = T.StructType([
    T.StructField("file", T.StringType()), T.StructField("row_group", T.IntegerType()),
    T.StructField("column", T.StringType()), T.StructField("rows", T.LongType()),
    T.StructField("codec", T.StringType()), T.StructField("compressed_bytes", T.LongType()),
    T.StructField("uncompressed_bytes", T.LongType()), T.StructField("min_value", T.StringType()),
    T.StructField("max_value", T.StringType()),
])


def _read_footers(batches):
    import pyarrow as pa
    import pyarrow.fs as pafs
    import pyarrow.parquet as pq

    for batch in batches:
        out = {f.name: [] for f in FOOTER_SCHEMA.fields}
        for uri in batch.column("file").to_pylist():
            fs, path = pafs.FileSystem.from_uri(uri if "://" in uri else "file://" + uri.removeprefix("file:"))
            with fs.open_input_file(path) as fh:
                meta = pq.ParquetFile(fh).metadata
            name = path.rsplit("/", 1)[-1]
            for g in range(meta.num_row_groups):
                rg = meta.row_group(g)
                for c in range(rg.num_columns):
                    cc = rg.column(c)
                    st = cc.statistics
                    has = st is not None and st.has_min_max
                    lo = hi = None
                    if has:
                        try:
                            lo, hi = str(st.min), str(st.max)
                        except (NotImplementedError, pa.ArrowNotImplementedError):
                            lo = hi = None
                    out["file"].append(name)
                    out["row_group"].append(g)
                    out["column"].append(cc.path_in_schema)
                    out["rows"].append(rg.num_rows)
                    out["codec"].append(cc.compression)
                    out["compressed_bytes"].append(cc.total_compressed_size)
                    out["uncompressed_bytes"].append(cc.total_uncompressed_size)
                    out["min_value"].append(lo)
                    out["max_value"].append(hi)
        yield pa.RecordBatch.from_pydict(out, schema=pa.schema([
            ("file", pa.string()), ("row_group", pa.int32()), ("column", pa.string()), ("rows", pa.int64()),
            ("codec", pa.string()), ("compressed_bytes", pa.int64()), ("uncompressed_bytes", pa.int64()),
            ("min_value", pa.string()), ("max_value", pa.string())]))


def parquet_column_stats(spark: SparkSession, path: str) -> DataFrame:
    """Footer statistics per file, row group and leaf column, read on the executors."""
    ship_package(spark)
    files = file_sizes(spark.read.parquet(path)).select("file")
    return files.repartition(max(1, spark.sparkContext.defaultParallelism), "file") \
        .mapInArrow(_read_footers, FOOTER_SCHEMA)


def table_detail(spark: SparkSession, path: str, partition_columns: list[str]) -> DataFrame:
    """Format, data file count, bytes, partition columns and rows of a Parquet table."""
    df = spark.read.parquet(path)
    per_file = df.groupBy(F.col("_metadata.file_path").alias("file")).agg(
        F.count(F.lit(1)).alias("rows"), F.max("_metadata.file_size").alias("size"))
    return per_file.agg(F.lit("parquet").alias("format"), F.count(F.lit(1)).alias("num_files"),
                        F.sum("size").cast("bigint").alias("size_bytes"),
                        F.array(*[F.lit(c) for c in partition_columns]).alias("partition_columns"),
                        F.sum("rows").cast("bigint").alias("num_rows"))
