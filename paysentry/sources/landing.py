"""Landing files and Bronze ingestion.

Landing files arrive as header CSV (every field text), JSON Lines or Parquet.
Bronze keeps the data as received and adds lineage: the source name, the file
each row was read from, its folder and the load time.  Incremental loads use a
file-source stream with an ``availableNow`` trigger: the checkpoint records
every file already loaded, so a rerun over the same folder reads nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paysentry.session import path_exists

# CSV text round-trips exactly: spaces are kept, NULL is an empty field and an
# empty string is a quoted empty field.
CSV_TEXT_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escape": '"',
    "multiLine": "true",
}

#: For reading: an empty field is NULL, and a quoted empty one stays text, which needs a NULL mark that no file holds.
CSV_READ_OPTIONS = {**CSV_TEXT_OPTIONS, "nullValue": "\u0000"}


def text_schema(columns: Sequence[str]) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType()) for c in columns])


def write_landing(df: DataFrame, path: str, fmt: str, files: int | None = None, mode: str = "overwrite",
                  partition_by: Sequence[str] = ()) -> None:
    """Write landing files as header CSV, JSON Lines or Parquet, with a chosen file count."""
    out = df.repartition(files) if files else df
    w = out.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    if fmt == "csv":
        w = w.options(**CSV_TEXT_OPTIONS)
    w.format(fmt).save(path)


def read_csv_raw(spark: SparkSession, path: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Header CSV with every column as text; no inference, nothing trimmed."""
    r = spark.read.options(**CSV_READ_OPTIONS)
    if columns is not None:
        r = r.schema(text_schema(columns))
    return r.csv(path)


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Header CSV with declared types, or inferred ones (one bad value keeps a column text)."""
    r = spark.read.options(**CSV_READ_OPTIONS)
    r = r.schema(schema) if schema is not None else r.option("inferSchema", "true")
    return r.csv(path)


def read_json(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """JSON Lines; without a schema, the union of every shape seen, gaps NULL."""
    r = spark.read
    if schema is not None:
        r = r.schema(schema)
    return r.json(path)


#: Streams load new files whatever their dates; by default Spark skips those a week older than the newest.
ANY_AGE = "36500d"


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """One row per raw line."""
    return spark.read.text(path)


def add_lineage(df: DataFrame, source: str) -> DataFrame:
    """Bronze lineage columns: source name, file read from, its folder and the load time."""
    path = F.col("_metadata.file_path")
    return df.select("*", F.lit(source).alias("_source"), path.alias("_source_file"),
                     F.regexp_extract(path, r"^(.*)/[^/]*$", 1).alias("_source_path"),
                     F.current_timestamp().alias("_ingested_at"))


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write a Parquet table (overwrite replaces data and schema) and read it back."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def ingest_new_files(spark: SparkSession, landing_dir: str, table_path: str, checkpoint: str,
                     columns: Sequence[str], file_pattern: str = "*.csv") -> int:
    """Load every CSV file under ``landing_dir`` not loaded before into ``table_path``.

    Each file is read once, all fields as text, and appended through a
    checkpointed file sink; a rerun over the same folder adds nothing and a
    file dropped later is loaded on the next run.  Returns the rows added.
    """
    stream = (spark.readStream.schema(text_schema(columns)).options(**CSV_READ_OPTIONS)
                   .option("pathGlobFilter", file_pattern).option("recursiveFileLookup", "true")
                   .option("maxFileAge", ANY_AGE).csv(landing_dir))
    before = spark.read.parquet(table_path).count() if path_exists(spark, f"{table_path}/_spark_metadata") else 0
    q = (stream.writeStream.format("parquet").option("path", table_path)
               .option("checkpointLocation", checkpoint).trigger(availableNow=True).outputMode("append").start())
    q.awaitTermination()
    if not path_exists(spark, f"{table_path}/_spark_metadata"):
        return 0
    return spark.read.schema(text_schema(columns)).parquet(table_path).count() - before
