"""What is stored for searches and format comparisons, and in how many files."""

from pyspark.sql import functions as F

from paysentry.operators import layout


def _vectors(spark, n, key):
    angle = F.col("id") * 0.37
    return spark.range(0, n, 1, 4).select(F.col("id").alias(key), F.array(F.cos(angle), F.sin(angle), *[F.lit(0.0)] * 8).alias("v"))


def test_formats_are_written_from_the_same_partitions(spark, tmp_path):
    rows = spark.range(0, 90, 1, 3).withColumn("name", F.lit("a"))
    for fmt in ("csv", "json", "parquet"):
        layout.write_format(rows, str(tmp_path / fmt), fmt)
        found = layout.file_footprint(spark, str(tmp_path / fmt), fmt, rows.schema).first()
        assert (found["files"], found["rows"]) == (3, 90)
