"""Ranks and running sums over many partitions, and stored tables that follow their inputs."""

import os
import time

from pyspark.sql import Window
from pyspark.sql import functions as F
from paysentry.operators.analytics import distributed_rank
from paysentry.plans import context
from paysentry.sources import landing


def _rows(spark):
    return spark.range(120_000).select("id", F.pmod(F.xxhash64("id"), F.lit(5000)).alias("size"), F.lit("x").alias("more"))


def test_distributed_rank_equals_row_number(spark):
    order = [F.col("size").desc(), F.col("id")]
    ranked = distributed_rank(_rows(spark), order, partitions=16).select("id", "rank")
    wrong = ranked.withColumn("n", F.col("rank")).join(
        _rows(spark).select("id", F.row_number().over(Window.orderBy(*order)).alias("want")), "id").where("n != want")
    assert ranked.count() == 120_000 and wrong.count() == 0


def test_stored_tables_follow_new_rows(spark, tmp_path):
    table = str(tmp_path / "in" / "t.parquet")
    build = lambda: spark.read.parquet(table)
    spark.range(3).write.parquet(table)
    assert context.cached(spark, str(tmp_path / "in"), "copy", build).count() == 3
    spark.range(2).write.mode("append").parquet(table)
    assert context.cached(spark, str(tmp_path / "in"), "copy", build).count() == 5


def test_old_dated_new_file_is_loaded(spark, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    load = lambda: landing.ingest_new_files(spark, str(inbox), str(tmp_path / "t"), str(tmp_path / "cp"), ["a", "b"])
    (inbox / "one.csv").write_text("a,b\n1,2\n")
    assert load() == 1
    (inbox / "two.csv").write_text("a,b\n3,4\n5,6\n")
    past = time.time() - 90 * 86400
    os.utime(inbox / "two.csv", (past, past))
    assert load() == 2 and load() == 0
