"""Derived tables follow their inputs: the state of a folder changes with its files, and costs little to find."""

import os
import time

from paysentry.plans.context import input_state


def test_state_follows_the_files(spark, tmp_path):
    table = str(tmp_path / "events.parquet")
    spark.range(5).write.parquet(table)
    first = input_state(spark, str(tmp_path))
    assert spark.read.parquet(table).count() == 5 and input_state(spark, str(tmp_path)) == first
    spark.range(5).withColumnRenamed("id", "n").selectExpr("n", "n % 2 AS part").write.partitionBy("part").parquet(f"{tmp_path}/p")
    second = input_state(spark, str(tmp_path))
    spark.range(1).selectExpr("id AS n", "1L AS part").write.mode("append").partitionBy("part").parquet(f"{tmp_path}/p")
    assert len({first, second, input_state(spark, str(tmp_path))}) == 3


def test_thousands_of_files_take_no_second(spark, tmp_path):
    os.mkdir(tmp_path / "many.parquet")
    for i in range(5000):
        (tmp_path / "many.parquet" / f"part-{i:05d}").touch()
    input_state(spark, str(tmp_path))
    started = time.monotonic()
    input_state(spark, str(tmp_path))
    assert time.monotonic() - started < 1
