"""Attaching one-row aggregates to other rows as scalar subqueries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row aggregate to every row of ``df``.

    The aggregate runs once as a scalar subquery and its values are used as
    constants, so no join is planned.
    """
    packed = one_row.select(F.struct(*one_row.columns).alias("_row")).scalar()
    return df.withColumn("_row", packed).select(*df.columns, *[F.col(f"_row.{c}").alias(c) for c in one_row.columns])
