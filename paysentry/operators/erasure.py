"""Erasure of customers: every row that names one of them goes, also from raw text that no parser accepts."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysentry.functions import casts
from paysentry.operators.cdc import drop_redelivered

#: How a raw line names a customer; it may be cut off or broken anywhere else.
NAMED_IN_TEXT = r'"customer_id"\s*:\s*"?\s*([0-9]+)'


class Erased(NamedTuple):
    """What is left of a table, and the (row_key, customer) pairs that were found in it."""

    left: DataFrame
    found: DataFrame


def deleted_customers(feed: DataFrame) -> DataFrame:
    """``customer``, the id as text, of everyone whose last change in the profile feed is a delete."""
    changes = drop_redelivered(feed).where("_change_type != 'update_preimage'")
    last = changes.groupBy("customer_id").agg(F.max(F.struct("_commit_version", "change_id", "_change_type")).alias("c"))
    return last.where("c._change_type = 'delete'").select(F.col("customer_id").cast("string").alias("customer"))


def customer_column(name: str = "customer_id") -> tuple[Column, Column]:
    """Row key and named customers of a table with an id column, as number or raw text."""
    known = casts.to_long(F.col(name).cast("string")).cast("string")
    return known, F.array(known)


def customers_in_text(name: str = "raw_json") -> tuple[Column, Column]:
    """Row key and named customers of a table of raw lines; equal lines share a key."""
    found = F.regexp_extract_all(name, F.lit(NAMED_IN_TEXT), F.lit(1))
    return F.sha2(name, 256), F.transform(found, lambda digits: F.regexp_replace(digits, "^0+(?=[0-9])", ""))


def erase(table: DataFrame, naming: tuple[Column, Column], erased: DataFrame) -> Erased:
    """Remove the rows of ``table`` that name a customer of ``erased``; rows that name nobody stay."""
    row_key, customers = naming
    found = (table.select(row_key.alias("row_key"), F.explode(F.array_distinct(customers)).alias("customer")).distinct()
             .join(erased, "customer", "left_semi"))
    left = table.withColumn("_row_key", row_key).join(
        found.select(F.col("row_key").alias("_row_key")).distinct(), "_row_key", "left_anti").drop("_row_key")
    return Erased(left.select(*table.columns), found)
