"""Schema evolution between deliveries: drift reports and merging by column name."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paysentry.functions import casts
from paysentry.functions.scalars import attach_row


def field_paths(schema: T.StructType, prefix: str = "") -> list[str]:
    """Every top-level and nested struct field as a dotted path."""
    out = []
    for f in schema.fields:
        p = f"{prefix}{f.name}"
        out.append(p)
        if isinstance(f.dataType, T.StructType):
            out.extend(field_paths(f.dataType, p + "."))
    return out


def schema_drift(old: DataFrame, new: DataFrame, value_cols: Sequence[str], key: str) -> DataFrame:
    """New fields, new category values, and row and key counts between two deliveries.

    Rows: kind 'new_column' (old_count 0, new_count rows with it non-null),
    'new_value' ('col=value', rows with that value on each side), 'rows' and
    'keys'.  Category values are compared exactly.
    """
    old_paths = set(field_paths(old.schema))
    added = [p for p in field_paths(new.schema) if p not in old_paths]
    parts = []
    if added:
        counts = new.agg(*[F.count(F.col(p)).alias(f"c{i}") for i, p in enumerate(added)])
        parts.append(counts.select(F.explode(F.array(*[
            F.struct(F.lit("new_column").alias("kind"), F.lit(p).alias("name"), F.lit(0).cast("bigint")
                     .alias("old_count"), F.col(f"c{i}").alias("new_count")) for i, p in enumerate(added)]))
            .alias("r")).select("r.*"))
    for c in value_cols:
        if c not in old_paths:
            continue
        o = old.groupBy(F.col(c).alias("v")).agg(F.count(F.lit(1)).alias("old_count"))
        n = new.groupBy(F.col(c).alias("v")).agg(F.count(F.lit(1)).alias("new_count"))
        fresh = n.where(F.col("v").isNotNull()).join(o, "v", "left_anti")
        parts.append(fresh.select(F.lit("new_value").alias("kind"), F.concat(F.lit(f"{c}="), F.col("v")).alias("name"),
                                  F.lit(0).cast("bigint").alias("old_count"), "new_count"))
    oc = old.agg(F.count(F.lit(1)).alias("r"), F.count_distinct(key).alias("k"))
    nc = new.agg(F.count(F.lit(1)).alias("nr"), F.count_distinct(key).alias("nk"))
    both = attach_row(oc, nc)
    parts.append(both.select(F.explode(F.array(
        F.struct(F.lit("rows").alias("kind"), F.lit("rows").alias("name"), F.col("r").alias("old_count"),
                 F.col("nr").alias("new_count")),
        F.struct(F.lit("keys").alias("kind"), F.lit(key).alias("name"), F.col("k").alias("old_count"),
                 F.col("nk").alias("new_count")))).alias("r")).select("r.*"))
    return reduce(DataFrame.unionByName, parts)


def evolve_union(history: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Union by column name (missing fields NULL), then one row per key.

    Rows sharing a key are copies, so any copy is kept; merging the same
    delivery again gives the same rows.
    """
    merged = history.unionByName(batch, allowMissingColumns=True)
    return merged.dropDuplicates([key])


#: The types that a text column may be declared with, strictest first, and how its values must be written.
TEXT_TYPES = {"integer": r"^[+-]?[0-9]+\z", "decimal": r"^[+-]?[0-9]+(\.[0-9]+)?\z", "date": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
              "timestamp": r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"}


def _matches(column: Column, kind: str) -> Column:
    written = column.rlike(TEXT_TYPES[kind])
    if kind == "integer":
        return written & column.try_cast("bigint").isNotNull()
    if kind == "decimal":
        return written
    return written & F.try_to_timestamp(column, F.lit(casts.DATE_FORMAT if kind == "date" else casts.TS_FORMAT)).isNotNull()


def decimal_or_null(name: str) -> Column:
    """A text column as DECIMAL(38,10), null where it is not written as a decimal."""
    return F.when(_matches(F.col(f"`{name}`"), "decimal"), F.col(f"`{name}`").try_cast("decimal(38,10)"))


def infer_text_types(raw: DataFrame, percent: int = 95) -> DataFrame:
    """Which type each text column could be declared with, from all its values in one aggregate.

    inferred_type fits every filled value, suggested_type at least ``percent`` of them (both are string where nothing
    does); blockers counts the filled values that do not fit the suggested type.
    """
    quoted = lambda name: F.col(f"`{name}`")
    counts = raw.agg(*[F.struct(F.count(quoted(name)).alias("filled"), *[
        F.count_if(_matches(quoted(name), kind)).alias(kind) for kind in TEXT_TYPES]).alias(f"c{i}")
        for i, name in enumerate(raw.columns)])
    per_column = counts.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("column_name"), f"c{i}.*") for i, name in enumerate(raw.columns)])))
    first = lambda share: F.coalesce(*[F.when((F.col("filled") > 0) & (100 * F.col(kind) >= share * F.col("filled")), kind)
                                       for kind in TEXT_TYPES], F.lit("string"))
    fitting = F.coalesce(*[F.when(F.col("suggested_type") == kind, F.col(kind)) for kind in TEXT_TYPES], F.col("filled"))
    return (per_column.withColumn("inferred_type", first(100)).withColumn("suggested_type", first(percent))
            .select("column_name", "filled", "inferred_type", "suggested_type", (F.col("filled") - fitting).alias("blockers")))
