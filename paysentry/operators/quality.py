"""Data-quality operators: typing raw payments, ordered rules, profiles and preflight checks."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysentry.functions import casts
from paysentry.session import new_run_dir

# The ten raw payment fields, in landing order.
RAW_FIELDS = [
    "transaction_id", "customer_id", "product_id", "event_ts", "amount",
    "payment_channel", "device_id", "is_fraud", "source_batch_id", "updated_at",
]

INITIAL_BATCH = "initial"
VALID_CHANNELS = ["card", "wallet", "transfer"]

# Silver rejection reasons, in the order the rules are checked.
REASONS = [
    "INVALID_TRANSACTION_ID", "INVALID_CUSTOMER_ID", "INVALID_PRODUCT_ID",
    "INVALID_EVENT_TS", "INVALID_AMOUNT", "INVALID_PAYMENT_CHANNEL",
    "INVALID_FRAUD_FLAG", "INVALID_UPDATED_AT", "UNKNOWN_CUSTOMER", "UNKNOWN_PRODUCT",
]


def unify_batches(payments: DataFrame) -> DataFrame:
    """Bag union of the first load and the batches as one frame.

    First-load rows (no batch id) get batch 'initial' and their event time as
    version stamp, so every row carries the same ten raw fields.
    """
    first = F.col("source_batch_id").isNull()
    return payments.withColumn(
        "updated_at", F.when(first, F.col("event_ts")).otherwise(F.col("updated_at"))
    ).withColumn("source_batch_id", F.coalesce(F.col("source_batch_id"), F.lit(INITIAL_BATCH)))


def batch_sort_key(c: str = "source_batch_id") -> Column:
    """Arrival order of batches: 'initial' first, then batch ids in text order."""
    return F.when(F.col(c) == INITIAL_BATCH, F.lit("")).otherwise(F.col(c))


def drop_exact_duplicates(df: DataFrame, cols: Sequence[str] = RAW_FIELDS,
                          keep_latest: str | None = "ingested_at") -> DataFrame:
    """One row per distinct combination of ``cols``.

    The grouping combines map-side, so repeated rows collapse before the
    shuffle; the latest ``keep_latest`` value is kept for ordering later.
    """
    if keep_latest is None:
        return df.select(*cols).distinct()
    return df.groupBy(*cols).agg(F.max(keep_latest).alias(keep_latest))


def add_transaction_types(df: DataFrame) -> DataFrame:
    """Typed twins of the raw payment fields; a failed cast is NULL."""
    return df.select(
        "*",
        casts.to_long("transaction_id").alias("t_transaction_id"),
        casts.to_long("customer_id").alias("t_customer_id"),
        casts.to_long("product_id").alias("t_product_id"),
        casts.to_timestamp("event_ts").alias("t_event_ts"),
        casts.to_decimal("amount", 12, 2).alias("t_amount"),
        casts.to_int("is_fraud").alias("t_is_fraud"),
        casts.to_timestamp("updated_at").alias("t_updated_at"),
    )


def check_references(df: DataFrame, dims: dict[str, tuple[DataFrame, str]], keys_of: DataFrame | None = None) -> DataFrame:
    """Mark with a boolean column whether each foreign key exists in its dimension.

    ``dims`` maps an output flag name to (dimension, key column); the input's
    column of the same key name is matched.  Only the keys that a dimension
    lacks are joined to the rows.  They are stored first, so that Spark knows
    their size: as long as they are few, no row has to move for the check.
    ``keys_of`` names a frame with the same keys that is cheaper to read.
    """
    out, spark = df, df.sparkSession
    for flag, (dim, key) in dims.items():
        stored = new_run_dir(spark, "unknown-keys")
        given = (df if keys_of is None else keys_of).select(key).where(F.col(key).isNotNull()).distinct()
        given.join(dim.select(key), key, "left_anti").withColumnRenamed(key, f"_k_{flag}").write.parquet(stored)
        out = out.join(spark.read.parquet(stored), F.col(key) == F.col(f"_k_{flag}"), "left")
        out = out.withColumn(flag, F.col(key).isNotNull() & F.col(f"_k_{flag}").isNull()).drop(f"_k_{flag}")
    return out


def payment_reason() -> Column:
    """First failing Silver rule of a typed payment row; NULL when it is valid."""
    rules = [
        (F.col("t_transaction_id").isNull(), "INVALID_TRANSACTION_ID"),
        (F.col("t_customer_id").isNull(), "INVALID_CUSTOMER_ID"),
        (F.col("t_product_id").isNull(), "INVALID_PRODUCT_ID"),
        (F.col("t_event_ts").isNull(), "INVALID_EVENT_TS"),
        (F.col("t_amount").isNull() | (F.col("t_amount") <= 0), "INVALID_AMOUNT"),
        (F.col("payment_channel").isNull() | ~F.col("payment_channel").isin(VALID_CHANNELS),
         "INVALID_PAYMENT_CHANNEL"),
        (F.col("t_is_fraud").isNull() | ~F.col("t_is_fraud").isin(0, 1), "INVALID_FRAUD_FLAG"),
        (F.col("t_updated_at").isNull(), "INVALID_UPDATED_AT"),
        (~F.col("known_customer"), "UNKNOWN_CUSTOMER"),
        (~F.col("known_product"), "UNKNOWN_PRODUCT"),
    ]
    expr = F.when(rules[0][0], F.lit(rules[0][1]))
    for cond, reason in rules[1:]:
        expr = expr.when(cond, F.lit(reason))
    return expr


def record_key(raw_cols: Sequence[str] = RAW_FIELDS) -> Column:
    """Key of a payment version: its typed id, else the SHA-256 of its null-marked raw fields."""
    marked = [F.coalesce(F.col(c), F.lit("␀")) for c in raw_cols]
    return F.when(F.col("t_transaction_id").isNotNull(),
                  F.concat(F.lit("id:"), F.col("t_transaction_id").cast("string"))) \
        .otherwise(F.concat(F.lit("sha:"), F.sha2(F.concat_ws("␟", *marked), 256)))


def judge_payments(rows: DataFrame, customers: DataFrame, products: DataFrame,
                   received: DataFrame | None = None) -> DataFrame:
    """Raw payment rows with their typed twins and ``quality_reason``, the first rule they fail (null: valid).

    ``received`` may name the stored rows that ``rows`` were derived from, to look up their keys there.
    """
    checked = check_references(
        add_transaction_types(rows),
        {"known_customer": (customers.select(F.col("customer_id").alias("t_customer_id")), "t_customer_id"),
         "known_product": (products.select(F.col("product_id").alias("t_product_id")), "t_product_id")},
        None if received is None else add_transaction_types(received))
    return checked.withColumn("quality_reason", payment_reason())


#: An amount with a comma before every group of three whole digits.
GROUPED_AMOUNT = r"^\s*[+-]?[0-9]{1,3}(,[0-9]{3})+(\.[0-9]*)?\s*$"


def repair_spelling(rejected: DataFrame) -> DataFrame:
    """Rejected payments with payment channels trimmed and in lower case, and amounts without thousands separators."""
    return (rejected.withColumn("payment_channel", F.lower(F.trim("payment_channel")))
                    .withColumn("amount", F.when(F.col("amount").rlike(GROUPED_AMOUNT), F.regexp_replace("amount", ",", ""))
                                .otherwise(F.col("amount"))))


def classify_payments(raw: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct raw payment rows, typed, checked against the dimensions, with a reason and key.

    Rows equal in the ten raw fields count once.  Output keeps the raw text,
    the typed twins, ``quality_reason``, ``record_key`` and ``batch_sort``.
    """
    received = unify_batches(raw)
    checked = judge_payments(drop_exact_duplicates(received), customers, products, received)
    return checked.select(
        *RAW_FIELDS, "ingested_at",
        "t_transaction_id", "t_customer_id", "t_product_id", "t_event_ts", "t_amount",
        "t_is_fraud", "t_updated_at",
        "quality_reason",
        record_key().alias("record_key"),
        batch_sort_key().alias("batch_sort"),
    )


def profile_quality(df: DataFrame, key: str, typed: dict[str, Column]) -> DataFrame:
    """Rows, distinct non-null keys, and per typed field how many values are NULL or uncastable."""
    aggs = [F.count(F.lit(1)).alias("total_rows"), F.count_distinct(F.col(key)).alias("distinct_ids")]
    aggs += [F.count_if(expr.isNull()).alias(f"bad_{name}") for name, expr in typed.items()]
    return df.agg(*aggs)


def duplicate_keys(df: DataFrame, key: Column, version_cols: Sequence[str]) -> DataFrame:
    """Keys occurring more than once, with occurrences and distinct versions among them."""
    marked = F.concat_ws("␟", *[F.coalesce(F.col(c), F.lit("␀")) for c in version_cols])
    return (df.select(key.alias("key"), marked.alias("_vt"))
              .where(F.col("key").isNotNull())
              .groupBy("key")
              .agg(F.count(F.lit(1)).alias("occurrences"), F.count_distinct("_vt").alias("distinct_versions"))
              .where(F.col("occurrences") > 1))


def check_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count and first-column health of each named input, as one union of one-row aggregates."""
    parts = []
    for name, df in tables.items():
        first = df.columns[0]
        per_key = df.groupBy(F.col(first).alias("k")).agg(F.count(F.lit(1)).alias("n"))
        parts.append(per_key.agg(
            F.lit(name).alias("table_name"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("row_count"),
            F.coalesce(F.sum(F.when(F.col("k").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_keys"),
            F.count_if(F.col("k").isNotNull()).alias("distinct_keys"),
            F.count_if(F.col("k").isNotNull() & (F.col("n") > 1)).alias("repeated_keys"),
        ).withColumn("passed", F.col("row_count") > 0))
    return reduce(DataFrame.unionByName, parts)


def rejections_by_reason(classified: DataFrame, batch_col: str = "source_batch_id") -> DataFrame:
    """Rows per batch and outcome, the outcome being the rejection reason or 'VALID'."""
    return (classified.groupBy(F.col(batch_col).alias("source_batch_id"),
                               F.coalesce(F.col("quality_reason"), F.lit("VALID")).alias("outcome"))
                      .agg(F.count(F.lit(1)).alias("rows")))


class MissingInput(RuntimeError):
    """A required input table is missing or empty."""


def require_inputs(tables: dict[str, DataFrame]) -> None:
    """Stop a run before any work when a required input is empty (a missing one fails to read)."""
    empty = [name for name, df in tables.items() if df.limit(1).count() == 0]
    if empty:
        raise MissingInput(f"required inputs are empty: {empty}")
