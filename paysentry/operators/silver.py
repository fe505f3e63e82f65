"""Silver tables: typed dimensions and the batch-by-batch upsert of payments.

The payment upsert is defined step by step: at each arrival step (the first
load, then each batch in order) every key's newest received version is taken;
a valid one replaces the key's Silver row when that row is absent or strictly
older in ``updated_at``, and an invalid one goes to the insert-only
quarantine unless an earlier step already quarantined the same
(raw id, batch, reason).  Because Silver's ``updated_at`` can only rise, the
end state has a closed form that this module computes in one pass:

* a key's Silver row is the first step's newest version that is valid and has
  the largest ``updated_at`` among the valid newest versions;
* a quarantine candidate is inserted when its step is the earliest step at
  which its (raw id, batch, reason) occurs.

A version can only enter either table at its own step, and only if no newer
version arrived up to then.  One window over each key's versions, newest
first, tells this for all of them, so the payments are dealt out by key once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysentry.functions import casts
from paysentry.operators.quality import RAW_FIELDS, classify_payments

SILVER_COLUMNS = [
    "transaction_id", "customer_id", "product_id", "event_ts", "amount", "payment_channel",
    "device_id", "is_fraud", "source_batch_id", "updated_at", "processed_at",
]
QUARANTINE_COLUMNS = RAW_FIELDS + ["quality_reason", "rejected_at"]


def silver_customers(shoppers: DataFrame) -> DataFrame:
    """Typed customer dimension: newest delivery per typed id, cleaned email.

    The newest delivery is the latest ``ingested_at``, then the greatest
    ``source_file``, then the greatest raw email (NULLs last).  The choice is a
    max over a struct, which combines map-side, so a customer delivered many
    times never concentrates rows in one task.
    """
    typed = shoppers.select("*", casts.to_long("customer_id").alias("cid")).where(F.col("cid").isNotNull())
    newest = typed.groupBy("cid").agg(F.max(F.struct(
        "ingested_at", "source_file", F.col("email").isNotNull().alias("has_email"), "email",
        "country", "segment", "created_date", F.col("customer_id").alias("raw_id"),
    )).alias("r"))
    return newest.select(
        F.col("cid").alias("customer_id"),
        F.col("r.country").alias("country"),
        F.col("r.segment").alias("segment"),
        casts.to_date(F.col("r.created_date")).alias("created_date"),
        F.lower(F.trim(F.col("r.email"))).alias("email"),
    )


def silver_products(goods: DataFrame) -> DataFrame:
    """Typed product dimension: newest delivery per id, dropped unless its price is positive."""
    newest = goods.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(F.max(F.struct(
        "ingested_at", F.col("price").isNotNull().alias("has_price"), "price", "category", "name",
    )).alias("r"))
    return (newest.where(F.col("r.price") > 0)
                  .select("product_id", F.col("r.category").alias("category"),
                          F.col("r.price").cast("decimal(12,2)").alias("price")))


def recency() -> Column:
    """How new a received version is; the largest value is the newest version.

    Versions compare by ``updated_at`` (a missing one is oldest), then batch,
    then ``ingested_at``; the raw text breaks any remaining tie.
    """
    return F.struct(
        F.col("t_updated_at").isNotNull().alias("has_ts"), F.col("t_updated_at").alias("ts"),
        F.col("batch_sort").alias("b"), F.col("ingested_at").alias("ing"),
        F.struct(*RAW_FIELDS).alias("raw"))


def newest_first() -> list[Column]:
    """The order of :func:`recency`, newest version first, as plain sort columns."""
    return [F.col(c).desc() for c in ["t_updated_at", "batch_sort", "ingested_at", *RAW_FIELDS]]


def rank_versions(classified: DataFrame) -> DataFrame:
    """Classified payments with their place among the versions of their key.

    Adds ``version_rank`` (1 for the newest), ``versions`` (of the key),
    ``was_newest`` (no newer version had arrived by the end of the row's step)
    and ``is_current`` (Silver ends up with this version).
    """
    key = Window.partitionBy("record_key")
    newer = key.orderBy(*newest_first()).rowsBetween(Window.unboundedPreceding, -1)
    ranked = classified.select(
        "*", F.row_number().over(key.orderBy(*newest_first())).alias("version_rank"),
        F.count(F.lit(1)).over(key).alias("versions"), F.min("batch_sort").over(newer).alias("_newer_step"))
    ranked = ranked.withColumn("was_newest", F.col("_newer_step").isNull() | (F.col("_newer_step") > F.col("batch_sort")))
    valid = F.col("was_newest") & F.col("quality_reason").isNull()
    ranked = ranked.withColumn("_held_at", F.max(F.when(valid, F.col("t_updated_at"))).over(key))
    last = F.coalesce(valid & (F.col("t_updated_at") == F.col("_held_at")), F.lit(False))
    return (ranked.withColumn("_held_step", F.min(F.when(last, F.col("batch_sort"))).over(key))
                  .withColumn("is_current", last & (F.col("batch_sort") == F.col("_held_step")))
                  .drop("_newer_step", "_held_at", "_held_step"))


def silver_from_versions(versions: DataFrame) -> DataFrame:
    """Silver rows: per key, the first step's valid newest version with the largest updated_at."""
    return versions.where("is_current").select(
        F.col("t_transaction_id").alias("transaction_id"),
        F.col("t_customer_id").alias("customer_id"),
        F.col("t_product_id").alias("product_id"),
        F.col("t_event_ts").alias("event_ts"),
        F.col("t_amount").alias("amount"),
        "payment_channel", "device_id",
        F.col("t_is_fraud").alias("is_fraud"),
        "source_batch_id",
        F.col("t_updated_at").alias("updated_at"),
        F.current_timestamp().alias("processed_at"))


def quarantine_from_versions(versions: DataFrame) -> DataFrame:
    """Quarantine rows: rejected newest versions at the earliest step their (raw id, batch, reason) occurs."""
    rejected = versions.where(F.col("was_newest") & F.col("quality_reason").isNotNull())
    triple = [F.coalesce(F.concat(F.lit("v:"), F.col("transaction_id")), F.lit("null")).alias("_qid"),
              F.col("source_batch_id").alias("_qb"), F.col("quality_reason").alias("_qr")]
    first_step = rejected.groupBy(*triple).agg(F.min("batch_sort").alias("_first"))
    keyed = rejected.select("*", *triple)
    return (keyed.join(first_step, ["_qid", "_qb", "_qr"])
                 .where(F.col("batch_sort") == F.col("_first"))
                 .select(*RAW_FIELDS, "quality_reason", F.current_timestamp().alias("rejected_at")))


def replay_batches(classified: DataFrame) -> tuple[DataFrame, DataFrame]:
    """End state of Silver transactions and quarantine after every arrival step.

    ``classified`` is the output of :func:`classified_payments`.  Returns
    ``(silver, quarantine)`` with the platform's Silver and quarantine columns.
    """
    versions = rank_versions(classified)
    return silver_from_versions(versions), quarantine_from_versions(versions)


def classified_payments(payments: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Every distinct received payment row with its Silver reason, before any version choice."""
    return classify_payments(payments, customers, products)
