"""Batch jobs from raw payments to Silver, quarantine, Gold and their reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentry.functions import casts
from paysentry.functions.scalars import attach_row
from paysentry.operators import analytics, merge, quality
from paysentry.operators.silver import QUARANTINE_COLUMNS, SILVER_COLUMNS, recency
from paysentry.plans import context as ctx
from paysentry.session import new_run_dir, path_exists
from paysentry.sources.landing import write_table

CATEGORIES = ["electronics", "home", "books", "sports", "fashion"]
CHANNELS = ["card", "wallet", "transfer"]


# --- Silver -----------------------------------------------------------------

def silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed customer dimension, one row per typed id."""
    return ctx.customers(spark, data_dir)


def silver_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed product dimension, one row per product with a positive newest price."""
    return ctx.products(spark, data_dir)


def silver_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver payments after replaying the first load and every batch in order."""
    return ctx.transactions(spark, data_dir).select(*SILVER_COLUMNS)


def silver_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert-only quarantine of rejected newest versions, with raw text and reason."""
    return ctx.quarantine(spark, data_dir).select(*QUARANTINE_COLUMNS)


# --- Gold -------------------------------------------------------------------

def gold_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Gold table of daily sales, which the sales reports read."""
    return ctx.cached(spark, data_dir, "gold_daily_sales", lambda: analytics.daily_sales(
        ctx.transactions(spark, data_dir), ctx.customers(spark, data_dir), ctx.products(spark, data_dir)))


def gold_customer_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Gold table of each customer's purchases and frauds."""
    return ctx.cached(spark, data_dir, "gold_customer_risk", lambda: analytics.customer_risk(
        ctx.transactions(spark, data_dir), ctx.customers(spark, data_dir)))


def gold_batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Gold table of accepted and rejected payments per batch."""
    return ctx.cached(spark, data_dir, "gold_batch_summary", lambda: analytics.batch_summary(
        ctx.transactions(spark, data_dir), ctx.quarantine(spark, data_dir)))


# --- Reports on raw and classified payments ---------------------------------

def bronze_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, distinct raw ids and uncastable values per typed field of raw payments."""
    raw = ctx.table(spark, data_dir, "payments")
    return quality.profile_quality(raw, "transaction_id", {
        "transaction_id": casts.to_long("transaction_id"),
        "customer_id": casts.to_long("customer_id"),
        "product_id": casts.to_long("product_id"),
        "event_ts": casts.to_timestamp("event_ts"),
        "amount": F.when(casts.is_decimal_text("amount"), F.trim("amount").try_cast("decimal(38,10)")),
        "is_fraud": casts.to_int("is_fraud"),
    })


INPUT_TABLES = ["shoppers", "goods", "payments", "app_events", "stream_lines", "order_docs",
                "profile_feed", "chargeback_labels"]


def input_table_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preflight row counts and first-column health of the required inputs; stops the run if one is missing or empty."""
    tables = {t: ctx.table(spark, data_dir, t) for t in INPUT_TABLES}
    quality.require_inputs(tables)
    return quality.check_tables(tables)


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = ctx.table(spark, data_dir, "payments")
    return quality.duplicate_keys(raw, casts.to_long("transaction_id"), quality.RAW_FIELDS) \
        .withColumnRenamed("key", "transaction_id")


def rejections_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.rejections_by_reason(ctx.classified(spark, data_dir))


def batch_quality_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.batch_quality(ctx.classified(spark, data_dir))


def transaction_version_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every received version of each transaction, ranked newest first, marking Silver's."""
    return ctx.classified(spark, data_dir).where(F.col("t_transaction_id").isNotNull()).select(
        F.col("t_transaction_id").alias("transaction_id"), "source_batch_id", F.col("t_updated_at").alias("updated_at"),
        "amount", "version_rank", "versions", "quality_reason", "is_current")


# --- Gold reports ------------------------------------------------------------

def channel_fraud_rate_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rate per payment channel over clean Silver rows, ranked."""
    per = ctx.transactions(spark, data_dir).groupBy("payment_channel").agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("is_fraud").cast("bigint").alias("fraud_transactions"))
    per = per.withColumn("fraud_rate", casts.ratio(F.col("fraud_transactions"), F.col("transactions")))
    return analytics.rank_rows(per, [F.col("fraud_rate").desc(), F.col("transactions").desc(),
                                     F.col("payment_channel").asc()])


def sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.sales_by_category(gold_daily_sales(spark, data_dir))


def peak_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.peak_days(gold_daily_sales(spark, data_dir))


def fraud_rate_by_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.fraud_rate_by(gold_daily_sales(spark, data_dir), ["country", "category", "payment_channel"])


def category_spend_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    tx = ctx.transactions(spark, data_dir).join(ctx.products(spark, data_dir).select("product_id", "category"),
                                                "product_id")
    spend = analytics.pivot_shares(tx, "customer_id", "category", CATEGORIES, F.sum("amount"), "spend_",
                                   "decimal(18,2)")
    counts = analytics.pivot_shares(tx, "customer_id", "payment_channel", CHANNELS, F.count(F.lit(1)), "count_",
                                    "bigint")
    return spend.join(counts, "customer_id")


def current_labels(labels: DataFrame) -> DataFrame:
    """The newest chargeback label per transaction (ties: the larger value)."""
    return labels.groupBy("transaction_id").agg(
        F.max(F.struct("labeled_at", "chargeback")).alias("l")).select(
        "transaction_id", F.col("l.chargeback").alias("chargeback"))


def chargeback_rate_by_amount_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    tx = ctx.transactions(spark, data_dir).where(F.col("source_batch_id") == quality.INITIAL_BATCH)
    labelled = tx.join(current_labels(ctx.table(spark, data_dir, "chargeback_labels")), "transaction_id")
    return analytics.rate_by_bucket(labelled, "amount", "chargeback", 250)


def top_category_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.top_per_group(gold_daily_sales(spark, data_dir), "country", "category", "total_amount") \
        .withColumn("scope", F.when(F.col("scope") == "country", "country").otherwise("overall"))


def top_customers_by_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    per = ctx.transactions(spark, data_dir).groupBy("customer_id").agg(
        F.sum("amount").cast("decimal(18,2)").alias("total_amount"),
        F.count(F.lit(1)).alias("transactions"))
    return analytics.top_k(per, [F.col("total_amount").desc(), F.col("customer_id").asc()], 10) \
        .select("rank", "customer_id", "total_amount", "transactions")


def replicate_scaled_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    tx = ctx.transactions(spark, data_dir).select("transaction_id", "amount", "payment_channel")
    return analytics.replicate_rows(tx, "transaction_id", 10, 10 ** 15).select(
        "transaction_id", "source_transaction_id", "copy", "amount", "payment_channel")


# --- Reconciliation ------------------------------------------------------------

def reconcile_layers(bronze: DataFrame, classified: DataFrame, silver: DataFrame, quarantine: DataFrame,
                     daily: DataFrame, summary: DataFrame, batch: str) -> DataFrame:
    """The eight named checks across Bronze, Silver, quarantine and Gold for ``batch``.

    Each check is a one-row aggregate; the result is their union as
    (control, passed).
    """
    def check(name: str, df: DataFrame, cond) -> DataFrame:
        return df.select(F.lit(name).alias("control"), F.coalesce(cond, F.lit(False)).alias("passed"))

    s = silver.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("transaction_id").alias("ids"),
                   F.sum("amount").alias("amt"),
                   F.count_if(F.col("source_batch_id") == batch).alias("in_batch"))
    g = daily.agg(F.sum("transaction_count").alias("gn"), F.sum("total_amount").alias("gamt"))
    sg = attach_row(s, g)
    b = bronze.agg(F.count_if(F.col("source_batch_id") == batch).alias("bn"))
    q = quarantine.agg(F.count_if(F.col("source_batch_id") == batch).alias("qn"))
    gs = summary.where(F.col("source_batch_id") == batch).agg(
        F.max("accepted_transactions").alias("ga"), F.max("rejected_transactions").alias("gr"))
    vis = attach_row(attach_row(gs, s), q)

    batch_sort = "" if batch == quality.INITIAL_BATCH else batch
    earlier_ids = (classified.where(F.col("t_transaction_id").isNotNull() & (F.col("batch_sort") < batch_sort))
                   .select(F.col("t_transaction_id").alias("transaction_id")).distinct())
    credited = silver.where(F.col("source_batch_id") == batch).join(earlier_ids, "transaction_id", "left_semi")
    newest_in_batch = (classified.where((F.col("source_batch_id") == batch) & F.col("quality_reason").isNull())
                       .groupBy(F.col("t_transaction_id").alias("transaction_id"))
                       .agg(F.max(F.struct(recency().alias("order"), "t_amount")).alias("nv")))
    corr = (credited.join(newest_in_batch, "transaction_id", "left")
                    .agg(F.count_if(~F.coalesce(F.col("amount") == F.col("nv.t_amount"), F.lit(False))).alias("bad")))
    checks = [
        check("silver_no_duplicate_ids", s, F.col("n") == F.col("ids")),
        check("gold_reconciles_rows", sg, F.col("gn") == F.col("n")),
        check("gold_reconciles_amount", sg, F.coalesce(F.col("gamt"), F.lit(0)) == F.coalesce(F.col("amt"), F.lit(0))),
        check("batch_arrived_in_bronze", b, F.col("bn") > 0),
        check("batch_arrived_in_silver", s, F.col("in_batch") > 0),
        check("batch_has_controlled_rejections", q, F.col("qn") >= 2),
        check("batch_is_visible_in_gold", vis,
              (F.col("ga") == F.col("in_batch")) & (F.col("gr") == F.col("qn"))),
        check("historical_correction_applied", corr, F.col("bad") == 0),
    ]
    return reduce(DataFrame.unionByName, checks)


class ValidationFailed(RuntimeError):
    """A reconciliation check failed, or a rerun of a batch changed its tables."""


AUDIT_METRICS = ["silver_rows", "quarantine_rows", "gold_rows", "gold_total_amount"]


def append_audit(spark: SparkSession, audit: str, id_name: str, batch: str, metrics: DataFrame, run_order: int) -> None:
    """Append a run's one row of ``metrics`` to the audit table.

    Raises :class:`ValidationFailed`, and appends nothing, when the previous
    run had the same batch but other metrics: a rerun must change nothing.
    """
    found = metrics.select(*AUDIT_METRICS).first()
    if path_exists(spark, audit):
        last = spark.read.parquet(audit).orderBy(F.desc("run_order")).first()
        before = [last[name] for name in AUDIT_METRICS]
        if last["expected_batch_id"] == batch and before != list(found):
            raise ValidationFailed(f"batch {batch}: a rerun changed {AUDIT_METRICS} from {before} to {list(found)}")
    row = spark.createDataFrame([found], metrics.select(*AUDIT_METRICS).schema)
    (row.select(F.expr("uuid()").alias(id_name), F.lit(batch).alias("expected_batch_id"), *AUDIT_METRICS,
                F.current_timestamp().alias("recorded_at"), F.lit(run_order).alias("run_order"))
        .write.mode("append").parquet(audit))


#: The audit table of each application and data folder, and how many runs it has.
_AUDITS: dict[tuple[str, str], tuple[str, int]] = {}


def batch_run_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight checks for batch_006 after the full batch run; appends an audit row, fails on a broken check.

    A rerun on the same batch must find the metrics of the run before it, or it fails too.
    """
    batch = "batch_006"
    silver, quarantine = ctx.transactions(spark, data_dir), ctx.quarantine(spark, data_dir)
    daily = gold_daily_sales(spark, data_dir)
    checks = reconcile_layers(quality.unify_batches(ctx.table(spark, data_dir, "payments")),
                              ctx.classified(spark, data_dir), silver, quarantine, daily,
                              gold_batch_summary(spark, data_dir), batch)
    checks = checks.cache()
    key = (spark.sparkContext.applicationId, data_dir)
    audit, runs = _AUDITS.get(key) or (new_run_dir(spark, "audit"), 0)
    _AUDITS[key] = (audit, runs + 1)
    metrics = attach_row(attach_row(silver.agg(F.count(F.lit(1)).alias("silver_rows")),
                                    quarantine.agg(F.count(F.lit(1)).alias("quarantine_rows"))),
                         daily.agg(F.count(F.lit(1)).alias("gold_rows"),
                                   F.sum("total_amount").cast("decimal(18,2)").alias("gold_total_amount")))
    append_audit(spark, audit, "run_id", batch, metrics, runs)
    failed = [r["control"] for r in checks.where(~F.col("passed")).collect()]
    if failed:
        raise ValidationFailed(f"batch {batch}: failed checks {failed}")
    return checks


def repaired_payments(silver: DataFrame, quarantine: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Quarantined payments that are valid once their spelling is repaired and that Silver lacks or holds an older version of.

    One row per transaction in Silver's columns, with ``action`` (inserted or replaced) and ``old_reason``.
    """
    repaired = quality.repair_spelling(quarantine).withColumnRenamed("quality_reason", "old_reason")
    valid = quality.judge_payments(repaired, customers, products).where("quality_reason is null")
    row = F.struct(F.col("t_customer_id").alias("customer_id"), F.col("t_product_id").alias("product_id"),
                   F.col("t_event_ts").alias("event_ts"), "payment_channel", "device_id",
                   F.col("t_is_fraud").alias("is_fraud"), "old_reason")
    newest = valid.groupBy(F.col("t_transaction_id").alias("transaction_id")).agg(F.max(F.struct(
        F.col("t_updated_at").alias("updated_at"), "source_batch_id", F.col("t_amount").alias("amount"), row.alias("row"))
    ).alias("v")).select("transaction_id", "v.updated_at", "v.source_batch_id", "v.amount", "v.row.*")
    held = silver.select("transaction_id", F.col("updated_at").alias("held_at"), F.lit(True).alias("held"))
    return (newest.join(held, "transaction_id", "left").where("held is null or held_at < updated_at")
            .withColumn("action", F.when(F.col("held"), "replaced").otherwise("inserted"))
            .withColumn("processed_at", F.current_timestamp()))


def quarantine_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring repaired payments into a new Silver snapshot; the quarantine keeps its rows."""
    out = new_run_dir(spark, "quarantine_repair")
    silver = ctx.transactions(spark, data_dir).select(*SILVER_COLUMNS)
    entering = write_table(repaired_payments(silver, ctx.quarantine(spark, data_dir), ctx.customers(spark, data_dir),
                                             ctx.products(spark, data_dir)), f"{out}/repaired")
    write_table(merge.upsert_newer(silver, entering.select(*SILVER_COLUMNS), "transaction_id", "updated_at"),
                f"{out}/silver")
    return entering.select("transaction_id", "action", "old_reason", "amount", "payment_channel", "source_batch_id",
                           "updated_at")
