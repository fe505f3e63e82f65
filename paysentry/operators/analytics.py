"""Gold aggregates and the reports built on them.

Every aggregate is a ``groupBy().agg()`` that Spark combines map-side before
its shuffle; rankings over a handful of groups use a window without a
partition only after aggregation has shrunk the input to one row per group.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysentry.functions.casts import ratio
from paysentry.session import new_run_dir


def mean_cents(total: Column, n: Column) -> Column:
    """Exact mean of a cents-valued sum, rounded half-up to cents.

    Decimal division keeps 18 fractional digits, so only the final rounding
    happens; ``avg`` on decimals would round to 6 digits first.
    """
    return F.round(F.try_divide(total, n.cast("decimal(20,0)")), 2).cast("decimal(18,2)")


def _rate4(num: Column, den: Column) -> Column:
    """num / den rounded half-up to four decimals as DECIMAL(8,4)."""
    q = F.try_divide(num.cast("decimal(20,0)"), den.cast("decimal(20,0)"))
    return F.round(q, 4).cast("decimal(8,4)")


def daily_sales(tx: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Per UTC day, country, category and channel: counts, distinct customers, amounts, fraud rate."""
    joined = (tx.join(customers.select("customer_id", "country"), "customer_id")
                .join(products.select("product_id", "category"), "product_id"))
    return (joined.groupBy(F.to_date("event_ts").alias("sale_date"), "country", "category", "payment_channel")
                  .agg(F.count(F.lit(1)).alias("transaction_count"),
                       F.count_distinct("customer_id").alias("unique_customers"),
                       F.sum("amount").alias("_total"),
                       F.sum("is_fraud").cast("bigint").alias("fraud_transactions"))
                  .select("sale_date", "country", "category", "payment_channel", "transaction_count",
                          "unique_customers",
                          F.col("_total").cast("decimal(18,2)").alias("total_amount"),
                          mean_cents(F.col("_total"), F.col("transaction_count")).alias("average_amount"),
                          "fraud_transactions",
                          _rate4(F.col("fraud_transactions"), F.col("transaction_count")).alias("fraud_rate")))


def customer_risk(tx: DataFrame, customers: DataFrame, high_frauds: int = 2,
                  medium_average: float = 1500) -> DataFrame:
    """Per-customer totals, devices, last purchase and a risk level."""
    per = (tx.groupBy("customer_id")
             .agg(F.count(F.lit(1)).alias("transaction_count"),
                  F.sum("amount").cast("decimal(18,2)").alias("total_amount"),
                  mean_cents(F.sum("amount"), F.count(F.lit(1))).alias("average_amount"),
                  F.count_distinct("device_id").alias("distinct_devices"),
                  F.sum("is_fraud").cast("bigint").alias("fraud_transactions"),
                  F.max("event_ts").alias("last_transaction_at")))
    risk = (F.when(F.col("fraud_transactions") >= high_frauds, "high")
             .when((F.col("fraud_transactions") == 1) | (F.col("average_amount") >= medium_average), "medium")
             .otherwise("low"))
    return (per.join(customers.select("customer_id", "country", "segment"), "customer_id")
               .select("customer_id", "country", "segment", "transaction_count", "total_amount",
                       "average_amount", "distinct_devices", "fraud_transactions", "last_transaction_at",
                       risk.alias("risk_level")))


def batch_summary(silver: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Accepted and rejected rows, amount and frauds per batch, zero-filled on a missing side."""
    acc = silver.groupBy("source_batch_id").agg(
        F.count(F.lit(1)).alias("accepted_transactions"),
        F.sum("amount").alias("_amt"),
        F.sum("is_fraud").cast("bigint").alias("_fraud"))
    rej = quarantine.groupBy("source_batch_id").agg(F.count(F.lit(1)).alias("rejected_transactions"))
    return (acc.join(rej, "source_batch_id", "full_outer")
               .select("source_batch_id",
                       F.coalesce("accepted_transactions", F.lit(0)).cast("bigint").alias("accepted_transactions"),
                       F.coalesce("rejected_transactions", F.lit(0)).cast("bigint").alias("rejected_transactions"),
                       F.coalesce(F.col("_amt"), F.lit(0)).cast("decimal(18,2)").alias("total_amount"),
                       F.coalesce("_fraud", F.lit(0)).cast("bigint").alias("fraud_transactions"),
                       F.current_timestamp().alias("refreshed_at")))


def batch_quality(classified: DataFrame) -> DataFrame:
    """Accept and reject rates over the versions each batch delivered.

    Counted before any newest-version choice, so a batch's figures never move
    when other batches arrive.
    """
    per = classified.groupBy("source_batch_id").agg(
        F.count(F.lit(1)).alias("delivered"),
        F.count_if(F.col("quality_reason").isNull()).alias("accepted"),
        F.count_if(F.col("quality_reason").isNotNull()).alias("rejected"))
    return per.select("*", _rate4(F.col("accepted"), F.col("delivered")).alias("accept_rate"),
                      _rate4(F.col("rejected"), F.col("delivered")).alias("reject_rate"))


def rank_rows(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Add a 1-based rank over an already aggregated, small frame."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def sales_by_category(daily: DataFrame) -> DataFrame:
    per = daily.groupBy("category").agg(
        F.sum("transaction_count").cast("bigint").alias("transactions"),
        F.sum("total_amount").cast("decimal(18,2)").alias("total_amount"),
        F.sum("fraud_transactions").cast("bigint").alias("fraud_transactions"))
    return rank_rows(per, [F.col("total_amount").desc(), F.col("category").asc()])


def peak_days(daily: DataFrame) -> DataFrame:
    """Day of the largest amount and day of the most transactions (ties: earliest)."""
    per_day = daily.groupBy("sale_date").agg(
        F.sum("total_amount").cast("decimal(18,2)").alias("amt"),
        F.sum("transaction_count").cast("bigint").alias("cnt"))
    best = per_day.agg(
        F.max(F.struct(F.col("amt"), F.date_diff(F.lit("9999-12-31").cast("date"), F.col("sale_date")).alias("neg"),
                       F.col("sale_date"))).alias("a"),
        F.max(F.struct(F.col("cnt"), F.date_diff(F.lit("9999-12-31").cast("date"), F.col("sale_date")).alias("neg"),
                       F.col("sale_date"))).alias("c"))
    return best.select(F.col("a.sale_date").alias("amount_day"), F.col("a.amt").alias("peak_amount"),
                       F.col("c.sale_date").alias("count_day"), F.col("c.cnt").alias("peak_count"),
                       (F.col("a.sale_date") == F.col("c.sale_date")).alias("same_day"))


def fraud_rate_by(daily: DataFrame, dims: Sequence[str]) -> DataFrame:
    """Fraud rate as a ratio of sums per value of each dimension, with volume."""
    parts = []
    for d in dims:
        parts.append(daily.groupBy(F.col(d).cast("string").alias("value")).agg(
            F.sum("transaction_count").cast("bigint").alias("transactions"),
            F.sum("fraud_transactions").cast("bigint").alias("fraud_transactions"))
            .select(F.lit(d).alias("dimension"), "value", "transactions", "fraud_transactions",
                    ratio(F.col("fraud_transactions"), F.col("transactions")).alias("fraud_rate")))
    return reduce(DataFrame.unionByName, parts)


def pivot_shares(df: DataFrame, key: str, pivot_col: str, values: Sequence[str], measure: Column,
                 prefix: str, out_type: str) -> DataFrame:
    """One column per listed value of ``pivot_col``; empty cells are zero.

    The value list is given, so Spark plans the pivot without a discovery pass.
    """
    piv = df.groupBy(key).pivot(pivot_col, list(values)).agg(measure)
    return piv.select(key, *[F.coalesce(F.col(v), F.lit(0)).cast(out_type).alias(f"{prefix}{v}")
                             for v in values])


def rate_by_bucket(df: DataFrame, col: str, label: str, width: int = 250) -> DataFrame:
    """Label rate per fixed-width bucket of ``col``."""
    bucket = (F.floor(F.col(col) / F.lit(width)) * F.lit(width)).cast("int")
    return (df.groupBy(bucket.alias("bucket_start"))
              .agg(F.count(F.lit(1)).alias("transactions"),
                   F.sum(label).cast("bigint").alias("chargebacks"))
              .withColumn("chargeback_rate", ratio(F.col("chargebacks"), F.col("transactions"))))


def top_per_group(daily: DataFrame, group: str, item: str, measure: str) -> DataFrame:
    """Leading item by summed measure within each group and overall, with its share."""
    per = daily.groupBy(group, item).agg(F.sum(measure).cast("decimal(18,2)").alias("m"))
    w = Window.partitionBy(group).orderBy(F.col("m").desc(), F.col(item).asc())
    tot = Window.partitionBy(group)
    by_group = (per.withColumn("_t", F.sum("m").over(tot)).withColumn("_rn", F.row_number().over(w))
                   .where("_rn = 1")
                   .select(F.lit(group).alias("scope"), F.col(group), F.col(item), F.col("m").alias(measure),
                           ratio(F.col("m"), F.col("_t")).alias("share")))
    overall_items = per.groupBy(item).agg(F.sum("m").cast("decimal(18,2)").alias("m"))
    overall = (overall_items.withColumn("_t", F.sum("m").over(Window.partitionBy()))
                            .withColumn("_rn", F.row_number().over(Window.orderBy(F.col("m").desc(), F.col(item).asc())))
                            .where("_rn = 1")
                            .select(F.lit("overall").alias("scope"), F.lit(None).cast("string").alias(group),
                                    F.col(item), F.col("m").alias(measure),
                                    ratio(F.col("m"), F.col("_t")).alias("share")))
    return by_group.unionByName(overall)


def distributed_rank(df: DataFrame, order: Sequence[Column], name: str = "rank",
                     partitions: int | None = None) -> DataFrame:
    """1-based rank of every row in a total order, without gathering rows in one task.

    Rows are range-partitioned on ``order`` and written once with their
    partition and place in it; counting and numbering both read that copy, as
    a second range shuffle may draw other boundaries.  ``order`` must be a
    total order (unique keys).
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = new_run_dir(spark, "ranked-rows")
    place = F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)
    (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
       .select("*", F.spark_partition_id().alias("_pid"), place.alias("_place")).write.parquet(path))
    placed = spark.read.parquet(path)
    counts = placed.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_pid", (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_off"))
    return (placed.join(F.broadcast(offsets), "_pid")
                  .withColumn(name, (F.col("_off") + F.col("_place") + 1).cast("bigint"))
                  .drop("_pid", "_place", "_off"))


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """First ``k`` rows in a total order, numbered; Spark plans it as a bounded top-k."""
    return df.orderBy(*order).limit(k).withColumn(rank_name, F.row_number().over(Window.orderBy(*order)))


def replicate_rows(df: DataFrame, key: str, copies: int = 10, stride: int = 10 ** 15) -> DataFrame:
    """Scale a table up by ``copies`` with keys offset by ``copy * stride``.

    Each row fans out locally through an inline array, so no join or shuffle
    is involved.
    """
    return (df.select("*", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias("copy"))
              .withColumn(f"source_{key}", F.col(key))
              .withColumn(key, F.col(key) + F.col("copy").cast("bigint") * F.lit(stride)))
