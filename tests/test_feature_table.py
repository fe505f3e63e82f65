"""The chargeback feature table on purchases made up for the test."""

from pyspark.sql import functions as F

from paysentry.ml.features import build_features


def test_devices_count_known_customers_of_known_products(spark):
    bought = [(1, 1, "p", "d"), (2, 2, "p", "d"), (3, 2, "p", "d"), (4, 9, "p", "d"), (5, 3, "x", "d"), (6, 1, "p", "e"), (7, 1, "p", None)]
    tx = spark.createDataFrame(bought, "transaction_id long, customer_id long, product_id string, device_id string").select(
        "*", F.lit("initial").alias("source_batch_id"), F.lit("2026-03-01 05:00:00").cast("timestamp").alias("event_ts"),
        F.lit(10).cast("decimal(12,2)").alias("amount"), F.lit("card").alias("payment_channel"), F.lit(False).alias("is_fraud"))
    customers = spark.createDataFrame([(1,), (2,), (3,), (3,)], "customer_id long").select(
        "*", F.lit("new").alias("segment"), F.lit("AR").alias("country"), F.lit("2026-01-01").cast("date").alias("created_date"))
    products = spark.createDataFrame([("p",)], "product_id string").select(
        "*", F.lit("books").alias("category"), F.lit(5).cast("decimal(12,2)").alias("price"))
    labels = spark.createDataFrame([(1, True, 1), (1, False, 2), (2, True, 1)], "transaction_id long, chargeback boolean, labeled_at int")
    rows = build_features(tx, customers, products, labels).collect()
    assert sorted((r.transaction_id, r.device_customers, r.chargeback) for r in rows if r.chargeback is not None) == [(1, 2, 0), (2, 2, 1)]
    assert sorted((r.transaction_id, r.device_customers) for r in rows) == [(1, 2), (2, 2), (3, 2), (6, 1)]
