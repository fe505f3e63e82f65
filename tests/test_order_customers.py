"""Paid orders joined to customers: every order is counted once, with or without a known customer."""

import json

from paysentry.plans import views


def test_paid_orders_per_customer_country(spark, tmp_path):
    # Customers and order lines made up for the test.
    spark.createDataFrame(
        [("1", "AR", "new", "2024-05-01", "a@x", "f", 1), ("2", "CL", "new", "2024-05-02", "b@x", "f", 1)],
        "customer_id string, country string, segment string, created_date string, email string, source_file string, t int"
    ).selectExpr("* except (t)", "timestamp'2026-01-01' ingested_at").write.parquet(str(tmp_path / "shoppers.parquet"))

    def line(order, customer, country, total, status="paid"):
        return json.dumps({"order_id": order, "status": status, "customer_id": customer, "total": total, "items": [],
                           "customer_snapshot": {"country": country}})

    lines = [line(1, 1, "AR", 10), line(1, 1, "AR", 10), line(2, 1, "UY", 5.5), line(3, 2, "CL", 7, "pending"),
             line(4, 99, "BR", 3), line(5, None, None, 2), "{broken"]
    spark.createDataFrame([(i, "f", x) for i, x in enumerate(lines)], "line_id long, source_file string, raw_json string"
                          ).write.parquet(str(tmp_path / "order_docs.parquet"))
    rows = {(r.country, r.known_customer): (r.orders, r.customers, float(r.revenue), r.country_differs)
            for r in views.order_customer_join(spark, str(tmp_path)).collect()}
    assert rows == {("AR", True): (2, 1, 15.5, 1), (None, False): (2, 1, 5.0, 0)}
