"""Silver's one-pass replay against a literal step-by-step run of the batch rules."""

import os
from collections import Counter

import pandas as pd
import pytest

import bruteforce as bf
from paysentry.plans import batch


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_replay_matches_step_by_step(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    if not os.path.isdir(d):
        d = os.path.join(os.path.dirname(data_root.rstrip("/")), folder)
    pay = pd.read_parquet(f"{d}/payments.parquet")
    cust = bf.customers(pd.read_parquet(f"{d}/shoppers.parquet"))
    prod = bf.products(pd.read_parquet(f"{d}/goods.parquet"))

    got_c = {r.customer_id: (r.country, r.segment, r.created_date, r.email)
             for r in batch.silver_customers(spark, d).collect()}
    assert got_c == {k: (v["country"], v["segment"], v["created_date"], v["email"]) for k, v in cust.items()}
    got_p = {r.product_id: r.price for r in batch.silver_products(spark, d).collect()}
    assert got_p == {k: v["price"] for k, v in prod.items()}

    silver, quarantine = bf.replay(bf.classify_rows(pay, cust, prod))
    got = {r.transaction_id: (r.amount, r.source_batch_id, r.updated_at, r.payment_channel)
           for r in batch.silver_transactions(spark, d).collect()}
    want = {r["t_id"]: (r["t_amount"], r["source_batch_id"], r["t_updated"], r["payment_channel"])
            for r in silver.values()}
    assert got == want

    got_q = Counter((r.transaction_id, r.source_batch_id, r.quality_reason, r.amount)
                    for r in batch.silver_quarantine(spark, d).collect())
    want_q = Counter((r["transaction_id"], r["source_batch_id"], r["reason"], r["amount"]) for r in quarantine)
    assert got_q == want_q


def test_every_key_is_in_silver_or_quarantined(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    trace = batch.transaction_version_trace(spark, d)
    held = trace.where("is_current").select("transaction_id")
    newest_valid = trace.where("version_rank = 1 and quality_reason is null").select("transaction_id")
    assert newest_valid.join(held, "transaction_id", "left_anti").count() == 0
    assert trace.where("is_current").count() == batch.silver_transactions(spark, d).count()


def test_gold_reconciles_with_silver(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    gold = batch.gold_daily_sales(spark, d).agg({"transaction_count": "sum", "total_amount": "sum"}).first()
    silver = batch.silver_transactions(spark, d).agg({"transaction_id": "count", "amount": "sum"}).first()
    assert gold[0] == silver[0] or gold[1] == silver[0]
    assert {gold[0], gold[1]} == {silver[0], silver[1]}


def test_gold_averages_are_exact_half_up(spark, data_root):
    from decimal import ROUND_HALF_UP, Decimal
    d = os.path.join(data_root, "sf0.01")
    sums: dict = {}
    for r in batch.silver_transactions(spark, d).select("customer_id", "amount").collect():
        s, n = sums.get(r.customer_id, (Decimal(0), 0))
        sums[r.customer_id] = (s + r.amount, n + 1)
    got = {r.customer_id: r.average_amount for r in batch.gold_customer_risk(spark, d).collect()}
    want = {c: (s / n).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP) for c, (s, n) in sums.items() if c in got}
    assert got == want
