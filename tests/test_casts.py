"""Safe casts and ordered rules on small rows built here, including odd values."""

from decimal import Decimal

from pyspark.sql import functions as F

from paysentry.functions import casts
from paysentry.operators import quality


def test_casts(spark):
    # Raw field values made up for the test, including malformed ones.
    rows = [(" 00012 ", "12.345", "2024-02-30 10:00:00", "1"), ("C-12", "1,234.50", "2026-03-01 00:00:00", "yes"),
            ("+7", " 5 ", "05/03/2024", "2"), (None, "N/A", None, None), ("1.5", "-0.004", "2026-03-01 23:59:59", "-0")]
    df = spark.createDataFrame(rows, "i string, a string, t string, f string")
    out = df.select(casts.to_long("i").alias("i"), casts.to_decimal("a").alias("a"),
                    casts.to_timestamp("t").alias("t"), casts.to_int("f").alias("f")).collect()
    assert [r.i for r in out] == [12, None, 7, None, None]
    assert [r.a for r in out] == [Decimal("12.35"), None, Decimal("5.00"), None, Decimal("0.00")]
    assert out[0].t is None and out[2].t is None and out[1].t is not None
    assert [r.f for r in out] == [1, None, 2, None, 0]


def test_md5_hash_prefix(spark):
    import hashlib
    keys = ["customer:1", "customer:42", "ñandú"]
    got = [r[0] for r in spark.createDataFrame([(k,) for k in keys], "k string")
           .select(casts.md5_u32("k")).collect()]
    assert got == [int(hashlib.md5(k.encode()).hexdigest()[:8], 16) for k in keys]


def test_first_failing_rule_wins(spark):
    # Payment rows made up for the test: one per rule, each breaking only that rule.
    cols = quality.RAW_FIELDS + ["source_file", "ingested_at"]
    base = ["1", "10", "20", "2026-03-01 10:00:00", "5.00", "card", "d1", "0", None, None, "f", None]
    variants = {
        "INVALID_TRANSACTION_ID": {0: "x1", 1: "bad"},
        "INVALID_CUSTOMER_ID": {1: None},
        "INVALID_PRODUCT_ID": {2: " "},
        "INVALID_EVENT_TS": {3: "N/A"},
        "INVALID_AMOUNT": {4: "0.00"},
        "INVALID_PAYMENT_CHANNEL": {5: " card"},
        "INVALID_FRAUD_FLAG": {7: "2"},
        "UNKNOWN_CUSTOMER": {1: "99"},
        "UNKNOWN_PRODUCT": {2: "99"},
        None: {},
    }
    rows = []
    for i, (_, change) in enumerate(variants.items()):
        r = list(base)
        r[0] = str(100 + i) if 0 not in change else change[0]
        for k, v in change.items():
            if k:
                r[k] = v
        rows.append(tuple(r))
    schema = ", ".join(f"{c} string" for c in cols[:-1]) + ", ingested_at timestamp"
    raw = spark.createDataFrame(rows, schema)
    customers = spark.createDataFrame([(10,)], "customer_id bigint")
    products = spark.createDataFrame([(20,)], "product_id bigint")
    got = {r.transaction_id: r.quality_reason
           for r in quality.classify_payments(raw, customers, products).collect()}
    assert sorted(got.values(), key=str) == sorted(variants.keys(), key=str)


def test_first_load_gets_initial_batch(spark):
    df = spark.createDataFrame([("2026-03-01 00:00:00", None, None), ("x", "batch_001", "y")],
                               "event_ts string, source_batch_id string, updated_at string")
    out = quality.unify_batches(df).orderBy("source_batch_id").collect()
    assert (out[0].source_batch_id, out[0].updated_at) == ("batch_001", "y")
    assert (out[1].source_batch_id, out[1].updated_at) == ("initial", "2026-03-01 00:00:00")
    assert F is not None


def test_require_inputs_stops_on_empty(spark):
    import pytest
    full = spark.createDataFrame([(1,)], "a int")
    empty = spark.createDataFrame([], "a int")
    quality.require_inputs({"full": full})
    with pytest.raises(quality.MissingInput):
        quality.require_inputs({"full": full, "empty": empty})
