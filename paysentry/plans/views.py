"""Jobs over the key-value, document and change-data views of the platform's data."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentry.functions.scalars import attach_row
from paysentry.operators import cdc, documents, kv
from paysentry.plans import context as ctx
from paysentry.session import new_run_dir

PROFILE_COLS = ["country", "segment", "email"]


# --- Key-value ----------------------------------------------------------------

def kv_customer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The key-value table of customer profiles, which the lookups and placements read."""
    return ctx.cached(spark, data_dir, "kv_profiles", lambda: kv.kv_profiles(
        ctx.customers(spark, data_dir), ctx.transactions(spark, data_dir)))


def kv_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles for the keys of every raw customer id text, exact match."""
    keys = (ctx.table(spark, data_dir, "shoppers").where(F.col("customer_id").isNotNull())
            .select(F.concat(F.lit("customer:"), F.col("customer_id")).alias("key")))
    return kv.kv_get(kv_customer_profiles(spark, data_dir), keys)


def kv_filter_by_value(spark: SparkSession, data_dir: str) -> DataFrame:
    hit = kv.kv_filter_by_value(kv_customer_profiles(spark, data_dir), F.col("p.fraud_transactions") >= 2)
    return hit.select("key", F.col("p.country").alias("country"), F.col("p.tx_count").alias("tx_count"),
                      F.col("p.fraud_transactions").alias("fraud_transactions"))


def kv_shard_modulo(spark: SparkSession, data_dir: str) -> DataFrame:
    return kv.shard_modulo(kv_customer_profiles(spark, data_dir).select("key"), "key", 4)


def kv_shard_ring(spark: SparkSession, data_dir: str) -> DataFrame:
    keys = kv.shard_modulo(kv_customer_profiles(spark, data_dir).select("key"), "key", 4)
    segs = kv.ring_segments(kv.ring_points(spark, [(4, 100)]))
    return kv.assign_ring(keys, "hash", segs).select("key", "node")


RESHARD_CASES = [(4, 5), (10, 11)]
RESHARD_VNODES = [1, 10, 100]


def kv_reshard_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of keys moving, and peak load, when adding a node under modulo and ring placement."""
    keys = kv.shard_modulo(kv_customer_profiles(spark, data_dir).select("key"), "key", 1).select("key", "hash")
    configs = sorted({(n, v) for pair in RESHARD_CASES for n in pair for v in RESHARD_VNODES})
    segs = kv.ring_segments(kv.ring_points(spark, configs))
    placed = kv.assign_ring(keys, "hash", segs)
    cfg_ids = {c: i for i, c in enumerate(configs)}
    rows = []
    for n_from, n_to in RESHARD_CASES:
        for vn in RESHARD_VNODES:
            a, b = cfg_ids[(n_from, vn)], cfg_ids[(n_to, vn)]
            per_key = (placed.where(F.col("cfg").isin(a, b))
                             .groupBy("key", "hash")
                             .agg(F.max(F.when(F.col("cfg") == a, F.col("node"))).alias("na"),
                                  F.max(F.when(F.col("cfg") == b, F.col("node"))).alias("nb")))
            moved = per_key.agg(
                F.avg((F.pmod("hash", F.lit(n_from)) != F.pmod("hash", F.lit(n_to))).cast("double")).alias("mm"),
                F.avg((F.col("na") != F.col("nb")).cast("double")).alias("mr"),
                F.count(F.lit(1)).alias("n"))
            load = per_key.groupBy("nb").count().agg(F.max("count").alias("peak"))
            rows.append(attach_row(moved, load).select(
                F.lit(n_from).alias("n_from"), F.lit(n_to).alias("n_to"), F.lit(vn).alias("vnodes"),
                F.col("mm").alias("moved_modulo"), F.col("mr").alias("moved_ring"),
                (F.col("peak") / F.col("n")).alias("peak_load")))
    return reduce(DataFrame.unionByName, rows)


# --- Customer documents ---------------------------------------------------------

def _document_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """What customer documents are made of: customers, their transactions and the products."""
    return ctx.customers(spark, data_dir), ctx.transactions(spark, data_dir), ctx.products(spark, data_dir)


def customer_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents.nest_documents(*_document_tables(spark, data_dir))


def document_get(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents.get_document(*_document_tables(spark, data_dir), 7, 3)


def document_nested_query(spark: SparkSession, data_dir: str) -> DataFrame:
    customers, tx, products = _document_tables(spark, data_dir)
    return documents.query_nested(customers.where(F.col("country") == "MX"), tx, products)


def document_unnest_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents.unnest_aggregate(*_document_tables(spark, data_dir))


def document_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents.document_sizes(*_document_tables(spark, data_dir))


def multi_device_fraud_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents.multi_device_fraud(*_document_tables(spark, data_dir), 2)


# --- Order documents -------------------------------------------------------------

ORDER_COLS = ["line_id", "order_id", "order_status", "customer_id", "total", "items", "item_list", "updated_at",
              "created_at", "coupon", "snapshot_country"]


def _usable_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed table of usable order documents."""
    return ctx.cached(spark, data_dir, "usable_orders", lambda: documents.triage_orders(
        ctx.table(spark, data_dir, "order_docs")).where(F.col("status") == "usable").select(*ORDER_COLS))


def _rejected_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine of order lines that are no usable document, with their raw text and status."""
    return ctx.cached(spark, data_dir, "rejected_orders", lambda: documents.triage_orders(
        ctx.table(spark, data_dir, "order_docs")).where(F.col("status") != "usable")
        .select("line_id", "raw_json", "status"))


def order_document_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write usable orders and rejected lines to their tables; return every line's status and typed fields."""
    usable = _usable_orders(spark, data_dir).withColumn("status", F.lit("usable"))
    return (usable.unionByName(_rejected_orders(spark, data_dir), allowMissingColumns=True)
            .select("line_id", "status", "order_id", "order_status", "customer_id", "total", "items"))


def document_field_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = documents.parse_json_lines(ctx.table(spark, data_dir, "order_docs"))
    return documents.field_presence(parsed, ["coupon", "device", "updated_at", "customer_snapshot.loyalty_level",
                                             "total"])


def order_latest_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    latest = documents.latest_orders(_usable_orders(spark, data_dir))
    items_total = documents.items_total(F.coalesce(F.col("item_list"), F.array()))
    return latest.select(
        "order_id", "line_id", F.col("order_status").alias("status"), "customer_id", "created_at", "total",
        items_total.alias("items_total"), (F.col("total") == items_total).alias("total_matches"),
        "versions", (F.coalesce(F.length("coupon"), F.lit(0)) > 0).alias("has_coupon"))


def paid_order_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    latest = documents.latest_orders(_usable_orders(spark, data_dir)).where(F.col("order_status") == "paid")
    items = latest.select("order_id", F.explode("item_list").alias("i"))
    return items.groupBy(F.col("i.category").alias("category")).agg(
        F.count_distinct("order_id").alias("orders"), F.count(F.lit(1)).alias("items"),
        F.sum("i.quantity").cast("bigint").alias("quantity"),
        F.round(F.sum(documents.line_amount(F.col("i"))), 2).cast("decimal(18,2)").alias("revenue"))


def order_customer_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue of paid orders per customer country, to check order documents against the Silver customers.

    Orders of unknown customers stay, in a group of their own; ``country_differs``
    counts orders whose document names another country than Silver does.
    """
    paid = documents.latest_orders(_usable_orders(spark, data_dir)).where(F.col("order_status") == "paid")
    known = ctx.customers(spark, data_dir).select("customer_id", "country", F.lit(True).alias("known"))
    differs = F.col("known") & ~F.col("snapshot_country").eqNullSafe(F.col("country"))
    return (paid.join(known, "customer_id", "left")
            .groupBy("country", F.coalesce("known", F.lit(False)).alias("known_customer"))
            .agg(F.count("*").alias("orders"), F.count_distinct("customer_id").alias("customers"),
                 F.sum("total").cast("decimal(18,2)").alias("revenue"), F.count_if(differs).alias("country_differs")))


# --- Change data -------------------------------------------------------------------

def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return ctx.table(spark, data_dir, "profile_feed")


def table_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    f = _feed(spark, data_dir)
    a = cdc.state_at(f, "customer_id", PROFILE_COLS, 30)
    b = cdc.state_at(f, "customer_id", PROFILE_COLS, 60)
    return cdc.table_diff(a, b, ["customer_id"] + PROFILE_COLS)


def cdc_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    f = _feed(spark, data_dir)
    before = cdc.state_at(f, "customer_id", PROFILE_COLS, 30)
    after = cdc.state_at(f, "customer_id", PROFILE_COLS, 60)
    return cdc.change_feed(before, after, "customer_id", PROFILE_COLS, 60)


def cdc_apply_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The profile table rebuilt from its change feed."""
    return ctx.cached(spark, data_dir, "profiles", lambda: cdc.apply_changes(
        _feed(spark, data_dir), "customer_id", PROFILE_COLS))


def cdc_key_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return cdc.key_history(_feed(spark, data_dir), "customer_id", 7, PROFILE_COLS)


def cdc_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return cdc.change_history(_feed(spark, data_dir), "customer_id")


def cdc_table_mutations(spark: SparkSession, data_dir: str) -> DataFrame:
    """An update, a delete and an insert on the compacted profile table.

    Each statement writes the new table state as a snapshot of its own and
    appends its change rows to a feed, which is returned.
    """
    new = spark.createDataFrame([(999999999999999, "AR", "new", "new@example.test")],
                                "customer_id bigint, country string, segment string, email string")
    statements = {
        61: {"op": "update", "predicate": (F.col("country") == "UY") & (F.col("segment") == "regular"),
             "values": {"segment": F.lit("premium")}},
        62: {"op": "delete", "predicate": F.col("email").isNull()},
        63: {"op": "insert", "new_rows": new},
    }
    table = new_run_dir(spark, "profile_table")
    state = cdc_apply_changes(spark, data_dir).select("customer_id", *PROFILE_COLS)
    for version, statement in statements.items():
        after, changes = cdc.mutate_rows(state, version=version, **statement)
        changes.write.mode("append").parquet(f"{table}/changes")
        after.write.parquet(f"{table}/version-{version}")
        state = spark.read.parquet(f"{table}/version-{version}")
    return spark.read.parquet(f"{table}/changes")
