"""Ingestion jobs: landing files to traceable Bronze tables, and schema evolution of deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paysentry.functions import casts
from paysentry.operators import documents
from paysentry.operators import schema as schema_ops
from paysentry.operators.quality import RAW_FIELDS
from paysentry.plans import context as ctx
from paysentry.session import new_run_dir
from paysentry.sources import landing

SHOPPER_FIELDS = ["customer_id", "country", "segment", "created_date", "email"]
BRONZE_PAYMENT_COLUMNS = RAW_FIELDS + ["_source", "_source_file", "_ingested_at"]
EVENT_COLUMNS = ["event_id", "customer_id", "product_id", "event_type", "event_ts", "context", "app_version"]


def bronze_landing_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land four sources as CSV, Parquet and JSON Lines, read them back and write Bronze tables."""
    run = new_run_dir(spark, "bronze")
    land, bronze = f"{run}/landing", f"{run}/bronze"
    landing.write_landing(ctx.table(spark, data_dir, "shoppers").select(*SHOPPER_FIELDS),
                          f"{land}/shoppers", "csv")
    landing.write_landing(ctx.table(spark, data_dir, "payments").select(*RAW_FIELDS), f"{land}/payments", "csv")
    landing.write_landing(ctx.table(spark, data_dir, "goods"), f"{land}/goods", "parquet")
    landing.write_landing(ctx.table(spark, data_dir, "app_events"), f"{land}/app_events", "json")

    sources = {
        "shoppers": landing.read_csv_raw(spark, f"{land}/shoppers", SHOPPER_FIELDS),
        "payments": landing.read_csv_raw(spark, f"{land}/payments", RAW_FIELDS),
        "goods": spark.read.parquet(f"{land}/goods"),
        "app_events": landing.read_json(spark, f"{land}/app_events"),
    }
    tables = {name: landing.write_table(landing.add_lineage(df, name), f"{bronze}/{name}")
              for name, df in sources.items()}
    return tables["payments"].select(*BRONZE_PAYMENT_COLUMNS)


def typed_events(df: DataFrame) -> DataFrame:
    """App events read from JSON with their declared column types; absent columns are NULL."""
    cols = []
    for c, t in [("event_id", "bigint"), ("customer_id", "bigint"), ("product_id", "bigint"),
                 ("event_type", "string"), ("event_ts", "timestamp"),
                 ("context", "struct<platform:string,session_id:string>"), ("app_version", "string")]:
        cols.append((F.col(c) if c in df.columns else F.lit(None)).cast(t).alias(c))
    return df.select(*cols)


def schema_drift(old: DataFrame, new: DataFrame) -> DataFrame:
    """Drift between two app-event deliveries read with their own inferred schemas."""
    return schema_ops.schema_drift(old, new, ["event_type", "context.platform"], "event_id")


def merge_event_delivery(history_path: str, delivery: DataFrame, target: str) -> DataFrame:
    """Merge a delivery into the event history by name, one row per event, and write the result."""
    spark = delivery.sparkSession
    history = spark.read.parquet(history_path)
    merged = schema_ops.evolve_union(history, typed_events(delivery), "event_id")
    return landing.write_table(typed_events(merged), target)


#: How a suggested type is declared when the files are read again.  Decimals are cast from text, since the reader would
#: take thousands separators.
DECLARED = {"integer": T.LongType(), "decimal": T.StringType(), "date": T.DateType(), "timestamp": T.TimestampType(),
            "string": T.StringType()}


def infer_csv_types(spark: SparkSession, folders: dict[str, str], tables: str) -> DataFrame:
    """Find types for the columns of landed CSV files, read them again with these declared, and write typed tables.

    ``folders`` has each source's landing folder; its table goes to ``<tables>/<source>``.  Values that do not fit become
    null there; the result tells how many.
    """
    found = []
    for source, folder in folders.items():
        types = schema_ops.infer_text_types(landing.read_csv_raw(spark, folder)).collect()
        declared = T.StructType([T.StructField(row.column_name, DECLARED[row.suggested_type]) for row in types])
        typed = landing.read_csv_typed(spark, folder, declared).withColumns({
            row.column_name: schema_ops.decimal_or_null(row.column_name) for row in types if row.suggested_type == "decimal"})
        landing.write_table(typed, f"{tables}/{source}")
        found += [(source, *row) for row in types]
    return spark.createDataFrame(found, "source string, column_name string, filled bigint, inferred_type string, "
                                        "suggested_type string, blockers bigint")


def load_order_items(spark: SparkSession, folder: str, products: DataFrame, tables: str) -> DataFrame:
    """Load order document files into ``<tables>/orders`` and ``<tables>/items``; returns the items.

    Each line of the files is a line number, a tab and the document.  Items keep their position in the newest version of
    their order, and get the catalogue's price beside the price paid.
    """
    raw = landing.read_text(spark, folder)
    parts = F.split("value", "\t", 2)
    lines = raw.select(parts[0].cast("bigint").alias("line_id"), F.get(parts, F.lit(1)).alias("raw_json"))
    usable = documents.triage_orders(lines).where("status = 'usable'").select(
        "line_id", "order_id", F.col("order_status").alias("status"), "customer_id", "created_at", "updated_at", "total", "item_list")
    orders = landing.write_table(documents.latest_orders(usable), f"{tables}/orders")
    items = orders.select("order_id", "status", F.posexplode("item_list").alias("at", "item")).select(
        "order_id", (F.col("at") + 1).alias("position"), "status", "item.product_id", "item.category", "item.quantity",
        casts.to_decimal(F.col("item.unit_price"), 12, 2).alias("unit_price"),
        F.round(documents.line_amount(F.col("item")), 2).cast("decimal(18,2)").alias("line_total"))
    prices = products.select("product_id", F.col("price").alias("catalogue_price"))
    return landing.write_table(items.join(prices, "product_id", "left").select(*items.columns, "catalogue_price"),
                               f"{tables}/items")
