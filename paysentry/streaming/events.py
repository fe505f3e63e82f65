"""Purchase-event streams: parsing raw lines, validation, event-time windows and sinks.

Every transformation here is a plain DataFrame function, so it runs the same
on a static frame (a backfill) and on a streaming frame.  Stateful steps use
Spark's own operators: ``withWatermark`` bounds state, ``window`` and
``session_window`` aggregate, ``dropDuplicatesWithinWatermark`` deduplicates
with bounded state, and ``foreachBatch`` sinks make idempotent inserts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paysentry.functions import casts

EVENT_FIELDS = ["event_id", "event_ts", "customer_id", "product_id", "amount", "payment_channel",
                "is_fraud", "event_type", "source_batch_id"]
PURCHASE_CHANNELS = ["card", "wallet", "transfer"]
WATERMARK_DELAY = "10 minutes"

SILVER_EVENT_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()), T.StructField("arrival", T.IntegerType()),
    T.StructField("event_id", T.StringType()), T.StructField("event_ts", T.TimestampType()),
    T.StructField("customer_id", T.LongType()), T.StructField("product_id", T.LongType()),
    T.StructField("amount", T.DecimalType(12, 2)), T.StructField("payment_channel", T.StringType()),
    T.StructField("is_fraud", T.IntegerType()), T.StructField("event_type", T.StringType()),
    T.StructField("source_batch_id", T.StringType()),
])


def file_stem(path: Column) -> Column:
    """File name without folder and without the '.jsonl' extension."""
    return F.regexp_replace(F.regexp_extract(path, r"([^/]+)$", 1), r"\.jsonl$", "")


def arrival_number(path: Column) -> Column:
    """The arrival (file number) encoded in a stream file name such as 'stream_0007.jsonl'."""
    return F.regexp_extract(file_stem(path), r"([0-9]+)$", 1).cast("int")


def parse_event_lines(lines: DataFrame, raw: str = "raw_json", file_col: str = "source_file") -> DataFrame:
    """Parse raw JSON lines into typed event fields and the first failing rule (before lookups)."""
    v = F.try_parse_json(F.col(raw))
    is_obj = F.regexp_extract(F.schema_of_variant(v), "^[A-Z]+", 0) == "OBJECT"
    txt = {f: F.when(is_obj, F.try_variant_get(v, f"$.{f}", "string")) for f in EVENT_FIELDS}
    typed = lines.select(
        "*", is_obj.alias("_is_obj"),
        txt["event_id"].alias("event_id"),
        casts.to_timestamp(txt["event_ts"]).alias("event_ts"),
        casts.to_long(txt["customer_id"]).alias("customer_id"),
        casts.to_long(txt["product_id"]).alias("product_id"),
        casts.to_decimal(txt["amount"], 12, 2).alias("amount"),
        txt["payment_channel"].alias("payment_channel"),
        casts.to_int(txt["is_fraud"]).alias("is_fraud"),
        txt["event_type"].alias("event_type"),
        txt["source_batch_id"].alias("source_batch_id"),
        file_stem(F.col(file_col)).alias("_file_batch"),
    )
    purchase = F.col("event_type") == "purchase"
    control = F.col("event_type") == "control"
    rules = [
        (~F.coalesce(F.col("_is_obj"), F.lit(False)), "INVALID_JSON"),
        (F.col("event_id").isNull() | (F.trim(F.col("event_id")) == ""), "INVALID_EVENT_ID"),
        (F.col("event_ts").isNull(), "INVALID_EVENT_TS"),
        (F.col("customer_id").isNull(), "INVALID_CUSTOMER_ID"),
        (F.col("product_id").isNull(), "INVALID_PRODUCT_ID"),
        (~F.coalesce(purchase | control, F.lit(False)), "INVALID_EVENT_TYPE"),
        (F.col("amount").isNull() | (F.col("amount") < 0) | (purchase & (F.col("amount") == 0))
         | (control & (F.col("amount") != 0)), "INVALID_AMOUNT"),
        (F.col("payment_channel").isNull()
         | (purchase & ~F.col("payment_channel").isin(PURCHASE_CHANNELS))
         | (control & (F.col("payment_channel") != "control")), "INVALID_PAYMENT_CHANNEL"),
        (F.col("is_fraud").isNull() | ~F.col("is_fraud").isin(0, 1) | (control & (F.col("is_fraud") == 1)),
         "INVALID_FRAUD_FLAG"),
        (F.col("source_batch_id").isNull() | (F.col("source_batch_id") != F.col("_file_batch")),
         "SOURCE_BATCH_MISMATCH"),
    ]
    reason = F.when(rules[0][0], F.lit(rules[0][1]))
    for cond, name in rules[1:]:
        reason = reason.when(cond, F.lit(name))
    return typed.withColumn("_pre_reason", reason).drop("_is_obj", "_file_batch")


def classify_events(lines: DataFrame, customers: DataFrame, products: DataFrame,
                    raw: str = "raw_json", file_col: str = "source_file") -> DataFrame:
    """Typed, validated and enriched events; the raw line and its lineage are kept.

    Country and category come from stream-static left joins against the
    Silver dimensions, so past output never needs recomputing when the
    dimensions change.
    """
    parsed = parse_event_lines(lines, raw, file_col)
    cust = customers.select(F.col("customer_id").alias("_c"), F.col("country"))
    prod = products.select(F.col("product_id").alias("_p"), F.col("category"))
    j = (parsed.join(cust, parsed["customer_id"] == cust["_c"], "left")
               .join(prod, parsed["product_id"] == prod["_p"], "left"))
    reason = (F.when(F.col("_pre_reason").isNotNull(), F.col("_pre_reason"))
               .when(F.col("_c").isNull(), "UNKNOWN_CUSTOMER")
               .when(F.col("_p").isNull(), "UNKNOWN_PRODUCT"))
    return j.withColumn("quality_reason", reason).drop("_pre_reason", "_c", "_p")


# --- Event-time operators (static or streaming input) ---------------------------

def with_event_time(valid: DataFrame, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Keep the first row of each event id, with a watermark that follows all valid rows, repeats included.

    The watermark is declared before repeats are dropped, so they move it, and again after, for the windows; runs take
    the later of the two (see :func:`run_available`).  In between the time is a plain value: otherwise rows behind the
    watermark would be dropped whose windows are still open.
    """
    seen = valid.withWatermark("event_ts", delay).withColumn("event_ts", F.timestamp_micros(F.unix_micros("event_ts")))
    return seen.dropDuplicates(["event_id"]).withWatermark("event_ts", delay)


def purchases(df: DataFrame) -> DataFrame:
    """Purchases only (for stateless stages; windowed stages count purchases inside the aggregate)."""
    return df.where(F.col("event_type") == "purchase")


def _is_purchase() -> Column:
    return F.col("event_type") == "purchase"


def _purchase_aggs() -> list[Column]:
    """Purchase count and amount; control events flow through the aggregate but add nothing.

    Control events must reach the watermark, and a row filter placed after
    ``withWatermark`` would be pushed below it by the optimizer, so controls
    are excluded by the aggregate and purchase-free groups dropped after it.
    """
    return [F.count_if(_is_purchase()).alias("purchases"),
            F.sum(F.when(_is_purchase(), F.col("amount"))).alias("amount")]


def tumbling_sales(valid: DataFrame, size: str = "5 minutes", keys: tuple[str, ...] = ("payment_channel",),
                   delay: str = WATERMARK_DELAY) -> DataFrame:
    """Purchases and amount per fixed window and key, each window emitted once when closed."""
    p = with_event_time(valid, delay)
    agg = p.groupBy(F.window("event_ts", size).alias("w"), *keys).agg(*_purchase_aggs())
    return agg.where(F.col("purchases") > 0).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *keys, "purchases", "amount")


def tumbling_revisions(valid: DataFrame, size: str = "5 minutes", delay: str = WATERMARK_DELAY) -> DataFrame:
    """The windows of :func:`tumbling_sales` for update mode, each revision with the arrival that caused it."""
    cause = F.max(F.when(_is_purchase(), F.col("arrival"))).alias("arrival")
    agg = (with_event_time(valid, delay).groupBy(F.window("event_ts", size).alias("w"), "payment_channel")
           .agg(cause, *_purchase_aggs()))
    return agg.where(F.col("purchases") > 0).select(
        "arrival", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "payment_channel",
        "purchases", "amount")


def hopping_sales(valid: DataFrame, size: str = "10 minutes", slide: str = "5 minutes",
                  delay: str = WATERMARK_DELAY) -> DataFrame:
    """Purchases and amount in overlapping windows, all channels together."""
    p = with_event_time(valid, delay)
    agg = p.groupBy(F.window("event_ts", size, slide).alias("w")).agg(*_purchase_aggs())
    return agg.where(F.col("purchases") > 0).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "purchases", "amount")


def purchase_sessions(valid: DataFrame, key: str = "customer_id", gap: str = "5 minutes",
                      delay: str = WATERMARK_DELAY) -> DataFrame:
    """Per-key sessions closed by ``gap`` of inactivity; control events get no key and are dropped."""
    p = with_event_time(valid, delay).withColumn("_key", F.when(_is_purchase(), F.col(key)))
    agg = p.groupBy("_key", F.session_window("event_ts", gap).alias("s")).agg(*_purchase_aggs())
    return agg.where(F.col("purchases") > 0).select(
        F.col("_key").alias(key), F.col("s.start").alias("session_start"), F.col("s.end").alias("session_end"),
        "purchases", "amount")


def dedup_within_watermark(valid: DataFrame, key: str = "event_id", delay: str = WATERMARK_DELAY) -> DataFrame:
    """Drop repeated ids while their first copy is within the watermark delay; state stays bounded."""
    return purchases(valid.withWatermark("event_ts", delay).dropDuplicatesWithinWatermark([key]))


# --- Sinks ------------------------------------------------------------------------

def insert_if_absent(target: str, key: str, order: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` writer that appends only keys the target lacks.

    Within a micro-batch the row with the smallest ``order`` wins.  Replaying a
    batch (after a failure or with a lost checkpoint) adds nothing, because
    the anti-join sees the rows already written.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        first = batch.groupBy(key).agg(F.min(F.struct(order, *[c for c in batch.columns if c not in (key, order)]))
                                       .alias("_r")).select(key, "_r.*").select(*batch.columns)
        try:
            existing = spark.read.parquet(target).select(key)
            new = first.join(existing, key, "left_anti")
        except Exception as err:
            if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
                raise
            new = first
        new.write.mode("append").parquet(target)
    return write


def append_to(target: str, tag: str | None = None) -> Callable[[DataFrame, int], None]:
    """A plain ``foreachBatch`` append; with ``tag`` the micro-batch id is added as that column."""
    def write(batch: DataFrame, batch_id: int) -> None:
        out = batch if tag is None else batch.withColumn(tag, F.lit(batch_id).cast("bigint"))
        out.write.mode("append").parquet(target)
    return write


#: Most rows a file of an event log is meant to hold, well under one read split.
LOG_ROWS_PER_FILE = 1_000_000


def files_for(rows_per_arrival: int, rows_per_file: int = LOG_ROWS_PER_FILE) -> int:
    """Files that every arrival gets in an event log whose largest arrival has so many rows."""
    return max(1, -(-rows_per_arrival // rows_per_file))


def append_arrival(log: str, arrival: int, events: DataFrame, files: int, order: str = "line_id") -> None:
    """Append one arrival to the event log as exactly ``files`` files, empty ones included.

    Repeats of an event id share a file, in the given order, so a stream that
    keeps the first of them keeps the earliest line.
    """
    path = f"{log}/a{arrival:06d}"
    events.repartition(files, "event_id").sortWithinPartitions(order).write.mode("overwrite").parquet(path)
    spark = events.sparkSession
    written = len(spark.read.schema(events.schema).parquet(path).inputFiles())
    for _ in range(files - written):
        spark.createDataFrame([], events.schema).write.mode("append").parquet(path)


STATE_ROWS_PER_PARTITION = 200_000


def state_partitions_for(rows_per_batch: int, limit: int) -> int:
    """State partitions sized to the rows one micro-batch brings, at most ``limit``.

    Every micro-batch touches every state partition, so a small stream with
    many partitions pays fixed per-partition costs for nothing, while a large
    one needs enough partitions to spread its state.
    """
    return max(1, min(limit, -(-rows_per_batch // STATE_ROWS_PER_PARTITION)))


@contextmanager
def _conf(spark: SparkSession, key: str, value: str | None) -> Iterator[None]:
    before = spark.conf.get(key, None)
    if value is not None:
        spark.conf.set(key, value)
    try:
        yield
    finally:
        if value is not None:
            if before is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, before)


@contextmanager
def current_batch_watermark(spark: SparkSession) -> Iterator[None]:
    """Decide lateness by the watermark of the running micro-batch.

    With several stateful operators allowed, Spark drops late rows by the
    previous micro-batch's watermark; the platform's rule is that a row is late
    when its window has closed under the watermark in effect for its own
    micro-batch (the largest event time of earlier micro-batches minus the
    delay), which is Spark's single-watermark behaviour.
    """
    key = "spark.sql.streaming.statefulOperator.allowMultiple"
    before = spark.conf.get(key, None)
    spark.conf.set(key, "false")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


#: Micro-batches whose progress a run keeps; Spark's own default of 100 would lose the first ones of a long run.
PROGRESS_KEPT = "1000000"


def run_available(stream: DataFrame, checkpoint: str, sink: str | Callable[[DataFrame, int], None],
                  mode: str = "append", fmt: str = "parquet", state_partitions: int | None = None):
    """Process everything pending, then stop; returns the finished query for its progress.

    ``state_partitions`` fixes the number of state partitions when the
    checkpoint is new (a restarted query keeps the checkpoint's number).
    """
    spark = stream.sparkSession
    parts = None if state_partitions is None else str(state_partitions)
    with (current_batch_watermark(spark), _conf(spark, "spark.sql.streaming.multipleWatermarkPolicy", "max"),
          _conf(spark, "spark.sql.shuffle.partitions", parts),
          _conf(spark, "spark.sql.streaming.numRecentProgressUpdates", PROGRESS_KEPT)):
        return _run(stream, checkpoint, sink, mode, fmt)


def _run(stream: DataFrame, checkpoint: str, sink, mode: str, fmt: str):
    w = stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if callable(sink):
        q = w.foreachBatch(sink).start()
    else:
        q = w.format(fmt).option("path", sink).start()
    q.awaitTermination()
    return q


def progress_rows(spark: SparkSession, query) -> DataFrame:
    """Per micro-batch progress of a finished query as a table."""
    rows = []
    for p in query.recentProgress:
        ops = p.get("stateOperators") or [{}]
        sources = p.get("sources") or [{}]
        rows.append((int(p["batchId"]), int(p.get("numInputRows", 0)),
                     (p.get("eventTime") or {}).get("watermark"),
                     int(sum(o.get("numRowsDroppedByWatermark", 0) for o in ops)),
                     str(sources[0].get("endOffset")), int((p.get("sink") or {}).get("numOutputRows", -1))))
    df = spark.createDataFrame(rows, "batch_id bigint, input_rows bigint, watermark string, dropped_late bigint, "
                                     "end_offset string, rows_added bigint")
    return df.withColumn("watermark", F.to_timestamp("watermark", "yyyy-MM-dd'T'HH:mm:ss.SSSX"))
