"""Key-value view of customers: JSON profiles, lookups, and shard placement by hashing.

Shard placement never collects keys: modulo placement is a column expression,
and consistent-hash placement is an equi-join on a coarse hash bucket against
the ring's segments, whose size is fixed by the node and virtual-node counts,
not by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paysentry.functions.casts import md5_u32

PROFILE_SCHEMA = T.StructType([
    T.StructField("country", T.StringType()),
    T.StructField("segment", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("tx_count", T.LongType()),
    T.StructField("total_amount", T.DoubleType()),
    T.StructField("fraud_transactions", T.LongType()),
    T.StructField("last_device", T.StringType()),
    T.StructField("last_seen", T.StringType()),
])

# Hash space is 32 bits; ring lookups join on the top BUCKET_BITS of it.
HASH_BITS = 32
BUCKET_BITS = 12


def kv_profiles(customers: DataFrame, tx: DataFrame, prefix: str = "customer:") -> DataFrame:
    """One JSON profile per customer; NULL fields are left out of the object."""
    stats = tx.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("tx_count"),
        F.round(F.sum("amount"), 2).cast("double").alias("total_amount"),
        F.sum("is_fraud").cast("bigint").alias("fraud_transactions"),
        F.max(F.struct("event_ts", "device_id")).alias("_last"))
    joined = customers.join(stats, "customer_id", "left")
    value = F.to_json(F.struct(
        "country", "segment", "email",
        F.coalesce(F.col("tx_count"), F.lit(0)).alias("tx_count"),
        "total_amount", "fraud_transactions",
        F.col("_last.device_id").alias("last_device"),
        F.date_format(F.col("_last.event_ts"), "yyyy-MM-dd HH:mm:ss").alias("last_seen")))
    return joined.select(F.concat(F.lit(prefix), F.col("customer_id").cast("string")).alias("key"),
                         value.alias("value"))


def kv_get(store: DataFrame, keys: DataFrame) -> DataFrame:
    """Look up a table of keys; absent keys give found = false and a NULL value."""
    req = keys.select("key").distinct()
    return (req.join(store.select("key", F.col("value").alias("_v")), "key", "left")
               .select("key", F.col("_v").isNotNull().alias("found"), F.col("_v").alias("value")))


def kv_filter_by_value(store: DataFrame, predicate, schema: T.StructType = PROFILE_SCHEMA) -> DataFrame:
    """Parse every value with ``schema`` and keep rows matching ``predicate`` on field ``p``."""
    parsed = store.select("key", F.from_json("value", schema).alias("p"))
    return parsed.where(predicate)


def shard_modulo(df: DataFrame, key: str, n: int) -> DataFrame:
    """Shard = first 32 bits of MD5(key) modulo ``n``."""
    h = md5_u32(F.col(key))
    return df.select(key, h.alias("hash"), F.pmod(h, F.lit(n)).cast("int").alias("shard"))


def ring_points(spark: SparkSession, configs: Sequence[tuple[int, int]]) -> DataFrame:
    """Ring points h('<node>#<i>') for every (nodes, vnodes) configuration.

    Equal points keep the lowest node number.  Size is the sum of
    nodes * vnodes over the configurations, independent of the data.
    """
    parts = None
    for cfg_id, (nodes, vnodes) in enumerate(configs):
        pts = (spark.range(nodes * vnodes)
                    .select(F.lit(cfg_id).alias("cfg"),
                            (F.col("id") / vnodes).cast("int").alias("node"),
                            (F.col("id") % vnodes).cast("int").alias("vn")))
        parts = pts if parts is None else parts.unionByName(pts)
    pts = parts.withColumn("point", md5_u32(F.concat(F.col("node").cast("string"), F.lit("#"),
                                                     F.col("vn").cast("string"))))
    return pts.groupBy("cfg", "point").agg(F.min("node").alias("node"))


def ring_segments(points: DataFrame) -> DataFrame:
    """Half-open hash intervals [lo, hi) owned by each ring point, bucketed for an equi-join.

    A key hashes into the segment whose upper end is the first point strictly
    above it; keys at or above the last point wrap to the first point.
    """
    w = Window.partitionBy("cfg").orderBy("point")
    seg = points.select("cfg", "node", "point",
                        F.lag("point").over(w).alias("prev"),
                        F.first("node").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
                        .alias("first_node"),
                        F.max("point").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
                        .alias("last_point"))
    body = seg.select("cfg", "node", F.coalesce("prev", F.lit(0)).alias("lo"), F.col("point").alias("hi"))
    wrap = (seg.where(F.col("prev").isNull())
               .select("cfg", F.col("first_node").alias("node"), F.col("last_point").alias("lo"),
                       F.lit(2 ** HASH_BITS).cast("bigint").alias("hi")))
    segs = body.unionByName(wrap).where(F.col("lo") < F.col("hi"))
    shift = HASH_BITS - BUCKET_BITS
    return segs.select("*", F.explode(F.sequence(F.shiftright(F.col("lo"), shift),
                                                 F.shiftright(F.col("hi") - 1, shift))).alias("bucket"))


def assign_ring(keys: DataFrame, hash_col: str, segments: DataFrame) -> DataFrame:
    """Ring node of each (key, configuration): an equi-join on bucket, then the interval test."""
    shift = HASH_BITS - BUCKET_BITS
    k = keys.withColumn("bucket", F.shiftright(F.col(hash_col), shift))
    j = k.join(F.broadcast(segments), "bucket")
    return j.where((F.col(hash_col) >= F.col("lo")) & (F.col(hash_col) < F.col("hi"))).drop("bucket", "lo", "hi")
