"""Proportional stratified interleaving: equal shards that each hold the corpus's source mixture."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentry.llm.common import running_total, seeded_position, stored
from paysentry.sources.tables import read_table

SHARDS = 40


def interleave_shards(docs: DataFrame, num_shards: int = SHARDS, seed: int = 17) -> DataFrame:
    """Deal ``docs`` (doc_id, text, source) into shards whose row counts differ by at most one.

    Rows of each source are shuffled by a seeded hash and ranked; a row's
    fractional rank is (rank - 1/2) / rows of its source.  Sorting all rows by
    it spreads every source evenly, so equal contiguous cuts all match the
    overall mixture to within a row or so per source.

    Returns doc_id, source, size (UTF-8 bytes plus 16), text_crc32, shard, slot
    (gapless from 0 in each shard).  A null text counts as empty, null sources
    form a source of their own, repeated rows are all placed, an empty table
    gives no rows, and other input columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id", "source",
        F.concat(F.when(F.col("source").isNull(), "none").otherwise("="), F.coalesce("source", F.lit("")))
        .alias("stratum"),
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"))
    rows = stored(rows.withColumn("order", seeded_position(seed, "doc_id", "text_crc32")), "shard-rows")
    ties = ["doc_id", "text_crc32", "size"]
    sizes = rows.groupBy("stratum").agg(F.count("*").alias("stratum_rows"))
    ranked = running_total(rows, ["stratum"], "order", F.lit(1), ties, "rank").join(sizes, "stratum")
    ranked = stored(ranked.withColumn("fraction", (F.col("rank") - 0.5) / F.col("stratum_rows")), "shard-ranks")
    total = max(1, ranked.count())
    placed = running_total(ranked, [], "fraction", F.lit(1), ["stratum", "rank", *ties], "nth")
    placed = (placed.withColumn("at", F.col("nth") - 1)
              .withColumn("shard", F.expr(f"at * {num_shards} div {total}")))
    shard_start = F.expr(f"(shard * {total} + {num_shards - 1}) div {num_shards}")
    return placed.select("doc_id", "source", "size", "text_crc32", F.col("shard").cast("int"),
                         (F.col("at") - shard_start).alias("slot"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's training shard and its place there."""
    placed = interleave_shards(read_table(spark, data_dir, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "source")
