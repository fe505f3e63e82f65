"""Each payment version's place among those of its key, found in one pass over the payments."""

from pyspark.sql import functions as F

from paysentry.operators import quality, silver


def _classified(spark):
    def row(tid, amount, batch, updated):
        return (tid, "1", "5", "2026-03-01 10:00:00", amount, "card", "d1", "0", batch, updated, "2026-03-09 00:00:00")
    rows = [row("7", "10", None, None), row("7", "10", None, None),         # delivered twice
            row("7", "12", "batch_001", "2026-03-02 10:00:00"),             # corrected
            row("7", "-1", "batch_002", "2026-03-03 10:00:00"),             # newest, but not valid
            row("8", "20", "batch_001", "2026-03-05 10:00:00"),
            row("8", "21", "batch_002", "2026-03-04 10:00:00"),             # arrives late, is older
            row("9", "30", "batch_001", "2026-03-05 10:00:00"),
            row("9", "31", "batch_002", "2026-03-05 10:00:00"),             # as new as the version held: changes nothing
            row(None, "40", "batch_001", "2026-03-05 10:00:00")]
    raw = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in [*quality.RAW_FIELDS, "ingested_at"]))
    raw = raw.withColumn("ingested_at", F.to_timestamp("ingested_at"))
    customers, products = (spark.createDataFrame([(n,)], f"{name} bigint") for n, name in ((1, "customer_id"), (5, "product_id")))
    return quality.classify_payments(raw, customers, products)


def test_versions_are_ranked_and_silver_holds_the_right_one(spark):
    got = {(r.transaction_id, r.amount): (r.version_rank, r.versions, r.was_newest, r.is_current)
           for r in silver.rank_versions(_classified(spark)).collect()}
    assert got == {("7", "10"): (3, 3, True, False), ("7", "12"): (2, 3, True, True), ("7", "-1"): (1, 3, True, False),
                   ("8", "20"): (1, 2, True, True), ("8", "21"): (2, 2, False, False),
                   ("9", "30"): (2, 2, True, True), ("9", "31"): (1, 2, True, False), (None, "40"): (1, 1, True, False)}


def test_payments_move_twice_at_most(spark):
    """Once to drop repeated rows and once to bring the versions of a key together."""
    tx, _ = silver.replay_batches(_classified(spark))
    plan = tx._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2
    assert "SortAggregate" not in plan
