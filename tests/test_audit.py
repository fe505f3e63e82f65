"""The audit of batch runs: a rerun must find the same metrics."""

import pytest

from paysentry.plans.batch import ValidationFailed, append_audit

METRICS = "silver_rows bigint, quarantine_rows bigint, gold_rows bigint, gold_total_amount bigint"


def test_rerun_that_changes_metrics_fails(spark, tmp_path):
    audit = str(tmp_path / "audit")
    run = lambda order, batch, *found: append_audit(
        spark, audit, "run_id", batch, spark.createDataFrame([found], METRICS), order)
    run(0, "batch_001", 10, 2, 5, 900)
    run(1, "batch_002", 12, 2, 6, 990)
    run(2, "batch_002", 12, 2, 6, 990)
    with pytest.raises(ValidationFailed, match="rerun changed"):
        run(3, "batch_002", 12, 2, 6, 991)
    assert spark.read.parquet(audit).count() == 3
