"""Types of landed text, order items from raw files, repaired payments, and models that score streams or replace others."""

import re
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from paysentry.operators import schema
from paysentry.plans import context, ingest, models, views
from paysentry.sources import landing


def _type_of(text):
    if re.fullmatch(r"[+-]?[0-9]+", text) and -2 ** 63 <= int(text) < 2 ** 63:
        return 0
    if re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", text):
        return 1
    for kind, form in ((2, "%Y-%m-%d"), (3, "%Y-%m-%d %H:%M:%S")):
        try:
            if datetime.strptime(text, form).strftime(form) == text:
                return kind
        except ValueError:
            pass
    return 4


def test_types_from_all_values(spark, tmp_path):
    columns = {
        "whole": ["12", "-7", "+3", None, "007"] * 20, "huge": ["1", "99999999999999999999"] * 50,
        "money": ["1.50", "3", "-2.25", "4.", ".5"][:3] * 33 + ["1,234.50"], "day": ["2024-02-29"] * 96 + ["2024-02-30"] * 4,
        "moment": ["2024-05-01 10:00:00"] * 94 + ["2024-05-01"] * 6, "empty": [""] * 4 + ["5"] * 96,
        "spaced": [" 5"] * 6 + ["5"] * 94, "nothing": [None] * 100, "lines": ["5\n"] * 100}
    rows = list(zip(*columns.values()))
    spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns)).write.options(
        **landing.CSV_TEXT_OPTIONS).csv(f"{tmp_path}/in")
    found = {r.column_name: r for r in ingest.infer_csv_types(spark, {"made": f"{tmp_path}/in"}, f"{tmp_path}/out").collect()}
    kinds = ["integer", "decimal", "date", "timestamp", "string"]
    table = spark.read.parquet(f"{tmp_path}/out/made")
    for name, values in columns.items():
        types = [_type_of(v) for v in values if v is not None]
        fits = [sum(t == kind or (kind, t) == (1, 0) for t in types) for kind in range(4)]
        suggested = next((k for k in range(4) if types and fits[k] >= 0.95 * len(types)), 4)
        inferred = next((k for k in range(4) if types and fits[k] == len(types)), 4)
        blockers = len(types) - fits[suggested] if suggested < 4 else 0
        assert tuple(found[name])[2:] == (len(types), kinds[inferred], kinds[suggested], blockers), name
        assert table.where(F.col(name).isNotNull()).count() == len(types) - blockers, name


def test_order_items_keep_their_places(spark, data_root, tmp_path):
    data_dir = f"{data_root}/odd"
    docs = spark.read.parquet(f"{data_dir}/order_docs.parquet")
    docs.select(F.concat_ws("\t", F.col("line_id").cast("string"), "raw_json")).write.text(f"{tmp_path}/in")
    items = ingest.load_order_items(spark, f"{tmp_path}/in", context.products(spark, data_dir), f"{tmp_path}/out")
    orders = {r.order_id: r for r in views.order_latest_versions(spark, data_dir).collect()}
    assert spark.read.parquet(f"{tmp_path}/out/orders").count() == len(orders)
    per_order = {}
    for r in items.collect():
        per_order.setdefault(r.order_id, []).append(r)
    assert per_order and all(sorted(r.position for r in rows) == list(range(1, len(rows) + 1)) for rows in per_order.values())
    for order, rows in per_order.items():
        assert abs(sum(r.line_total or 0 for r in rows) - orders[order].items_total) <= Decimal("0.01") * len(rows)


@pytest.mark.parametrize("folder", ["sf0.001"])
def test_alias_goes_to_the_better_model(spark, data_root, folder):
    rows = {r.role: r for r in models.retrain_challenger(spark, f"{data_root}/{folder}").collect()}
    old, new = rows["champion"], rows["challenger"]
    assert new.model_version == old.model_version + 1 and new.trained_rows > old.trained_rows
    better = None not in (old.average_precision, new.average_precision) and new.average_precision > old.average_precision
    assert (old.holds_alias, new.holds_alias) == (not better, better)
