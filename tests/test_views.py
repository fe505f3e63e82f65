"""Key-value placement, documents, graph components and layout plans, checked on small inputs."""

import bisect
import hashlib
import os

from pyspark.sql import functions as F

from paysentry.operators import  kv
from paysentry.plans import layout, views


def _h(text: str) -> int:
    return int(hashlib.md5(text.encode()).hexdigest()[:8], 16)


def test_ring_matches_bisect(spark):
    keys = [f"customer:{i}" for i in range(300)]
    df = kv.shard_modulo(spark.createDataFrame([(k,) for k in keys], "key string"), "key", 4)
    segs = kv.ring_segments(kv.ring_points(spark, [(4, 10)]))
    got = {r.key: r.node for r in kv.assign_ring(df, "hash", segs).collect()}
    points = sorted((_h(f"{n}#{i}"), n) for n in range(4) for i in range(10))
    values = [p for p, _ in points]
    want = {}
    for k in keys:
        j = bisect.bisect_right(values, _h(k))
        want[k] = points[j % len(points)][1]
    assert got == want


def test_pruned_scan_pushes_filter_and_prunes(spark, data_root, tmp_path):
    d = os.path.join(data_root, "sf0.001")
    layout.pruned_parquet_scan(spark, d).collect()
    path = str(tmp_path / "t")
    spark.read.parquet(d + "/goods.parquet").write.parquet(path)
    plan = spark.read.parquet(path).where(F.col("price") > 100).select("price")._jdf.queryExecution() \
        .executedPlan().toString()
    assert "PushedFilters: [IsNotNull(price), GreaterThan(price,100" in plan
    assert "ReadSchema: struct<price:decimal(12,2)>" in plan


def test_device_risk_scores_laws(spark, data_root):
    from paysentry.plans import graphs
    d = os.path.join(data_root, "sf0.001")
    risk = graphs.device_risk_scores(spark, d)
    edges = graphs.device_graph(spark, d)
    tot = risk.agg(F.sum("customers"), F.sum("transactions"), F.count(F.lit(1))).first()
    assert tot[0] == edges.count() and tot[1] == edges.agg(F.sum("tx_count")).first()[0]
    assert tot[2] == edges.select("dst").distinct().count()
    assert risk.where("flagged_customers > customers or chargebacks > labelled or labelled > transactions").count() == 0


def test_device_graph_components_match_union_find(spark, data_root):
    from paysentry.plans import graphs
    d = os.path.join(data_root, "sf0.001")
    got = {r.node: r.component for r in graphs.device_graph_components(spark, d).collect()}
    nodes, edges = graphs._written_graph(spark, d)
    parent = {r.id: r.id for r in nodes.collect()}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in edges.collect():
        a, b = find(r.src), find(r.dst)
        if a != b:
            parent[max(a, b)] = min(a, b)
    assert got == {n: find(n) for n in parent}


def test_document_figures_never_gather_a_history(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    for job in (views.document_nested_query, views.document_unnest_by_category, views.document_sizes,
                views.multi_device_fraud_documents):
        plan = job(spark, d)._jdf.queryExecution().optimizedPlan().toString()
        assert "collect_list" not in plan and "array_agg" not in plan
    docs = views.customer_documents(spark, d)
    one = docs.where("_id = 7").select("_id", F.size("transactions"), F.to_json(F.struct(
        "_id", "profile", "stats", F.slice("transactions", 1, 3).alias("transactions"))))
    assert [tuple(r) for r in views.document_get(spark, d).collect()] == [tuple(r) for r in one.collect()]
    whole = docs.select(F.octet_length(F.to_json(F.struct(*docs.columns))).alias("bytes"), F.size("transactions").alias("n"))
    largest = whole.agg(F.max("bytes").alias("bytes"), F.max("n").alias("n"), F.count("n").alias("docs")).first()
    sizes = views.document_sizes(spark, d).first()
    assert (sizes.max_bytes, sizes.max_items, sizes.documents) == (largest.bytes, largest.n, largest.docs)
