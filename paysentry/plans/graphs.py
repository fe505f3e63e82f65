"""Jobs over the customer-device graph built from Silver purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentry.operators import analytics, graph
from paysentry.plans import context as ctx
from paysentry.session import new_run_dir


def _graph(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return graph.build_graph(ctx.transactions(spark, data_dir), ctx.customers(spark, data_dir), 3)


def _written_graph(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Node and edge tables written once per application and data folder, then read back."""
    return ctx.cached(spark, data_dir, "graph_nodes", lambda: _graph(spark, data_dir)[0]), \
        ctx.cached(spark, data_dir, "graph_edges", lambda: _graph(spark, data_dir)[1])


def device_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the node and edge tables; return the edges."""
    nodes, edges = _graph(spark, data_dir)
    out = new_run_dir(spark, "device_graph")
    nodes.write.mode("overwrite").parquet(f"{out}/nodes")
    edges.write.mode("overwrite").parquet(f"{out}/edges")
    return spark.read.parquet(f"{out}/edges")


def graph_degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.degree_distribution(_written_graph(spark, data_dir)[1])


def shared_device_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    nodes, edges = _written_graph(spark, data_dir)
    return graph.two_hop_neighbors(nodes, edges)


def four_hop_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    nodes, edges = _written_graph(spark, data_dir)
    return graph.four_hop_neighbors(nodes, edges)


def exposure_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    nodes, edges = _written_graph(spark, data_dir)
    return graph.exposure_lift(nodes, graph.two_hop_neighbors(nodes, edges))


def _components(spark: SparkSession, data_dir: str) -> DataFrame:
    def build() -> DataFrame:
        nodes, edges = _written_graph(spark, data_dir)
        work = new_run_dir(spark, "components")
        labels, history = graph.connected_components(spark, nodes, edges, work, 50)
        spark.createDataFrame(history, "round int, changed_labels bigint") \
            .write.mode("overwrite").parquet(f"{work}/rounds")
        return labels
    return ctx.cached(spark, data_dir, "graph_components", build)


def device_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return _components(spark, data_dir).select("node", "component")


def _component_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    nodes, _ = _written_graph(spark, data_dir)
    sizes = graph.component_sizes(nodes, _components(spark, data_dir))
    return analytics.distributed_rank(sizes, [F.col("nodes").desc(), F.col("component").asc()])


def component_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return _component_sizes(spark, data_dir).select("component", "nodes", "customers", "devices", "rank")


def largest_component_subgraph(spark: SparkSession, data_dir: str) -> DataFrame:
    _, edges = _written_graph(spark, data_dir)
    top = _component_sizes(spark, data_dir).where(F.col("rank") == 1).select("component")
    members = _components(spark, data_dir).join(top, "component", "left_semi").select(F.col("node").alias("src"))
    return edges.join(members, "src", "left_semi").select("src", "dst", "tx_count")


def graph_edge_cut(spark: SparkSession, data_dir: str) -> DataFrame:
    _, edges = _written_graph(spark, data_dir)
    return graph.edge_cut(edges, _components(spark, data_dir), 4)


def device_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device: customers using it, share of them flagged, purchases and the chargeback rate of its labelled ones.

    Devices shared by flagged customers or with a high chargeback rate are the
    ones fraud analysts review first; the same figures feed the device features
    of the chargeback model.
    """
    from paysentry.ml.features import current_labels
    nodes, edges = _written_graph(spark, data_dir)
    flags = nodes.where(F.col("label") == "Customer").select(F.col("id").alias("src"), "flagged")
    per_device = (edges.join(flags, "src", "left")
                       .groupBy(F.col("dst").alias("device"))
                       .agg(F.count(F.lit(1)).alias("customers"),
                            F.count_if(F.coalesce(F.col("flagged"), F.lit(False))).alias("flagged_customers"),
                            F.sum("tx_count").alias("transactions")))
    labels = current_labels(ctx.table(spark, data_dir, "chargeback_labels"))
    labelled = (ctx.transactions(spark, data_dir).where(F.col("device_id").isNotNull())
                .join(labels, "transaction_id")
                .groupBy(F.concat(F.lit("d:"), F.col("device_id")).alias("device"))
                .agg(F.count(F.lit(1)).alias("labelled"), F.sum("chargeback").cast("bigint").alias("chargebacks")))
    return (per_device.join(labelled, "device", "left")
                      .select("device", "customers", "flagged_customers",
                              (F.col("flagged_customers") / F.col("customers")).alias("flagged_share"),
                              "transactions", F.coalesce("labelled", F.lit(0)).alias("labelled"),
                              F.coalesce("chargebacks", F.lit(0)).alias("chargebacks"),
                              F.try_divide(F.col("chargebacks").cast("double"), F.col("labelled").cast("double"))
                              .alias("chargeback_rate")))
