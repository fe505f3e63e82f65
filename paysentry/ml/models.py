"""Training, run records, the model registry and batch scoring.

A model is saved as a folder holding the fitted model and its
preprocessing (means, deviations and category values as JSON), so scoring
after a reload applies exactly the training-time transformation.  Runs and
registry versions are append-only Parquet tables.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field

from pyspark.ml.classification import (GBTClassificationModel, GBTClassifier, LogisticRegression,
                                       LogisticRegressionModel)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paysentry.ml import forest, metrics
from paysentry.ml.features import FEATURE_SETS, Preprocessor, fit_preprocessor
from paysentry.session import new_run_dir
from paysentry.sources.landing import write_table

MODEL_TYPES = {"logistic_regression": ["C"], "random_forest": ["trees", "depth"],
               "gradient_boosting": ["rate", "depth", "rounds"]}
DEFAULT_PARAMS = {"logistic_regression": {"C": "1"}, "random_forest": {"trees": "100", "depth": "30"},
                  "gradient_boosting": {"rate": "0.1", "depth": "3", "rounds": "150"}}
MAX_TREE_DEPTH = 30
SEED = 42
EXPERIMENT = "chargeback"

RUN_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()), T.StructField("parent_run_id", T.StringType()),
    T.StructField("experiment", T.StringType()), T.StructField("status", T.StringType()),
    T.StructField("model_type", T.StringType()), T.StructField("feature_set", T.StringType()),
    T.StructField("class_weight", T.StringType()), T.StructField("threshold", T.DoubleType()),
    T.StructField("params", T.MapType(T.StringType(), T.StringType())),
    T.StructField("metrics", T.MapType(T.StringType(), T.DoubleType())),
    T.StructField("data_version", T.StringType()), T.StructField("model_path", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])


@dataclass
class RunConfig:
    model_type: str = "logistic_regression"
    feature_set: str = "full"
    class_weight: str = "none"
    threshold: float = 0.5
    params: dict[str, str] = field(default_factory=dict)

    def validated(self) -> "RunConfig":
        if self.model_type not in MODEL_TYPES:
            raise ValueError(f"unknown model type {self.model_type!r}")
        if self.feature_set not in FEATURE_SETS:
            raise ValueError(f"unknown feature set {self.feature_set!r}")
        if self.class_weight not in ("none", "balanced"):
            raise ValueError(f"unknown class weighting {self.class_weight!r}")
        params = dict(DEFAULT_PARAMS[self.model_type])
        for k, v in self.params.items():
            if k not in MODEL_TYPES[self.model_type]:
                raise ValueError(f"parameter {k!r} does not belong to {self.model_type}")
            params[k] = str(v)
        return RunConfig(self.model_type, self.feature_set, self.class_weight, float(self.threshold), params)


def class_weights(df: DataFrame, label: str = "chargeback") -> DataFrame:
    """Balanced weights n / (2 * n_c) per label value."""
    per = df.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    tot = per.agg(F.sum("rows").alias("_n"))
    return metrics.attach_row(per, tot).select(label, "rows", (F.col("_n") / (2.0 * F.col("rows"))).alias("weight"))


def _estimator(cfg: RunConfig, n_train: int, weighted: bool):
    p = cfg.params
    if cfg.model_type == "logistic_regression":
        c = float(p["C"])
        est = LogisticRegression(regParam=1.0 / (c * n_train), elasticNetParam=0.0, standardization=False,
                                 maxIter=1000, tol=1e-6, fitIntercept=True)
    else:
        est = GBTClassifier(maxIter=int(p["rounds"]), maxDepth=int(p["depth"]), stepSize=float(p["rate"]),
                            seed=SEED, lossType="logistic", subsamplingRate=1.0)
    if weighted:
        est = est.setWeightCol("_w")
    return est.setFeaturesCol("_vec").setLabelCol("_y")


_LOADERS = {"logistic_regression": LogisticRegressionModel, "random_forest": forest.Forest,
            "gradient_boosting": GBTClassificationModel}


@dataclass
class FittedModel:
    model_type: str
    preprocessor: Preprocessor
    model: object

    def score(self, df: DataFrame, keep: list[str] | None = None) -> DataFrame:
        """Chargeback probability of every row; refuses input missing a feature column."""
        missing = [c for c in self.preprocessor.columns if c not in df.columns]
        if missing:
            raise ValueError(f"input lacks feature columns {missing}")
        cols = keep or ["transaction_id"]
        if self.model_type == "random_forest":
            return self.model.score(df.select(*cols, self.preprocessor.features().alias("_features")))
        vec = df.select(*cols, array_to_vector(self.preprocessor.features()).alias("_vec"))
        out = self.model.transform(vec)
        return out.select(*cols, vector_to_array("probability")[1].alias("score"))

    def save(self, path: str) -> None:
        if self.model_type == "random_forest":
            self.model.save(f"{path}/model")
        else:
            self.model.write().overwrite().save(f"{path}/model")
        spark = SparkSession.getActiveSession()
        spark.createDataFrame([(self.model_type, self.preprocessor.to_json())], "model_type string, preprocessing string") \
            .coalesce(1).write.mode("overwrite").json(f"{path}/preprocessing")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "FittedModel":
        meta = spark.read.json(f"{path}/preprocessing").first()
        model = _LOADERS[meta["model_type"]].load(f"{path}/model")
        return FittedModel(meta["model_type"], Preprocessor.from_json(meta["preprocessing"]), model)


def fit(train: DataFrame, cfg: RunConfig, label: str = "chargeback") -> FittedModel:
    """Fit the configured model on labelled training rows."""
    cfg = cfg.validated()
    pre = fit_preprocessor(train, cfg.feature_set)
    labelled = train.where(F.col(label).isNotNull())
    if cfg.model_type == "random_forest":
        return FittedModel(cfg.model_type, pre, _fit_forest(labelled, pre, cfg, label))
    data = labelled.select(array_to_vector(pre.features()).alias("_vec"), F.col(label).cast("double").alias("_y"))
    weighted = cfg.class_weight == "balanced"
    if weighted:
        w = class_weights(labelled, label).select(F.col(label).cast("double").alias("_y"), F.col("weight").alias("_w"))
        data = data.join(F.broadcast(w), "_y")
    n = data.count()
    return FittedModel(cfg.model_type, pre, _estimator(cfg, n, weighted).fit(data))


def _fit_forest(labelled: DataFrame, pre: Preprocessor, cfg: RunConfig, label: str) -> forest.Forest:
    weights = {0: 1.0, 1: 1.0}
    if cfg.class_weight == "balanced":
        weights |= {int(r[label]): r["weight"] for r in class_weights(labelled, label).collect()}
    rows = labelled.select(F.xxhash64(*labelled.columns).alias("_key"), pre.features().alias("_features"),
                           F.col(label).cast("int").alias("_y"))
    return forest.fit(rows, int(cfg.params["trees"]), min(int(cfg.params["depth"]), MAX_TREE_DEPTH), SEED,
                      (weights[0], weights[1]))


def labelled_scores(model: FittedModel, rows: DataFrame, label: str = "chargeback") -> DataFrame:
    """Score and label of every labelled row, stored, as metrics read them several times."""
    scored = model.score(rows.where(F.col(label).isNotNull()), ["transaction_id", label])
    return write_table(scored.select("score", F.col(label).alias("label")), new_run_dir(rows.sparkSession, "labelled-scores"))


def evaluate(model: FittedModel, rows: DataFrame, threshold: float, label: str = "chargeback") -> dict[str, float]:
    """Test metrics of a model on labelled rows, as a small dictionary."""
    scored = labelled_scores(model, rows, label)
    rank = metrics.ranking_metrics(scored).first()
    thr = metrics.threshold_metrics(scored, threshold).first()
    return {"average_precision": rank["average_precision"], "roc_auc": rank["roc_auc"],
            "precision": thr["precision"], "recall": thr["recall"], "f1": thr["f1"],
            "accuracy": thr["accuracy"], "alerts": float(thr["alerts"])}


def data_version(df: DataFrame) -> str:
    """Content fingerprint of a table: row count and an order-free hash sum."""
    row = df.agg(F.count(F.lit(1)).alias("n"),
                 F.sum(F.pmod(F.xxhash64(*df.columns), F.lit(2147483647))).alias("h")).first()
    return f"rows={row['n']};hash={row['h']}"


def train_and_record(spark: SparkSession, features: DataFrame, cfg: RunConfig, runs_table: str, models_dir: str,
                     parent_run_id: str | None = None, train_metrics: bool = False,
                     version: str | None = None) -> dict:
    """Fit, evaluate on test, save the model and append the run to the runs table."""
    cfg = cfg.validated()
    train, test = (features.where(F.col("split") == split) for split in ("train", "test"))
    model = fit(train, cfg)
    m = evaluate(model, test, cfg.threshold)
    if train_metrics:
        m["train_average_precision"] = metrics.ranking_metrics(labelled_scores(model, train)).first()["average_precision"]
    run_id = uuid.uuid4().hex
    path = f"{models_dir}/{run_id}"
    model.save(path)
    row = (run_id, parent_run_id, EXPERIMENT, "FINISHED", cfg.model_type, cfg.feature_set, cfg.class_weight,
           cfg.threshold, cfg.params, {k: (None if v is None else float(v)) for k, v in m.items()},
           version or data_version(features), path)
    spark.createDataFrame([row], T.StructType(RUN_SCHEMA.fields[:-1])) \
        .withColumn("created_at", F.current_timestamp()).write.mode("append").parquet(runs_table)
    return {"run_id": run_id, "metrics": m, "model_path": path, "config": cfg}


def record_parent(spark: SparkSession, runs_table: str, param: str, values: list[str]) -> str:
    run_id = uuid.uuid4().hex
    row = (run_id, None, EXPERIMENT, "FINISHED", "sweep", None, None, None,
           {"param": param, "values": json.dumps(values)}, {}, None, None)
    spark.createDataFrame([row], T.StructType(RUN_SCHEMA.fields[:-1])) \
        .withColumn("created_at", F.current_timestamp()).write.mode("append").parquet(runs_table)
    return run_id


RANK_METRICS = ["average_precision", "roc_auc", "recall", "f1"]


def rank_runs(runs: DataFrame) -> DataFrame:
    """Finished model runs ranked by test average precision, with train-test gap and best-for metrics."""
    r = runs.where((F.col("experiment") == EXPERIMENT) & (F.col("status") == "FINISHED")
                   & F.col("model_type").isin(list(MODEL_TYPES)))
    r = r.select("run_id", "created_at", F.col("metrics")["average_precision"].alias("test_ap"),
                 F.col("metrics")["train_average_precision"].alias("train_ap"),
                 *[F.col("metrics")[m].alias(f"m_{m}") for m in RANK_METRICS])
    order = [F.col("created_at").asc(), F.col("run_id").asc()]
    ranked = r.withColumn("rank", F.row_number().over(Window.orderBy(F.col("test_ap").desc_nulls_last(), *order)))
    best = []
    for m in RANK_METRICS:
        w = Window.orderBy(F.col(f"m_{m}").desc_nulls_last(), *order)
        ranked = ranked.withColumn(f"_b_{m}", F.row_number().over(w) == 1)
        best.append(F.when(F.col(f"_b_{m}"), F.lit(m)))
    best_for = F.array_sort(F.filter(F.array(*best), lambda x: x.isNotNull()))
    return ranked.select("run_id", "test_ap", "train_ap", (F.col("train_ap") - F.col("test_ap")).alias("gap"),
                         F.col("rank").cast("int"), best_for.alias("best_for"))


REGISTRY_SCHEMA = "model_name string, version int, run_id string, alias string, registered_at timestamp"


def promote(spark: SparkSession, registry: str, model_name: str, run_id: str, alias: str | None = "champion") -> None:
    """Append a new version for ``run_id``; the alias, if one is given, then resolves to that newest version."""
    try:
        current = spark.read.parquet(registry).where(F.col("model_name") == model_name)
        latest = current.agg(F.max("version")).first()[0] or 0
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        latest = 0
    spark.createDataFrame([(model_name, latest + 1, run_id, alias)],
                          "model_name string, version int, run_id string, alias_set string") \
        .withColumn("registered_at", F.current_timestamp()) \
        .write.mode("append").parquet(registry)


def registry_view(spark: SparkSession, registry: str) -> DataFrame:
    """Registry versions with the alias shown on the newest version that set it."""
    reg = spark.read.parquet(registry)
    w = Window.partitionBy("model_name", "alias_set").orderBy(F.col("version").desc())
    return reg.select("model_name", "version", "run_id",
                      F.when(F.row_number().over(w) == 1, F.col("alias_set")).alias("alias"), "registered_at")
