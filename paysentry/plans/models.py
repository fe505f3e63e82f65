"""Chargeback model jobs: features, labels, training, evaluation, registry, scoring and monitoring."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentry.functions.casts import md5_u32
from paysentry.ml import features as feat
from paysentry.ml import metrics, models
from paysentry.operators.analytics import distributed_rank
from paysentry.plans import context as ctx
from paysentry.plans import streams
from paysentry.session import new_run_dir
from paysentry.sources.landing import write_table
from paysentry.streaming.jobs import score_stream

SWEEP_C = ["0.01", "0.1", "1", "10"]
MODEL_NAME = "chargeback_model"
PERMUTATION_REPEATS = 3
#: Alerts that can be reviewed per day.
ALERT_CAPACITIES = (10, 100, 1000)

_WORKSPACES: dict[tuple[str, str, str], dict] = {}


def _workspace(spark: SparkSession, data_dir: str) -> dict:
    key = (spark.sparkContext.applicationId, data_dir, ctx.input_state(spark, data_dir))
    if key not in _WORKSPACES:
        root = new_run_dir(spark, "ml")
        _WORKSPACES[key] = {"runs": f"{root}/runs", "models": f"{root}/models", "registry": f"{root}/registry",
                            "predictions": f"{root}/predictions", "done": {}}
    return _WORKSPACES[key]


def ml_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return ctx.cached(spark, data_dir, "ml_features", lambda: feat.build_features(
        ctx.transactions(spark, data_dir), ctx.customers(spark, data_dir), ctx.products(spark, data_dir),
        ctx.table(spark, data_dir, "chargeback_labels")))


def synthetic_chargeback_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.synthetic_label(ml_feature_table(spark, data_dir)).select("transaction_id", "logit", "noise", "label")


def temporal_split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    f = ml_feature_table(spark, data_dir)
    return f.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"), F.count("chargeback").alias("labeled"),
        F.coalesce(F.sum("chargeback"), F.lit(0)).cast("bigint").alias("chargebacks"),
        F.try_divide(F.sum("chargeback").cast("double"), F.count("chargeback").cast("double")).alias("chargeback_rate"),
        F.min("event_ts").alias("first_ts"), F.max("event_ts").alias("last_ts"))


def feature_preprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    f = ml_feature_table(spark, data_dir)
    return feat.preprocess_sets(f, F.col("split") == "train", list(feat.FEATURE_SETS))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    f = ml_feature_table(spark, data_dir).where((F.col("split") == "train") & F.col("chargeback").isNotNull())
    return models.class_weights(f, "chargeback")


def _fitted(spark: SparkSession, data_dir: str, model_type: str, feature_set: str = "full") -> models.FittedModel:
    ws = _workspace(spark, data_dir)
    key = f"model:{model_type}-{feature_set}"
    if key not in ws["done"]:
        f = ml_feature_table(spark, data_dir)
        m = models.fit(f.where(F.col("split") == "train"), models.RunConfig(model_type, feature_set))
        path = f"{ws['models']}/standalone-{model_type}-{feature_set}"
        m.save(path)
        ws["done"][key] = path
    return models.FittedModel.load(spark, ws["done"][key])


def _test_scores(spark: SparkSession, data_dir: str, model_type: str) -> DataFrame:
    test = ml_feature_table(spark, data_dir).where((F.col("split") == "test") & F.col("chargeback").isNotNull())
    return _fitted(spark, data_dir, model_type).score(test)


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    return _test_scores(spark, data_dir, "logistic_regression")


def train_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    return _test_scores(spark, data_dir, "random_forest")


def train_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    return _test_scores(spark, data_dir, "gradient_boosting")


def _synthetic_scored(spark: SparkSession, data_dir: str, split: str = "test") -> DataFrame:
    f = feat.synthetic_label(ml_feature_table(spark, data_dir))
    return (f.where((F.col("split") == split) & F.col("chargeback").isNotNull() & F.col("logit").isNotNull())
             .select("transaction_id", feat.sigmoid(F.col("logit")).alias("score"), F.col("chargeback").alias("label")))


def threshold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.threshold_metrics(_synthetic_scored(spark, data_dir), 0.5)


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.ranking_metrics(_synthetic_scored(spark, data_dir))


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.pr_curve(_synthetic_scored(spark, data_dir))


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop in test average precision when each raw 'full' column is shuffled across test rows.

    Every (column, repeat) permutation is built in one pass: rows and the
    column's values are each numbered in a random order, and joined back on
    that number; the variants are then scored together and their average
    precision computed per variant.
    """
    model = _fitted(spark, data_dir, "logistic_regression")
    test = (ml_feature_table(spark, data_dir).where((F.col("split") == "test") & F.col("chargeback").isNotNull())
            .select("transaction_id", "chargeback", *feat.FEATURE_SETS["full"]))
    base_rows = distributed_rank(test, [F.col("transaction_id")], "_rid").cache()
    variants = []
    for col in feat.FEATURE_SETS["full"]:
        for rep in range(PERMUTATION_REPEATS):
            seed = 1000 * rep + feat.FEATURE_SETS["full"].index(col)
            vals = test.select(F.col(col).alias("_v"), F.xxhash64("transaction_id", F.lit(seed)).alias("_k"),
                               "transaction_id")
            vals = distributed_rank(vals, [F.col("_k"), F.col("transaction_id")], "_rid").select("_rid", "_v")
            shuffled = base_rows.join(vals, "_rid").drop(col).withColumnRenamed("_v", col)
            variants.append(shuffled.select("transaction_id", "chargeback", *feat.FEATURE_SETS["full"],
                                            F.lit(col).alias("feature"), F.lit(rep).alias("rep")))
    allv = reduce(DataFrame.unionByName, variants)
    scored = model.score(allv, ["transaction_id", "chargeback", "feature", "rep"])
    ap = metrics.average_precision_per(scored.withColumnRenamed("chargeback", "label"), ["feature", "rep"])
    base = metrics.ranking_metrics(model.score(test, ["transaction_id", "chargeback"])
                                   .withColumnRenamed("chargeback", "label")).select(
        F.col("average_precision").alias("base_ap"))
    drops = metrics.attach_row(ap, base).withColumn("drop", F.col("base_ap") - F.col("ap"))
    return drops.groupBy("feature").agg(F.first("base_ap").alias("base_ap"), F.avg("drop").alias("mean_drop"),
                                        F.stddev_samp("drop").alias("std_drop"))


# --- Runs, registry and scoring ------------------------------------------------------

RUN_COLUMNS = ["run_id", "model_type", "feature_set", "class_weight", "threshold", "params", "metrics",
               "data_version", "model_path", "created_at"]


def train_and_record_run(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = _workspace(spark, data_dir)
    run = models.train_and_record(spark, ml_feature_table(spark, data_dir), models.RunConfig(),
                                  ws["runs"], ws["models"])
    return spark.read.parquet(ws["runs"]).where(F.col("run_id") == run["run_id"]).select(*RUN_COLUMNS)


def _sweep(spark: SparkSession, data_dir: str) -> str:
    ws = _workspace(spark, data_dir)
    if "sweep" not in ws["done"]:
        f = ml_feature_table(spark, data_dir)
        version = models.data_version(f)
        parent = models.record_parent(spark, ws["runs"], "C", SWEEP_C)
        for c in SWEEP_C:
            models.train_and_record(spark, f, models.RunConfig(params={"C": c}), ws["runs"], ws["models"],
                                    parent_run_id=parent, train_metrics=True, version=version)
        ws["done"]["sweep"] = parent
    return ws["done"]["sweep"]


def parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = _workspace(spark, data_dir)
    parent = _sweep(spark, data_dir)
    runs = spark.read.parquet(ws["runs"]).where(F.col("parent_run_id") == parent)
    return runs.select("parent_run_id", "run_id", F.lit("C").alias("param"), F.col("params")["C"].alias("value"),
                       F.col("metrics")["train_average_precision"].alias("train_ap"),
                       F.col("metrics")["average_precision"].alias("test_ap"))


def _ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = _workspace(spark, data_dir)
    sweep = _sweep(spark, data_dir)
    if "model_types" not in ws["done"]:
        f = ml_feature_table(spark, data_dir)
        version = models.data_version(f)
        ws["done"]["model_types"] = [
            models.train_and_record(spark, f, models.RunConfig(model_type=mt), ws["runs"], ws["models"],
                                    train_metrics=True, version=version)["run_id"] for mt in models.MODEL_TYPES]
    runs = spark.read.parquet(ws["runs"])
    compared = (F.col("parent_run_id") == sweep) | F.col("run_id").isin(ws["done"]["model_types"])
    return models.rank_runs(runs.where(compared))


def rank_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ranked(spark, data_dir)


def _champion(spark: SparkSession, data_dir: str) -> str:
    ws = _workspace(spark, data_dir)
    if "registry" not in ws["done"]:
        best = _ranked(spark, data_dir).where(F.col("rank") == 1).select("run_id").first()[0]
        for _ in range(2):
            models.promote(spark, ws["registry"], MODEL_NAME, best)
        ws["done"]["registry"] = True
    return ws["registry"]


def promote_champion(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.registry_view(spark, _champion(spark, data_dir))


def _champion_model(spark: SparkSession, data_dir: str):
    ws = _workspace(spark, data_dir)
    reg = models.registry_view(spark, _champion(spark, data_dir))
    champ = reg.where((F.col("model_name") == MODEL_NAME) & (F.col("alias") == "champion")).first()
    run = spark.read.parquet(ws["runs"]).where(F.col("run_id") == champ["run_id"]).first()
    return champ, run, models.FittedModel.load(spark, run["model_path"])


def score_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score new transactions with the champion, after checking the input schema; append predictions."""
    ws = _workspace(spark, data_dir)
    champ, run, model = _champion_model(spark, data_dir)
    new = ml_feature_table(spark, data_dir).where(F.col("split") == "new")
    thr = float(run["threshold"] or 0.5)
    scored = model.score(new).select(
        "transaction_id", "score", (F.col("score") >= thr).alias("alert"), F.lit(thr).alias("threshold"),
        F.lit(MODEL_NAME).alias("model_name"), F.lit(champ["version"]).cast("int").alias("model_version"),
        F.lit(champ["run_id"]).alias("run_id"), F.current_timestamp().alias("scored_at"))
    batch = new_run_dir(spark, "scored-batch")
    scored.write.parquet(batch)
    scored = spark.read.parquet(batch)
    scored.write.mode("append").parquet(f"{ws['predictions']}/{champ['version']}")
    return scored


def alert_capacity_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The champion's alert threshold for each number of alerts that can be reviewed per day, and how it did afterwards.

    Thresholds are chosen on the test day and stored with the model version they belong to, beside the predictions.
    """
    champ, _, model = _champion_model(spark, data_dir)
    rows = ml_feature_table(spark, data_dir).where("split in ('test', 'new')")
    scored = write_table(model.score(rows, ["split", "event_ts", "chargeback"]), new_run_dir(spark, "capacity-scores"))
    plan = metrics.capacity_thresholds(scored.where("split = 'test'"), ALERT_CAPACITIES)
    thresholds = plan.select("capacity", "threshold", F.lit(MODEL_NAME).alias("model_name"),
                             F.lit(champ["version"]).cast("int").alias("model_version"))
    stored = write_table(thresholds, new_run_dir(spark, "alert-thresholds")).select("capacity", "threshold")
    return metrics.capacity_outcome(scored.where("split = 'test'").withColumnRenamed("chargeback", "label"),
                                    scored.where("split = 'new'"), stored)


def monitor_live_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live metrics over predictions with late labels, beside the champion's recorded test metrics."""
    _, run, _ = _champion_model(spark, data_dir)
    preds = score_batch(spark, data_dir)
    labels = feat.current_labels(ctx.table(spark, data_dir, "chargeback_labels"))
    live = preds.join(labels, "transaction_id").select("score", "alert", F.col("chargeback").alias("label"))
    thr = float(run["threshold"] or 0.5)
    rank = metrics.ranking_metrics(live)
    th = metrics.threshold_metrics(live, thr)
    rates = live.agg(F.avg(F.col("alert").cast("double")).alias("alert_rate"),
                     F.avg(F.col("label").cast("double")).alias("label_rate"),
                     F.count(F.lit(1)).alias("live_rows"))
    one = metrics.attach_row(metrics.attach_row(rank, th.select("precision", "recall", "f1")), rates)
    recorded = run["metrics"] or {}
    names = ["average_precision", "roc_auc", "precision", "recall", "f1", "alert_rate", "label_rate"]
    rows = F.explode(F.array(*[F.struct(F.lit(n).alias("metric"),
                                        F.lit(recorded.get(n)).cast("double").alias("test_value"),
                                        F.col(n).cast("double").alias("live_value")) for n in names]))
    return one.select(rows.alias("r"), "live_rows").select("r.*", "live_rows")


def score_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score histograms and input means of new transactions against the test base, indexed to 100."""
    f = feat.synthetic_label(ml_feature_table(spark, data_dir)).where(F.col("logit").isNotNull())
    f = f.withColumn("score", feat.sigmoid(F.col("logit"))).where(F.col("split").isin("test", "new"))
    is_base = F.col("split") == "test"
    bins = F.least(F.floor(F.col("score") * 25) + 1, F.lit(25)).cast("int")
    counts = f.groupBy(bins.alias("b")).agg(F.count_if(is_base).alias("nb"), F.count_if(~is_base).alias("nc"))
    tot = f.agg(F.count_if(is_base).alias("tb"), F.count_if(~is_base).alias("tc"))
    grid = spark.range(1, 26).select(F.col("id").cast("int").alias("b"))
    hist = metrics.attach_row(grid.join(counts, "b", "left"), tot).select(
        F.lit("bin").alias("kind"), F.col("b").cast("string").alias("name"),
        (F.coalesce("nb", F.lit(0)) / F.col("tb")).alias("base"), (F.coalesce("nc", F.lit(0)) / F.col("tc")).alias("current"))
    means = {"amount": F.col("amount"), "is_night": F.col("is_night").cast("double"),
             "transfer_share": (F.col("payment_channel") == "transfer").cast("double"),
             "device_customers": F.col("device_customers").cast("double"),
             "label_rate": F.col("chargeback").cast("double"),
             "alert_rate": (F.col("score") >= 0.5).cast("double")}
    agg = f.agg(*[F.avg(F.when(is_base, e)).alias(f"b_{n}") for n, e in means.items()],
                *[F.avg(F.when(~is_base, e)).alias(f"c_{n}") for n, e in means.items()])
    mean_rows = agg.select(F.explode(F.array(*[F.struct(F.lit("mean").alias("kind"), F.lit(n).alias("name"),
                                                        F.col(f"b_{n}").alias("base"), F.col(f"c_{n}").alias("current"))
                                               for n in means])).alias("r")).select("r.*")
    out = hist.unionByName(mean_rows)
    return out.withColumn("index", F.when(F.col("base") != 0, 100.0 * F.col("current") / F.col("base")))


def what_if_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert rates of the champion when amounts rise 30% and 40% of rows move to transfer."""
    _, run, model = _champion_model(spark, data_dir)
    thr = float(run["threshold"] or 0.5)
    new = ml_feature_table(spark, data_dir).where(F.col("split") == "new")
    raised = F.least(F.col("amount") * 1.3, F.lit(2001.0))
    moved = F.pmod(md5_u32(F.col("transaction_id").cast("string")), F.lit(100)) < 40

    def amount_up(df: DataFrame) -> DataFrame:
        return (df.withColumn("amount", raised)
                  .withColumn("amount_to_price", F.round(F.col("amount") / F.col("price"), 4)))

    def to_transfer(df: DataFrame) -> DataFrame:
        return df.withColumn("payment_channel", F.when(moved, F.lit("transfer")).otherwise(F.col("payment_channel")))

    scenarios = {"baseline": new, "amount_up": amount_up(new), "to_transfer": to_transfer(new),
                 "both": to_transfer(amount_up(new))}
    rows = reduce(DataFrame.unionByName, [df.withColumn("scenario", F.lit(name)) for name, df in scenarios.items()])
    per = model.score(rows, ["scenario"]).groupBy("scenario").agg(
        F.count(F.lit(1)).alias("rows"), F.avg((F.col("score") >= thr).cast("double")).alias("alert_rate"),
        F.avg("score").alias("mean_score"))
    base = per.where(F.col("scenario") == "baseline").select(F.col("alert_rate").alias("_b"))
    return metrics.attach_row(per, base).select("scenario", "rows", "alert_rate", "mean_score",
                                                (F.col("alert_rate") - F.col("_b")).alias("delta_alert_rate"))


def stream_chargeback_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score purchases with a saved model as they stream in; a restart neither loses nor repeats scores."""
    model = _fitted(spark, data_dir, "logistic_regression", "customer")
    log, out = streams.event_log(spark, data_dir), new_run_dir(spark, "stream_scores")
    for _ in range(2):  # the second run restarts from the checkpoint
        score_stream(streams.event_stream(spark, log), ctx.customers(spark, data_dir), model, f"{out}/scores",
                     f"{out}/checkpoint", streams.state_partitions(spark, log))
    return spark.read.parquet(f"{out}/scores")


def retrain_challenger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the champion's configuration on newer purchases too, and give the alias to the better of the two.

    Both are compared on labelled purchases that neither has seen.  The registry is a copy, so jobs that use the
    champion keep theirs.
    """
    champ, run, champion = _champion_model(spark, data_dir)
    labelled = ml_feature_table(spark, data_dir).where("chargeback is not null")
    config = models.RunConfig(run["model_type"], run["feature_set"], run["class_weight"], run["threshold"], run["params"])
    recent = labelled.where("split in ('train', 'test')")
    out, run_id = new_run_dir(spark, "challenger"), uuid.uuid4().hex
    models.fit(recent, config).save(f"{out}/models/{run_id}")
    challenger = models.FittedModel.load(spark, f"{out}/models/{run_id}")
    unseen = labelled.where("split = 'new'")
    results = {role: metrics.ranking_metrics(models.labelled_scores(model, unseen)).first()
               for role, model in (("champion", champion), ("challenger", challenger))}
    before, after = (results[role]["average_precision"] for role in ("champion", "challenger"))
    better = before is not None and after is not None and after > before
    spark.read.parquet(_champion(spark, data_dir)).write.parquet(f"{out}/registry")
    models.promote(spark, f"{out}/registry", MODEL_NAME, run_id, "champion" if better else None)
    registry = models.registry_view(spark, f"{out}/registry").where(F.col("model_name") == MODEL_NAME)
    version, holder = registry.agg(F.max("version"), F.max(F.when(F.col("alias") == "champion", F.col("version")))).first()
    scored = unseen.count()
    rows = [(role, number, trained.count(), scored, results[role]["average_precision"], results[role]["roc_auc"],
             number == holder)
            for role, number, trained in (("champion", champ["version"], labelled.where("split = 'train'")),
                                          ("challenger", version, recent))]
    return spark.createDataFrame(rows, "role string, model_version int, trained_rows bigint, scored_rows bigint, "
                                       "average_precision double, roc_auc double, holds_alias boolean")
