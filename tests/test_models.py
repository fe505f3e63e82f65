"""Training, run records, the registry and scoring on a small feature table made up for the test."""

import pytest
from pyspark.sql import functions as F

from paysentry.ml import models
from paysentry.ml.features import FEATURE_COLUMNS
from paysentry.plans import models as jobs


@pytest.fixture(scope="module")
def features(spark):
    """600 payments whose chargebacks mostly follow the amount; the first 400 are for training."""
    row = F.xxhash64("id")
    pick = lambda seed, *values: F.array(*map(F.lit, values))[F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(len(values))).cast("int")]
    amount = F.pmod(row, F.lit(2000)).cast("double")
    values = {
        "transaction_id": F.col("id"), "customer_id": F.col("id") % 50, "event_ts": F.lit("2026-03-01").cast("timestamp"),
        "split": F.when(F.col("id") < 400, "train").when(F.col("id") < 550, "test").otherwise("new"), "amount": amount,
        "payment_channel": pick(1, "card", "wallet", "transfer"), "hour": pick(2, 1, 9, 17), "is_night": pick(3, 0, 1),
        "day_of_week": pick(4, 1, 4, 7), "account_age_days": pick(5, 10, 400), "segment": pick(6, "new", "regular"),
        "country": pick(7, "AR", "UY"), "category": pick(8, "books", "home"), "price": F.lit(100.0),
        "amount_to_price": amount / 100, "device_customers": pick(9, 1, 2, 5), "rule_alert": pick(10, 0, 1),
        "chargeback": (amount + F.pmod(F.xxhash64("id", F.lit(11)), F.lit(400)) > 1700).cast("int")}
    return spark.range(600).select(*[values[name].alias(name) for name in FEATURE_COLUMNS]).cache()


def test_weights_balance_the_labels(features):
    rows = models.class_weights(features).collect()
    assert len(rows) == 2 and all(abs(r.rows * r.weight - 300) < 1e-9 for r in rows)


def test_recorded_run_scores_alike_after_reload_and_refit(spark, features, tmp_path):
    runs, folder = str(tmp_path / "runs"), str(tmp_path / "models")
    found = [models.train_and_record(spark, features, models.RunConfig(class_weight="balanced"), runs, folder)
             for _ in range(2)]
    new = features.where("split = 'new'")
    scores = [{r.transaction_id: round(r.score, 6) for r in models.FittedModel.load(spark, run["model_path"]).score(new)
               .collect()} for run in found]
    assert len(scores[0]) == 50 and scores[0] == scores[1]
    assert found[0]["metrics"]["roc_auc"] > 0.95
    recorded = spark.read.parquet(runs).orderBy("created_at").collect()
    assert [r.run_id for r in recorded] == [run["run_id"] for run in found]
    assert recorded[0].data_version == recorded[1].data_version and dict(recorded[0].params) == {"C": "1"}
    with pytest.raises(ValueError, match="lacks feature columns"):
        models.FittedModel.load(spark, found[0]["model_path"]).score(new.drop("amount"))


@pytest.mark.parametrize("settings", [{"model_type": "oracle"}, {"feature_set": "all"}, {"class_weight": "heavy"},
                                      {"params": {"trees": "5"}}])
def test_bad_settings_are_refused(settings):
    with pytest.raises(ValueError):
        models.RunConfig(**settings).validated()


def test_runs_are_ranked_and_the_newest_version_is_champion(spark, tmp_path):
    runs = [(name, None, models.EXPERIMENT, status, "random_forest", "full", "none", 0.5, {},
             {"average_precision": ap, "roc_auc": 1 - ap}, "v", "p")
            for name, status, ap in [("a", "FINISHED", 0.4), ("b", "FINISHED", 0.7), ("c", "FAILED", 0.9)]]
    table = spark.createDataFrame(runs, models.T.StructType(models.RUN_SCHEMA.fields[:-1])).withColumn(
        "created_at", F.lit("2026-03-01").cast("timestamp"))
    ranked = {r.run_id: (r.rank, "roc_auc" in r.best_for) for r in models.rank_runs(table).collect()}
    assert ranked == {"b": (1, False), "a": (2, True)}
    registry = str(tmp_path / "registry")
    for run in ("a", "b"):
        models.promote(spark, registry, "m", run)
    assert {(r.version, r.run_id, r.alias) for r in models.registry_view(spark, registry).collect()} == {
        (1, "a", None), (2, "b", "champion")}


def test_scenarios_are_scored_in_one_pass(spark, features, monkeypatch):
    passes = []

    class ByAmount:
        def score(self, rows, keep):
            passes.append(keep)
            return rows.select(*keep, (F.col("amount") / 2001).alias("score"))

    monkeypatch.setattr(jobs, "_champion_model", lambda *_: (None, {"threshold": 0.5}, ByAmount()))
    monkeypatch.setattr(jobs, "ml_feature_table", lambda *_: features)
    got = {r.scenario: r for r in jobs.what_if_scoring(spark, "").collect()}
    amounts = [r.amount for r in features.where("split = 'new'").collect()]
    rate = lambda factor: sum(min(a * factor, 2001) / 2001 >= 0.5 for a in amounts) / len(amounts)
    assert len(passes) == 1 and {r.rows for r in got.values()} == {50}
    assert {name: round(r.alert_rate, 9) for name, r in got.items()} == {
        "baseline": rate(1), "to_transfer": rate(1), "amount_up": rate(1.3), "both": rate(1.3)}


def test_a_sweep_keeps_no_copy_of_the_features_in_memory(spark, features, tmp_path, monkeypatch):
    kept = []
    monkeypatch.setattr(jobs, "_workspace", lambda *_: {"runs": str(tmp_path / "runs"), "models": str(tmp_path), "done": {}})
    monkeypatch.setattr(jobs, "ml_feature_table", lambda *_: features.where("amount >= 0"))
    monkeypatch.setattr(models, "train_and_record", lambda _, rows, *args, **named: kept.append(rows.is_cached))
    jobs._sweep(spark, "")
    assert kept == [False] * 4


def test_an_evaluation_scores_each_row_once(spark, features):
    scored = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def by_amount(amount):
        scored.add(1)
        return amount / 2001

    class ByAmount:
        def score(self, rows, keep):
            return rows.select(*keep, by_amount("amount").alias("score"))

    found = models.evaluate(ByAmount(), features.where("split = 'test'"), 0.5)
    assert scored.value == 150 and found["roc_auc"] > 0.9
