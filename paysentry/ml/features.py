"""Chargeback feature table, synthetic labels and feature-set preprocessing.

Preprocessing statistics (means, sample deviations and category values) are
learned on the training split with one aggregate each and applied as column
expressions, so features are built JVM-side in a single projection.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAIN_END = "2026-03-05"
TEST_DAY = "2026-03-06"

NUMERIC = {"rule_alert", "amount", "hour", "is_night", "day_of_week", "account_age_days", "price",
           "amount_to_price", "device_customers"}
FEATURE_SETS: dict[str, list[str]] = {
    "rule_only": ["rule_alert"],
    "basic": ["amount", "payment_channel"],
    "customer": ["amount", "payment_channel", "hour", "account_age_days", "segment", "country"],
    "full": ["amount", "payment_channel", "hour", "is_night", "day_of_week", "account_age_days", "segment",
             "country", "category", "price", "amount_to_price", "device_customers"],
}

FEATURE_COLUMNS = ["transaction_id", "customer_id", "event_ts", "split", "amount", "payment_channel", "hour",
                   "is_night", "day_of_week", "account_age_days", "segment", "country", "category", "price",
                   "amount_to_price", "device_customers", "rule_alert", "chargeback"]


def current_labels(labels: DataFrame) -> DataFrame:
    """Newest chargeback label per transaction (ties: the larger value)."""
    return labels.groupBy("transaction_id").agg(F.max(F.struct("labeled_at", "chargeback")).alias("l")) \
        .select("transaction_id", F.col("l.chargeback").cast("int").alias("chargeback"))


def split_of(ts: Column, train_end: str = TRAIN_END, test_day: str = TEST_DAY) -> Column:
    d = F.to_date(ts)
    return (F.when(d <= F.lit(train_end).cast("date"), "train")
             .when(d == F.lit(test_day).cast("date"), "test").otherwise("new"))


def build_features(tx: DataFrame, customers: DataFrame, products: DataFrame, labels: DataFrame,
                   batch: str = "initial") -> DataFrame:
    """First-load purchases with calendar, account, price and device features, label and split.

    Joins that add the fewest bytes come first, as each later one moves all columns again.
    """
    first_load = tx.where((F.col("source_batch_id") == batch) & F.col("device_id").isNotNull())
    known = (first_load.join(products.select("product_id"), "product_id", "left_semi")
                       .join(customers.select("customer_id"), "customer_id", "left_semi"))
    per_device = known.groupBy("device_id").agg(F.count_distinct("customer_id").cast("int").alias("device_customers"))
    hour = F.hour("event_ts")
    out = (first_load.join(current_labels(labels), "transaction_id", "left").join(per_device, "device_id")
               .join(products.select("product_id", "category", "price"), "product_id")
               .join(customers.select("customer_id", "segment", "country", "created_date"), "customer_id")
               .select("transaction_id", "customer_id", "event_ts", split_of(F.col("event_ts")).alias("split"),
                       F.col("amount").cast("double").alias("amount"), "payment_channel",
                       hour.cast("int").alias("hour"), (hour < 6).cast("int").alias("is_night"),
                       F.dayofweek("event_ts").cast("int").alias("day_of_week"),
                       F.datediff(F.to_date("event_ts"), F.col("created_date")).cast("int").alias("account_age_days"),
                       "segment", "country", "category", F.col("price").cast("double").alias("price"),
                       F.round(F.col("amount") / F.col("price"), 4).cast("double").alias("amount_to_price"),
                       "device_customers", F.col("is_fraud").cast("int").alias("rule_alert"), "chargeback"))
    return out.select(*FEATURE_COLUMNS)


def _bracket(cond: Column) -> Column:
    """1.0 when true, 0.0 when false, NULL when unknown."""
    return F.when(cond, F.lit(1.0)).when(~cond, F.lit(0.0))


def synthetic_logit(df: DataFrame) -> Column:
    """Fixed risk score of a feature row; any NULL input makes it NULL."""
    amount, ch = F.col("amount"), F.col("payment_channel")
    night = F.col("is_night").cast("double")
    parts = [
        F.lit(-6.0),
        F.lit(3.0) / (F.lit(1.0) + F.exp(-(amount - F.lit(1400.0)) / F.lit(100.0))),
        F.lit(1.2) * _bracket(ch == "transfer"),
        F.lit(1.8) * night * _bracket(ch != "card"),
        F.lit(0.4) * night,
        F.lit(1.5) * _bracket(F.col("account_age_days") < 180),
        F.lit(0.7) * _bracket(F.col("segment") == "new"),
        F.lit(1.5) * _bracket((F.col("category") == "electronics") & (amount > 800)),
        F.lit(0.8) * _bracket(F.col("device_customers") >= 4),
        F.lit(0.4) * _bracket(F.col("country").isin("MX", "BR")),
    ]
    inputs = ["amount", "payment_channel", "is_night", "account_age_days", "segment", "category",
              "device_customers", "country"]
    total = parts[0]
    for p in parts[1:]:
        total = total + p
    any_null = F.lit(False)
    for c in inputs:
        any_null = any_null | F.col(c).isNull()
    return F.when(~any_null, total)


def hash_noise(key: Column, salt: int = 20261015, modulus: int = 1_000_000) -> Column:
    """Uniform noise in [0, 1) from the seed-42 XXH64 of (key as 8 bytes, salt as 4 bytes)."""
    h = F.xxhash64(key.cast("bigint"), F.lit(salt).cast("int"))
    return F.pmod(h, F.lit(modulus)).cast("double") / F.lit(float(modulus))


def synthetic_label(features: DataFrame) -> DataFrame:
    """Reproducible synthetic chargeback label: 1 when noise < sigmoid(logit)."""
    logit = synthetic_logit(features)
    noise = hash_noise(F.col("transaction_id"))
    with_score = features.select("*", logit.alias("logit"), noise.alias("noise"))
    prob = F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("logit")))
    return with_score.withColumn("label", F.when(F.col("logit").isNotNull(),
                                                 (F.col("noise") < prob).cast("int")))


def sigmoid(c: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-c))


@dataclass
class Preprocessor:
    """Standardisation and one-hot encoding of one feature set, learned on training rows."""

    feature_set: str
    columns: list[str]
    means: dict[str, float] = field(default_factory=dict)
    stds: dict[str, float] = field(default_factory=dict)
    categories: dict[str, list[str]] = field(default_factory=dict)

    @property
    def numeric(self) -> list[str]:
        return [c for c in self.columns if c in NUMERIC]

    @property
    def categorical(self) -> list[str]:
        return [c for c in self.columns if c not in NUMERIC]

    def width(self) -> int:
        return len(self.numeric) + sum(len(self.categories[c]) for c in self.categorical)

    def features(self) -> Column:
        """One ARRAY<DOUBLE>: standardised numbers in set order, then one slot per training category."""
        parts: list[Column] = []
        for c in self.numeric:
            sd = self.stds.get(c) or 0.0
            z = (F.col(c).cast("double") - F.lit(self.means.get(c) or 0.0)) / F.lit(sd) if sd > 0 else F.lit(0.0)
            parts.append(F.coalesce(z, F.lit(0.0)))
        for c in self.categorical:
            for v in self.categories[c]:
                parts.append(F.when(F.col(c) == F.lit(v), F.lit(1.0)).otherwise(F.lit(0.0)))
        return F.array(*parts).cast("array<double>")

    def to_json(self) -> str:
        return json.dumps({"feature_set": self.feature_set, "columns": self.columns, "means": self.means,
                           "stds": self.stds, "categories": self.categories})

    @staticmethod
    def from_json(text: str) -> "Preprocessor":
        d = json.loads(text)
        return Preprocessor(d["feature_set"], d["columns"], d["means"], d["stds"], d["categories"])


def fit_preprocessor(train: DataFrame, feature_set: str) -> Preprocessor:
    """Learn means, sample deviations and category values on the training rows (one aggregate for numbers, one for categories)."""
    if feature_set not in FEATURE_SETS:
        raise ValueError(f"unknown feature set {feature_set!r}")
    cols = FEATURE_SETS[feature_set]
    pre = Preprocessor(feature_set, list(cols))
    num = pre.numeric
    if num:
        row = train.agg(*[F.avg(F.col(c).cast("double")).alias(f"m_{c}") for c in num],
                        *[F.stddev_samp(F.col(c).cast("double")).alias(f"s_{c}") for c in num]).first()
        pre.means = {c: row[f"m_{c}"] for c in num}
        pre.stds = {c: row[f"s_{c}"] for c in num}
    if pre.categorical:
        seen = train.agg(*[F.collect_set(c).alias(c) for c in pre.categorical]).first()
        pre.categories = {c: sorted(seen[c]) for c in pre.categorical}
    return pre


def preprocess_sets(features: DataFrame, train_filter: Column, sets: Sequence[str]) -> DataFrame:
    """One row per feature row and set, with the set's numeric vector."""
    parts = None
    for s in sets:
        pre = fit_preprocessor(features.where(train_filter), s)
        part = features.select("transaction_id", F.lit(s).alias("feature_set"), pre.features().alias("features"))
        parts = part if parts is None else parts.unionByName(part)
    return parts
