"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes the documents that the one before it kept and returns them in
the same columns; the last one returns the pieces of the training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentry.llm.common import stored
from paysentry.llm.mixing import mix_sources, text_form
from paysentry.llm.near_duplicates import drop_near_duplicates
from paysentry.llm.packing import pack_documents
from paysentry.llm.quality_net import held_out, quality_score, train_quality_net
from paysentry.llm.secrets import redact_secrets
from paysentry.sources.tables import read_table

#: Documents that the classifier finds less likely to be good than this go.
GOOD_FROM = 0.5


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove the documents that the quality classifier rejects."""
    net = train_quality_net(docs, read_table(spark, sf_dir, "labels").where(~held_out()))
    return docs.where(quality_score(net) >= GOOD_FROM)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates."""
    return drop_near_duplicates(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret in the texts; all documents stay."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Choose and repeat documents so that domains, languages and sources meet their token budgets."""
    levels = {"domain": text_form(), "lang": F.col("lang"), "source": F.col("source")}
    return mix_sources(docs, levels).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near duplicates", keep_one_of_each),
    ("secret removal", remove_secrets),
    ("source mixture", balance_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table, storing what each one returns."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
