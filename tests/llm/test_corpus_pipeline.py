"""The corpus pipeline from end to end on small tables with odd rows."""

import random

import corpus_pipeline
from pyspark.sql import functions as F

WORDS = "stone river lamp green over walks the a of quiet table sings north paper holds seven".split()


def test_pipeline_keeps_clean_texts_and_survives_odd_rows(spark, tmp_path):
    rng = random.Random(9)
    good = [" ".join(rng.choices(WORDS, k=150)).capitalize() + "." for _ in range(80)]
    bad = ["".join(rng.choices("#$%&|<>~^ ", k=500)) for _ in range(40)]
    secret = "Zk8vQ2mXr7LtY4wPd9Bs"  # made up for the test
    texts = good + bad + [good[0], good[1] + " More.", None, "", " \n", good[2] + f" The password is {secret} today."]
    rows = [(i, text, "en", f"s{i % 3}", len(text or "")) for i, text in enumerate(texts)]
    rows += [(0, None, None, None, None), rows[5], (None, good[3], None, None, 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i < 80)) for i in range(0, 120, 2)], "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet")

    kept = {}
    for name, stage in corpus_pipeline.STAGES[:4]:
        before, docs = docs, stage(spark, docs, str(tmp_path)).checkpoint()
        assert docs.columns == before.columns
        kept[name] = {row.doc_id for row in docs.collect()}
    assert set(range(80)) <= kept["quality classifier"] and not kept["quality classifier"] & set(range(80, 120))
    assert set(range(80)) - {0, 1, 2} <= kept["near duplicates"] and not kept["near duplicates"] & {120, 121, 125}
    assert not docs.where(F.col("text").contains(secret)).count()
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert packed.count() and packed.agg(F.sum("length")).first()[0] > 80 * 150
