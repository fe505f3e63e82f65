"""Hierarchical source budgets: a token budget flows down a tree of domains, languages and sources.

Siblings share their parent's budget by weight.  A branch that cannot use its
share, because its documents run out after the allowed epochs, leaves the
rest to its siblings first; only what no sibling can use reaches the parent's
own siblings.  Each leaf then reads its documents in a seeded order, a new one
per epoch, until its budget is spent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paysentry.llm.common import running_total, seeded_position, stored
from paysentry.sources.tables import read_table

#: Without a weight of its own a branch weighs its tokens to this power, which lifts small sources.
SMOOTHING = 0.7
MAX_EPOCHS = 4
BYTES_PER_TOKEN = 4


def text_form(text: str = "text") -> Column:
    """The domain of a document by its form: notes, articles or books."""
    length = F.coalesce(F.length(text), F.lit(0))
    return F.when(length < 1000, "note").when(length < 20_000, "article").otherwise("book")


def _share_out(nodes: DataFrame, parent: list[str], name: str) -> DataFrame:
    """Split each parent's ``budget`` over its children by ``weight``, none above its ``capacity``.

    Children are filled in order of capacity per weight: those that run short come first, and what is left
    is split over the others in proportion.
    """
    family = Window.partitionBy(*parent)
    filled = family.orderBy(F.col("capacity") / F.col("weight"), name)
    earlier = filled.rowsBetween(Window.unboundedPreceding, -1)
    rate = ((F.col("budget") - F.coalesce(F.sum("capacity").over(earlier), F.lit(0)))
            / F.sum("weight").over(filled.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
    nodes = nodes.withColumn("full", F.col("capacity") / F.col("weight") <= rate)
    when_full = lambda column: F.sum(F.when(F.col("full"), F.col(column)).otherwise(0.0)).over(family)
    open_weight = F.sum("weight").over(family) - when_full("weight")
    return nodes.withColumn("budget", F.when(F.col("full"), F.col("capacity")).otherwise(
        F.greatest(F.lit(0.0), F.col("budget") - when_full("capacity")) * F.col("weight") / open_weight)).drop("full")


def leaf_budgets(leaves: DataFrame, levels: list[str], budget: float, weights: dict[str, float] | None = None,
                 smoothing: float = SMOOTHING) -> DataFrame:
    """Add ``budget`` to each leaf, given ``levels`` (outermost first) and its ``capacity`` in tokens.

    ``weights`` maps a branch such as ``"note/en"`` to its weight among its siblings.
    """
    given = F.create_map(*[F.lit(x) for pair in (weights or {}).items() for x in pair]) if weights else None
    budgets = None
    for depth in range(1, len(levels) + 1):
        branch, parent = levels[:depth], levels[:depth - 1]
        weight = F.pow(F.greatest(F.col("capacity"), F.lit(1.0)), F.lit(smoothing))
        if given is not None:
            weight = F.coalesce(F.try_element_at(given, F.concat_ws("/", *branch)), weight)
        nodes = leaves.groupBy(*branch).agg(F.sum("capacity").cast("double").alias("capacity"))
        nodes = nodes.withColumn("weight", weight.cast("double"))
        nodes = nodes.join(budgets, parent) if parent else nodes.withColumn("budget", F.lit(float(budget)))
        budgets = _share_out(nodes, parent, branch[-1]).select(*branch, "budget")
    return leaves.join(budgets, levels)


def mix_sources(docs: DataFrame, levels: dict[str, Column], budget: int | None = None,
                weights: dict[str, float] | None = None, max_epochs: int = MAX_EPOCHS, seed: int = 11,
                tokens: Column | None = None) -> DataFrame:
    """The rows of ``docs`` that the mixture reads, once per epoch in which it reads them.

    ``levels`` names the tree's levels, outermost first, with the column of each; null values form a branch
    ``(none)``.  ``budget`` is in tokens, by default all that ``docs`` holds; ``tokens`` gives a row's, by default
    one per four bytes of text, and at least one.  A leaf reads whole epochs while its budget lasts, then the
    documents of the next epoch's seeded order whose middle lies within the rest.  Repeated rows are read
    together, an empty table gives no rows.  Returns all columns of ``docs`` and ``epoch`` (from 0; an input
    column of that name is replaced).
    """
    names = [f"level_{i}" for i in range(len(levels))]
    size = tokens if tokens is not None else F.ceil(F.coalesce(F.octet_length("text"), F.lit(0)) / BYTES_PER_TOKEN)
    kept = [c for c in docs.columns if c != "epoch"]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), F.greatest(size, F.lit(1)).alias("tokens"),
                       F.xxhash64("doc_id", "text").alias("id"),
                       *[F.coalesce(value.cast("string"), F.lit("(none)")).alias(name)
                         for name, value in zip(names, levels.values())])
    sizes = stored(rows.select("id", "tokens", *names), "mix-sizes")
    leaves = sizes.groupBy(*names).agg(F.sum("tokens").alias("available"))
    leaves = stored(leaves.withColumn("capacity", F.col("available") * max_epochs).coalesce(1), "mix-leaves")
    if budget is None:
        budget = leaves.agg(F.sum("available")).first()[0] or 0
    plan = leaf_budgets(leaves, names, budget, weights).select(
        *names, "available", F.floor(F.col("budget") / F.col("available") + 1e-9).alias("epochs"), "budget")
    plan = stored(plan.withColumn("rest", F.col("budget") - F.col("epochs") * F.col("available")).coalesce(1), "mix-plan")

    # The documents read in a leaf's last, partial epoch are those up to one place in its order.
    last = sizes.join(plan, names).withColumn("place", seeded_position(seed, "epochs", "id"))
    last = running_total(stored(last.select(*names, "id", "place", "tokens", "rest"), "mix-order"),
                         names, "place", F.col("tokens"), ["id"], "read")
    ends = (last.where(F.col("read") - F.col("tokens") / 2 <= F.col("rest"))
            .groupBy(*names).agg(F.max("place").alias("end")))
    plan = stored(plan.join(ends, names, "left").select(*names, "epochs", "end").coalesce(1), "mix-ends")
    reads = F.col("epochs") + F.coalesce(seeded_position(seed, "epochs", "id") <= F.col("end"), F.lit(False)).cast("int")
    return (rows.join(plan, names).withColumn("reads", reads).where("reads > 0")
            .select("row.*", F.explode(F.sequence(F.lit(0), (F.col("reads") - 1).cast("int"))).alias("epoch")))


def document_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents a training run reads, and in which epochs, when small domains, languages and sources are lifted."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang", "source")
    mixed = mix_sources(docs, {"domain": text_form(), "lang": F.col("lang"), "source": F.col("source")})
    return mixed.select("doc_id", "epoch", text_form().alias("domain"), "lang", "source",
                        F.greatest(F.ceil(F.octet_length("text") / BYTES_PER_TOKEN), F.lit(1)).alias("tokens"))
