"""Weakly supervised quality rules: rules vote or abstain, and their accuracies are estimated from the corpus.

Each rule looks at one statistic of a text and votes *good*, votes *bad* or
abstains.  No labels are needed: expectation-maximisation over how the votes
agree estimates how often each rule votes which way on good and on bad texts,
and the posterior probability that a text is good decides whether it stays.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentry.llm.common import stored
from paysentry.sources.tables import read_table

SPACE = r"[\x20\x09-\x0D]+"

#: Rule: statistic, the range where it votes good, and the range outside which it votes bad.
RULES = {
    "length": ("n_words", (100, math.inf), (0, math.inf)),
    "word_length": ("word_chars / greatest(n_words, 1)", (2.5, 9.0), (1.8, 14.0)),
    "symbols": ("n_symbols / greatest(n_words, 1)", (0.0, 0.05), (0.0, 0.2)),
    "exclamations": ("n_exclamations / greatest(n_words, 1)", (0.0, 0.05), (0.0, 0.3)),
    "capitals": ("n_capitals / greatest(word_chars, 1)", (0.0, 0.15), (0.0, 0.5)),
    "repeated_lines": ("n_dup_lines / greatest(n_lines, 1)", (0.0, 0.05), (0.0, 0.3)),
    "repeated_words": ("n_repeat_words / greatest(n_words, 1)", (0.0, 0.25), (0.0, 0.5)),
    "vocabulary": ("n_distinct_words / greatest(sqrt(n_words), 1)", (3.0, math.inf), (1.5, math.inf)),
}
BAD, ABSTAIN, GOOD = 0, 1, 2

#: The limits above lie so far out that at most this share of good texts crosses any one of them.
FALSE_ALARMS = 0.001


def _bind(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, as a lambda variable."""
    return F.transform(F.array(value), body)[0]


def _repeat_words(words: Column) -> Column:
    """Words that lie in a three-word window occurring at least twice in ``words``."""
    windows = F.transform(F.sequence(F.lit(0), F.size(words) - 3),
                          lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))

    def covered(found: Column) -> Column:
        same = lambda x, y: F.coalesce(x["w"] == y["w"], F.lit(False))
        repeated = F.filter(found, lambda x, i: same(x, F.get(found, i - 1)) | same(x, F.get(found, i + 1)))
        starts = F.array_sort(F.transform(repeated, lambda x: x["at"]))
        return F.aggregate(
            starts, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
            lambda acc, at: F.struct((acc["n"] + at + 3 - F.greatest(at, acc["end"])).alias("n"),
                                     (at + 3).alias("end")),
            lambda acc: acc["n"])

    def count(ids: Column) -> Column:
        placed = F.array_sort(F.transform(ids, lambda w, i: F.struct(w.alias("w"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(ids)) == F.size(ids), 0).otherwise(_bind(placed, covered))

    return F.when(F.size(words) < 4, 0).otherwise(_bind(windows, count))


def text_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and the counts that the rules use; a null text counts as empty."""
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, SPACE), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.regexp_replace(line, SPACE, "")) > 0)
    found = lambda pattern: (F.size(F.split(text, pattern, -1)) - 1).cast("long")
    per_text = F.transform(F.array(words), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        found(r"[#*$%&|<>]").alias("n_symbols"),
        _bind(lines, lambda found_lines: F.size(found_lines) - F.size(F.array_distinct(found_lines)))
        .cast("long").alias("n_dup_lines"),
        _repeat_words(w).cast("long").alias("n_repeat_words"),
        F.size(lines).cast("long").alias("n_lines"),
        found("!").alias("n_exclamations"),
        found(r"\p{Lu}").alias("n_capitals"),
        F.size(F.array_distinct(w)).cast("long").alias("n_distinct_words")))
    return docs.select("doc_id", F.inline(per_text))


def _vote(rule: str) -> Column:
    statistic, good, tolerable = RULES[rule]
    value = F.expr(statistic)
    return (F.when(value.between(*good), GOOD).when(value.between(*tolerable), ABSTAIN).otherwise(BAD)
            .cast("int").alias(f"vote_{rule}"))


def _posterior(prior: float, chances: dict[str, list[list[float]]]) -> Column:
    """P(good | votes), from P(good) and each rule's vote chances under bad and good texts."""
    log_odds = F.lit(math.log(prior / (1 - prior)))
    for rule, (bad, good) in chances.items():
        weights = F.array(*[F.lit(math.log(g / b)) for b, g in zip(bad, good)])
        log_odds = log_odds + weights[F.col(f"vote_{rule}")]
    return 1 / (1 + F.exp(-log_odds))


def estimate_accuracies(votes: DataFrame, rounds: int = 40, tolerance: float = 1e-4
                        ) -> tuple[float, dict[str, list[list[float]]]]:
    """Fit P(good) and every rule's vote chances by expectation-maximisation.

    ``votes`` holds one column per rule.  Rows are first counted per
    combination of votes, of which there are at most 3 ** rules, so a round
    costs the same at any corpus size.  It starts by doubting every text that
    has a bad vote, since one fault is enough to spoil a text, and holds every
    rule's chance of a bad vote on a good text to ``FALSE_ALARMS``: texts go
    bad in several ways, and without that bound the fit would call only the
    most common way bad and the others good.
    """
    names = [f"vote_{rule}" for rule in RULES]
    patterns = stored(votes.groupBy(*names).agg(F.count("*").alias("n")).coalesce(1), "vote-patterns")
    spoiled = F.least(*[F.col(name) for name in names]) == BAD
    posterior, prior, chances = F.when(spoiled, 0.1).otherwise(0.95), 0.8, {}
    for _ in range(rounds):
        good = F.col("n") * F.col("p")
        sums = [F.sum(good).alias("good"), F.sum("n").alias("all")]
        for name in names:
            for vote in (BAD, ABSTAIN, GOOD):
                sums.append(F.sum(F.when(F.col(name) == vote, good).otherwise(0.0)).alias(f"good_{name}_{vote}"))
                sums.append(F.sum(F.when(F.col(name) == vote, F.col("n")).otherwise(0)).alias(f"all_{name}_{vote}"))
        seen = patterns.withColumn("p", posterior).agg(*sums).first()
        seen = {name: value or 0 for name, value in seen.asDict().items()}
        share = lambda part, whole: (part + 0.1) / (whole + 0.3)
        before, prior = prior, (seen["good"] + 0.8) / (seen["all"] + 1)
        for rule, name in zip(RULES, names):
            counts = [(seen[f"all_{name}_{v}"], seen[f"good_{name}_{v}"]) for v in (BAD, ABSTAIN, GOOD)]
            chances[rule] = [[share(max(0.0, n - g), seen["all"] - seen["good"]) for n, g in counts],
                             [share(g, seen["good"]) for _, g in counts]]
            alarms = chances[rule][1]
            excess = max(0.0, alarms[BAD] - FALSE_ALARMS)
            alarms[BAD], alarms[ABSTAIN] = alarms[BAD] - excess, alarms[ABSTAIN] + excess
        posterior = _posterior(prior, chances)
        if abs(prior - before) < tolerance:
            break
    return prior, chances


def judge_quality(docs: DataFrame, keep_from: float = 0.5) -> DataFrame:
    """Statistics, votes and the posterior quality probability of every text.

    ``base_failed`` marks texts under 50 words or with more than half their
    words in repeated three-word windows; they never stay.  Others stay when
    their posterior is ``keep_from`` or more.  Null texts count as empty,
    repeated rows are judged alike, an empty table gives no rows, and input
    columns other than doc_id and text are ignored.
    """
    counted = stored(text_statistics(docs).select("*", *[_vote(rule) for rule in RULES]), "quality-votes")
    prior, chances = estimate_accuracies(counted)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (counted.withColumn("quality", _posterior(prior, chances)).withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= keep_from)))


def document_quality_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents the voting quality rules keep."""
    return judge_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "quality")
