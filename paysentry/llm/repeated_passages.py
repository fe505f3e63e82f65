"""Removal of passages that an earlier document already holds, counted exactly by super-k-mers.

Every run of ``WINDOW`` words belongs to the bucket of its minimiser, the least
of its shorter word runs under a hash.  Neighbouring windows mostly share it, so
they travel to the bucket as one packed string of about three words a window
instead of thirteen.  Each bucket sorts its windows and finds the smallest
document that holds each.  A crowded bucket is dealt to several parts by
document; what is first in its part is then compared between the parts.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paysentry.llm.common import python_ready, stored
from paysentry.sources.tables import read_table

#: Words of a window, and of the runs among which its minimiser is chosen.
WINDOW, RUN = 13, 3
#: Minimisers are counted in so many cells, to find crowded ones in bounded memory.
CELLS = 1 << 20
#: Packed strings that a task sorts at once, and that a part of a crowded bucket should hold.
TOGETHER, PART = 100_000, 20_000
#: Packed strings per shuffle partition, some 75 MB.
PER_PARTITION = 500_000
#: The buckets are filled and emptied in so many rounds, since the packed strings take several times the texts' room.
ROUNDS = 3

_MIX = np.uint64(0x9E3779B97F4A7C15)


def _stretches(at: np.ndarray, same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each stretch of consecutive numbers with one value in ``same`` begins and ends in ``at``."""
    if not len(at):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    begins = np.flatnonzero(np.append(True, (np.diff(at) != 1) | (same[1:] != same[:-1])))
    return begins, np.append(begins[1:], len(at)) - 1


class PackedWindows:
    """The super-k-mers of a batch of texts: windows of one text in a row with the same minimiser."""

    def __init__(self, texts: list[str | None]) -> None:
        split = [(text or "").encode().split() for text in texts]
        self._words = [word for words in split for word in words]
        counts = np.fromiter(map(len, split), np.int64, len(split))
        total, firsts = len(self._words), np.cumsum(counts) - counts
        text_of = np.repeat(np.arange(len(split)), counts)
        starts = np.flatnonzero(np.arange(total) + WINDOW <= (firsts + counts)[text_of])
        self.text = self.start = self.minimiser = np.empty(0, np.int64)
        if not len(starts):
            return
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, self._words), np.uint64, total)
        least = hashes
        for at in range(1, RUN):
            least = (least[:-1] * _MIX) ^ hashes[at:]
        least = (least * _MIX) ^ (least >> np.uint64(31))
        width = 1
        while width < WINDOW - RUN + 1:
            step = min(width, WINDOW - RUN + 1 - width)
            least, width = np.minimum(least[:-step], least[step:]), width + step
        least = least[starts]
        heads, tails = _stretches(starts, least)
        self._from, self._last = starts[heads], starts[tails] + WINDOW - 1
        self.text = text_of[self._from]
        self.start = self._from - firsts[self.text]
        self.minimiser = least[heads].view(np.int64)

    def keep(self, chosen: np.ndarray) -> None:
        """Forget the super-k-mers that are not ``chosen``."""
        if len(chosen):
            self.text, self.start, self.minimiser = self.text[chosen], self.start[chosen], self.minimiser[chosen]
            self._from, self._last = self._from[chosen], self._last[chosen]

    def strings(self) -> list[bytes]:
        """The words of each super-k-mer, joined by one space."""
        if not len(self.text):
            return []
        ends = np.cumsum(np.fromiter(map(len, self._words), np.int64, len(self._words)) + 1)
        begins = np.concatenate([[0], ends[:-1]])
        joined = b" ".join(self._words)
        return [joined[a:b] for a, b in zip(begins[self._from].tolist(), (ends[self._last] - 1).tolist())]


def _cells(minimisers: np.ndarray) -> np.ndarray:
    return (minimisers.view(np.uint64) >> np.uint64(7)).astype(np.int64) % CELLS


def _crowding(texts: DataFrame) -> tuple[int, dict[int, int]]:
    """How many super-k-mers there are, and into how many parts each crowded cell is dealt (at most one cell in two)."""
    def count(batches):
        counts = np.zeros(CELLS, np.int64)
        for batch in batches:
            cells, found = np.unique(_cells(PackedWindows(batch["text"].to_pylist()).minimiser), return_counts=True)
            counts[cells] += found
        cells = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(counts[cells])], names=["cell", "held"])

    cells = stored(texts.select("text").mapInArrow(count, "cell long, held long").groupBy("cell").agg(
        F.sum("held").alias("held")), "window-cells")
    total = cells.agg(F.sum("held")).first()[0] or 0
    usual = 2 * total // CELLS
    crowded = cells.where(F.col("held") > usual + PART).collect()
    return total, {row.cell: math.ceil((row.held - usual) / PART) for row in crowded}


def _same_windows(words: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order of the windows that puts equal ones together, and where each group begins in it."""
    mixed, width = words.astype(np.uint64) + np.uint64(1), 1
    while width < WINDOW:
        step = min(width, WINDOW - width)
        mixed, width = (mixed[:-step] * _MIX) ^ (mixed[step:] + (mixed[step:] >> np.uint64(29))), width + step
    mixed = mixed[starts]
    order = np.argsort(mixed)
    alike = mixed[order][1:] == mixed[order][:-1]
    one, other = starts[order][1:][alike], starts[order][:-1][alike]
    if any((words[one + at] != words[other + at]).any() for at in range(WINDOW)):
        exact = np.unique(np.lib.stride_tricks.sliding_window_view(words, WINDOW)[starts], axis=0, return_inverse=True)[1]
        order = np.argsort(exact.ravel())
        alike = np.diff(exact.ravel()[order]) == 0
    return order, np.flatnonzero(np.concatenate([[True], ~alike]))


def _found_earlier(rows: pa.Table) -> pa.RecordBatch:
    """Word spans of the windows that a smaller document of these rows holds too.

    Windows of crowded buckets that are first here come one by one, with a digest to compare between parts.
    """
    split = pc.split_pattern(rows["words"].combine_chunks(), " ")
    words = split.flatten().dictionary_encode().indices.to_numpy()
    bounds = split.offsets.to_numpy()
    counts = np.diff(bounds)
    row_of = np.repeat(np.arange(len(counts)), counts)
    starts = np.flatnonzero(np.arange(len(words)) + WINDOW <= bounds[1:][row_of])
    row_of = row_of[starts]
    docs, keys, first_word, part = (rows[name].to_numpy() for name in ("doc_id", "text_key", "start", "part"))
    order, groups = _same_windows(words, starts)
    least = np.empty(len(starts), np.int64)
    least[order] = np.repeat(np.minimum.reduceat(docs[row_of][order], groups), np.diff(np.append(groups, len(order))))
    at = first_word[row_of] + starts - bounds[row_of]

    later = np.flatnonzero(docs[row_of] > least)
    heads, tails = (later[ends] for ends in _stretches(later, row_of[later]))
    undecided = np.flatnonzero((docs[row_of] == least) & (part[row_of] >= 0))
    listed = split.flatten().to_pylist() if len(undecided) else []
    digests = [xxhash.xxh3_128_digest(b" ".join(listed[i:i + WINDOW])) for i in starts[undecided].tolist()]
    both = np.concatenate([heads, undecided])
    return pa.RecordBatch.from_arrays([
        pa.array(docs[row_of[both]]), pa.array(keys[row_of[both]]), pa.array(at[both]),
        pa.array(np.concatenate([at[tails], at[undecided]]) + WINDOW),
        pa.array([None] * len(heads) + digests, pa.binary())], names=["doc_id", "text_key", "start", "stop", "window"])


def repeated_spans(docs: DataFrame) -> DataFrame:
    """doc_id, text_key and the word spans (start, stop) of windows that also start in a document with a smaller doc_id.

    text_key is ``xxhash64(text)``; it tells rows apart that share a doc_id.  Spans may touch or overlap.
    """
    spark = docs.sparkSession
    python_ready(spark)
    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text").where(
        "doc_id is not null and text is not null")
    total, parts = _crowding(texts)
    crowded = np.array(sorted(parts), np.int64)
    dealt = np.array([parts[cell] for cell in crowded.tolist()], np.int64)

    def packer(turn):
        def pack(batches):
            for batch in batches:
                packed = PackedWindows(batch["text"].to_pylist())
                packed.keep(packed.minimiser % ROUNDS == turn)
                doc_ids = batch["doc_id"].to_numpy()[packed.text]
                part = np.full(len(doc_ids), -1, np.int32)
                if len(crowded):
                    cells = _cells(packed.minimiser)
                    at = np.minimum(np.searchsorted(crowded, cells), len(crowded) - 1)
                    split = crowded[at] == cells
                    mixed = (doc_ids[split].astype(np.uint64) * _MIX) >> np.uint64(33)
                    part[split] = mixed.astype(np.int64) % dealt[at[split]]
                yield pa.RecordBatch.from_arrays([
                    pa.array(packed.minimiser), pa.array(part), pa.array(doc_ids),
                    pa.array(batch["text_key"].to_numpy()[packed.text]), pa.array(packed.start.astype(np.int32)),
                    pa.array(packed.strings(), pa.binary())],
                    names=["minimiser", "part", "doc_id", "text_key", "start", "words"])
        return pack

    def find(batches):
        held, rows = [], 0
        for batch in batches:
            held.append(batch)
            rows += len(batch)
            if rows < TOGETHER:
                continue
            table = pa.Table.from_batches(held)
            minimiser, part = table["minimiser"].to_numpy(), table["part"].to_numpy()
            bounds = np.flatnonzero((np.diff(minimiser) != 0) | (np.diff(part) != 0))
            if len(bounds):
                yield _found_earlier(table[:bounds[-1] + 1])
                held = table[bounds[-1] + 1:].to_batches()
                rows = sum(map(len, held))
        if rows:
            yield _found_earlier(pa.Table.from_batches(held))

    def one_round(turn):
        packed = texts.mapInArrow(
            packer(turn), "minimiser long, part int, doc_id long, text_key long, start int, words binary")
        packed = packed.repartition(_partitions(spark, total // ROUNDS), "minimiser", "part")
        return stored(packed.sortWithinPartitions("minimiser", "part").mapInArrow(
            find, "doc_id long, text_key long, start long, stop long, window binary"), "repeated-windows")

    found = reduce(DataFrame.union, map(one_round, range(ROUNDS)))
    spans = found.where("window is null").drop("window")
    if parts:
        least = F.min("doc_id").over(Window.partitionBy("window"))
        between = found.where("window is not null").withColumn("least", least).where("doc_id > least")
        spans = spans.union(between.drop("window", "least"))
    return spans


def _partitions(spark: SparkSession, packed_strings: int) -> int:
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(packed_strings / PER_PARTITION))


@F.arrow_udf(T.StructType([T.StructField("text", T.StringType()), T.StructField("n_words", T.LongType()),
                           T.StructField("n_removed", T.LongType())]))
def _without(texts: pa.Array, spans: pa.Array) -> pa.Array:
    out = []
    for text, cut in zip(texts, spans):
        words, kept, at = (text.as_py() or "").encode().split(), [], 0
        for span in sorted(cut.as_py() or [], key=lambda span: span["start"]):
            kept += words[at:span["start"]]
            at = max(at, span["stop"])
        kept += words[at:]
        out.append({"text": b" ".join(kept).decode(), "n_words": len(words), "n_removed": len(words) - len(kept)})
    return pa.array(out, pa.struct([("text", pa.string()), ("n_words", pa.int64()), ("n_removed", pa.int64())]))


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """doc_id, text (the words left, joined by one space), n_words and n_removed of every row of ``docs``.

    A word goes if a window of ``WINDOW`` words covers it that also starts, word for word, in a document with a smaller
    doc_id.  Windows are judged on the input, so removal in one text changes nothing in another.  Null and empty texts
    have no words and become empty; texts shorter than a window stay whole.  Rows that share a doc_id do not
    count as earlier than each other; rows without one lose nothing and are earlier than none.  An empty table gives no
    rows; other columns are ignored.
    """
    spans = repeated_spans(docs).groupBy("doc_id", "text_key").agg(F.collect_set(F.struct("start", "stop")).alias("spans"))
    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text")
    left = _without("text", "spans")
    return (texts.join(spans, ["doc_id", "text_key"], "left").select("doc_id", left.alias("left"))
            .select("doc_id", "left.text", "left.n_words", "left.n_removed"))


def document_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document an earlier one holds in passages, and a digest of the rest."""
    left = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
