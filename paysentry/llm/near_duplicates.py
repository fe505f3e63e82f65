"""Near-duplicate groups by circulant MinHash, confirmed on full shingle sets.

Signatures come from two permutations: the first scatters a document's
shingles, the second gives every coordinate, shifted by one place for each.
Documents that agree on a band of coordinates are compared by signature, which
splits the corpus into loose groups; within those, shingle sets are compared
exactly.  Equal sets are collapsed first, and documents already known to be
connected are not compared again, so large groups of copies stay cheap.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paysentry.llm.common import python_ready, stored
from paysentry.sources.tables import read_table

BANDS, ROWS = 32, 5
COORDINATES = BANDS * ROWS
#: Places that the permutations deal shingles to.
PLACES = 1 << 20
#: Signature agreement this far below the wanted similarity (4.5 standard deviations) still counts as a candidate.
SLACK = 0.142
#: Documents per block of a bucket, and shingles per block of a group; larger ones are compared block by block.
BUCKET_BLOCK, GROUP_BLOCK = 2000, 2_000_000


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of ``size`` words, A-Z lower-cased; shorter texts are one run."""
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(size, len(words))
    runs = np.full(len(words) - width + 1, width, np.uint64)
    for at in range(width):
        runs = (runs ^ hashes[at:len(hashes) - width + 1 + at]) * np.uint64(0x9E3779B97F4A7C15)
        runs ^= runs >> np.uint64(29)
    return np.unique(runs)


class CirculantMinHash:
    """Signatures of ``COORDINATES`` values from two permutations."""

    def __init__(self, seed: int = 7) -> None:
        rng = np.random.default_rng(seed)
        self._scatter = np.uint64(rng.integers(1 << 62) * 2 + 1)
        circle = rng.permutation(PLACES).astype(np.uint32)
        # Row s holds the second permutation at s, s + 1, ...: all its shifts at once.
        self._shifted = np.lib.stride_tricks.sliding_window_view(
            np.concatenate([circle, circle[:COORDINATES - 1]]), COORDINATES)

    def __call__(self, shingles: np.ndarray) -> np.ndarray:
        places = (shingles * self._scatter) >> np.uint64(44)
        lowest = [self._shifted[places[at:at + 4096]].min(axis=0) for at in range(0, len(places), 4096)]
        return np.min(lowest, axis=0)


def band_keys(signature: np.ndarray) -> list[int]:
    """One signed 64-bit key per band of coordinates."""
    data = [xxhash.xxh3_64_digest(band.tobytes(), seed=i) for i, band in enumerate(signature.reshape(BANDS, ROWS))]
    return np.frombuffer(b"".join(data), np.int64).tolist()


def _signed(docs: DataFrame, size: int) -> DataFrame:
    """doc_id, set size, set digest, band keys and a one-byte-per-coordinate signature of each text."""
    def sign(batches):
        minhash = CirculantMinHash()
        for batch in batches:
            out = []
            for doc, text in zip(*(column.to_pylist() for column in batch.columns)):
                shingles = shingle_set(text, size)
                if not len(shingles):
                    out.append((doc, 0, None, None, None))
                    continue
                signature = minhash(shingles)
                out.append((doc, len(shingles), xxhash.xxh3_128_digest(shingles.tobytes()), band_keys(signature),
                            signature.astype(np.uint8).tobytes()))
            if out:
                kinds = [pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)],
                                                 names=["doc_id", "n_shingles", "digest", "bands", "signature"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sign, "doc_id long, n_shingles long, digest binary, bands array<long>, signature binary")


def _clusters(n: int, similar: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[list[int]]:
    """The connected groups of items 0..n-1; ``similar`` tells which of some items are linked to one."""
    left = np.arange(n)
    while len(left):
        group, at, left = [int(left[0])], 0, left[1:]
        while at < len(group) and len(left):
            hit = similar(group[at], left)
            group += left[hit].tolist()
            left, at = left[~hit], at + 1
        yield group


def _alike_signatures(rows: list[bytes], similarity: float):
    table = np.frombuffer(b"".join(rows), np.uint8).reshape(len(rows), COORDINATES)
    least = (similarity - SLACK) * COORDINATES
    return lambda one, others: (table[others] == table[one]).sum(axis=1) >= least


def _alike_sets(sets: list[np.ndarray], percent: int):
    sizes = np.array([len(s) for s in sets])
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    sets = np.split(codes, np.cumsum(sizes)[:-1])
    held = np.zeros(codes.max() + 1, bool)

    def alike(one: int, others: np.ndarray) -> np.ndarray:
        a, b = sizes[one], sizes[others]
        hit = 100 * np.minimum(a, b) >= percent * np.maximum(a, b)
        if hit.any():
            held[sets[one]] = True
            near = others[hit]
            starts = np.concatenate([[0], np.cumsum(sizes[near])[:-1]])
            both = np.add.reduceat(held[np.concatenate([sets[i] for i in near])].astype(np.int64), starts)
            held[sets[one]] = False
            hit[hit] = 100 * both >= percent * (a + sizes[near] - both)
        return hit

    return alike


def _links(rows: DataFrame, keys: list[str], linker: Callable[[list], Callable]) -> DataFrame:
    """Link the ``node`` values of rows with equal ``keys`` by their ``content``: (node, smallest of its cluster)."""
    def link(batches):
        key, nodes, contents = None, [], []

        def finish():
            if len(nodes) < 2:
                return []
            found = []
            for cluster in _clusters(len(nodes), linker(contents)):
                members = {nodes[i] for i in cluster}
                least = min(members)
                found += [(node, least) for node in members if node != least]
            return found

        for batch in batches:
            out, columns = [], [column.to_pylist() for column in batch.columns]
            for *here, node, content in zip(*columns):
                if here != key:
                    out += finish()
                    key, nodes, contents = here, [], []
                nodes.append(node)
                contents.append(content)
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)], names=["node", "other"])
        if out := finish():
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)], names=["node", "other"])

    rows = rows.select(*keys, "node", "content").repartition(*keys).sortWithinPartitions(*keys)
    return rows.mapInArrow(link, "node long, other long").distinct()


def _blocks(rows: DataFrame, count: F.Column) -> DataFrame:
    """Repeat rows so that every two of a key's ``count`` blocks meet once, as block pair (low, high)."""
    own = F.pmod(F.xxhash64("node"), count)
    met = F.transform(F.sequence(F.lit(0).cast("long"), count - 1),
                      lambda other: F.struct(F.least(own, other).alias("low"), F.greatest(own, other).alias("high")))
    return rows.withColumn("met", F.explode(met)).select("*", "met.low", "met.high").drop("met")


def connected(edges: DataFrame) -> DataFrame:
    """(node, component) for the nodes of ``edges`` (node > other) that are not themselves the smallest they reach.

    Alternates two star steps, which hang each node's neighbours on the smallest of them, until only stars are left.
    """
    state = None
    while True:
        both = edges.union(edges.select("other", "node"))
        least = both.groupBy("node").agg(F.min("other").alias("least"))
        large = (both.join(least, "node").where("other > node")
                 .select(F.col("other").alias("node"), F.least("least", "node").alias("other")).distinct())
        least = large.groupBy("node").agg(F.min("other").alias("least"))
        small = large.join(least, "node")
        edges = stored(small.select("node", F.col("least").alias("other"))
                       .union(small.where("other != least").select("other", "least")).distinct(), "stars")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.withColumnRenamed("other", "component")
        state = now


def group_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id (the smallest doc_id reachable) and kept (it is the document's own).

    Documents are linked when their sets of ``shingle_words``-word runs have a Jaccard similarity of
    ``percent`` / 100 or more.  A pair at exactly 0.8 is missed with a chance of about 3 in a million.  Texts
    without words, nulls included, are linked with nothing.  Rows with the same doc_id count as one document;
    rows without one take the component of equal texts.  An empty table gives no rows; other columns are ignored.
    """
    python_ready(docs.sparkSession)
    signed = stored(_signed(docs, shingle_words), "signatures")
    sets = stored(signed.where("doc_id is not null and digest is not null").groupBy("digest").agg(
        F.min("doc_id").alias("node"), F.first("bands").alias("bands"), F.first("signature").alias("content"),
        F.first("n_shingles").alias("n_shingles")), "shingle-sets")

    buckets = sets.select("node", F.explode("bands").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    meetings = _blocks(buckets.join(shared, "bucket"), F.ceil(F.col("members") / BUCKET_BLOCK))
    candidates = _links(meetings.join(sets.select("node", "content"), "node"), ["bucket", "low", "high"],
                        lambda rows: _alike_signatures(rows, percent / 100))
    loose = connected(stored(candidates, "candidates"))
    loose = loose.union(loose.select("component", "component").distinct())
    loose = loose.join(sets.select("node", "n_shingles"), "node")
    weight = loose.groupBy("component").agg(F.sum("n_shingles").alias("weight"))
    members = _blocks(loose.join(weight, "component"), F.ceil(F.col("weight") / GROUP_BLOCK))
    texts = docs.where(F.col("text").rlike(r"[^\x20\x09-\x0D]")).select(
        F.col("doc_id").cast("long").alias("node"), F.col("text").alias("content"))
    links = _links(texts.join(members.select("node", "component", "low", "high"), "node"), ["component", "low", "high"],
                   lambda rows: _alike_sets([shingle_set(text, shingle_words) for text in rows], percent))
    components = connected(stored(links, "links"))

    found = (sets.select("digest", "node").join(components, "node", "left")
             .select("digest", F.coalesce("component", "node").alias("component_id")))
    return (signed.select("doc_id", "n_shingles", "digest").join(found, "digest", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")) & F.col("doc_id").isNotNull()))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, that with the smallest doc_id.

    Of rows that share a doc_id one stays; rows without one cannot be told apart and all stay.
    """
    kept = group_near_duplicates(docs, shingle_words, percent).where("kept").select("doc_id")
    first = docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns)
    return first.union(docs.where("doc_id is null"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, by runs of two words."""
    return group_near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=2)
