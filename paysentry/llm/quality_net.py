"""Quality scores from a small byte-level convolutional network, written and trained in numpy.

A text is cut into overlapping chunks that cover all its bytes.  Learned
filters slide over each chunk, the strongest response of each filter in the
chunk feeds a small dense layer, and the mean over the text's chunks becomes
one probability that the text is good.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paysentry.llm.common import python_ready, seeded_position
from paysentry.sources.tables import read_table

CHUNK, STEP = 512, 384
WIDTH, STRIDE, BYTE_DIM, FILTERS, HIDDEN = 8, 2, 8, 32, 16

#: Bound of the training sample: texts per label, each used whole.
TEXTS_PER_LABEL = 1500


def chunk_text(text: str | None) -> np.ndarray:
    """All UTF-8 bytes of ``text`` as overlapping rows of ``CHUNK`` bytes.

    The last row ends with the text, so only texts shorter than a row are
    padded with zeros and the network can tell short texts from endings.
    """
    data = np.frombuffer((text or "").encode(), dtype=np.uint8)
    if len(data) <= CHUNK:
        return np.pad(data, (0, CHUNK - len(data)))[None]
    rows = np.lib.stride_tricks.sliding_window_view(data, CHUNK)
    return rows[np.append(np.arange(0, len(rows) - 1, STEP), len(rows) - 1)]


class ByteNet:
    """The network's weights with its forward pass and training step."""

    def __init__(self, seed: int = 5) -> None:
        rng = np.random.default_rng(seed)
        scaled = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        self.weights = {
            "bytes": rng.standard_normal((256, BYTE_DIM)).astype(np.float32),
            "filters": scaled(WIDTH * BYTE_DIM, FILTERS), "filter_bias": np.zeros(FILTERS, np.float32),
            "dense": scaled(FILTERS, HIDDEN), "dense_bias": np.zeros(HIDDEN, np.float32),
            "out": scaled(HIDDEN, 1)[:, 0], "out_bias": np.zeros(1, np.float32)}
        self.prior = 0.0  #: log-odds added to every text's score

    def _windows(self, chunks: np.ndarray) -> np.ndarray:
        signal = self.weights["bytes"][chunks].reshape(len(chunks), CHUNK * BYTE_DIM)
        windows = np.lib.stride_tricks.sliding_window_view(signal, WIDTH * BYTE_DIM, axis=1)
        return np.ascontiguousarray(windows[:, ::STRIDE * BYTE_DIM])

    def chunk_scores(self, chunks: np.ndarray) -> np.ndarray:
        """Log-odds that each chunk comes from a good text."""
        w, scores = self.weights, []
        for at in range(0, len(chunks), 256):
            pooled = (self._windows(chunks[at:at + 256]) @ w["filters"]).max(axis=1) + w["filter_bias"]
            hidden = np.maximum(np.maximum(pooled, 0) @ w["dense"] + w["dense_bias"], 0)
            scores.append(hidden @ w["out"] + w["out_bias"][0])
        return np.concatenate(scores)

    def gradients(self, chunks: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        w, n = self.weights, len(chunks)
        windows = self._windows(chunks)
        responses = windows @ w["filters"]
        best = responses.argmax(axis=1)
        pooled = np.take_along_axis(responses, best[:, None], axis=1)[:, 0] + w["filter_bias"]
        active = np.maximum(pooled, 0)
        hidden = active @ w["dense"] + w["dense_bias"]
        fired = np.maximum(hidden, 0)
        error = (1 / (1 + np.exp(-(fired @ w["out"] + w["out_bias"][0]))) - labels).astype(np.float32) / n
        d_hidden = np.outer(error, w["out"]) * (hidden > 0)
        d_pooled = (d_hidden @ w["dense"].T) * (pooled > 0)
        strongest = windows[np.arange(n)[:, None], best]
        d_window = (d_pooled[..., None] * w["filters"].T).reshape(-1, BYTE_DIM)
        places = best[..., None] * STRIDE + np.arange(WIDTH)
        seen = chunks[np.arange(n)[:, None, None], places].ravel()
        d_bytes = np.stack([np.bincount(seen, d_window[:, k], 256) for k in range(BYTE_DIM)], axis=1)
        return {"bytes": d_bytes, "filters": np.einsum("nf,nfk->kf", d_pooled, strongest),
                "filter_bias": d_pooled.sum(0), "dense": active.T @ d_hidden, "dense_bias": d_hidden.sum(0),
                "out": fired.T @ error, "out_bias": error.sum(keepdims=True)}

    def fit(self, texts: list[np.ndarray], labels: np.ndarray, steps: int = 800, rate: float = 3e-3,
            seed: int = 6) -> None:
        """Minimise the log loss with Adam over the chunks of ``texts``, with equal weight for texts and for labels."""
        rng = np.random.default_rng(seed)
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        sides = [np.flatnonzero(labels == value) for value in (0, 1)]
        for step in range(1, steps + 1):
            rows = np.concatenate([rng.choice(side, 64) for side in sides])
            chunks = np.stack([texts[row][rng.integers(len(texts[row]))] for row in rows])
            for k, g in self.gradients(chunks, labels[rows]).items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.001 * (g * g - square[k])
                move = (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.999 ** step)) + 1e-8)
                self.weights[k] -= (rate * (1 - step / (steps + 1)) * move).astype(np.float32)

    def score(self, text: str | None) -> float:
        """Probability that the whole ``text`` is good."""
        odds = float(self.chunk_scores(chunk_text(text)).mean()) + self.prior
        return float(1 / (1 + np.exp(-np.clip(odds, -50, 50))))


def train_quality_net(docs: DataFrame, labels: DataFrame, texts_per_label: int = TEXTS_PER_LABEL,
                      seed: int = 5) -> ByteNet:
    """Fit a network on a bounded, seeded sample of labelled texts.

    ``labels`` has doc_id and quality (1 good, 0 bad; nulls are ignored).  At
    most ``texts_per_label`` texts of each label are used, each with all its
    chunks, and the labels' true shares are restored afterwards as a prior.  With fewer than two labels every text gets the
    share of good labels, or one half without any.
    """
    python_ready(docs.sparkSession)
    known = labels.where("quality in (0, 1) and doc_id is not null").select("doc_id", "quality")
    shares = {row.quality: row["count"] for row in known.groupBy("quality").count().collect()}
    good, bad = shares.get(1, 0), shares.get(0, 0)
    net = ByteNet(seed)
    net.prior = float(np.log((good + 1) / (bad + 1)))
    picked = None
    for value in (0, 1):
        part = known.where(F.col("quality") == value).orderBy(seeded_position(seed, "doc_id"), "doc_id")
        part = part.limit(texts_per_label)
        picked = part if picked is None else picked.union(part)
    rows = (docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
            .select("quality", F.coalesce("text", F.lit("")).alias("text")).collect())
    rows.sort()  # the same fit in whatever order rows arrive
    if len({row.quality for row in rows}) < 2:
        for name in ("out", "out_bias"):
            net.weights[name][:] = 0
        return net
    net.fit([chunk_text(row.text) for row in rows], np.array([row.quality for row in rows], np.float32))
    return net


def quality_score(net: ByteNet, text: str | Column = "text") -> Column:
    """The score of each whole text as a column; null texts count as empty."""
    @F.arrow_udf(T.DoubleType())
    def scored(texts: pa.Array) -> pa.Array:
        return pa.array([net.score(value.as_py()) for value in texts], pa.float64())

    return scored(text)


def held_out(doc_id: str = "doc_id") -> Column:
    """The quarter of documents whose labels training never sees."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def score_documents(docs: DataFrame, labels: DataFrame, keep_from: float = 0.7) -> DataFrame:
    """doc_id, held_out, score (0 to 1) and predicted (1 from ``keep_from`` on) of every text.

    Scores come from the text alone.  Null texts count as empty, repeated rows
    score alike, an empty table gives no rows, and other columns are ignored.
    """
    net = train_quality_net(docs, labels.where(~held_out()))
    return (docs.select("doc_id", held_out().alias("held_out"), quality_score(net).alias("score"))
            .withColumn("predicted", (F.col("score") >= keep_from).cast("int")))


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of all documents, learned from the labelled ones that are not held out."""
    return score_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
