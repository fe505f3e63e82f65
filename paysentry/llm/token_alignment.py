"""Alignment of two tokenizers' ids over the same text, by divide and conquer at shared cuts.

Both token sequences spell the same bytes.  Where a token of each ends at the
same byte, the text can be cut for both.  Each stretch is cut at the shared end
nearest its middle, found by bisection, and so are its halves; a stretch without
one is a group of tokens that only match as a whole.  All texts of a batch are
cut at the same time, level by level.
"""

from __future__ import annotations

import hashlib
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from paysentry.llm.common import python_ready, stored
from paysentry.llm.packing import TOKENIZER, load_tokenizer, token_ids
from paysentry.sources.tables import read_table

PIECES = "piece_bpe_32k.model"

#: Texts aligned at the same time; few, so that their offsets stay in a processor's cache.
TOGETHER = 100

SCHEMA = "doc_id long, a_ids binary, b_ids binary, a_sizes binary, b_sizes binary"


class PieceVocabulary:
    """A sentencepiece model with the bytes that each of its ids stands for."""

    def __init__(self, path: str) -> None:
        self._model = SentencePieceProcessor(model_file=path)
        pieces = map(self._model.id_to_piece, range(self._model.get_piece_size()))
        self.bytes = [bytes([int(piece[3:5], 16)]) if self._model.is_byte(i) else piece.replace("▁", " ").encode()
                      for i, piece in enumerate(pieces)]

    def encode(self, text: str) -> list[int]:
        return self._model.encode(text)


class ByteVocabulary:
    """A byte-level BPE vocabulary with the bytes that each of its ids stands for."""

    def __init__(self, path: str) -> None:
        self._model = load_tokenizer(path)
        self.bytes = [self._model.decode_single_token_bytes(i) for i in range(self._model.n_vocab)]

    def encode(self, text: str) -> list[int]:
        return token_ids(self._model, text)[:-1].tolist()


@lru_cache(maxsize=2)
def load_vocabularies(byte_bpe: str, pieces: str) -> tuple[ByteVocabulary, PieceVocabulary]:
    return ByteVocabulary(byte_bpe), PieceVocabulary(pieces)


def _paths(folder: str | None) -> tuple[str, str]:
    folder = folder or os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, TOKENIZER), os.path.join(folder, PIECES)


def shared_cuts(a_ends: np.ndarray, b_ends: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Sorted places in ``a_ends`` whose value is in ``b_ends`` too.

    Both are ascending byte offsets.  ``last`` has the places in ``a_ends`` where the texts end, which are shared.
    """
    found = [last]
    low, high = np.append(0, last[:-1] + 1), last
    while True:
        open_ = high > low
        low, high = low[open_], high[open_]
        if not len(low):
            return np.sort(np.concatenate(found))
        middle = (low + high - 1) // 2
        cut = np.where(_in(b_ends, a_ends[middle]), middle, -1)
        waiting, away = np.flatnonzero(cut < 0), 1
        while len(waiting):  # no shared end in the middle: try those ever further from it
            for at in (middle[waiting] + away, middle[waiting] - away):
                inside = (at >= low[waiting]) & (at < high[waiting])
                inside[inside] = _in(b_ends, a_ends[at[inside]])
                cut[waiting[inside]] = at[inside]
            away += 1
            waiting = waiting[(cut[waiting] < 0) & (middle[waiting] + away <= high[waiting])]
        halved = cut >= 0
        low, high, cut = low[halved], high[halved], cut[halved]
        found.append(cut)
        low, high = np.stack([low, cut + 1], axis=1).ravel(), np.stack([cut, high], axis=1).ravel()


def _in(b_ends: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``ends`` bisection finds in ``b_ends``; none may lie beyond its last."""
    return b_ends[np.searchsorted(b_ends, ends)] == ends


def align_tokens(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Token ids of every text under two tokenizers, cut into the smallest groups that spell the same bytes.

    ``tokenizers`` is the folder of the vocabularies, by default the one that the environment variable TOKENIZER_DIR names.
    a_ids are byte-level BPE ids of a space and the text, b_ids sentencepiece ids of the text; a_sizes and b_sizes have
    the number of ids in each group.  All four hold little-endian 32-bit numbers.  Names of special tokens in a text are plain text.  Null and empty texts, and those
    that a tokenizer does not spell byte for byte (it may normalise characters), have none.  Repeated rows are
    aligned alike, an empty table gives no rows, and other columns are ignored.
    """
    python_ready(docs.sparkSession)
    paths = _paths(tokenizers)

    def align(batches):
        a, b = load_vocabularies(*paths)
        a_lengths, b_lengths = (np.array([len(token) for token in side.bytes]) for side in (a, b))
        for batch in batches:
            for at in range(0, len(batch), TOGETHER):
                yield aligned(batch.slice(at, TOGETHER), a, b, a_lengths, b_lengths)

    def aligned(batch, a, b, a_lengths, b_lengths):
        encoded = []
        for text in batch["text"].to_pylist():
            one, other = (a.encode(" " + text), b.encode(text)) if text else ([], [])
            if any(b"".join(map(side.bytes.__getitem__, ids)) != (" " + text).encode()
                   for side, ids in ((a, one), (b, other)) if text):
                one, other = [], []
            encoded.append((np.array(one, "<i4"), np.array(other, "<i4")))
        a_ids, b_ids = map(np.concatenate, zip(*encoded))
        counts = np.array([[len(one), len(other)] for one, other in encoded])
        a_ends, b_ends = np.cumsum(a_lengths[a_ids]), np.cumsum(b_lengths[b_ids])
        stops = np.cumsum(counts[:, 0])
        cuts = shared_cuts(a_ends, b_ends, stops[counts[:, 0] > 0] - 1)
        sizes = [np.diff(ends, prepend=-1).astype("<i4") for ends in (cuts, np.searchsorted(b_ends, a_ends[cuts]))]
        groups = np.searchsorted(cuts, stops)[:-1]
        columns = [*zip(*encoded), *(np.split(side, groups) for side in sizes)]
        return pa.RecordBatch.from_arrays(
            [batch["doc_id"], *[pa.array([row.tobytes() for row in column], pa.binary()) for column in columns]],
            names=["doc_id", "a_ids", "b_ids", "a_sizes", "b_sizes"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(align, SCHEMA)


def _flat(column: pa.BinaryArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<i4")


def _counts(column: pa.BinaryArray) -> np.ndarray:
    return pc.binary_length(column).to_numpy().astype(np.int64) // 4


def _links(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The pair of ids (a, then b in the lower 32 bits) that ends each group, and where each document's groups begin."""
    a_last = _flat(batch["a_ids"])[np.cumsum(_flat(batch["a_sizes"])) - 1].astype(np.int64)
    b_last = _flat(batch["b_ids"])[np.cumsum(_flat(batch["b_sizes"])) - 1]
    return (a_last << 32) | b_last, np.append(0, np.cumsum(_counts(batch["a_sizes"])))


def link_counts(aligned: DataFrame) -> DataFrame:
    """How often each pair of ids (a, b) ends at the same byte in all of ``aligned``, as ``held``.

    One token of a pair always ends in the bytes of the other, so the vocabularies bound the number of pairs,
    at a few hundred thousand, however large the corpus is.
    """
    def count(batches):
        for batch in batches:
            links, held = np.unique(_links(batch)[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(links >> 32), pa.array(links & 0xFFFFFFFF), pa.array(held)],
                                             names=["a", "b", "held"])

    return aligned.mapInArrow(count, "a long, b long, held long").groupBy("a", "b").agg(F.sum("held").alias("held"))


def _listed_groups(batch: pa.RecordBatch, starts: np.ndarray, table: list[str]) -> list[str]:
    """Each document's groups as ``a1,a2|b1;a3|b2``; ``starts`` is where its groups begin."""
    a_ids, b_ids, a_sizes, b_sizes = (_flat(batch[name]) for name in ("a_ids", "b_ids", "a_sizes", "b_sizes"))
    a_ends, b_ends = np.cumsum(a_sizes), np.cumsum(b_sizes)
    pieces = np.empty(len(a_ids) + len(b_ids), np.int64)
    for ids, ends, sizes, shift, first in ((a_ids, a_ends, a_sizes, b_ends - b_sizes, 0),
                                           (b_ids, b_ends, b_sizes, a_ends, len(table) // 2)):
        closes = np.zeros(len(ids), np.int64)
        closes[ends - 1] = 1
        pieces[np.arange(len(ids)) + np.repeat(shift, sizes)] = first + 2 * ids + closes
    bounds = np.append(0, a_ends + b_ends)[starts].tolist()
    return ["".join(map(table.__getitem__, pieces[one:other].tolist()))[:-1] for one, other in zip(bounds, bounds[1:])]


def score_links(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Per row of ``aligned`` how well its linked ids (those that end at the same byte) agree with all others.

    Returns doc_id, n_a and n_b (ids), n_groups, n_links, n_best (links whose pair is the most frequent one of its b id),
    count_sum (how often the linked pairs are held in all, summed) and groups_sha256, a digest of the groups written
    as ``a1,a2|b1;a3|b2,b3``, which is empty for a row without ids.  ``counts`` is that of ``link_counts``, whose size
    the vocabularies bound; every task gets a copy.
    """
    table = counts.select((F.shiftleft("a", 32) + F.col("b")).alias("link"), "b", "held").toPandas().sort_values("link")
    links, held = table["link"].to_numpy(), table["held"].to_numpy()
    best = (table["held"] == table.groupby("b")["held"].transform("max")).to_numpy()
    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]

    def score(batches):
        written = [f"{i}{mark}" for close in "|;" for i in range(1 << 17) for mark in ("," + close)]
        for batch in (rows.slice(at, TOGETHER) for rows in batches for at in range(0, len(rows), TOGETHER)):
            found, starts = _links(batch)
            at = np.searchsorted(links, found)
            sums = [np.diff(np.append(0, np.cumsum(values[at], dtype=np.int64))[starts]) for values in (best, held)]
            digests = [hashlib.sha256(text.encode()).hexdigest() if text else ""
                       for text in _listed_groups(batch, starts, written)]
            sizes = [_counts(batch[name]) for name in ("a_ids", "b_ids", "a_sizes", "a_sizes")]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, [*sizes, *sums]),
                                              pa.array(digests, pa.string())], names=names)

    return aligned.mapInArrow(score, ", ".join(f"{name} long" for name in names[:-1]) + ", groups_sha256 string")


def document_token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the two public tokenizers' ids of every document match, and how typical the matches are of all documents."""
    aligned = stored(align_tokens(read_table(spark, data_dir, "documents")), "aligned-tokens")
    return score_links(aligned, link_counts(aligned))
