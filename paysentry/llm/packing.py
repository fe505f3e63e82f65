"""Hierarchical packing: documents become full training sequences of several context lengths.

A document's tail goes to the shortest context tier that holds it.  Tails in
the longest tier open a window and its gap is filled from shorter tiers; the
shorter tiers fill windows of their own.  Documents may be cut, so every
window is filled exactly, and windows of one length are grouped into steps
with equal numbers of tokens.
"""

from __future__ import annotations

import base64
import os
import re
from collections import Counter, deque
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentry.llm.common import python_ready
from paysentry.sources.tables import read_table

TIERS = (256, 512, 1024, 2048)
END_OF_DOCUMENT = 1
STEP_TOKENS = 1 << 17
#: Long tails that wait for short ones before one of them is cut to fill the others' gaps.
WAITING = 32
TOKENIZER = "byte_bpe_50k.tiktoken"

#: How the vocabulary's texts are split before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: White space this long overflows the tokenizer's own splitter; such texts are split here instead.
LONG_SPACE = re.compile(r"\s{4096}")
SPLIT_HERE = regex.compile(SPLIT.replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}"))

SCHEMA = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
          "context int, step_id long, ids binary")


@lru_cache(maxsize=2)
def load_tokenizer(path: str) -> tiktoken.Encoding:
    """The byte-level BPE vocabulary stored at ``path`` as one base64 token and rank per line."""
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def token_ids(tokenizer: tiktoken.Encoding, text: str | None) -> np.ndarray:
    """The ids of the whole text, then the end-of-document id."""
    text = text or ""
    if LONG_SPACE.search(text):
        ids = [i for part in SPLIT_HERE.findall(text) for i in tokenizer._encode_single_piece(part)]
    else:
        ids = tokenizer.encode_ordinary(text)
    return np.array([*ids, END_OF_DOCUMENT], "<u4")


class TierPacker:
    """Packs a stream of documents; ``windows`` collects (context, pieces) as windows fill up."""

    def __init__(self, tiers: tuple[int, ...] = TIERS) -> None:
        self.tiers, self.longest = sorted(tiers), max(tiers)
        self.queues = {tier: deque() for tier in self.tiers}
        self.queued = Counter()
        self.windows: list[tuple[int, list[tuple]]] = []

    def _route(self, piece: tuple, front: bool = False) -> None:
        """Queue a (document, start, ids) piece in the shortest tier that holds it."""
        tier = next(t for t in self.tiers if t >= len(piece[2]))
        (self.queues[tier].appendleft if front else self.queues[tier].append)(piece)
        self.queued[tier] += len(piece[2])

    def _take(self, room: int, tiers: list[int]) -> tuple:
        """A whole piece that fits ``room``, from the longest tier that has one, or else the start of a longer one."""
        fits = [t for t in tiers if self.queues[t] and len(self.queues[t][0][2]) <= room]
        tier = max(fits) if fits else min(t for t in tiers if self.queues[t])
        doc, start, ids = self.queues[tier].popleft()
        self.queued[tier] -= len(ids)
        if len(ids) > room:
            self._route((doc, start + room, ids[room:]), front=True)
        return doc, start, ids[:room]

    def _fill(self, context: int, tiers: list[int], first: list[tuple] = ()) -> None:
        pieces, room = list(first), context - sum(len(p[2]) for p in first)
        while room and any(self.queues[t] for t in tiers):
            pieces.append(self._take(room, tiers))
            room -= len(pieces[-1][2])
        self.windows.append((context, pieces))

    def add(self, doc, ids: np.ndarray) -> None:
        whole = len(ids) - len(ids) % self.longest
        for start in range(0, whole, self.longest):
            self.windows.append((self.longest, [(doc, start, ids[start:start + self.longest])]))
        if whole < len(ids):
            self._route((doc, whole, ids[whole:]))
        shorter = self.tiers[:-1]
        while self.queues[self.longest]:
            gap = self.longest - len(self.queues[self.longest][0][2])
            waiting = len(self.queues[self.longest])
            if sum(self.queued[t] for t in shorter) < gap and waiting < WAITING:
                break
            tail = self.queues[self.longest].popleft()
            self.queued[self.longest] -= len(tail[2])
            self._fill(self.longest, shorter if waiting < WAITING else self.tiers, [tail])
        for tier in shorter:
            while self.queued[tier] >= tier + self.longest:  # the rest stays for the gaps of long windows
                self._fill(tier, [tier])

    def finish(self) -> None:
        """Put all that is left into the longest windows; only the last one can have room."""
        while any(self.queues.values()):
            self._fill(self.longest, self.tiers)


def pack_documents(docs: DataFrame, tokenizer: str | None = None, step_tokens: int = STEP_TOKENS) -> DataFrame:
    """Tokenise and pack ``docs`` (doc_id, text); one row per piece of a document in a sequence.

    ``tokenizer`` is the vocabulary's path, by default in the folder that the
    environment variable TOKENIZER_DIR names.  Each partition is packed as it is read, without a shuffle, and
    leaves at most one sequence with room.  Returns the piece's document, first token there and length, the
    document's tokens, the sequence, the piece's offset in it, the sequence's context length, its step (step_id:
    sequences of one length, ``step_tokens`` in all, fewer only at a partition's end) and ``ids`` (little-endian
    32-bit).  Every document ends in token 1; null texts are empty and have only that one.  Repeated rows are
    packed each, an empty table gives no rows, and other input columns are ignored.
    """
    python_ready(docs.sparkSession)
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)

    def pack(batches):
        tokenizer = load_tokenizer(path)
        packer, base = TierPacker(), TaskContext.get().partitionId() << 36
        done, tokens, steps = 0, Counter(), {}

        def filled():
            nonlocal done
            rows = []
            for context, pieces in packer.windows:
                step = steps.setdefault((context, tokens[context] // step_tokens), len(steps))
                tokens[context] += context
                offset = 0
                for (doc, total), start, ids in pieces:
                    rows.append((doc, start, len(ids), total, base + done, offset, context, base + step,
                                 ids.tobytes()))
                    offset += len(ids)
                done += 1
            packer.windows.clear()
            return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(
                zip(*rows), [pa.int64()] * 6 + [pa.int32(), pa.int64(), pa.binary()])], names=names)

        for batch in batches:
            for doc, text in zip(*(column.to_pylist() for column in batch.columns)):
                ids = token_ids(tokenizer, text)
                packer.add((doc, len(ids)), ids)
                if len(packer.windows) >= 1000:
                    yield filled()
        packer.finish()
        if packer.windows:
            yield filled()

    names = [field.split()[0] for field in SCHEMA.split(", ")]
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, SCHEMA)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences, with a checksum of its tokens."""
    packed = pack_documents(read_table(spark, data_dir, "documents"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset", "context", "step_id")
