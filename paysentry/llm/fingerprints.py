"""Merkle fingerprints of documents: equal roots mean equal texts, differing branches locate the edits.

The leaves are short pieces of a paragraph (a line), the next level is the
paragraph, runs of paragraphs form sections, and the root covers all sections.
Pieces restart at sentence ends and sections end where a paragraph's own
digest says so, so an edit changes only the branches that hold it.
"""

from __future__ import annotations

import re
from collections import Counter

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paysentry.llm.common import python_ready

PIECE = re.compile(r"[^.!?\n]{1,48}[.!?]*\n?|[.!?]+\n?|\n")
#: One paragraph in this many ends a section; hexadecimal digits kept of a leaf's digest.
SECTION, LEAF = 4, 8


def fingerprint(text: str | None) -> str:
    """``root/section/section...``: each section is its digest, a colon and its paragraphs joined by dots.

    A paragraph is written as the digests of its leaves.
    """
    sections, paragraphs, leaves = [], [], []
    root, section, paragraph = xxhash.xxh3_128(), xxhash.xxh3_64(), xxhash.xxh3_64()

    def close_section() -> None:
        nonlocal section, paragraphs
        root.update(section.digest())
        sections.append(f"{section.hexdigest()}:{'.'.join(paragraphs)}")
        section, paragraphs = xxhash.xxh3_64(), []

    for piece in PIECE.findall(text or ""):
        leaf = xxhash.xxh3_64_digest(piece)
        paragraph.update(leaf)
        leaves.append(leaf[:LEAF // 2].hex())
        if piece[-1] == "\n":
            section.update(paragraph.digest())
            paragraphs.append("".join(leaves))
            if paragraph.intdigest() % SECTION == 0:
                close_section()
            paragraph, leaves = xxhash.xxh3_64(), []
    if leaves:
        section.update(paragraph.digest())
        paragraphs.append("".join(leaves))
    if paragraphs:
        close_section()
    return "/".join([root.hexdigest(), *sections])


def _paragraphs(section: str) -> list[str]:
    return section.partition(":")[2].split(".")


def _leaves(section: str) -> list[str]:
    return [p[i:i + LEAF] for p in _paragraphs(section) for i in range(0, len(p), LEAF)]


def differing_branches(one: str, other: str) -> tuple[list[str], list[str]]:
    """The sections of each fingerprint that the other lacks, by their digests; equal branches are never opened."""
    if one.partition("/")[0] == other.partition("/")[0]:
        return [], []
    nodes = [[(section.partition(":")[0], section) for section in side.split("/")[1:]] for side in (one, other)]
    held = [Counter(digest for digest, _ in side) for side in nodes]
    branches = [dict(side) for side in nodes]
    return ([branches[0][digest] for digest in (held[0] - held[1]).elements()],
            [branches[1][digest] for digest in (held[1] - held[0]).elements()])


def likeness(one: str, other: str) -> float:
    """Share of leaves, from 0 to 1, that two fingerprints have in common; 1 for equal texts."""
    if one == other:
        return 1.0
    changed = [Counter(leaf for section in side for leaf in _leaves(section))
               for side in differing_branches(one, other)]
    count = lambda print_: sum((len(p) + LEAF - 1) // LEAF for s in print_.split("/")[1:] for p in _paragraphs(s))
    total = count(one) + count(other)
    apart = sum((changed[0] - changed[1]).values()) + sum((changed[1] - changed[0]).values())
    return 1.0 - apart / total if total else 0.0


def edited_paragraphs(one: str, other: str) -> list[int]:
    """Positions of the paragraphs of ``one`` that ``other`` does not hold."""
    mine, theirs = differing_branches(one, other)
    changed, held = Counter(mine), Counter(p for section in theirs for p in _paragraphs(section))
    found, at = [], 0
    for section in one.split("/")[1:]:
        paragraphs = _paragraphs(section)
        if changed[section]:
            changed[section] -= 1
            for place, paragraph in enumerate(paragraphs, at):
                if held[paragraph]:
                    held[paragraph] -= 1
                else:
                    found.append(place)
        at += len(paragraphs)
    return found


@F.arrow_udf(T.StringType())
def _fingerprints(texts: pa.Array) -> pa.Array:
    return pa.array([fingerprint(text.as_py()) for text in texts], pa.string())


@F.arrow_udf(T.DoubleType())
def _likeness(ones: pa.Array, others: pa.Array) -> pa.Array:
    return pa.array([None if a is None or b is None else likeness(a, b)
                     for a, b in zip(ones.to_pylist(), others.to_pylist())], pa.float64())


def add_fingerprints(docs: DataFrame, **texts: str | Column) -> DataFrame:
    """``docs`` with one fingerprint column per keyword, of the text column it names.

    Null texts have the fingerprint of an empty one, equal texts have equal
    fingerprints, and an empty table gives no rows.  A column of the same name
    as a keyword is replaced.
    """
    python_ready(docs.sparkSession)
    return docs.withColumns({name: _fingerprints(text) for name, text in texts.items()})


def fingerprint_likeness(one: str | Column, other: str | Column) -> Column:
    """How much of two fingerprints is alike, from 0 to 1; null if either is null."""
    return _likeness(one, other)
