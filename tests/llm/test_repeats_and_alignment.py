"""Repeated passages, periodic runs and token alignment against plain restatements, with odd rows."""

import os
import random
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from paysentry.llm import periodic_runs, repeated_passages, token_alignment

SCHEMA = "doc_id long, text string, start string, words string, spans string, window string"
WORDS = "stone river lamp green over walks the a of quiet table sings north paper holds seven".split()


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "s", "ly", "er"]) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    passage = prose(100, 40)
    texts = [prose(i, 40 + i) for i in range(20)] + [
        None, "", " \n\t", "word", " ".join(prose(3, 43).split()[:13]), "x " * 400, prose(7, 3000)]
    texts += [f"{prose(200 + i, i)}\n{passage}\t{prose(300 + i, 20)}" for i in range(60)] + [texts[5]] * 40
    rows = list(enumerate(texts))
    return rows + [rows[2], (4, prose(5, 60)), (4, prose(5, 60) + " more"), (None, texts[1]), (None, prose(900, 30))]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(*row, "q", "r", "s", "t") for row in rows], SCHEMA).cache()


def kept_words(rows):
    split = [(doc, (text or "").split()) for doc, text in rows]
    first = {}
    for doc, words in split:
        for at in range(len(words) - 12 if doc is not None else 0):
            window = tuple(words[at:at + 13])
            first[window] = min(doc, first.get(window, doc))
    for doc, words in split:
        gone = {at + i for at in range(len(words) - 12 if doc is not None else 0)
                if first[tuple(words[at:at + 13])] < doc for i in range(13)}
        yield doc, " ".join(w for i, w in enumerate(words) if i not in gone), len(words), len(gone)


@pytest.mark.parametrize("part", [repeated_passages.PART, 3])
def test_repeated_passages_equal_brute_force(docs, rows, part, monkeypatch):
    monkeypatch.setattr(repeated_passages, "PART", part)  # 3: nearly every bucket is crowded
    found = Counter(map(tuple, repeated_passages.remove_repeated_passages(docs).collect()))
    assert found == Counter(kept_words(rows))


def test_equal_hashes_of_different_windows_are_told_apart(monkeypatch):
    monkeypatch.setattr(repeated_passages, "_MIX", np.uint64(0))
    words = np.array([*range(13), 99, *range(1, 14), *range(13)])
    starts = np.array([0, 14, 27])
    order, groups = repeated_passages._same_windows(words, starts)
    assert sorted(sorted(group.tolist()) for group in np.split(starts[order], groups[1:])) == [[0, 27], [14]]


def runs_by_definition(words):
    found = set()
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            length = at - start + period
            if at > start and length >= max(12, 2 * period) and not any(
                    all(words[start + i] == words[start + i + less] for i in range(length - less))
                    for less in range(1, period)):
                found.add((start, length, period))
            at += at == start
    return found


def test_runs_equal_their_definition():
    rng = random.Random(5)
    for _ in range(1500):
        words = [rng.randrange(rng.choice([1, 2, 3, 40])) for _ in range(rng.choice([3, 12, 30, 120]))]
        for _ in range(rng.randrange(4)):
            start, period = rng.randrange(len(words)), rng.randrange(1, len(words) // 2 + 1)
            for at in range(start + period, min(len(words), start + rng.randrange(1, 100))):
                words[at] = words[at - period]
        block = words[:rng.randrange(1, 30)]
        words = words + block * 2 + [7] + block * 2 + [8] + block
        found = list(periodic_runs.periodic_runs(np.array(words)))
        assert len(found) == len(set(found)) and set(found) == runs_by_definition(words)


def test_runs_of_documents(docs, rows):
    found = periodic_runs.find_periodic_runs(docs).collect()
    assert len(found) == len(rows)
    for row, (doc, text) in zip(found, rows):
        assert row.doc_id == doc and row.n_words == len((text or "").split())
        assert {tuple(run) for run in row.runs} == runs_by_definition((text or "").split()[:3000])
    assert found[25].collapsed == "x" and found[20].collapsed == found[21].collapsed == ""
    longest = periodic_runs.longest_runs(docs.where("doc_id in (3, 25)")).orderBy("doc_id").collect()
    assert tuple(longest[0])[1:6] == (0, None, None, None, None) and tuple(longest[1])[1:6] == (1, 0, 400, 1, 400_000)


def test_runs_of_long_texts_take_little_time():
    for words in (np.zeros(200_000, int), np.arange(200_000) % 700, np.arange(200_000) % 9):
        assert len(list(periodic_runs.periodic_runs(words))) == 1


def test_aligned_groups_are_the_smallest_that_spell_the_same(spark, docs, rows):
    folder = os.environ["TOKENIZER_DIR"]
    one = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    one.encode_special_tokens = True
    other = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    vocabularies = token_alignment.load_vocabularies(*token_alignment._paths(folder))
    more = spark.createDataFrame([(900, "naïve 東京 🎉🎉 <|endoftext|> </s> " * 9), (901, "a  b▁c"), (902, "  \n\n x")],
                                 "doc_id long, text string")
    texts = docs.select("doc_id", "text").union(more)
    aligned = token_alignment.align_tokens(texts)
    links = Counter()
    for row, (doc, text) in zip(aligned.collect(), [tuple(r) for r in texts.collect()]):
        assert row.doc_id == doc
        row = SimpleNamespace(**{name: np.frombuffer(row[name], "<i4").tolist() for name in row.asDict() if name != "doc_id"})
        if not text or "▁" in text:
            assert not row.a_ids and not row.b_ids and not row.a_sizes
            continue
        assert row.a_ids == one.encode(" " + text, add_special_tokens=False).ids and row.b_ids == other.encode(text)
        ends = [np.cumsum([len(side.bytes[i]) for i in ids]).tolist() for side, ids in zip(vocabularies, (row.a_ids, row.b_ids))]
        shared = sorted(set(ends[0]) & set(ends[1]))
        assert [ends[0][i - 1] for i in np.cumsum(row.a_sizes)] == shared == [ends[1][i - 1] for i in np.cumsum(row.b_sizes)]
        links.update((row.a_ids[ends[0].index(end)], row.b_ids[ends[1].index(end)]) for end in shared)
    counts = token_alignment.link_counts(aligned)
    assert {(row.a, row.b): row.held for row in counts.collect()} == links
    scores = token_alignment.score_links(aligned, counts).collect()
    assert sum(row.n_links for row in scores) == links.total()
    assert sum(row.count_sum for row in scores) == sum(n * n for n in links.values())


def test_empty_tables(docs):
    none = docs.where("doc_id < 0")
    aligned = token_alignment.align_tokens(none)
    assert token_alignment.score_links(aligned, token_alignment.link_counts(aligned)).count() == 0
    assert repeated_passages.remove_repeated_passages(none).count() == 0
    assert periodic_runs.longest_runs(none).count() == 0
