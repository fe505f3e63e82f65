"""Detection of periodic runs: stretches of words that repeat with one period, twice or more.

A run of period q matches itself q words later over ``max(LEAST - q, q)`` words
at least.  Lags are taken in classes from K to 2K, each with an index of
K-grams, so every run of the class holds a seed: two places of one text, q
apart, with the same K-gram.  A seed is extended both ways along its diagonal;
a table of the furthest word covered for each lag keeps later seeds on the same
stretch from being extended again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paysentry.llm.common import python_ready

#: Words of the shortest run; half of it is the least overlap that any period guarantees.
LEAST = 12

_MIX = np.uint64(0x9E3779B97F4A7C15)
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_FOUND = pa.struct([("n_words", pa.int64()), ("runs", pa.list_(_RUN)), ("collapsed", pa.string())])
_FOUND_TYPE = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("runs", T.ArrayType(T.StructType([T.StructField(name, T.LongType())
                                                    for name in ("start", "length", "period")]))),
    T.StructField("collapsed", T.StringType())])


def _ranges(begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every number of the ranges begins[i] to ends[i], each with its i."""
    sizes = np.maximum(ends - begins, 0)
    owner = np.repeat(np.arange(len(begins)), sizes)
    return owner, np.arange(len(owner)) + (begins - np.cumsum(sizes) + sizes)[owner]


def _seeds(grams: np.ndarray, places: np.ndarray, low: int, high: int, run_at: np.ndarray,
           inner: np.ndarray) -> np.ndarray:
    """(lag, place) of equal grams ``low`` to ``high`` - 1 words apart, by lag and place.

    A gram inside a run of a far smaller period recurs all along it.  Two places in one such run cannot belong to a new
    run of this class, and between two such runs the leftmost place on a diagonal has one of the runs' first grams, so
    pairs in which neither gram is the first of its run are left out.
    """
    order = np.lexsort((places, grams))
    places, grams = places[order], np.cumsum(np.append(0, np.diff(grams[order].view(np.int64)) != 0))
    width = int(places.max()) + 2 * high + 1
    keys = grams * width + places + high
    one = np.flatnonzero(~inner[places])
    begins, ends = np.searchsorted(keys, keys[one] + low), np.searchsorted(keys, keys[one] + high)
    owner, other = _ranges(begins, ends)
    before, after = places[one][owner], places[other]
    begins, ends = np.searchsorted(keys, keys[one] - high, "right"), np.searchsorted(keys, keys[one] - low, "right")
    owner, other = _ranges(begins, ends)
    left = inner[places[other]]
    before, after = np.append(before, places[other][left]), np.append(after, places[one][owner][left])
    apart = (run_at[before] < 0) | (run_at[before] != run_at[after])
    before, lags = before[apart], (after - before)[apart]
    order = np.lexsort((before, lags))
    return np.stack([lags[order], before[order]], axis=1)


def _matching(words: np.ndarray, lag: int, at: int, step: int) -> int:
    """How many words from ``at`` on, in direction ``step``, equal those ``lag`` later."""
    end = len(words) - lag if step > 0 else -1
    total, size = 0, 16
    while at != end:
        size = min(size, abs(end - at))
        span = slice(at, at + size) if step > 0 else slice(at - size + 1, at + 1)
        differs = words[span] != words[span.start + lag:span.stop + lag]
        if differs.any():
            return total + int((differs if step > 0 else differs[::-1]).argmax())
        total, at, size = total + size, at + step * size, 2 * size
    return total


def _has_smaller_period(words: np.ndarray, period: int) -> bool:
    """Whether a stretch of two periods or more also repeats with a divisor of ``period``."""
    left, prime = period, 2
    while left > 1:
        if prime * prime > left:
            prime = left
        if left % prime == 0:
            smaller = period // prime
            if np.array_equal(words[smaller:2 * period], words[:2 * period - smaller]):
                return True
            while left % prime == 0:
                left //= prime
        prime += 1
    return False


def periodic_runs(words: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """(start, length, period) of every run in ``words``, given as numbers; each has its smallest period.

    A run has at least ``LEAST`` words and two periods, and no neighbouring word continues it.
    """
    if len(words) < LEAST:
        return
    size = LEAST // 2
    grams = words.astype(np.uint64)
    for at in range(1, size):
        grams = (grams[:-1] * _MIX) ^ (words[at:].astype(np.uint64) + (grams[:-1] >> np.uint64(29)))
    places, found, low = np.arange(len(grams)), [], 1
    run_at, inner = np.full(len(words), -1), np.zeros(len(words), bool)
    while True:
        if not len(places):
            return
        order = np.argsort(grams[places])
        same = np.diff(grams[places][order].view(np.int64)) == 0
        places = np.sort(places[order[np.append(same, False) | np.append(False, same)]])
        if not len(places):
            return
        run_at[:], inner[:] = -1, False
        for number, (start, length, period) in enumerate(found):
            if 2 * period <= size <= length:
                run_at[start:start + length - size + 1] = number
                inner[start + 1:start + length - size + 1] = True
        lag_now, covered = 0, 0
        for lag, at in _seeds(grams[places], places, low, 2 * size, run_at, inner).tolist():
            if lag != lag_now:
                lag_now, covered = lag, 0
            if at < covered:
                continue
            covered = at + _matching(words, lag, at, 1)
            if covered == at:
                continue
            start = at - _matching(words, lag, at - 1, -1)
            length = covered + lag - start
            if length >= max(LEAST, 2 * lag) and not _has_smaller_period(words[start:start + length], lag):
                found.append((start, length, lag))
                yield found[-1]
        repeated = np.zeros(len(words) + size, bool)
        repeated[places] = True
        places = places[repeated[places + size]]
        longer = np.zeros(len(words), np.uint64)
        longer[places] = (grams[places] * _MIX) ^ (grams[places + size] + (grams[places] >> np.uint64(31)))
        grams, low, size = longer, 2 * size, 2 * size


def find_runs(text: str | None) -> tuple[int, list[tuple[int, int, int]], str]:
    """The number of words, their runs by start and period, and the words without repeats of a run's first period."""
    words = (text or "").encode().split()
    numbers: dict[bytes, int] = {}
    runs = sorted(periodic_runs(np.fromiter((numbers.setdefault(word, len(numbers)) for word in words), np.int64,
                                            len(words))), key=lambda run: (run[0], run[2]))
    kept, at = [], 0
    for start, stop in sorted((start + period, start + length) for start, length, period in runs):
        kept += words[at:start]
        at = max(at, stop)
    return len(words), runs, b" ".join(kept + words[at:]).decode()


@F.arrow_udf(_FOUND_TYPE)
def _found(texts: pa.Array) -> pa.Array:
    names = [field.name for field in _RUN]
    return pa.array([{"n_words": n_words, "runs": [dict(zip(names, run)) for run in runs], "collapsed": collapsed}
                     for n_words, runs, collapsed in (find_runs(text.as_py()) for text in texts)], _FOUND)


def find_periodic_runs(docs: DataFrame) -> DataFrame:
    """doc_id, n_words, ``runs`` (start, length and period in words) and ``collapsed`` text of every row.

    The collapsed text, joined by one space, lacks the words that lie in a run after its first period.  Null and empty
    texts have no words, no runs and an empty collapsed text.  Repeated rows are searched alike, an empty table gives no
    rows, and other columns are ignored.
    """
    python_ready(docs.sparkSession)
    return docs.select("doc_id", _found("text").alias("found")).select("doc_id", "found.*")


def longest_runs(docs: DataFrame) -> DataFrame:
    """Per document the number of periodic runs, its longest one, and digests of all runs and of the collapsed text.

    Of equally long runs that with the smallest start, then period, is shown; without any the four columns are null.
    """
    found = find_periodic_runs(docs)
    longest = F.array_max(F.transform("runs", lambda run: F.struct(
        run.length.alias("length"), (-run.start).alias("start"), (-run.period).alias("period"))))
    listed = F.array_join(F.transform("runs", lambda run: F.concat(
        F.concat_ws(",", run.start, run.length, run.period), F.lit("\n"))), "")
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"), "longest.length",
        (-F.col("longest.period")).alias("period"),
        F.floor(1000 * F.col("longest.length") / -F.col("longest.period")).alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
