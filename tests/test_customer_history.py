"""Profiles at a moment, ordered steps, moves between segments and erasure, against plain restatements."""

import random
import re
from datetime import datetime, timedelta

import pytest

from paysentry.operators import erasure

START = datetime(2026, 3, 1)
SEGMENTS = ["new", "regular", "premium", None]


def _changes(seed=3, versions=14, keys=12):
    """Profile changes made up for the test: inserts, updates, deletes, returns, repeats and shared commit times."""
    rng, state, rows = random.Random(seed), {}, []
    for version in range(1, versions + 1):
        at = START + timedelta(hours=5 * (version - version % 3 // 2))
        for key in rng.sample(range(1, keys + 1), 5):
            was, now = state.get(key), (rng.choice(SEGMENTS) if rng.random() < 0.75 else "gone")
            if was is None and now == "gone":
                continue
            kinds = [("insert", now)] if was is None else [("delete", was[0])] if now == "gone" else [
                ("update_preimage", was[0]), ("update_postimage", now)]
            for kind, segment in kinds * (1 + (rng.random() < 0.2)):
                rows.append((len(rows), key, "AR", segment, None, kind, version, at))
            state[key] = None if now == "gone" else (now,)
    return rows


@pytest.fixture(scope="module")
def feed(spark):
    return spark.createDataFrame(_changes(), "change_id long, customer_id long, country string, segment string, "
                                 "email string, _change_type string, _commit_version long, _commit_timestamp timestamp")


def _profile_at(rows, key, at):
    last = max((r for r in rows if r[1] == key and r[5] != "update_preimage" and r[7] <= at),
               key=lambda r: (r[7], r[6], r[0]), default=None)
    return None if last is None or last[5] == "delete" else (last[3],)


def test_customers_are_found_in_broken_text(spark):
    lines = ['{"customer_id": 7}', '{"customer_id":"0012", "x": 1', '{"customer_id" : 70}', '"customer_id": 12 "customer_id":5',
             '{"other_id": 7}', "", None, '{"customer_id": null, "n": 7}', '{"customer_id":\t7x', '{"customer_id": 7}']
    table = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "n int, raw_json string")
    erased = spark.createDataFrame([("7",), ("12",)], "customer string")
    left, found = erasure.erase(table, erasure.customers_in_text(), erased)
    assert sorted(r.n for r in left.collect()) == [2, 4, 5, 6, 7]
    assert {r.customer for r in found.collect()} == {"7", "12"}
