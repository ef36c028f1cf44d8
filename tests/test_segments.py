"""Segmented stored histories: what a merge writes again, writers at the same
time, interrupted writes, joined folders and audits. Rows are made up."""

from __future__ import annotations

import datetime as dt
import random
import tempfile
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from strata.operators import history as H
from strata.sources import store

SCHEMA = "snapshot_date date, loaded_at timestamp, id string, team string"
SPEC = H.HistorySpec(keys=("id",), tracked=("team",))
LOADED = dt.datetime(2024, 12, 1, 8)
MONTHS = [dt.date(2024, m, 1) for m in range(1, 9)]


def _root():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/history"


def _snapshot(spark, date, keys=20):
    """A made-up snapshot in which most keys change their team every month."""
    rows = [(date, LOADED, f"k{k}", f"t{k if k % 4 == 0 else date.month}") for k in range(keys)]
    return spark.createDataFrame(rows, SCHEMA)


def _rows(df):
    return sorted(tuple(r) for r in df.select("id", "team", "valid_from", "valid_to", "current_version").collect())


def _files(version):
    """Each segment's data files, by name and time of change."""
    return {
        segment: {(f.name, f.stat().st_mtime_ns) for folder in folders for f in Path(folder).glob("*.parquet")}
        for segment, folders in version.folders(store.HISTORY).items()
    }


def _all_runs(spark, dates):
    snapshots = [_snapshot(spark, d) for d in dates]
    whole = snapshots[0]
    for s in snapshots[1:]:
        whole = whole.unionByName(s)
    return snapshots, whole


def test_only_one_of_many_commits_succeeds(spark):
    root = _root()
    with ThreadPoolExecutor(8) as pool:
        claimed = list(pool.map(lambda _: store.next_version(spark, root), range(16)))
    assert sorted(v.number for v in claimed) == list(range(1, 17))

    def attempt(version):
        try:
            return store.commit(spark, root, version, None)
        except store.Conflict:
            return None

    with ThreadPoolExecutor(8) as pool:
        done = [v for v in pool.map(attempt, claimed) if v]
    assert len(done) == 1 and store.latest(spark, root) == done[0]


HISTORY = "id string, team string, valid_from date, valid_to date, current_version boolean"


def _day(n):
    return dt.date(2024, 1, n)


def test_audit_counts_damaged_versions(spark):
    draw = random.Random(3)
    rows = []
    for _ in range(400):
        start = draw.randrange(1, 25)
        key = draw.choice([None, *[f"k{i}" for i in range(90)]])
        rows.append((key, "t", _day(start), _day(start + draw.randrange(4)), draw.choice([True, False, False, None])))
    rows += [("last", "t", _day(1), _day(2), False), ("last", "t", _day(3), _day(3), True)]
    wanted = dict.fromkeys(["null_keys", "null_current_versions", "overlapping_versions", "extra_current_versions"], 0)
    for i, (key, _, start, end, current) in enumerate(rows):
        wanted["null_keys"] += key is None
        wanted["null_current_versions"] += current is None
        same = [r for j, r in enumerate(rows) if j != i and r[0] == key and key is not None]
        wanted["overlapping_versions"] += any(r[2] <= end and start <= r[3] for r in same)
    for key in {r[0] for r in rows} - {None}:
        wanted["extra_current_versions"] += max(0, sum(r[0] == key and r[4] is True for r in rows) - 1)
    found = H.audit_history(spark.createDataFrame(rows, HISTORY), SPEC).collect()
    assert {r["check"]: r["rows"] for r in found} == wanted
    assert {r["rows"] for r in H.audit_history(spark.createDataFrame([], HISTORY), SPEC).collect()} == {0}
