"""History goldens and laws on small snapshot tables built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from strata.operators import history as H

D1, D2, D5 = dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 5)
T0 = dt.datetime(2024, 1, 10, 8, 0, 0)
SCHEMA = "snapshot_date date, loaded_at timestamp, id string, team string, note string"
SPEC = H.HistorySpec(keys=("id",), tracked=("team",), carried=("note",))

# id -> team at D1, D2, D5 (None: absent that day)
GRID = {
    "1": ("A", "A", "A"),
    "2": ("A", "A", "B"),
    "3": ("A", None, None),
    "4": (None, "A", "A"),
    "5": ("A", None, "A"),
    "6": ("A", "B", "A"),
}
EXPECTED = {
    ("1", "A", D1, D5, True),
    ("2", "A", D1, D2, False),
    ("2", "B", D5, D5, True),
    ("3", "A", D1, D1, False),
    ("4", "A", D2, D5, True),
    ("5", "A", D1, D1, False),
    ("5", "A", D5, D5, True),
    ("6", "A", D1, D1, False),
    ("6", "B", D2, D2, False),
    ("6", "A", D5, D5, True),
}


def grid_rows():
    rows = []
    for key, teams in GRID.items():
        for day, team in zip((D1, D2, D5), teams):
            if team is not None:
                rows.append((day, T0, key, team, f"n{day.day}"))
    return rows


def versions(df):
    return {(r.id, r.team, r.valid_from, r.valid_to, r.current_version) for r in df.collect()}


def test_build_matches_golden(spark):
    hist = H.build_history(spark.createDataFrame(grid_rows(), SCHEMA), SPEC)
    assert versions(hist) == EXPECTED
    # untracked carried column keeps the version's first run value
    first = {(r.id, r.valid_from): r.note for r in hist.collect()}
    assert first[("1", D1)] == "n1"
    assert first[("4", D2)] == "n2"


def test_build_equals_replay_of_cleaned_rows_over_many_runs(spark):
    # made-up rows: changes, gaps, exact repeats, later loads and conflicts on 150 days
    def pick(n: int, *salt: str):
        return F.pmod(F.xxhash64("id", "n", *[F.lit(s) for s in salt]), F.lit(n))

    days = spark.range(150).select(F.col("id").alias("n")).crossJoin(spark.range(60).select(F.col("id").cast("string")))
    copies = F.when(pick(20, "copies") == 0, pick(5, "how many") + 1).otherwise(F.lit(1))
    rows = days.filter(pick(30, "gone") > 0).withColumn("_copy", F.explode(F.sequence(F.lit(1), copies.cast("int"))))
    late = F.when(pick(3, "late") == 0, F.col("_copy")).otherwise(0)
    era = F.floor((F.col("n") + F.col("id").cast("int")) / 70)
    snaps = rows.select(
        F.date_add(F.lit(D1), F.col("n").cast("int")).alias("snapshot_date"),
        F.timestamp_seconds(F.lit(1_700_000_000) + late).alias("loaded_at"),
        F.when(F.col("id") != "7", F.col("id")).alias("id"),
        F.when((F.col("_copy") > 1) & (pick(2, "team") == 0), F.lit("other")).otherwise(era.cast("string")).alias("team"),
        F.when((F.col("_copy") > 2) & (pick(4, "note") == 0), F.lit("n")).alias("note"),
    ).persist()
    for null_keys in (False, True):
        spec = H.HistorySpec(keys=("id",), tracked=("team",), carried=("note",), null_keys_match=null_keys)
        replay = H.replay_history(H.latest_rows(snaps, spec), H.run_calendar(snaps), spec).collect()
        built = H.build_history(snaps, spec).select("id", "team", "note", *H.BOOKKEEPING)
        assert len(replay) > 500
        assert {tuple(r.asDict()[c] for c in built.columns) for r in replay} == {tuple(r) for r in built.collect()}
        assert built.count() == len(replay)


def test_known_dates_save_a_pass(spark, counted):
    # made-up rows, one of them sent twice and one without a date
    given = [*grid_rows(), (D1, T0, "1", "A", "n1"), (None, T0, "1", "A", None)]
    rows, read = counted(spark.createDataFrame(given, SCHEMA))
    assert versions(H.build_history(rows, SPEC, dates=[D1, D2, D5])) == EXPECTED
    assert read.value == 3 * len(given)


def test_the_audit_of_a_build_counts_what_cleaning_sets_aside(spark, counted):
    # made-up rows: conflicts with and without a date, a settled one, NULL keys
    odd = [
        (D1, T0, "1", "B", "n1"),
        (D2, T0 + dt.timedelta(days=1), "2", "A", "n2"),
        (None, T0, "8", "A", None),
        (None, T0, "8", "B", None),
        (D1, T0, None, "A", None),
        (None, T0, None, "A", None),
    ]
    given = spark.createDataFrame([*grid_rows(), *odd], SCHEMA)
    rows, read = counted(given)
    hist, audit = H.build_audited(rows, SPEC, [D1, D2, D5])
    assert sorted(map(tuple, audit.collect())) == [("conflicting_rows", 4), ("null_key_rows", 2)]
    assert sorted(map(tuple, audit.collect())) == sorted(map(tuple, H.count_set_aside(given, SPEC).collect()))
    assert versions(hist) == versions(H.build_history(given, SPEC))
    assert read.value == 3 * given.count()


def test_merging_each_run_equals_replay(spark):
    snaps = spark.createDataFrame(grid_rows(), SCHEMA)
    hist = None
    for day in (D1, D2, D5):
        clean = H.latest_rows(snaps.filter(F.col("snapshot_date") == day), SPEC)
        hist = H.init_history(clean, SPEC, day) if hist is None else H.merge_history(hist, clean, SPEC, day)
    assert versions(hist) == EXPECTED
    replay = H.build_history(snaps, SPEC)
    assert sorted(map(tuple, hist.collect())) == sorted(map(tuple, replay.select(*hist.columns).collect()))


def test_null_position_swap_needs_compat_to_be_missed(spark):
    schema = "snapshot_date date, loaded_at timestamp, id string, a string, b string"
    rows = [(D1, T0, "k", "x", None), (D2, T0, "k", None, "x")]
    snaps = spark.createDataFrame(rows, schema)
    spec = H.HistorySpec(keys=("id",), tracked=("a", "b"))
    assert H.build_history(snaps, spec).count() == 2
    compat = H.build_history(snaps, spec, compat=True).collect()
    assert len(compat) == 1 and compat[0].trackingHash == "x" and compat[0].idHash == "k"


def test_untracked_change_alone_starts_nothing(spark):
    rows = [(D1, T0, "k", "A", "first"), (D2, T0, "k", "A", "second")]
    hist = H.build_history(spark.createDataFrame(rows, SCHEMA), SPEC).collect()
    assert len(hist) == 1 and hist[0].note == "first" and hist[0].valid_to == D2


def test_empty_run_retires_everything(spark):
    snaps = spark.createDataFrame([(D1, T0, "k", "A", None)], SCHEMA)
    extra = spark.createDataFrame([(D2,)], "snapshot_date date")
    runs = H.run_calendar(snaps, extra_dates=extra)
    hist = H.replay_history(H.latest_rows(snaps, SPEC), runs, SPEC).collect()
    assert [(r.valid_from, r.valid_to, r.current_version) for r in hist] == [(D1, D1, False)]


def test_latest_load_wins_and_conflicts_drop_the_key(spark):
    later = T0 + dt.timedelta(days=1)
    rows = [
        (D1, T0, "k", "A", None),
        (D1, later, "k", "B", None),  # re-sent later: wins
        (D1, T0, "j", "A", None),
        (D1, T0, "j", "A", None),  # exact repeat: counts once
        (D1, T0, "c", "A", None),
        (D1, T0, "c", "B", None),  # same load, different values: absent
        (D1, T0, None, "A", None),  # NULL key: ignored
    ]
    clean = H.latest_rows(spark.createDataFrame(rows, SCHEMA), SPEC)
    assert sorted((r.id, r.team) for r in clean.collect()) == [("j", "A"), ("k", "B")]


def test_null_key_parts_match_when_part_of_the_key(spark):
    schema = "snapshot_date date, loaded_at timestamp, m string, b string, q double"
    spec = H.HistorySpec(keys=("m", "b"), tracked=("q",), null_keys_match=True)
    rows = [(D1, T0, "m1", None, 1.0), (D2, T0, "m1", None, 1.0), (D2, T0, "m1", "b1", None)]
    hist = H.build_history(spark.createDataFrame(rows, schema), spec)
    got = {(r.m, r.b, r.q, r.valid_from, r.valid_to, r.current_version) for r in hist.collect()}
    assert got == {("m1", None, 1.0, D1, D2, True), ("m1", "b1", None, D2, D2, True)}


def test_changes_classification(spark):
    clean_rows = spark.createDataFrame(grid_rows(), SCHEMA)
    changes = H.classify_changes(H.latest_rows(clean_rows, SPEC), H.run_calendar(clean_rows), SPEC)
    got = {(r.snapshot_date, r.id, r.change) for r in changes.collect()}
    assert (D2, "3", "deleted") in got and (D2, "4", "inserted") in got and (D2, "6", "changed") in got
    assert (D5, "2", "changed") in got and (D5, "5", "inserted") in got and (D2, "1", "unchanged") in got
    assert not any(d == D1 for d, _, _ in got)


def test_reserved_column_names_are_rejected(spark):
    rows = spark.createDataFrame([(D1, T0, "k", "A", True)], "snapshot_date date, loaded_at timestamp, id string, team string, valid_to boolean")
    with pytest.raises(ValueError):
        H.build_history(rows, H.HistorySpec(keys=("id",), tracked=("team", "valid_to")))


def test_history_laws_on_real_rows(spark, sf_small):
    from strata.plans import worker

    hist = worker.history(spark, sf_small)
    per_key = hist.groupBy("Corporate_ID").agg(F.sum(F.col("current_version").cast("int")).alias("n"))
    assert per_key.filter("n > 1").count() == 0
    w = Window.partitionBy("Corporate_ID").orderBy("valid_from")
    overlaps = hist.withColumn("_prev_to", F.lag("valid_to").over(w)).filter(F.col("_prev_to") >= F.col("valid_from"))
    assert overlaps.count() == 0
    raw = worker.snapshots(spark, sf_small)
    last = raw.agg(F.max("snapshot_date")).collect()[0][0]
    rows, spec = worker._prepared(spark, sf_small)
    last_keys = H.latest_rows(rows.filter(F.col("snapshot_date") == last), spec).select("Corporate_ID")
    current = hist.filter("current_version").select("Corporate_ID")
    assert last_keys.exceptAll(current).count() == 0 and current.exceptAll(last_keys).count() == 0
