"""Type 2 slowly changing dimension history from repeated full snapshots.

A *snapshot* is the complete state of a table on one date, one row per key.
Snapshots are stacked in one table with a date column and a load timestamp.
A *history* holds one row per key version: the key, its values, the first
and last run dates at which the version was seen (``valid_from``,
``valid_to``, both inclusive) and ``current_version``, true when the version
is present in the latest run.

Rules, for the runs (distinct snapshot dates) in date order:

* a key absent from a run is deleted; if it comes back, a new version starts;
* a version starts at a run where the key was absent from the previous run or
  its tracked values differ from that run's;
* a change to untracked columns alone starts nothing; untracked columns kept
  in the history (``carried``) take the values of the version's first run;
* NULL equals NULL when tracked values are compared.

Before any of this, each (date, key) keeps only the rows with the greatest
load timestamp; exact repeats count once, and if the remaining rows still
differ the key counts as absent on that date, since no single state can be
chosen.

Scale: versions are found on short marks that stand for each row's values
(:mod:`strata.functions.marks`), and only the first row of each version is
then fetched whole. The runs at which a key has the same state are put together
map-side as sets of bits, so rows that don't change travel as one, and the others
with some dozens of bytes however wide they are. Only keys with several rows on a date
need cleaning; that aggregate on (key, date) also combines rows map-side before
its shuffle, so any number of copies of one (date, key), even a third of the table,
reaches the reducers as one partial row per map task. No task holds more than
(runs) rows of any key, however skewed the other columns are. The run calendar has
one row per distinct date, bounded by calendar days, and is broadcast.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from strata.functions.exprs import rows_equal
from strata.functions.marks import mark, maybe_in

DELIMITER = "_!#!_"
ID_HASH = "idHash"
TRACKING_HASH = "trackingHash"
BOOKKEEPING = ("valid_from", "valid_to", "current_version")
RESERVED = BOOKKEEPING + (ID_HASH, TRACKING_HASH, "run_no", "is_last", "last_run", "prev_date")

# Runs in one set, as many as a long has bits.
RUNS = 64


@dataclass(frozen=True)
class HistorySpec:
    """What a history tracks.

    keys:      the columns that identify a record; may be composite.
    tracked:   columns whose change starts a new version.
    carried:   untracked columns kept in the history from each version's
               first run.
    date_col:  the snapshot date; its distinct values are the runs.
    loaded_col: when a row landed; the latest load of a (date, key) wins.
    null_keys_match: when true, NULL key parts are part of the key and match
               each other; when false, rows with a NULL key part are ignored.
    """

    keys: tuple[str, ...]
    tracked: tuple[str, ...]
    carried: tuple[str, ...] = ()
    date_col: str = "snapshot_date"
    loaded_col: str = "loaded_at"
    null_keys_match: bool = False

    def value_cols(self, df: DataFrame) -> list[str]:
        """Keys, carried and tracked columns in the table's order."""
        wanted = set(self.keys) | set(self.carried) | set(self.tracked)
        cols = [c for c in df.columns if c in wanted]
        missing = wanted - set(cols)
        if missing:
            raise ValueError(f"columns not in the snapshot: {sorted(missing)}")
        clash = set(cols) & set(RESERVED)
        if clash:
            raise ValueError(f"column names reserved for history bookkeeping: {sorted(clash)}")
        return cols

    def ordered_tracked(self, df: DataFrame) -> list[str]:
        return [c for c in df.columns if c in set(self.tracked)]


# ---------------------------------------------------------------- projections


def conform_snapshot(df: DataFrame, drop=(), casts: dict[str, tuple[str, ...]] | None = None) -> DataFrame:
    """Fit a snapshot to a stored history's schema.

    ``drop`` removes columns; ``casts`` maps a column to a chain of types,
    each applied with ``try_cast`` so bad values become NULL instead of
    failing the job. Text cast to a whole-number type goes through double
    first, so '87.5' gives 87 rather than NULL.
    """
    out = df.drop(*drop)
    changes = {}
    for name, chain in (casts or {}).items():
        c = F.col(name)
        current = dict(out.dtypes)[name]
        for target in chain:
            if current == "string" and target in ("int", "bigint", "smallint", "tinyint"):
                c = c.try_cast("double")
            c = c.try_cast(target)
            current = target
        changes[name] = c
    return out.withColumns(changes) if changes else out


def fingerprint(df: DataFrame, keys, tracked) -> DataFrame:
    """Add the delimited key and tracking strings a stored history compares.

    Each string joins the text of its columns with ``_!#!_`` and skips NULLs,
    so ``(a, NULL)`` and ``(NULL, a)`` give the same text; a key that is all
    NULL gives the empty string. Dates print as yyyy-mm-dd.
    """
    return df.withColumns(
        {
            ID_HASH: F.concat_ws(DELIMITER, *[F.col(k).cast("string") for k in keys]),
            TRACKING_HASH: F.concat_ws(DELIMITER, *[F.col(c).cast("string") for c in tracked]),
        }
    )


# ------------------------------------------------------------------ cleaning


def _all_present(keys) -> Column:
    cond = F.col(keys[0]).isNotNull()
    for k in keys[1:]:
        cond = cond & F.col(k).isNotNull()
    return cond


def latest_rows(snapshots: DataFrame, spec: HistorySpec, columns: list[str] | None = None) -> DataFrame:
    """One row per (date, key): the single state of the latest load.

    Returns the key, the date and every other column but the load time. With
    ``columns`` only these are returned; the others still count when rows are
    compared, but only their marks are shuffled.
    Rows of a (date, key) tied at the latest load that still differ make the
    key absent on that date. The aggregate is combined map-side before it
    shuffles, so repeated copies never pile up in one task.
    """
    keys, date_col, loaded = list(spec.keys), spec.date_col, spec.loaded_col
    rows = snapshots
    if not spec.null_keys_match:
        rows = rows.filter(_all_present(keys))
    payload = [c for c in rows.columns if c not in set(keys) | {date_col, loaded}]
    micros = F.unix_micros(F.col(loaded))
    body = F.struct(*payload)
    if columns is not None:
        rest = [c for c in payload if c not in columns]
        payload = columns
        body = F.struct(*columns, *[m.alias(n) for n, m in mark(rows, rest, "_rest").items()])
    agg = (
        rows.groupBy(*keys, date_col)
        .agg(
            F.max(F.struct(micros.alias("t"), body.alias("p"))).alias("_hi"),
            F.min(F.struct((-micros).alias("t"), body.alias("p"))).alias("_lo"),
        )
    )
    # Compare the payload as one nested struct: a filter naming every field
    # would make Catalyst's constraint propagation grow with each field alias.
    single = F.col("_hi.p").eqNullSafe(F.col("_lo.p"))
    return agg.filter(single).select(*keys, date_col, *[F.col(f"_hi.p.{c}").alias(c) for c in payload])


def latest_states(snapshots: DataFrame, spec: HistorySpec, compat: bool = False) -> tuple[DataFrame, HistorySpec]:
    """:func:`latest_rows` with marks in place of the values, and their spec.

    The tracked marks are equal where the tracked values are (with ``compat``,
    the tracking strings); the carried ones stand for all other values.
    """
    rows, own = mark_states(snapshots, spec, compat)
    return latest_rows(rows, own), own


def mark_states(snapshots: DataFrame, spec: HistorySpec, compat: bool = False) -> tuple[DataFrame, HistorySpec]:
    """The keys, date and load time of every row with the marks of
    :func:`latest_states` in place of its values, and their spec."""
    rows, own = _marked(snapshots, spec, compat)
    return rows.select(*spec.keys, spec.date_col, spec.loaded_col, *own.tracked, *own.carried), own


def _marked(snapshots: DataFrame, spec: HistorySpec, compat: bool) -> tuple[DataFrame, HistorySpec]:
    """Add the marks of :func:`latest_states` to every row."""
    tracked = spec.ordered_tracked(snapshots)
    fixed = {*spec.keys, spec.date_col, spec.loaded_col}
    others = [c for c in snapshots.columns if c not in fixed and (compat or c not in tracked)]
    state = mark(snapshots, tracked, "_state")
    if compat:
        text = F.concat_ws(DELIMITER, *[F.col(c).cast("string") for c in tracked])
        state = {n: F.xxhash64(F.lit(i), text) for i, n in enumerate(state)}
    rest = mark(snapshots, others, "_rest")
    return snapshots.withColumns({**state, **rest}), replace(spec, tracked=tuple(state), carried=tuple(rest))


def run_calendar(snapshots: DataFrame, date_col: str = "snapshot_date", extra_dates: DataFrame | None = None) -> DataFrame:
    """Number the runs: one row per distinct date with its run number.

    Columns: the date, ``run_no`` (1 for the earliest), ``prev_date``,
    ``last_run`` and ``is_last``. The table has one row per calendar day at
    most, so it is small enough to broadcast whatever the snapshot size.
    ``extra_dates`` adds runs whose snapshot was empty.
    """
    dates = snapshots.select(date_col).distinct()
    if extra_dates is not None:
        dates = dates.unionByName(extra_dates.select(date_col)).distinct()
    w = Window.orderBy(date_col)
    runs = dates.withColumns(
        {"run_no": F.row_number().over(w).cast("int"), "prev_date": F.lag(date_col).over(w)}
    )
    last = F.max("run_no").over(Window.partitionBy(F.lit(1)))
    return F.broadcast(runs.withColumn("last_run", last).withColumn("is_last", F.col("run_no") == F.col("last_run")))


# -------------------------------------------------------------------- build


def _compare_cols(df: DataFrame, spec: HistorySpec, compat: bool) -> list[str]:
    return [TRACKING_HASH] if compat else spec.ordered_tracked(df)


def replay_history(clean: DataFrame, runs: DataFrame, spec: HistorySpec, compat: bool = False) -> DataFrame:
    """The history that merging every run in date order would give, in one job.

    ``clean`` is the output of :func:`latest_rows`; ``runs`` of
    :func:`run_calendar`. With ``compat`` the tracked values compare as the
    NULL-skipping delimited strings of :func:`fingerprint`, and the history
    keeps those strings.
    """
    keys = list(spec.keys)
    values = spec.value_cols(clean)
    rows = clean
    if compat:
        rows = fingerprint(rows, keys, spec.ordered_tracked(clean))
        values = values + [ID_HASH, TRACKING_HASH]
    cmp = _compare_cols(rows, spec, compat)
    date = F.col(spec.date_col)
    rows = rows.join(runs.select(spec.date_col, "run_no", "is_last"), spec.date_col)
    # Ordering by date (run numbers follow dates) lets the window reuse the
    # (key, date) sort of the cleaning aggregate.
    w = Window.partitionBy(*keys).orderBy(spec.date_col)
    state = F.struct(*[F.col(c).alias(f"f{i}") for i, c in enumerate(cmp)])
    run = F.col("run_no")
    prev_run, next_run = F.lag("run_no").over(w), F.lead("run_no").over(w)
    starts = prev_run.isNull() | (prev_run != run - 1) | ~F.lag(state).over(w).eqNullSafe(state)
    ends = next_run.isNull() | (next_run != run + 1) | ~F.lead(state).over(w).eqNullSafe(state)
    # Keep each version's first and last rows only; within a key they stay in
    # date order, so the end of a version is the row right after its start.
    edges = rows.select(*values, spec.date_col, "is_last", starts.alias("_start"), ends.alias("_end"))
    edges = edges.filter(F.col("_start") | F.col("_end"))
    hist = edges.select(
        *values,
        "_start",
        date.alias("valid_from"),
        F.when(F.col("_end"), date).otherwise(F.lead(spec.date_col).over(w)).alias("valid_to"),
        F.when(F.col("_end"), F.col("is_last")).otherwise(F.lead("is_last").over(w)).alias("current_version"),
    )
    return hist.filter(F.col("_start")).select(*values, "valid_from", "valid_to", "current_version")


def _run_spans(snapshots: DataFrame, runs: DataFrame, spec: HistorySpec, compat: bool) -> DataFrame:
    """The runs at which each key had each state, as sets of up to 64 runs.

    Columns: the keys, the marks of the state, ``_block`` (run number divided by
    64), ``_runs`` (a bit for each run) and ``_torn`` (the runs at which the key has
    several rows, whatever their state). The sets are put together map-side, so
    rows that don't change travel as one.
    """
    keys = list(spec.keys)
    rows, own = _marked(snapshots, spec, compat)
    if not spec.null_keys_match:
        rows = rows.filter(_all_present(keys))
    run = F.col("run_no")
    placed = rows.join(runs.select(spec.date_col, "run_no"), spec.date_col).select(
        *keys, *own.tracked, F.floor(run / RUNS).cast("int").alias("_block"), _bit(run).alias("_bit")
    )
    spans = placed.groupBy(*keys, *own.tracked, "_block").agg(
        F.bit_or("_bit").alias("_runs"), F.bit_xor("_bit").alias("_odd"), F.count(F.lit(1)).alias("_n")
    )
    # A run with two rows is in the set but not among the odd ones. If that doesn't
    # explain all surplus rows, some run has three or more: then take them all.
    w = Window.partitionBy(*keys, "_block")
    seen = F.bit_or("_runs").over(w)
    even = seen.bitwiseXOR(F.bit_xor("_odd").over(w))
    surplus = F.sum("_n").over(w) - F.bit_count(seen)
    torn = F.when(surplus == F.bit_count(even), even).otherwise(seen)
    return spans.select(*keys, *own.tracked, "_block", "_runs", torn.alias("_torn"))


def _bit(run: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), (run % RUNS).cast("int"))


def find_versions(
    snapshots: DataFrame, spec: HistorySpec, compat: bool = False, dates: list | None = None, audited: bool = False
) -> tuple[DataFrame, DataFrame | None]:
    """The keys and bookkeeping columns of all versions, without their values.

    A version is a longest row of runs at which its key has the same state. Only
    the rows of a (date, key) that has several are cleaned one by one. ``dates``
    are the distinct snapshot dates where the caller knows them. If ``audited``,
    the second frame holds the marks of all rows that cleaning may set aside.
    """
    keys, date_col = list(spec.keys), spec.date_col
    dated = snapshots
    if dates is not None:
        days = StructType([StructField(date_col, snapshots.schema[date_col].dataType)])
        dated = snapshots.sparkSession.createDataFrame([(d,) for d in dates], days)
    # Read for each of the steps below.
    runs = F.broadcast(run_calendar(dated, date_col).checkpoint())
    spans = _run_spans(snapshots, runs, spec, compat).checkpoint()
    places = F.sequence(F.lit(0), F.lit(RUNS - 1))
    # Each state of a key tells the same torn runs; repeats do no harm here.
    torn = spans.filter("_torn <> 0").select(*keys, F.explode(F.filter(places, lambda i: F.getbit("_torn", i) == 1)).alias("_at"), "_block")
    torn = torn.withColumn("run_no", F.col("_block") * RUNS + F.col("_at")).join(runs, "run_no").select(*keys, date_col)
    flagged = maybe_in(snapshots, torn, [*keys, date_col], "_several")
    doubtful = None
    if audited:
        no_place = ~_all_present(keys) | F.col(date_col).isNull()
        doubtful, own = mark_states(flagged.filter(F.col("_several") | no_place).drop("_several"), spec, compat)
        doubtful = doubtful.checkpoint()
        states = latest_rows(doubtful, own)
    else:
        states, own = latest_states(flagged.filter("_several").drop("_several"), spec, compat)
    # A few other rows pass too; they only repeat what their set already says.
    run = F.col("run_no")
    settled = states.join(runs.select(date_col, "run_no"), date_col).select(
        *keys, *own.tracked, F.floor(run / RUNS).cast("int").alias("_block"), _bit(run).alias("_runs")
    )
    single = spans.withColumn("_runs", F.col("_runs").bitwiseAND(F.bitwise_not("_torn"))).drop("_torn")
    state = [*keys, *own.tracked]
    sets = single.filter("_runs <> 0").unionByName(settled).repartition(*keys)
    sets = sets.groupBy(*state, "_block").agg(F.bit_or("_runs").alias("_runs"))

    def has(i: Column) -> Column:
        return i.between(0, RUNS - 1) & (F.getbit("_runs", F.pmod(i, F.lit(RUNS))) == 1)

    start = F.col("_block") * RUNS
    parts = sets.select(
        *state,
        F.transform(F.filter(places, lambda i: has(i) & ~has(i - 1)), lambda i: i + start).alias("_first"),
        F.transform(F.filter(places, lambda i: has(i) & ~has(i + 1)), lambda i: i + start).alias("_last"),
    ).select(*state, F.inline(F.arrays_zip("_first", "_last")))
    # What ends with one set may go on in the next.
    w = Window.partitionBy(*state).orderBy("_first")
    begins = ~F.lag("_last").over(w).eqNullSafe(F.col("_first") - 1)
    versions = (
        parts.withColumn("_begins", begins.cast("int"))
        .withColumn("_version", F.sum("_begins").over(w))
        .groupBy(*state, "_version")
        .agg(F.min("_first").alias("_first"), F.max("_last").alias("_last"))
    )
    firsts = runs.select(F.col("run_no").alias("_first"), F.col(date_col).alias("valid_from"))
    lasts = runs.select(F.col("run_no").alias("_last"), F.col(date_col).alias("valid_to"), F.col("is_last").alias("current_version"))
    return versions.join(firsts, "_first").join(lasts, "_last").select(*keys, *BOOKKEEPING), doubtful


def build_history(snapshots: DataFrame, spec: HistorySpec, compat: bool = False, dates: list | None = None) -> DataFrame:
    """Clean, number the runs and replay: the full history of a stacked table.

    The versions are found on marks and checkpointed; then the first row of each
    is fetched from the snapshots. Both meet in one aggregate, so each is shuffled
    once. ``dates`` are all distinct snapshot dates but NULL; a caller that knows
    them saves a pass over the table.
    """
    return _fetch_firsts(snapshots, find_versions(snapshots, spec, compat, dates)[0], spec, compat)


def build_audited(snapshots: DataFrame, spec: HistorySpec, dates: list | None = None) -> tuple[DataFrame, DataFrame]:
    """:func:`build_history` and :func:`count_set_aside` of the same rows. The
    audit takes the few rows that it needs from the build."""
    versions, doubtful = find_versions(snapshots, spec, dates=dates, audited=True)
    return _fetch_firsts(snapshots, versions, spec), count_set_aside(doubtful, spec)


def _fetch_firsts(snapshots: DataFrame, versions: DataFrame, spec: HistorySpec, compat: bool = False) -> DataFrame:
    """Give all versions the values of their first rows."""
    keys, values = list(spec.keys), spec.value_cols(snapshots)
    versions = versions.checkpoint()
    on = [*keys, "valid_from"]
    # Of several loads the latest counts, as in latest_rows.
    row = F.struct(F.unix_micros(spec.loaded_col).alias("t"), *[c for c in values if c not in keys])
    rows = snapshots.select(*keys, F.col(spec.date_col).alias("valid_from"), row.alias("_row"))
    firsts = maybe_in(rows, versions, on, "_first").filter("_first").drop("_first")
    found = versions.select(*on, F.struct("valid_to", "current_version").alias("_version"))
    hist = (
        firsts.unionByName(found, allowMissingColumns=True)
        .groupBy(*on)
        .agg(F.max("_row").alias("_row"), F.max("_version").alias("_version"))
        .filter(F.col("_version").isNotNull())
        .select(
            *[c if c in keys else F.col(f"_row.{c}").alias(c) for c in values],
            "valid_from",
            "_version.valid_to",
            "_version.current_version",
        )
    )
    if not compat:
        return hist
    return fingerprint(hist, keys, spec.ordered_tracked(snapshots)).select(*values, ID_HASH, TRACKING_HASH, *BOOKKEEPING)


def init_history(clean: DataFrame, spec: HistorySpec, as_of, compat: bool = False) -> DataFrame:
    """Start a history from one cleaned snapshot: every row current on ``as_of``."""
    values = spec.value_cols(clean)
    if compat:
        clean = fingerprint(clean, list(spec.keys), spec.ordered_tracked(clean))
        values = values + [ID_HASH, TRACKING_HASH]
    d = F.lit(as_of).cast("date")
    return clean.select(*values).withColumns(
        {"valid_from": d, "valid_to": d, "current_version": F.lit(True)}
    )


# ---------------------------------------------------------------- classify


def classify_changes(clean: DataFrame, runs: DataFrame, spec: HistorySpec) -> DataFrame:
    """Label each key at each run but the first against the previous run.

    ``unchanged`` and ``changed`` for a key in both runs, ``inserted`` for a
    key only in this run and ``deleted`` for a key only in the previous one.
    Columns: the date, ``previous_date``, the keys and ``change``.
    """
    keys = list(spec.keys)
    cmp = spec.ordered_tracked(clean)
    rows = clean.join(runs.select(spec.date_col, "run_no", "last_run"), spec.date_col)
    w = Window.partitionBy(*keys).orderBy(spec.date_col)
    state = F.struct(*[F.col(c).alias(f"f{i}") for i, c in enumerate(cmp)])
    rows = rows.select(
        *keys,
        "run_no",
        "last_run",
        F.lag("run_no").over(w).alias("_prev"),
        F.lead("run_no").over(w).alias("_next"),
        F.lag(state).over(w).eqNullSafe(state).alias("_same"),
    )
    run, prev_run, next_run = F.col("run_no"), F.col("_prev"), F.col("_next")
    here = F.when(
        run > 1,
        F.struct(
            run.alias("at"),
            F.when(prev_run == run - 1, F.when(F.col("_same"), "unchanged").otherwise("changed"))
            .otherwise("inserted")
            .alias("change"),
        ),
    )
    gone = F.when(
        (run < F.col("last_run")) & (next_run.isNull() | (next_run != run + 1)),
        F.struct((run + 1).alias("at"), F.lit("deleted").alias("change")),
    )
    events = rows.select(*keys, F.explode(F.filter(F.array(here, gone), lambda e: e.isNotNull())).alias("e"))
    dated = events.join(
        runs.select(F.col("run_no").alias("_at"), spec.date_col, F.col("prev_date").alias("previous_date")),
        F.col("e.at") == F.col("_at"),
    )
    return dated.select(spec.date_col, "previous_date", *keys, F.col("e.change").alias("change"))


# ------------------------------------------------------------------- merge


def _key_match(left: DataFrame, right: DataFrame, keys, null_safe: bool) -> Column:
    conds = [left[k].eqNullSafe(right[k]) if null_safe else left[k] == right[k] for k in keys]
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def merge_history(history: DataFrame, snapshot: DataFrame, spec: HistorySpec, as_of, compat: bool = False) -> DataFrame:
    """Merge one cleaned snapshot taken on ``as_of`` into a history.

    For each current version: unchanged keys get ``valid_to = as_of``; keys
    missing from the snapshot are retired with their dates kept; changed keys
    are retired and get a new version ``[as_of, as_of]``; new keys get a
    version ``[as_of, as_of]``. Retired versions pass through untouched. The
    merge is one full outer join of the current versions with the snapshot;
    each joined row emits one or two history rows.
    """
    keys = list(spec.keys)
    values = spec.value_cols(snapshot)
    snap = snapshot
    if compat:
        snap = fingerprint(snap, keys, spec.ordered_tracked(snapshot))
        values = values + [ID_HASH, TRACKING_HASH]
    cmp = _compare_cols(snap, spec, compat)
    d = F.lit(as_of).cast("date")
    cur = history.filter(F.col("current_version")).alias("h")
    old = history.filter(~F.col("current_version"))
    s = snap.select(*values, F.lit(True).alias("_in_snap")).alias("s")
    h = cur.withColumn("_in_hist", F.lit(True)).alias("h")
    joined = h.join(s, _key_match(h, s, keys, spec.null_keys_match), "full")
    in_h = F.coalesce(F.col("h._in_hist"), F.lit(False))
    in_s = F.coalesce(F.col("s._in_snap"), F.lit(False))
    same = rows_equal([F.col(f"h.{c}") for c in cmp], [F.col(f"s.{c}") for c in cmp])
    kept = in_h & in_s & same
    from_h = F.when(
        in_h,
        F.struct(
            *[F.col(f"h.{c}").alias(c) for c in values],
            F.col("h.valid_from").alias("valid_from"),
            F.when(kept, d).otherwise(F.col("h.valid_to")).alias("valid_to"),
            kept.alias("current_version"),
        ),
    )
    from_s = F.when(
        in_s & ~kept,
        F.struct(
            *[F.col(f"s.{c}").alias(c) for c in values],
            d.alias("valid_from"),
            d.alias("valid_to"),
            F.lit(True).alias("current_version"),
        ),
    )
    merged = joined.select(F.inline(F.filter(F.array(from_h, from_s), lambda r: r.isNotNull())))
    return merged.unionByName(old.select(*values, *BOOKKEEPING))


def append_runs(history: DataFrame, fresh: DataFrame, spec: HistorySpec, first_run) -> DataFrame:
    """Continue a history with the history of later runs, in one join.

    ``fresh`` is the history of the later runs alone and ``first_run`` their
    earliest date. A current version whose key has the same tracked values on
    ``first_run`` goes on: it keeps its values and start and takes the end of
    the later one. Other current versions are retired.
    """
    values = spec.value_cols(fresh)
    cols = [*values, *BOOKKEEPING]
    old = history.filter(F.col("current_version")).select(F.struct(*cols).alias("o"))
    new = fresh.select(F.struct(*cols).alias("n"))
    cmp = [*spec.keys, *spec.ordered_tracked(fresh)]
    same = F.col("n.valid_from") == F.lit(first_run)
    for c in cmp:
        same = same & F.col(f"o.{c}").eqNullSafe(F.col(f"n.{c}"))
    had, has = F.col("o").isNotNull(), F.col("n").isNotNull()
    joined = old.join(new, same, "full").select(
        *[F.when(had, F.col(f"o.{c}")).otherwise(F.col(f"n.{c}")).alias(c) for c in [*values, "valid_from"]],
        F.when(has, F.col("n.valid_to")).otherwise(F.col("o.valid_to")).alias("valid_to"),
        F.coalesce(F.col("n.current_version"), F.lit(False)).alias("current_version"),
    )
    return joined.unionByName(history.filter(~F.col("current_version")).select(*cols))


# ------------------------------------------------------------------ slices


def change_notes(history: DataFrame, spec: HistorySpec) -> DataFrame:
    """Add a ``Note`` that names the tracked columns in which each version
    differs from the one before it: ``First Version`` for a key's first,
    ``Returned`` when a key was away and came back the same."""
    w = Window.partitionBy(*spec.keys).orderBy("valid_from")
    tracked = spec.ordered_tracked(history)
    before = history.withColumn("_before", F.lag(F.struct(*tracked)).over(w))
    changed = F.concat_ws(
        ", ", *[F.when(~F.col(c).eqNullSafe(F.col(f"_before.{c}")), F.lit(c)) for c in tracked]
    )
    note = (
        F.when(F.col("_before").isNull(), F.lit("First Version"))
        .when(changed == "", F.lit("Returned"))
        .otherwise(F.concat(F.lit("Changed: "), changed))
    )
    return before.withColumn("Note", note).drop("_before")


def movements(clean: DataFrame, runs: DataFrame, spec: HistorySpec, group: str) -> DataFrame:
    """Headcount bridge per run and value of ``group``.

    For every run but the first: keys in the previous run (``opening``) and in
    this one (``closing``), and those that joined, left or moved between
    groups. Each key's row emits its own events, which are summed map-side.
    """
    w = Window.partitionBy(*spec.keys).orderBy(spec.date_col)
    rows = clean.join(runs.select(spec.date_col, "run_no", "last_run"), spec.date_col).select(
        F.col(group).alias("_g"),
        "run_no",
        "last_run",
        F.lag("run_no").over(w).eqNullSafe(F.col("run_no") - 1).alias("_was"),
        F.lag(group).over(w).alias("_from"),
        F.lead("run_no").over(w).eqNullSafe(F.col("run_no") + 1).alias("_stays"),
    )
    run, g = F.col("run_no"), F.col("_g")
    moved = F.col("_was") & ~g.eqNullSafe(F.col("_from"))

    def event(when: Column, at: Column, who: Column, kind: str) -> Column:
        return F.when(when, F.struct(at.alias("at"), who.alias("who"), F.lit(kind).alias("kind")))

    later, earlier = run > 1, run < F.col("last_run")
    events = F.array(
        event(earlier, run + 1, g, "opening"),
        event(later & ~F.col("_was"), run, g, "joiners"),
        event(later & moved, run, g, "transfers_in"),
        event(earlier & ~F.col("_stays"), run + 1, g, "leavers"),
        event(later & moved, run, F.col("_from"), "transfers_out"),
        event(later, run, g, "closing"),
    )
    kinds = ["opening", "joiners", "transfers_in", "leavers", "transfers_out", "closing"]
    counts = (
        rows.select(F.inline(F.filter(events, lambda e: e.isNotNull())))
        .groupBy("at", "who")
        .agg(*[F.count_if(F.col("kind") == k).alias(k) for k in kinds])
    )
    dated = counts.join(runs.select(F.col("run_no").alias("at"), spec.date_col), "at")
    return dated.select(spec.date_col, F.col("who").alias(group), *kinds)


def quantity_movements(clean: DataFrame, runs: DataFrame, spec: HistorySpec, quantity: str, by: list[str]) -> DataFrame:
    """Monthly bridge of a quantity for each value of ``by``, some of the keys.

    ``opening`` is the quantity at the last run before the month (for the first
    month, at its first run), ``receipts`` and ``issues`` are the rises and falls
    of single keys from run to run, and ``closing`` is the quantity at the month's
    last run. An absent key or a NULL quantity counts as 0.
    """
    date_col = spec.date_col
    month = F.trunc(date_col, "month")
    ahead = F.lead(date_col).over(Window.orderBy(date_col))
    calendar = runs.select(date_col, "run_no", month.alias("_month"), F.trunc(ahead, "month").alias("_next"))
    w = Window.partitionBy(*spec.keys).orderBy(date_col)
    amount, run, zero = F.col("_q"), F.col("run_no"), F.lit(0.0)
    rows = clean.select(*spec.keys, date_col, F.coalesce(F.col(quantity).cast("double"), zero).alias("_q"))
    rows = rows.join(F.broadcast(calendar), date_col).select(
        *by,
        "_q",
        "run_no",
        "_month",
        "_next",
        F.when(F.lag("run_no").over(w) == run - 1, F.lag("_q").over(w)).otherwise(zero).alias("_before"),
        F.lead("run_no").over(w).eqNullSafe(run + 1).alias("_stays"),
    )
    ends = ~F.col("_next").eqNullSafe(F.col("_month"))
    change = F.when(run == 1, zero).otherwise(amount - F.col("_before"))
    gone = F.when(F.col("_stays"), zero).otherwise(-amount)

    def event(at: Column, opening: Column, moved: Column, closing: Column) -> Column:
        return F.struct(
            at.alias("month"),
            opening.alias("opening"),
            F.greatest(moved, zero).alias("receipts"),
            F.greatest(-moved, zero).alias("issues"),
            closing.alias("closing"),
        )

    # Each row tells its own month, and the month of the next run if that is a
    # new one or the key is missing there.
    here = event(F.col("_month"), F.when(run == 1, amount).otherwise(zero), change, F.when(ends, amount).otherwise(zero))
    later = F.when(
        F.col("_next").isNotNull() & (ends | ~F.col("_stays")),
        event(F.col("_next"), F.when(ends, amount).otherwise(zero), gone, zero),
    )
    told = rows.select(*by, F.inline(F.array_compact(F.array(here, later))))
    measures = ["opening", "receipts", "issues", "closing"]
    return told.groupBy("month", *by).agg(*[F.sum(m).alias(m) for m in measures])


def history_slice(history: DataFrame, current: bool) -> DataFrame:
    """Current versions, or the retired (closed) ones."""
    flag = F.col("current_version")
    return history.filter(flag if current else ~flag)


def state_as_of(history: DataFrame, as_of) -> DataFrame:
    """The version of each key valid on ``as_of``."""
    d = F.lit(as_of).cast("date")
    return history.filter((F.col("valid_from") <= d) & (d <= F.col("valid_to")))


# ------------------------------------------------------------------- audit


def _differ(marks) -> Column:
    """Whether a group's rows have several marks."""
    one, two = marks
    return (F.min(one) != F.max(one)) | (F.min(two) != F.max(two))


def count_set_aside(snapshots: DataFrame, spec: HistorySpec) -> DataFrame:
    """Count the rows that cleaning leaves without a version, per check.

    * ``null_key_rows``: rows with a NULL key, 0 where NULL keys match;
    * ``conflicting_rows``: rows of a (date, key) whose latest load holds
      different states, so that none can be chosen. Earlier loads that a
      later one settles don't count.
    """
    keys, date_col, loaded = list(spec.keys), spec.date_col, spec.loaded_col
    marks = mark(snapshots, [c for c in snapshots.columns if c not in set(keys) | {date_col, loaded}], "_mark")
    null_key = F.lit(False) if spec.null_keys_match else ~_all_present(keys)
    rows = snapshots.select(date_col, *keys, loaded, *[m.alias(n) for n, m in marks.items()])
    loads = rows.groupBy(date_col, *keys, loaded).agg(F.count(F.lit(1)).alias("n"), _differ(marks).alias("differ"))
    pairs = loads.groupBy(date_col, *keys).agg(
        F.max(F.struct(loaded, "n", "differ")).alias("last"), F.sum("n").alias("n")
    )
    nulls = F.sum(F.when(null_key, F.col("n")))
    conflicts = F.sum(F.when(~null_key & F.col("last.differ"), F.col("last.n")))
    totals = pairs.agg(nulls.alias("null_key_rows"), conflicts.alias("conflicting_rows"))
    checks = [
        F.struct(F.lit(c).alias("check"), F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias("rows"))
        for c in totals.columns
    ]
    return totals.select(F.inline(F.array(*checks)))


def audit_snapshots(snapshots: DataFrame, spec: HistorySpec) -> DataFrame:
    """Count the snapshot rows a merge cannot classify cleanly, per check.

    * ``null_key_rows`` (only when NULL keys are ignored): rows with a NULL key;
    * ``repeated_rows``: rows exactly equal to an earlier row, beyond the first;
    * ``duplicate_key_pairs``: (date, key) pairs with more than one row;
    * ``conflicting_key_pairs``: such pairs whose rows differ in a column
      other than the load time.

    Values are compared by their marks, so wide rows aren't shuffled. Exact
    repeats are counted map-side before the first shuffle, so a row
    copied any number of times arrives as one partial count per map task;
    the per-pair grouping then works on distinct rows only.
    """
    keys, date_col, loaded = list(spec.keys), spec.date_col, spec.loaded_col
    marks = mark(snapshots, [c for c in snapshots.columns if c not in set(keys) | {date_col, loaded}], "_mark")
    rows = snapshots.select(date_col, *keys, loaded, *[m.alias(n) for n, m in marks.items()])
    exact = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_n"))
    null_key = ~_all_present(keys)
    pairs = exact.groupBy(date_col, *keys).agg(
        F.sum("_n").alias("_rows"),
        F.sum(F.col("_n") - 1).alias("_repeats"),
        _differ(marks).alias("_differ"),
        F.first(null_key).alias("_null_key"),
    )
    counted = F.col("_null_key") == F.lit(False) if not spec.null_keys_match else F.lit(True)
    dup = (F.col("_rows") > 1) & counted
    conflict = dup & F.col("_differ")
    totals = pairs.agg(
        F.sum(F.when(F.col("_null_key"), F.col("_rows")).otherwise(0)).alias("null_key_rows"),
        F.sum("_repeats").alias("repeated_rows"),
        F.count_if(dup).alias("duplicate_key_pairs"),
        F.count_if(conflict).alias("conflicting_key_pairs"),
    )
    checks = ["repeated_rows", "duplicate_key_pairs", "conflicting_key_pairs"]
    if not spec.null_keys_match:
        checks = ["null_key_rows"] + checks
    stacked = totals.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("check"), F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias("rows")) for c in checks]))
    )
    return stacked


def audit_history(history: DataFrame, spec: HistorySpec) -> DataFrame:
    """Count the damaged versions of a stored history, per check.

    * ``null_keys`` (only when NULL keys are ignored): versions with a NULL key;
    * ``null_current_versions``: versions that are marked neither current nor
      closed, which a merge could not place;
    * ``overlapping_versions``: versions that share a day with another version
      of their key;
    * ``extra_current_versions``: current versions beyond one for each key.

    Each check has a row, with 0 if it finds nothing; one version can count in
    several. The last two leave out ignored NULL keys. A version overlaps an
    earlier one if the latest end so far reaches its start, so one pass in
    order of start finds all overlaps without comparing pairs.
    """
    keys = list(spec.keys)
    ignored = F.lit(False) if spec.null_keys_match else ~_all_present(keys)
    order = Window.partitionBy(*keys).orderBy("valid_from", "valid_to")
    # Only versions that cover a day can share one.
    dated = F.col("valid_from") <= F.col("valid_to")
    rows = history.select(
        *keys,
        ignored.alias("_ignored"),
        "current_version",
        F.when(dated, F.col("valid_from")).alias("valid_from"),
        F.when(dated, F.col("valid_to")).alias("valid_to"),
    )
    reached = F.max("valid_to").over(order.rowsBetween(Window.unboundedPreceding, -1)) >= F.col("valid_from")
    reaches = F.lead("valid_from").over(order) <= F.col("valid_to")
    shared = F.coalesce(reached, F.lit(False)) | F.coalesce(reaches, F.lit(False))
    by_key = (
        rows.withColumn("_shared", shared)
        .groupBy(*keys, "_ignored")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col("current_version").isNull()).alias("unmarked"),
            F.count_if("_shared").alias("shared"),
            F.greatest(F.count_if("current_version") - 1, F.lit(0)).alias("extra"),
        )
    )
    counts = {
        "null_keys": F.when(F.col("_ignored"), F.col("n")),
        "null_current_versions": F.col("unmarked"),
        "overlapping_versions": F.when(~F.col("_ignored"), F.col("shared")),
        "extra_current_versions": F.when(~F.col("_ignored"), F.col("extra")),
    }
    if spec.null_keys_match:
        counts.pop("null_keys")
    totals = by_key.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(k) for k, c in counts.items()])
    checks = [F.struct(F.lit(k).alias("check"), F.col(k).alias("rows")) for k in counts]
    return totals.select(F.inline(F.array(*checks)))
