"""Jobs over the stacked worker core records (``worker_snapshots``).

Each extract is a full copy of the worker table on one ``snapshot_date``,
keyed by ``Corporate_ID``. Before the history sees a row, ``Job_Code_Canada``
(a column that appeared after the history was started) is dropped,
``Is_Manager`` is stored as text and ``Full_Time_Equivalent_Percentage`` as
the text of its integer part, so the stored history schema never changes.
All other columns except the snapshot date, the delivered
``Effective_Date`` text and the load time are tracked.

Every job takes the session and the folder holding the tables.
"""

from __future__ import annotations

import dataclasses
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import history as H
from strata.operators import retention as R
from strata.plans import history_jobs as J
from strata.sources import store
from strata.sources.tables import scan_table

TABLE = "worker_snapshots"
KEY = "Corporate_ID"
DATE = "snapshot_date"
LOADED = "loaded_at"
DROPPED = ("Job_Code_Canada",)
CASTS = {"Is_Manager": ("string",), "Full_Time_Equivalent_Percentage": ("int", "string")}
UNTRACKED = (DATE, "Effective_Date", LOADED)
HISTORY_STORE = "worker_history"
RETENTION_STORE = "worker_month_ends"
MONTH_END_HISTORY_STORE = "worker_month_end_history"
AS_OF = dt.date(2024, 7, 15)


def snapshots(spark: SparkSession, source_dir: str) -> DataFrame:
    return scan_table(spark, source_dir, TABLE)


def conform(df: DataFrame) -> DataFrame:
    """Fit raw worker rows to the stored history schema."""
    return H.conform_snapshot(df, drop=DROPPED, casts=CASTS)


def spec_for(conformed: DataFrame) -> H.HistorySpec:
    tracked = tuple(c for c in conformed.columns if c not in UNTRACKED and c != KEY)
    return H.HistorySpec(keys=(KEY,), tracked=tracked, date_col=DATE, loaded_col=LOADED)


def _prepared(spark: SparkSession, source_dir: str):
    rows = conform(snapshots(spark, source_dir))
    return rows, spec_for(rows)


def history(spark: SparkSession, source_dir: str, compat: bool = False) -> DataFrame:
    """The full worker history, not stored. Its version dates are checkpointed."""
    rows, spec = _prepared(spark, source_dir)
    return H.build_history(rows, spec, compat)


# ------------------------------------------------------------------ jobs


def worker_history_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the full type 2 worker history from all stacked snapshots in one
    job and store it as the new version of the worker history table."""
    rows, spec = _prepared(spark, source_dir)
    return J.build_and_store(spark, store.table_root(spark, HISTORY_STORE), rows, spec)


def worker_history_build_compat(spark: SparkSession, source_dir: str) -> DataFrame:
    """Worker history with changes detected on the NULL-skipping delimited
    tracking strings, which the history keeps as ``idHash``/``trackingHash``."""
    return history(spark, source_dir, compat=True)


def worker_history_clean_start(spark: SparkSession, source_dir: str) -> DataFrame:
    """Start a new worker history from the earliest snapshot alone, replacing
    the stored history."""
    rows, spec = _prepared(spark, source_dir)
    return J.clean_start(spark, store.table_root(spark, HISTORY_STORE), rows, spec)


def merge_latest(spark: SparkSession, root: str, delivery: DataFrame, compat: bool = False) -> DataFrame:
    """Merge one delivered worker snapshot into the history stored at ``root``.
    ``compat`` continues a history kept with its delimited strings."""
    rows = conform(delivery)
    return J.merge_snapshot(spark, root, rows, spec_for(rows), compat=compat)


def merge_grown(spark: SparkSession, root: str, deliveries: DataFrame) -> DataFrame:
    """Merge later worker snapshots with all columns they bring into the history
    stored at ``root``; a new column is tracked from its first run on."""
    rows = H.conform_snapshot(deliveries, casts=CASTS)
    return J.merge_runs(spark, root, rows, spec_for(rows))


def worker_current_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current version of every worker present in the latest snapshot."""
    return H.history_slice(history(spark, source_dir), current=True)


def worker_retired_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Closed versions: changed since, or no longer present."""
    return H.history_slice(history(spark, source_dir), current=False)


def worker_state_as_of(spark: SparkSession, source_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Each worker's version valid on ``as_of``."""
    return H.state_as_of(history(spark, source_dir), as_of)


def worker_snapshot_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each worker at each run but the first: unchanged, changed, inserted or
    deleted against the previous run."""
    rows, spec = _prepared(spark, source_dir)
    states, marks = H.latest_states(rows, spec)
    return H.classify_changes(states, H.run_calendar(rows, DATE), marks)


def worker_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """The delimited key and tracking strings of every conformed row."""
    rows, spec = _prepared(spark, source_dir)
    return H.fingerprint(rows, [KEY], spec.ordered_tracked(rows)).select(DATE, H.ID_HASH, H.TRACKING_HASH)


def worker_snapshot_conform(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw rows fitted to the stored history schema, repeats and NULL keys kept."""
    return conform(snapshots(spark, source_dir))


def worker_history_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts of snapshot rows a history merge cannot classify cleanly."""
    raw = snapshots(spark, source_dir)
    return H.audit_snapshots(raw, H.HistorySpec(keys=(KEY,), tracked=(), date_col=DATE, loaded_col=LOADED))


def worker_month_end_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Thin the stacked snapshots to month-ends plus the latest date and store
    the result as the new version of the retained table."""
    kept = R.retain_month_ends(snapshots(spark, source_dir), "Effective_Date")
    version = store.write_version(spark, store.table_root(spark, RETENTION_STORE), kept)
    return store.read_version(spark, version, schema=kept.schema)


def worker_month_end_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Worker history over the month-end extracts alone, the usual archive of
    monthly extracts. The delivered ``Effective_Date`` is the run date."""
    rows = conform(R.retain_month_ends(snapshots(spark, source_dir), "Effective_Date"))
    spec = dataclasses.replace(spec_for(rows), date_col="Effective_Date")
    return J.build_and_store(spark, store.table_root(spark, MONTH_END_HISTORY_STORE), rows, spec)


def worker_history_change_notes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The worker history with a note on every version that names the fields
    that changed."""
    rows, spec = _prepared(spark, source_dir)
    return H.change_notes(H.build_history(rows, spec), spec)


def month_states(rows: DataFrame) -> DataFrame:
    """The rows of the last snapshot date of each calendar month."""
    dates = rows.select(DATE).distinct().groupBy(F.trunc(DATE, "month").alias("_m")).agg(F.max(DATE).alias(DATE))
    return rows.join(F.broadcast(dates.select(DATE)), DATE, "left_semi")


def workforce_movements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Joiners, leavers and transfers between each month's opening and closing
    headcount, per function. A month's state is its last snapshot; terminated
    workers count as absent."""
    rows, spec = _prepared(spark, source_dir)
    rows = month_states(rows)
    active = H.latest_rows(rows, spec).filter(~F.col("Worker_Status").eqNullSafe("Terminated"))
    moves = H.movements(active, H.run_calendar(rows, DATE), spec, "Function")
    return moves.select(F.trunc(DATE, "month").alias("month"), *[c for c in moves.columns if c != DATE])


def worker_snapshot_stack(spark: SparkSession, source_dir: str) -> DataFrame:
    """The newest snapshot stacked onto the de-duplicated historic ones."""
    current, historic = R.split_latest(snapshots(spark, source_dir), DATE)
    return R.stack_snapshots(current, historic)


def stream_ingest(spark: SparkSession, arrivals: DataFrame, root: str, checkpoint: str, available_now: bool = True):
    """Start keeping the worker history under ``root`` current from a stream
    of raw worker snapshot rows; returns the running query."""
    from strata.streaming.ingest import start_ingest

    spec = spec_for(conform(arrivals))
    return start_ingest(spark, arrivals, root, spec, conform, checkpoint, available_now)


def reset_ingest(spark: SparkSession, arrivals: DataFrame, root: str, first_run: dt.date) -> None:
    """Discard the worker history that a stopped stream keeps under ``root`` and
    start a new one from ``first_run``. ``arrivals`` gives the row layout."""
    from strata.streaming.ingest import reset_history

    reset_history(spark, root, spec_for(conform(arrivals)), conform, first_run)
