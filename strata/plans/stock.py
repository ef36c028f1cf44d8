"""Jobs over the stacked stock extracts (``stock_snapshots``).

A stock position is identified by five columns: material, batch, plant,
storage location and special stock indicator. Batch and indicator are NULL
for most positions, so NULL is part of the key and matches NULL. The
valuation type and the three quantities are tracked; the material
description and base unit are kept from each version's first run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from strata.operators import history as H
from strata.operators import retention as R
from strata.plans import history_jobs as J
from strata.sources import store
from strata.sources.tables import scan_table

TABLE = "stock_snapshots"
KEYS = ("material", "batch", "plant", "storage_location", "special_stock_indicator")
TRACKED = ("valuation_type", "unrestricted_stock", "scheduled_for_delivery", "restricted_stock")
CARRIED = ("material_description", "base_unit")
HISTORY_STORE = "stock_history"
RETENTION_STORE = "stock_month_ends"
AS_OF = dt.date(2024, 7, 15)

SPEC = H.HistorySpec(
    keys=KEYS,
    tracked=TRACKED,
    carried=CARRIED,
    date_col="snapshot_date",
    loaded_col="loaded_at",
    null_keys_match=True,
)


def snapshots(spark: SparkSession, source_dir: str) -> DataFrame:
    return scan_table(spark, source_dir, TABLE)


def history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The full stock history, built lazily (nothing is written)."""
    return H.build_history(snapshots(spark, source_dir), SPEC)


def stock_history_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the stock history from all stacked extracts and store it as the
    new version of the stock history table."""
    return J.build_and_store(spark, store.table_root(spark, HISTORY_STORE), snapshots(spark, source_dir), SPEC)


def stock_current_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current version of every stock position in the latest extract."""
    return H.history_slice(history(spark, source_dir), current=True)


def stock_retired_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Closed stock versions: changed since, or no longer present."""
    return H.history_slice(history(spark, source_dir), current=False)


def stock_history_clean_start(spark: SparkSession, source_dir: str) -> DataFrame:
    """Start a new stock history from the earliest extract alone, replacing
    the stored history."""
    return J.clean_start(spark, store.table_root(spark, HISTORY_STORE), snapshots(spark, source_dir), SPEC)


def stock_snapshot_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each position at each run but the first against the previous run."""
    rows = snapshots(spark, source_dir)
    return H.classify_changes(H.latest_rows(rows, SPEC), H.run_calendar(rows, SPEC.date_col), SPEC)


def stock_history_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts of stock rows a history merge cannot classify cleanly."""
    return H.audit_snapshots(snapshots(spark, source_dir), SPEC)


def stock_state_as_of(spark: SparkSession, source_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Each stock position's version valid on ``as_of``."""
    return H.state_as_of(history(spark, source_dir), as_of)


def stock_month_end_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Thin the stacked extracts to month-ends plus the latest date and store
    the result as the new version of the retained table."""
    kept = R.retain_month_ends(snapshots(spark, source_dir), SPEC.date_col)
    version = store.write_version(spark, store.table_root(spark, RETENTION_STORE), kept)
    return store.read_version(spark, version, schema=kept.schema)


def stock_movements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly bridge of each material's unrestricted stock per plant, from the
    opening quantity through receipts and issues to the closing one."""
    rows = snapshots(spark, source_dir)
    clean, runs = H.latest_rows(rows, SPEC), H.run_calendar(rows, SPEC.date_col)
    return H.quantity_movements(clean, runs, SPEC, "unrestricted_stock", ["plant", "material"])


def merge_latest(spark: SparkSession, root: str, delivery: DataFrame) -> DataFrame:
    """Merge one delivered stock extract into the history stored at ``root``."""
    return J.merge_snapshot(spark, root, delivery, SPEC)


def stream_ingest(spark: SparkSession, arrivals: DataFrame, root: str, checkpoint: str, available_now: bool = True):
    """Start keeping the stock history under ``root`` current from a stream of
    raw stock snapshot rows; returns the running query."""
    from strata.streaming.ingest import start_ingest

    return start_ingest(spark, arrivals, root, SPEC, lambda df: df, checkpoint, available_now)
