"""Table readers and the versioned table store."""

from strata.sources.tables import load_periods, scan_table, table_path

__all__ = ["load_periods", "scan_table", "table_path"]
