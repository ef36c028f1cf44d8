"""Readers for the input tables.

Tables are Parquet folders or files named ``<source_dir>/<name>.parquet``.
Readers stay lazy, so Catalyst pushes filters and column pruning down to the
scan of whatever the caller finally selects.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read a whole named table from ``source_dir``."""
    return spark.read.parquet(table_path(source_dir, name))


def load_periods(spark: SparkSession, sources: dict[int, str], period_col: str = "period") -> DataFrame:
    """Stack one payroll table per period into one frame with a period column.

    Columns are matched by name; a column missing from one period is NULL
    there, and the later normalisation turns missing measures into zeros.
    """
    frames = [spark.read.parquet(path).withColumn(period_col, F.lit(p).cast("int")) for p, path in sources.items()]
    if not frames:
        raise ValueError("no periods given")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
