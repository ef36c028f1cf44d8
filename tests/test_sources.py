"""Table readers: stacking one payroll table per pay year."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from strata.operators import payroll as P
from strata.sources.tables import load_periods, scan_table


def test_per_year_tables_stack_back_to_the_whole_table(spark, sf_small):
    whole = scan_table(spark, sf_small, "payroll_lines")
    years = sorted(r[0] for r in whole.select("period").distinct().collect())
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    sources = {}
    for i, year in enumerate(years):
        part = whole.filter(F.col("period") == year).drop("period")
        if i == 0:
            # an older export without the LTIP column
            part = part.drop("ltips")
        sources[year] = f"{scratch}/payroll_{year}.parquet"
        part.write.parquet(sources[year])
    stacked = load_periods(spark, sources)
    assert set(stacked.columns) == set(whole.columns)
    cols = sorted(whole.columns)
    expected = whole.withColumn("ltips", F.when(F.col("period") != years[0], F.col("ltips")))
    assert stacked.select(*cols).exceptAll(expected.select(*cols)).count() == 0
    assert expected.select(*cols).exceptAll(stacked.select(*cols)).count() == 0
    # the missing column counts as zero once the lines are normalised
    first = P.normalize_measures(stacked).filter(F.col("period") == years[0])
    assert first.agg(F.sum("ltips")).collect()[0][0] == 0
