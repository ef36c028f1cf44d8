"""Exact distributed median against a brute-force median."""

from __future__ import annotations

import random
import statistics

import pytest

from strata.operators.quantiles import exact_median


@pytest.mark.parametrize("margin", [1, -3])
def test_exact_median_matches_brute_force(spark, margin):
    # A negative margin gives brackets that miss the middle at first.
    rng = random.Random(7)
    rows = []
    # a hot group with most of the rows, ties, an even-sized group, a single value and a constant group
    rows += [("hot", float(rng.randint(0, 5000))) for _ in range(20000)]
    rows += [("even", float(v)) for v in (1, 2, 3, 10)]
    rows += [("one", 42.0)]
    rows += [("same", 7.5) for _ in range(5000)]
    rows += [("neg", rng.uniform(-1e6, 1e6)) for _ in range(3001)]
    rows += [("nulls", None), ("nulls", 3.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r.median for r in exact_median(df, ["g"], "v", cells=64, margin=margin, direct=64).collect()}
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    assert got == {g: statistics.median(vs) for g, vs in groups.items()}


def test_values_that_are_no_finite_numbers(spark):
    inf, nan = float("inf"), float("nan")
    rows = [("nan", float(v)) for v in range(101)] + [("nan", nan)] * 50
    rows += [("ends", float(v)) for v in range(101)] + [("ends", inf)] * 40 + [("ends", -inf)] * 40
    rows += [("most", inf)] * 150 + [("most", 1.0)] * 20
    rows += [("wide", 1.7e308)] * 90 + [("wide", -1.7e308)] * 80 + [("tiny", 5e-324)] * 90 + [("tiny", 0.0)] * 80
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r.median for r in exact_median(df, ["g"], "v", cells=16, margin=1, direct=8).collect()}
    assert got == {"nan": 50.0, "ends": 50.0, "most": inf, "wide": 1.7e308, "tiny": 5e-324}
