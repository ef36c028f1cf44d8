"""Exact medians without holding a group in one task.

Spark's ``median`` and ``percentile`` keep every value of a group in one
task's memory, which fails when one segment holds a large share of all rows.
This module finds the exact middle values with quantile sketches, which tasks
build on their own rows and merge:

1. sketch every group; a few quantiles on both sides of the middle ranks
   bracket the middle values;
2. count the values below, at and between the ends of each bracket, which gives
   exact ranks, and sketch those between;
3. once they number at most ``direct``, read the answer from their sorted list,
   else narrow the bracket again.

A bracket holds about a hundredth of a group whatever the values are, so the
number of passes follows the number of rows alone: three up to some 400,000 rows
a group, one more for each hundred times as many. Should a sketch be so far off
that a rank lies outside its bracket, the counts show it and a wider one is taken.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.sizing import broadcast_if_small, join_on_keys

# Quantiles read from a sketch, and how many of them a bracket adds on each side.
CELLS = 512
MARGIN = 2
# Size of a sketch; its ranks are off by about 0.1% at most.
SKETCH = 4096
DIRECT = 4096


def exact_median(
    values: DataFrame, groups: list[str], value: str, cells: int = CELLS, margin: int = MARGIN, direct: int = DIRECT
) -> DataFrame:
    """Exact median of ``value`` per group: the middle value, or the mean of
    the two middle values for an even count. NULL and NaN values are ignored,
    infinite ones count as the least and greatest; a NULL group key is a group
    of its own."""
    vals = values.select(*groups, F.nanvl(F.col(value).cast("double"), F.lit(None)).alias("_v"))
    vals = vals.filter(F.col("_v").isNotNull())
    vals = vals.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        state = (
            vals.groupBy(*groups)
            .agg(*_population(F.col("_v"), F.lit(True), cells))
            .withColumns(
                {
                    "_r1": ((F.col("_n") + 1) / 2).cast("long"),
                    "_r2": (F.col("_n") / 2 + 1).cast("long"),
                    "_a1": F.lit(None).cast("double"),
                    "_a2": F.lit(None).cast("double"),
                    "_below": F.lit(0).cast("long"),
                    "_margin": F.lit(margin),
                }
            )
            .checkpoint()
        )
        open_ranks = F.col("_a1").isNull() | F.col("_a2").isNull()
        solved = state.filter(~open_ranks)
        while not (left := state.filter(open_ranks)).isEmpty():
            state = _narrow(vals, left, groups, cells, margin, direct).checkpoint()
            solved = solved.unionByName(state.filter(~open_ranks))
        low, high = F.col("_a1"), F.col("_a2")
        return solved.select(*groups, F.when(low == high, low).otherwise((low + high) / 2).alias("median"))
    finally:
        vals.unpersist()


def _population(v: Column, chosen: Column, cells: int) -> list[Column]:
    """Count, ends and quantiles of the chosen values."""
    kept = F.when(chosen, v)
    ranks = F.array(*[F.lit(i / cells) for i in range(cells + 1)])
    quantiles = F.kll_sketch_get_quantile_double(F.kll_sketch_agg_double(kept, F.lit(SKETCH)), ranks)
    return [
        F.count(kept).alias("_n"),
        F.min(kept).alias("_lo"),
        F.max(kept).alias("_hi"),
        F.when(F.count(kept) > 0, quantiles).alias("_q"),
    ]


def _narrow(vals: DataFrame, state: DataFrame, groups: list[str], cells: int, margin: int, direct: int) -> DataFrame:
    """Find the open middle values, or a smaller population that holds them."""
    v, r1, r2, a1, a2 = (F.col(c) for c in ("_v", "_r1", "_r2", "_a1", "_a2"))
    first, last = F.when(a1.isNull(), r1).otherwise(r2), F.when(a2.isNull(), r2).otherwise(r1)

    def cell(rank: Column) -> Column:
        return (rank - F.col("_below")) * cells / F.col("_n")

    low = F.floor(cell(first)).cast("int") - F.col("_margin")
    high = F.ceil(cell(last)).cast("int") + F.col("_margin")
    few = F.col("_n") <= direct
    brackets = state.withColumns(
        {
            "_few": few,
            "_from": F.when(few | (low <= 0), F.col("_lo")).otherwise(F.get("_q", low)),
            "_to": F.when(few | (high >= cells), F.col("_hi")).otherwise(F.get("_q", high)),
        }
    ).checkpoint()

    # There is one bracket a group; broadcasting them keeps a hot group's values
    # spread over the tasks that read them.
    start, end = F.col("_from"), F.col("_to")
    met = join_on_keys(vals, broadcast_if_small(brackets.select(*groups, "_few", "_from", "_to")), groups)
    counts = met.groupBy(*groups).agg(
        F.count_if(v < start).alias("_under"),
        F.count_if(v == start).alias("_at_from"),
        F.count_if((v == end) & (end > start)).alias("_at_to"),
        F.sort_array(F.collect_list(F.when(F.col("_few") & v.between(start, end), v))).alias("_list"),
        F.struct(*_population(v, ~F.col("_few") & (v > start) & (v < end), cells)).alias("_in"),
    )
    found = join_on_keys(brackets, counts, groups)

    inner = F.col("_under") + F.col("_at_from")
    upper = inner + F.col("_in._n")

    def answer(rank: Column) -> Column:
        return (
            F.when(F.col("_few"), F.get("_list", (rank - F.col("_under") - 1).cast("int")))
            .when((rank > F.col("_under")) & (rank <= inner), start)
            .when((rank > upper) & (rank <= upper + F.col("_at_to")), end)
        )

    missed = ~F.col("_few") & ((first <= F.col("_under")) | (last > upper + F.col("_at_to")))
    new = {name: F.when(missed, F.col(name)).otherwise(F.col(f"_in.{name}")) for name in ("_n", "_lo", "_hi", "_q")}
    new["_below"] = F.when(missed, F.col("_below")).otherwise(inner)
    new["_margin"] = F.when(missed, F.greatest(F.col("_margin") * 4, F.lit(1))).otherwise(F.lit(margin))
    new["_a1"], new["_a2"] = F.coalesce(a1, answer(r1)), F.coalesce(a2, answer(r2))
    return found.select(*groups, "_r1", "_r2", *[c.alias(name) for name, c in new.items()])
