"""Reviews of the payroll: corrections and the lines they reverse, the payroll
against the workforce, and the pay of women and men."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.exprs import zero_if_null
from strata.functions.sizing import join_on_keys
from strata.operators import payroll as P
from strata.operators.quantiles import exact_median

WORKER = "Corporate_ID"
PAID = "pay_date"


def match_corrections(lines: DataFrame) -> DataFrame:
    """Find the line that each correction reverses.

    A correction has a negative base salary. It reverses the worker's latest line
    of exactly the opposite amount that was paid no later (of one day's, the one
    with the greatest row id). ``times_reversed`` counts the corrections of that
    line; above 1 it was taken back more than once. Corrections without such a
    line, or without a pay date, stay with NULLs and a count of 0.

    Lines are reduced to one row for each worker, amount and day before they are
    put in order, so no worker's lines are paired with one another.
    """
    base = F.col("base_salary")
    key = [WORKER, "_amount"]
    line = F.struct(F.col(P.ROW_ID).alias("row_id"), F.col(P.PERIOD).alias("period"), F.col(PAID).alias("pay_date"))
    days = (
        lines.filter(base.isNotNull() & (base != 0) & F.col(PAID).isNotNull())
        .groupBy(WORKER, F.abs(base).alias("_amount"), PAID)
        .agg(F.max(F.when(base > 0, line)).alias("_line"), F.count_if(base < 0).alias("_corrections"))
    )
    so_far = Window.partitionBy(*key).orderBy(PAID).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    latest = days.withColumn("_line", F.last("_line", ignorenulls=True).over(so_far)).filter(
        (F.col("_corrections") > 0) & F.col("_line").isNotNull()
    )
    times = F.sum("_corrections").over(Window.partitionBy(*key, "_line"))
    reversed_lines = latest.select(*key, PAID, "_line", times.alias("_times"))
    corrections = lines.filter(base < 0).withColumn("_amount", -base)
    return corrections.join(reversed_lines, [*key, PAID], "left").select(
        P.ROW_ID,
        WORKER,
        P.PERIOD,
        PAID,
        "base_salary",
        F.col("_line.row_id").alias("reversed_row_id"),
        F.col("_line.period").alias("reversed_period"),
        F.col("_line.pay_date").alias("reversed_pay_date"),
        F.coalesce("_times", F.lit(0)).cast("long").alias("times_reversed"),
    )


def reconcile_workforce(lines: DataFrame, snapshots: DataFrame, year: int) -> DataFrame:
    """Where the payroll and the worker snapshots of a year disagree.

    Lines paid in a month meet the worker's snapshot rows of that month. One row
    per month, worker and finding: ``paid_not_employed``, ``employed_not_paid``,
    ``band_differs`` and ``fte_differs`` (no line agrees with any row). Lines of
    the pay year without a pay date are reported as ``undated``, with no month.
    ``lines`` have a ``row_cost``.
    """
    first, after = f"{year}-01-01", f"{year + 1}-01-01"

    def in_year(date: str) -> Column:
        return (F.col(date) >= F.lit(first).cast("date")) & (F.col(date) < F.lit(after).cast("date"))

    known = lines.filter(F.col(WORKER).isNotNull())
    costs = [F.count(F.lit(1)).alias("lines"), F.sum("row_cost").alias("total_cost")]
    paid = known.filter(in_year(PAID)).groupBy(F.trunc(PAID, "month").alias("month"), WORKER).agg(
        *costs,
        F.collect_set(P.BAND).alias("_paid_bands"),
        F.collect_set(F.round(F.col("fte") * 100).cast("long")).alias("_paid_fte"),
    )
    employed = (
        snapshots.filter(in_year("snapshot_date") & F.col(WORKER).isNotNull())
        .groupBy(F.trunc("snapshot_date", "month").alias("month"), WORKER)
        .agg(
            F.collect_set("Band").alias("_bands"),
            F.collect_set(F.col("Full_Time_Equivalent_Percentage").cast("long")).alias("_fte"),
        )
    )
    both = F.col("_paid_bands").isNotNull() & F.col("_bands").isNotNull()
    findings = F.array(
        F.when(F.col("_bands").isNull(), F.lit("paid_not_employed")),
        F.when(F.col("_paid_bands").isNull(), F.lit("employed_not_paid")),
        F.when(both & ~F.arrays_overlap("_paid_bands", "_bands"), F.lit("band_differs")),
        F.when(both & ~F.arrays_overlap("_paid_fte", "_fte"), F.lit("fte_differs")),
    )
    met = paid.join(employed, ["month", WORKER], "full").select(
        "month",
        WORKER,
        F.explode(F.array_compact(findings)).alias("finding"),
        F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
        zero_if_null("total_cost").alias("total_cost"),
    )
    undated = known.filter((F.col(P.PERIOD) == year) & F.col(PAID).isNull()).groupBy(WORKER).agg(*costs)
    return met.unionByName(undated.withColumns({"month": F.lit(None).cast("date"), "finding": F.lit("undated")}))


def worker_genders(snapshots: DataFrame) -> DataFrame:
    """Each worker's gender on their latest snapshot that has one. Workers with
    several on that date, or with another than Female or Male, are left out."""
    day, gender = F.unix_date("snapshot_date"), F.col("Gender")
    told = snapshots.filter(gender.isNotNull() & F.col(WORKER).isNotNull()).groupBy(WORKER).agg(
        F.max(F.struct(day.alias("d"), gender.alias("g")))["g"].alias("gender"),
        F.min(F.struct((-day).alias("d"), gender.alias("g")))["g"].alias("_other"),
    )
    return told.filter((F.col("gender") == F.col("_other")) & F.col("gender").isin("Female", "Male")).drop("_other")


def gender_pay_gap(lines: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Mean and median hourly base pay of women and men, and the gap between them
    in percent of the men's, per entity and band, for each alone and overall.

    A worker's pay is their base salary per planned hour over all their lines in
    the selection; NULL as entity or band stands for all lines.
    """
    sums = [F.sum(c).alias(c) for c in ("base_salary", "planned_hours")]
    each = lines.groupBy(WORKER, P.ENTITY, P.BAND).agg(*sums).join(worker_genders(snapshots), WORKER)
    entity, band = F.col(P.ENTITY), F.col(P.BAND)
    everyone = F.lit(None).cast("string")
    chosen = F.array(
        F.struct(everyone.alias("e"), everyone.alias("b")),
        F.when(entity.isNotNull(), F.struct(entity.alias("e"), everyone.alias("b"))),
        F.when(band.isNotNull(), F.struct(everyone.alias("e"), band.alias("b"))),
        F.when(entity.isNotNull() & band.isNotNull(), F.struct(entity.alias("e"), band.alias("b"))),
    )
    spread = each.select(F.explode(F.array_compact(chosen)).alias("_s"), WORKER, "gender", "base_salary", "planned_hours")
    keys = [P.ENTITY, P.BAND]
    pay = (
        spread.groupBy(F.col("_s.e").alias(P.ENTITY), F.col("_s.b").alias(P.BAND), WORKER, "gender")
        .agg(*sums)
        .filter("planned_hours > 0")
        .select(*keys, "gender", (F.col("base_salary") / F.col("planned_hours")).alias("_pay"))
        .checkpoint()
    )
    by_gender = join_on_keys(
        pay.groupBy(*keys, "gender").agg(F.count(F.lit(1)).alias("_n"), F.avg("_pay").alias("_mean")),
        exact_median(pay, [*keys, "gender"], "_pay"),
        [*keys, "gender"],
    )

    def of(gender: str, column: str) -> Column:
        return F.max(F.when(F.col("gender") == gender, F.col(column)))

    def gap(women: str, men: str) -> Column:
        return F.when(F.col(men) > 0, (F.col(men) - F.col(women)) / F.col(men) * 100)

    return (
        by_gender.groupBy(*keys)
        .agg(
            F.coalesce(of("Female", "_n"), F.lit(0)).cast("long").alias("women"),
            F.coalesce(of("Male", "_n"), F.lit(0)).cast("long").alias("men"),
            of("Female", "_mean").alias("mean_women"),
            of("Male", "_mean").alias("mean_men"),
            of("Female", "median").alias("median_women"),
            of("Male", "median").alias("median_men"),
        )
        .withColumns({"mean_gap_pct": gap("mean_women", "mean_men"), "median_gap_pct": gap("median_women", "median_men")})
    )
