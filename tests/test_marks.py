"""Wide rows are compared and found by short marks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from strata.functions.marks import mark, maybe_in
from strata.operators import history as H
from strata.operators import retention as R

SPEC = H.HistorySpec(keys=("id",), tracked=("a", "b"))


def _wide(spark):
    """Made-up snapshots of two dates: rows change in a or b, or not at all."""
    day = F.date_add(F.lit(dt.date(2024, 1, 1)), F.col("n").cast("int") % 2)
    return spark.range(4000).withColumnRenamed("id", "n").select(
        day.alias("snapshot_date"),
        F.lit(dt.datetime(2024, 1, 3)).alias("loaded_at"),
        F.floor(F.col("n") / 2).alias("id"),
        F.when(F.col("n") % 6 != 1, "x").alias("a"),
        F.repeat(F.lit("wide "), 100).alias("b"),
    )


def _shuffled(df) -> int:
    """Run ``df`` and add up the bytes of the rows that its shuffles carry."""
    df.collect()

    def total(node) -> int:
        kind = node.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            return total(node.executedPlan())
        if kind.endswith("QueryStageExec"):
            return total(node.plan())
        own = node.metrics().apply("dataSize").value() if kind == "ShuffleExchangeExec" else 0
        return own + sum(total(node.children().apply(i)) for i in range(node.children().size()))

    return total(df._jdf.queryExecution().executedPlan())


def test_marks_tell_null_and_its_place(spark):
    rows = spark.createDataFrame(
        [("x", None, None), (None, "x", None), (None, None, None), ("", None, None), ("x", None, [None, 1]), ("x", None, [1, None])],
        "a string, b string, c array<int>",
    )
    assert rows.select(*mark(rows, rows.columns, "m").values()).distinct().count() == 6


def test_marks_of_wide_rows_are_compiled(spark):
    # The JVM only interprets methods of more than 8,000 bytes.
    wide = spark.createDataFrame([("x",) * 81], ["id", *[f"c{i}" for i in range(80)]])
    marks = mark(wide, wide.columns[1:], "m")
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        counts = wide.select("id", *[m.alias(n) for n, m in marks.items()]).groupBy("id", *marks).count()
        stages = counts._jdf.queryExecution().debug().codegenToSeq()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
    sizes = [stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.size())]
    assert 0 < max(sizes) < 8000


def test_all_wanted_rows_pass_and_few_others(spark):
    rows = spark.range(100_000)
    wanted = rows.filter("id % 10 = 0")
    flagged = maybe_in(rows, wanted, ["id"], "found")
    assert flagged.filter("found and id % 10 = 0").count() == 10_000
    assert flagged.filter("found and id % 10 <> 0").count() < 9_000


def test_nothing_wanted_reads_nothing(spark, counted):
    rows, read = counted(spark.range(100))
    assert maybe_in(rows, spark.range(0), ["id"], "found").filter("found").count() == 0
    assert read.value == 0


def test_wanted_rows_are_found_in_one_pass(spark, tmp_path):
    spark.range(1000).selectExpr("id", "id % 7 AS day").write.parquet(str(tmp_path / "rows"))
    rows = spark.read.parquet(str(tmp_path / "rows")).filter("day > 2")
    # joins let Spark take the wanted rows for many, so that a filter for them seems worth a pass
    wanted, one = rows.filter("id < 50"), rows.filter("id = 3")
    for i in range(3):
        wanted = wanted.crossJoin(one.select(F.col("id").alias(f"x{i}")))
    found = maybe_in(rows, wanted.select("id", "day").checkpoint(), ["id", "day"], "found").filter("found")
    assert "might_contain" not in found._jdf.queryExecution().executedPlan().toString()
    assert found.filter("id < 50").count() == rows.filter("id < 50").count()


def test_changes_shuffle_no_values(spark):
    rows = _wide(spark)
    states, marks = H.latest_states(rows, SPEC)
    changes = H.classify_changes(states, H.run_calendar(rows), marks)
    assert {r["change"]: r["count"] for r in changes.groupBy("change").count().collect()} == {"changed": 667, "unchanged": 1333}
    assert 0 < _shuffled(changes) < 4000 * 500


def test_audits_shuffle_no_values(spark):
    rows = _wide(spark)
    assert 0 < _shuffled(H.audit_snapshots(rows, SPEC)) < 4000 * 500
    assert 0 < _shuffled(H.count_set_aside(rows, SPEC)) < 4000 * 500


def test_chosen_columns_of_the_latest_rows_travel_alone(spark):
    rows = _wide(spark)
    latest = H.latest_rows(rows, SPEC, ["a"])
    assert latest.columns == ["id", "snapshot_date", "a"]
    assert 0 < _shuffled(latest) < 4000 * 500
    # Rows that differ in another column still leave no single state.
    torn = rows.unionByName(rows.filter("id = 7").withColumn("b", F.lit("other")))
    assert H.latest_rows(torn, SPEC, ["a"]).filter("id = 7").count() == 0


def test_repeats_go_and_other_rows_stay(spark):
    rows = _wide(spark)
    twice = rows.unionByName(rows.filter("id < 50"))
    kept = R.drop_repeats(twice)
    assert _shuffled(kept) < 4000 * 500
    assert kept.count() == 4000
    assert kept.exceptAll(rows).count() == 0


def test_a_history_shuffles_first_rows_once(spark):
    # made-up rows that all start a version, so each is fetched whole
    rows = _wide(spark).withColumn("a", F.col("snapshot_date").cast("string")).withColumn("b", F.repeat(F.lit("wide "), 400))
    # as with tables too large to broadcast
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        hist = H.build_history(rows, SPEC)
        assert 4000 * 2000 < _shuffled(hist) < 4000 * 3000
        assert hist.count() == 4000
    finally:
        spark.conf.set(threshold, before)


def test_unchanged_rows_travel_as_one(spark, monkeypatch):
    # made-up snapshots of 40 workers on 100 days, without any change
    rows = spark.range(4000).select(
        F.date_add(F.lit(dt.date(2024, 1, 1)), F.floor(F.col("id") / 40).cast("int")).alias("snapshot_date"),
        F.lit(dt.datetime(2024, 6, 1)).alias("loaded_at"),
        (F.col("id") % 40).alias("id"),
        F.lit("x").alias("a"),
        F.lit("y").alias("b"),
    )
    carried = []
    frame = type(rows)
    store = frame.checkpoint
    monkeypatch.setattr(frame, "checkpoint", lambda df: carried.append(_shuffled(df)) or store(df))
    hist = H.build_history(rows, SPEC)
    assert hist.count() == 40
    assert sum(carried) + _shuffled(hist) < 4000 * 50
