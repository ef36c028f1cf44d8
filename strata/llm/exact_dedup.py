"""Exact de-duplication by radix partitioning on the leading bytes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.tables import stage, without

FIRST_DIGIT = 64
DIGIT_GROWTH = 64
WIDEST_DIGIT = 16 << 20


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group the rows whose texts are equal byte for byte.

    Returns every row with its columns and ``keep_id`` (the largest id of its
    group), ``group_size`` and ``kept`` (whether the row carries that id).

    The rows are split most significant byte first. A digit is a run of
    successive bytes, 64 at first and 64 times as many in each later round.
    Rows that share all digits so far form a group; a group is finished when
    it has one row, or when its texts end within the digit, because they are
    then equal in full. Only unfinished groups move on, so most rows are
    settled by their first 64 bytes, and no digest decides on equality. A
    group of copies is never gathered: each task counts its own rows first,
    and the counts are joined back to the rows.

    A null text counts as empty. Rows that agree in id and text can't be told
    apart and share one decision. A row with a null id stays only in a group
    that has no other ids. Columns named like an added column are replaced.
    """
    docs = without(docs, "keep_id", "group_size", "kept")
    columns = [F.col(c) for c in docs.columns]
    rows = docs.withColumn("_branch", F.lit(0).cast("long"))
    settled = []
    start, width = 1, FIRST_DIGIT
    while True:
        text = F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))
        rows = rows.withColumn("_digit", F.substring(text, start, width))
        shared = (
            rows.groupBy("_branch", "_digit")
            .agg(F.count("*").alias("_rows"), F.max(id_col).alias("_keep"))
            .filter("_rows > 1")
            .withColumn("_next", F.monotonically_increasing_id())
        )
        # Both sides are dealt by digit at every size; Spark splits a hot one.
        shared = stage(shared, "shared-digits").hint("merge")
        joined = rows.join(shared, ["_branch", "_digit"], "left")
        going_on = F.col("_rows").isNotNull() & (F.length("_digit") == width)
        settled.append(
            joined.filter(~going_on).select(
                *columns,
                F.when(F.col("_rows").isNull(), F.col(id_col)).otherwise(F.col("_keep")).alias("keep_id"),
                F.coalesce("_rows", F.lit(1)).cast("long").alias("group_size"),
            )
        )
        if shared.filter(F.length("_digit") == width).isEmpty():
            break
        rows = stage(
            rows.join(shared, ["_branch", "_digit"])
            .filter(F.length("_digit") == width)
            .select(*columns, F.col("_next").alias("_branch")),
            "open-texts",
        )
        start, width = start + width, min(width * DIGIT_GROWTH, WIDEST_DIGIT)
    found = reduce(DataFrame.unionByName, settled)
    return found.withColumn("kept", F.col(id_col).eqNullSafe(F.col("keep_id")))
