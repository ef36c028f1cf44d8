"""Short marks that stand for wide rows.

To compare wide rows, or to find a few of them, Spark would shuffle and sort
them whole. A mark of 128 bits travels instead, and only the rows that are
wanted in the end are moved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

# Bits of one bitmap of bitmap_construct_agg (4 KB).
BLOCK = 32_768
BITS_A_ROW = 16
# The most that is broadcast: 64 MB. Beyond some 30 million wanted rows more
# unwanted ones pass, which costs shuffle but no correctness.
MAX_BLOCKS = 16_384


def mark(df: DataFrame, columns: list[str], name: str) -> dict[str, Column]:
    """Two 64-bit hashes of ``columns``, named ``name`` with 1 and 2.

    Rows get the same mark if all values are equal, NULL being a value. Different
    rows share one with a chance of 1 in 2^128 a pair.
    """
    parts = []
    for c in columns:
        nested = isinstance(df.schema[c].dataType, (ArrayType, StructType))
        # Hashes pass over NULL, so each value says whether it is one.
        parts += [F.to_json(F.struct(c), {"ignoreNullFields": "false"}) if nested else F.col(c), F.col(c).isNull()]
    # A struct has the hash of its fields. Spark generates short methods for it, which
    # the JVM compiles; many single arguments make one that is too long for that.
    row = [F.struct(*[p.alias(f"p{i}") for i, p in enumerate(parts)])] if parts else []
    return {f"{name}{i}": F.xxhash64(F.lit(i), *row) for i in (1, 2)}


def maybe_in(rows: DataFrame, wanted: DataFrame, on: list[str], flag: str) -> DataFrame:
    """Flag the rows whose ``on`` values occur in ``wanted``, and a few others.

    ``wanted`` is read twice, so it should be stored or checkpointed; it may hold
    repeats. Its hashes are broadcast as bitmaps of a bounded size, and no row is
    shuffled. If nothing is wanted, ``rows`` aren't read to find that out.
    """
    size = wanted.count()
    if not size:
        return rows.withColumn(flag, F.lit(False))
    blocks = min(MAX_BLOCKS, size * BITS_A_ROW // BLOCK + 1)
    spot = F.pmod(F.xxhash64(*on), F.lit(blocks * BLOCK))
    spots = wanted.select(spot.alias("_spot"))
    bitmaps = spots.groupBy(F.shiftright("_spot", 15).alias("_block")).agg(
        F.bitmap_construct_agg(F.col("_spot") % BLOCK).alias("_bits")
    )
    # While an aggregate is still to run, Spark reads all rows once more to make a
    # filter for its input; over finished bitmaps it doesn't.
    bitmaps = bitmaps.checkpoint()
    bit = (F.col("_spot") % BLOCK).cast("int")
    byte = F.conv(F.hex(F.substring("_bits", F.shiftright(bit, 3) + 1, F.lit(1))), 16, 10).cast("int")
    placed = rows.withColumn("_spot", spot)
    joined = placed.join(F.broadcast(bitmaps), F.shiftright("_spot", 15) == F.col("_block"), "left")
    return joined.select(*rows.columns, F.coalesce(F.getbit(byte, bit % 8) == 1, F.lit(False)).alias(flag))
