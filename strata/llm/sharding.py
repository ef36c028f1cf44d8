"""Balanced sharding on a consistent-hash ring with bounded loads."""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from strata.llm.tables import without

CELLS = 1 << 16
VIRTUAL_NODES = 512


def ring_owners(shards: int, virtual_nodes: int = VIRTUAL_NODES, cells: int = CELLS) -> list[int]:
    """The shard that each cell of the ring belongs to: that of the first
    virtual node at or after the cell, clockwise."""
    at: dict[int, int] = {}
    for shard in range(shards):
        for node in range(virtual_nodes):
            digest = hashlib.blake2b(f"{shard}/{node}".encode(), digest_size=8).digest()
            at.setdefault(int.from_bytes(digest, "big") % cells, shard)
    owners, current = [0] * cells, at[min(at)]
    for cell in reversed(range(cells)):
        current = at.get(cell, current)
        owners[cell] = current
    return owners


def place(counts: dict[int, int], owners: list[int], room: list[int]) -> list[tuple[int, int, int, int, int]]:
    """Fill the shards from the row counts of the cells.

    ``room`` holds the rows that each shard may take, in total at least as
    many as there are. Every cell first gives its own shard what that has
    room for; what is left continues clockwise to the next cell whose shard
    isn't full. Returns (cell, first rank, end rank, shard, first slot).
    """
    room, slots = list(room), [0] * len(room)
    spans, left = [], []

    def give(cell: int, first: int, count: int, shard: int) -> int:
        taken = min(count, room[shard])
        if taken:
            spans.append((cell, first, first + taken, shard, slots[shard]))
            room[shard] -= taken
            slots[shard] += taken
        return taken

    for cell, count in sorted(counts.items()):
        taken = give(cell, 0, count, owners[cell])
        if taken < count:
            left.append((cell, taken, count - taken))
    onward = list(range(1, len(owners) + 1))  # where to look next once a cell's shard is full
    onward[-1] = 0
    for cell, first, count in left:
        at, passed = cell, []
        while count:
            while not room[owners[at]]:
                passed.append(at)
                at = onward[at]
            taken = give(cell, first, count, owners[at])
            first, count = first + taken, count - taken
        for p in passed:
            if p != at:
                onward[p] = at
    return spans


def assign_shards(docs: DataFrame, shards: int, id_col: str = "doc_id") -> DataFrame:
    """Add ``shard`` and ``slot`` so that shard sizes differ by one row at most.

    Ids are hashed to the cells of a ring on which every shard has many
    virtual nodes. A shard takes ``rows / shards`` rows and no more; rows
    beyond that continue clockwise. Since virtual nodes spread the ring
    evenly, few rows have to, and most ids stay where they are when the table
    or the number of shards changes. ``slot`` counts a shard's rows from 0
    without gaps.

    Only the row counts of the cells, at most 65,536 numbers, reach the
    driver. The rows are numbered within their cell, so the largest sort
    holds 1/65,536 of the table when ids are distinct. Rows with a null id
    share one cell. Columns named ``shard`` or ``slot`` are replaced.
    """
    docs = without(docs, "shard", "slot")
    names = docs.columns
    rows = docs.withColumn("_at", F.xxhash64(id_col)).withColumn("_cell", F.pmod("_at", F.lit(CELLS)).cast("int"))
    counts = {r["_cell"]: r["count"] for r in rows.groupBy("_cell").count().collect()}
    total = sum(counts.values())
    room = [total // shards + (s < total % shards) for s in range(shards)]
    spans = place(counts, ring_owners(shards), room)
    shape = "array<struct<_cell:int,_first:bigint,_end:bigint,shard:int,_slot:bigint>>"
    keys = ("_cell", "_first", "_end", "shard", "_slot")
    text = json.dumps([dict(zip(keys, s, strict=True)) for s in spans])
    table = docs.sparkSession.range(1).select(F.inline(F.from_json(F.lit(text), shape)))
    ranked = rows.withColumn("_rank", F.row_number().over(Window.partitionBy("_cell").orderBy("_at", id_col)) - 1)
    here = (F.col("_rank") >= F.col("_first")) & (F.col("_rank") < F.col("_end"))
    # One row for each cell and for each overflow: bounded by the ring, not by the data.
    return (
        ranked.join(F.broadcast(table), "_cell")
        .filter(here)
        .select(*names, "shard", (F.col("_slot") + F.col("_rank") - F.col("_first")).alias("slot"))
    )
