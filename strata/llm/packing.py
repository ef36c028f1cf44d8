"""Packing documents into token sequences as a cutting-stock problem."""

from __future__ import annotations

import json
from collections import Counter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from strata.llm.tables import map_text, stage, without
from strata.llm.tokens import encoder

CAPACITY = 2048
# Piece lengths are planned in steps of this many tokens.
UNIT = 8
# How far a plan may be from the optimum of the linear program.
GAP = 1e-3
# Parts that the pieces of one length are ranked in: at least this many, and
# more where a part would hold over PART_PIECES pieces on average.
PARTS = 256
PART_PIECES = 8192
END_ID = 1


def token_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = CAPACITY,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenise whole documents and cut them into pieces of ``capacity`` ids.

    A document's ids are followed by ``end_id``, so an empty or null text has
    that one id. Returns a row for each piece: ``id_col``, ``start`` (ids of
    the document before it), ``length``, ``doc_tokens`` and ``ids``, the ids
    as little-endian unsigned 32-bit integers. Only a document's last piece
    can be shorter than ``capacity``.
    """

    def make():
        encode, end, step = encoder(tokenizer_file).encode, end_id.to_bytes(4, "little"), 4 * capacity

        def compute(texts: list[bytes]) -> list:
            totals, pieces = [], []
            for text in texts:
                ids = encode(text) + end
                totals.append(len(ids) // 4)
                pieces.append(
                    [
                        {"start": at // 4, "length": len(part) // 4, "ids": part}
                        for at in range(0, len(ids), step)
                        if (part := ids[at : at + step])
                    ]
                )
            return [totals, pieces]

        return compute

    schema = "doc_tokens bigint, _pieces array<struct<start:bigint,length:bigint,ids:binary>>"
    return map_text(docs, text_col, make, schema, [id_col]).select(id_col, "doc_tokens", F.inline("_pieces"))


def best_pattern(sizes: np.ndarray, values: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """The most valuable filling of ``room`` with any number of each size
    (sizes ascending), by dynamic programming over the room."""
    best, last = np.zeros(room + 1), np.full(room + 1, -1)
    for space in range(1, room + 1):
        best[space] = best[space - 1]
        fitting = int(np.searchsorted(sizes, space, side="right"))
        if fitting:
            worth = best[space - sizes[:fitting]] + values[:fitting]
            top = int(worth.argmax())
            if worth[top] > best[space] + 1e-12:
                best[space], last[space] = worth[top], top
    copies, space = np.zeros(len(sizes)), room
    while space > 0:
        if last[space] < 0:
            space -= 1
        else:
            copies[last[space]] += 1
            space -= sizes[last[space]]
    return float(best[room]), copies


def fractional_patterns(sizes: np.ndarray, counts: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """Solve the cutting-stock linear program by column generation.

    Returns the patterns as columns and how often to use each, in fractions.
    Starts with one pattern for each size, lets the knapsack price new ones
    at the current duals and swaps them in by the simplex rule until none
    improves. ``used / worth`` bounds the optimum from below, and so does the
    total size, so the search ends once the plan is within 1/1000 of either.
    """
    n = len(sizes)
    patterns = np.diag((room // sizes).astype(float))
    inverse = np.diag(1 / np.diag(patterns))
    used = counts / np.diag(patterns)
    least = (sizes * counts).sum() / room
    for _ in range(30 * n):
        worth, pattern = best_pattern(sizes, inverse.sum(axis=0), room)
        if worth <= 1 + GAP or used.sum() <= least * (1 + GAP):
            break
        change = (inverse * pattern).sum(axis=1)
        ratio = np.where(change > 1e-9, used / np.where(change > 1e-9, change, 1), np.inf)
        out = int(ratio.argmin())
        patterns[:, out] = pattern
        row = inverse[out] / change[out]
        inverse -= np.outer(change, row)
        inverse[out] = row
        used = np.maximum((inverse * counts).sum(axis=1), 0)
    return patterns, used


def plan_sequences(counts: dict[int, int], room: int) -> list[tuple[dict[int, int], int]]:
    """(pattern, times) pairs that hold every piece.

    ``counts`` has the number of pieces of each size, in units. The fractions
    of the linear program are rounded down; the few pieces that this leaves
    out, whose number depends on the sizes and not on the documents, fill
    further sequences, the largest that fits first.
    """
    sizes = np.array(sorted(counts))
    wanted = np.array([counts[s] for s in sizes.tolist()], float)
    plan, left = [], dict(counts)
    if len(sizes):
        patterns, used = fractional_patterns(sizes, wanted, room)
        for copies, times in zip(patterns.T, np.floor(used + 1e-6).astype(int).tolist(), strict=True):
            pattern = {int(s): int(c) for s, c in zip(sizes, copies, strict=True) if c}
            times = min([times, *[left[s] // c for s, c in pattern.items()]])
            if times > 0:
                plan.append((pattern, times))
                for s, c in pattern.items():
                    left[s] -= c * times
    while any(left.values()):
        pattern, space = Counter(), room
        for s in sorted(left, reverse=True):
            copies = min(left[s], space // s)
            if copies:
                pattern[s] = copies
                space -= copies * s
        times = min(left[s] // c for s, c in pattern.items())
        plan.append((dict(pattern), times))
        for s, c in pattern.items():
            left[s] -= c * times
    return plan


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY, order_by: tuple[str, ...] = ("doc_id", "start")) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` so that pieces share sequences of at
    most ``capacity`` tokens with little padding.

    The histogram of piece lengths, a few hundred counts, is all that the plan
    needs. The pieces of one length are ranked in ``order_by``, which has to
    tell them apart for a repeatable result, and each pattern takes the next
    ranks. Ranks are counted within parts of each length and then shifted. The
    number of parts follows the number of pieces, so no task sorts more than some
    thousands of them however many share a length, as full ones do.
    Other columns are carried through.
    """
    pieces = without(pieces, "sequence_id", "offset")
    names = pieces.columns
    sized = pieces.withColumn("_size", F.ceil(F.col("length") / UNIT).cast("int"))
    counts = {r["_size"]: r["count"] for r in sized.groupBy("_size").count().collect()}
    among = F.lit(PARTS)
    for size, count in counts.items():
        if count > PARTS * PART_PIECES:
            among = F.when(F.col("_size") == size, F.lit(count // PART_PIECES)).otherwise(among)
    sized = sized.withColumn("_part", F.pmod(F.xxhash64(*order_by), among).cast("int"))
    parts = stage(sized.groupBy("_size", "_part").count(), "length-histogram")

    spans, sequence, taken = [], 0, Counter()
    for pattern, times in plan_sequences(counts, capacity // UNIT):
        for size, copies in pattern.items():
            spans.append((size, taken[size], taken[size] + copies * times, sequence, times))
            taken[size] += copies * times
        sequence += times
    keys = ("_size", "_first", "_end", "_sequence", "_times")
    text = json.dumps([dict(zip(keys, s, strict=True)) for s in spans])
    shape = "array<struct<_size:int,_first:bigint,_end:bigint,_sequence:bigint,_times:bigint>>"
    table = pieces.sparkSession.range(1).select(F.inline(F.from_json(F.lit(text), shape)))

    before = F.sum("count").over(Window.partitionBy("_size").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    shifts = parts.select("_size", "_part", F.coalesce(before, F.lit(0)).alias("_before"))
    ranked = sized.withColumn("_rank", F.row_number().over(Window.partitionBy("_size", "_part").orderBy(*order_by)) - 1)
    # Both tables are bounded by the number of lengths and parts.
    placed = (
        ranked.join(F.broadcast(shifts), ["_size", "_part"])
        .withColumn("_rank", F.col("_rank") + F.col("_before"))
        .join(F.broadcast(table), "_size")
        .filter((F.col("_rank") >= F.col("_first")) & (F.col("_rank") < F.col("_end")))
        .withColumn("sequence_id", F.col("_sequence") + (F.col("_rank") - F.col("_first")) % F.col("_times"))
    )
    # A sequence holds at most ``capacity`` pieces.
    earlier = Window.partitionBy("sequence_id").orderBy(F.desc("_size"), "_rank").rowsBetween(Window.unboundedPreceding, -1)
    return placed.withColumn("offset", F.coalesce(F.sum("length").over(earlier), F.lit(0))).select(*names, "sequence_id", "offset")
