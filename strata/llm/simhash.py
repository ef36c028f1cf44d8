"""Near-duplicate documents by SimHash with a pigeonhole index whose parts
and thresholds follow the data."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.components import connected_components
from strata.llm.tables import ASCII_LOWER, map_text, stage, without

BITS = 64
SEED = 42
# Fingerprints that the index is fitted on. All are indexed.
FIT_SAMPLE = 10_000
# Fingerprints that may be compared within one bucket.
BUCKET_LIMIT = 16_384


def fingerprint(text: bytes, shingle: int) -> int:
    """The 64-bit SimHash of a text's word shingles, as a signed integer.

    A bit is 1 if it is set in over half the shingles' hashes. A text of
    fewer words than a shingle is one shingle; one without words gives 0.
    """
    words = text.translate(ASCII_LOWER).split()
    if not words:
        return 0
    size = min(shingle, len(words))
    runs = zip(*[words[i:] for i in range(size)], strict=False)
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(run), SEED) for run in runs], dtype="<u8")
    ones = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[start : start + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def _flips(bits: list[int], most: int) -> list[int]:
    """Masks that flip up to ``most`` of the bits."""
    return [sum(1 << b for b in chosen) for n in range(most + 1) for chosen in combinations(bits, n)]


def _correlated_parts(sample: np.ndarray, parts: int) -> list[list[int]]:
    """Split the bit positions into parts of bits that vary together."""
    table = np.unpackbits(sample.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(float)
    table -= table.mean(axis=0)
    spread = np.sqrt((table**2).sum(axis=0)) + 1e-9
    likeness = np.abs(np.einsum("ni,nj->ij", table, table)) / np.outer(spread, spread)
    free, groups = set(range(BITS)), []
    for part in range(parts):
        size = len(free) // (parts - part)
        group = [max(free, key=lambda b: sum(likeness[b][c] for c in free))]
        free.remove(group[0])
        while len(group) < size:
            group.append(max(free, key=lambda b: sum(likeness[b][c] for c in group)))
            free.remove(group[-1])
        groups.append(group)
    return groups


def fit_index(sample: np.ndarray, total: int, distance: int) -> list[tuple[int, list[int]]]:
    """Choose the parts of the index and the threshold of each.

    If thresholds plus one add up to ``distance + 1``, two fingerprints within
    ``distance`` must agree up to the threshold in some part. For 2 to
    ``distance + 1`` parts of correlated bits, the candidates and probes of
    every threshold are estimated for ``total`` fingerprints, and dynamic
    programming picks the cheapest sum. Returns (mask of the part, bit flips
    to probe) for each part in use.
    """
    best: tuple[float, list[tuple[int, list[int]]]] = (np.inf, [(0, [0])])
    scale = total / max(1, len(sample))
    for parts in range(2, distance + 2):
        plans: dict[int, tuple[float, list]] = {0: (0.0, [])}
        for bits in _correlated_parts(sample, parts):
            mask = sum(1 << b for b in bits)
            values, counts = np.unique(sample & np.uint64(mask), return_counts=True)
            costs = [(0.0, None)]
            for threshold in range(min(2, distance) + 1):
                flips = _flips(bits, threshold)
                pairs = 0.0
                for flip in flips if threshold < 2 else []:
                    other = values ^ np.uint64(flip)
                    at = np.minimum(np.searchsorted(values, other), len(values) - 1)
                    pairs += (counts * counts[at] * (values[at] == other)).sum()
                pairs = pairs or np.inf
                # A probe costs about as much as a hundred comparisons.
                costs.append((pairs * scale * scale + 100 * total * len(flips), (mask, flips)))
            step: dict[int, tuple[float, list]] = {}
            for spent, (cost, chosen) in plans.items():
                for more, (extra, part) in enumerate(costs):
                    now = min(distance + 1, spent + more)
                    if cost + extra < step.get(now, (np.inf,))[0]:
                        step[now] = (cost + extra, chosen + [part] if part else chosen)
            plans = step
        if distance + 1 in plans and plans[distance + 1][0] < best[0]:
            best = plans[distance + 1]
    return best[1]


def near_links(values: np.ndarray, distance: int) -> Iterator[tuple[int, int]]:
    """Links that connect what lies within ``distance`` in one bucket: a tree
    for each connected group instead of all its pairs."""
    left = np.unique(values)
    while len(left) > 1:
        root, left, open_ = left[0], left[1:], [left[0]]
        while open_ and len(left):
            near = np.bitwise_count((left ^ open_.pop()).view(np.uint64)) <= distance
            if near.any():
                open_.extend(left[near])
                yield from ((int(root), int(x)) for x in left[near])
                left = left[~near]


def _dense_links(points: DataFrame, distance: int) -> DataFrame:
    """Links between fingerprints that crowd a bucket.

    Two points within ``distance`` have a midpoint near both, so each point
    names its neighbourhood and meets its partners there. No midpoint has
    more neighbours than there are ways to flip a few bits, and the work
    grows with the points and not with their pairs.
    """
    near, far = distance // 2, distance - distance // 2
    flips = _flips(list(range(BITS)), far)
    inner = len(_flips(list(range(BITS)), near))
    signed = np.array(flips, "<u8").view("<i8").tolist()
    around = points.sparkSession.range(1).select(F.posexplode(F.lit(signed)).alias("_n", "_flip"))
    met = points.crossJoin(F.broadcast(around)).select(
        F.col("fp").bitwiseXOR(F.col("_flip")).alias("_middle"), "fp", (F.col("_n") < inner).alias("_close")
    )
    groups = met.groupBy("_middle").agg(F.min(F.when(F.col("_close"), F.col("fp"))).alias("a"), F.collect_list("fp").alias("_fps"))
    return groups.filter("a is not null and size(_fps) > 1").select("a", F.explode("_fps").alias("b")).filter("a <> b")


def similar_links(points: DataFrame, distance: int, bucket_limit: int = BUCKET_LIMIT) -> DataFrame:
    """Links (a, b) that join the distinct fingerprints ``fp`` into groups.

    The groups are those of fingerprints within ``distance`` differing bits,
    directly or through one another; a link may join two ends of such a chain.
    """
    total = points.count()
    drawn = points.sample(min(1.0, FIT_SAMPLE / max(1, total)), seed=SEED).limit(2 * FIT_SAMPLE).collect()
    sample = np.array([r["fp"] for r in drawn] or [0], "<i8").view("<u8")
    probes = []
    for number, (mask, flips) in enumerate(fit_index(sample, total, distance)):
        signed = np.array([mask, *flips], "<u8").view("<i8").tolist()
        probes += [F.struct(F.lit(number).alias("part"), F.col("fp").bitwiseXOR(F.lit(f)).bitwiseAND(F.lit(signed[0])).alias("key")) for f in signed[1:]]
    buckets = points.select("fp", F.inline(F.array(*probes)))
    crowded = stage(buckets.groupBy("part", "key").count().filter(F.col("count") > bucket_limit), "crowded-buckets")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {link for fps in batch.column(0) for link in near_links(fps.values.to_numpy(), distance)}
            a, b = zip(*found, strict=True) if found else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    whole = buckets if crowded.isEmpty() else buckets.join(crowded, ["part", "key"], "left_anti")
    groups = whole.groupBy("part", "key").agg(F.collect_list("fp").alias("fps")).filter(F.size("fps") > 1)
    links = groups.select("fps").mapInArrow(compare, "a bigint, b bigint")
    if whole is not buckets:
        dense = buckets.join(crowded, ["part", "key"], "left_semi").select("fp").distinct()
        links = links.unionByName(_dense_links(dense, distance))
    return links.distinct()


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle: int = 3,
    distance: int = 3,
    bucket_limit: int = BUCKET_LIMIT,
) -> DataFrame:
    """Group documents whose fingerprints differ in at most ``distance`` bits,
    directly or through other documents.

    Returns ``id_col``, ``fingerprint`` (a signed 64-bit integer) and
    ``component_id``, the smallest id of the group, for every row. Equal
    fingerprints are joined first, so a group of copies counts once in the
    index however large it is, and a crowded bucket is linked by midpoints
    instead of pair by pair. Null and empty texts have fingerprint 0 and are
    linked like any other. A null id is never the smallest unless a group has
    no other.
    """

    def make():
        return lambda texts: [[fingerprint(t, shingle) for t in texts]]

    marked = stage(map_text(docs, text_col, make, "fingerprint bigint", [id_col]), "fingerprints")
    points = stage(marked.groupBy(F.col("fingerprint").alias("fp")).agg(F.min(id_col).alias("_first")), "distinct-fingerprints")
    links = similar_links(points.select("fp"), distance, bucket_limit)
    roots = connected_components(links).withColumnRenamed("node", "fp")
    joined = stage(points.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp")), "fingerprint-groups")
    firsts = stage(joined.groupBy("root").agg(F.min("_first").alias("component_id")), "group-ids")
    groups = stage(joined.join(firsts, "root").select(F.col("fp").alias("fingerprint"), "component_id"), "grouped-fingerprints")
    return without(marked, "component_id").join(groups, "fingerprint").select(id_col, "fingerprint", "component_id")
