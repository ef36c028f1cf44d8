"""Language-model scores from n-gram counts in a log-frequency Bloom filter."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.tables import ASCII_LOWER, SLICE_BYTES, stage
from strata.sources.store import shared_root

# Words whose exact counts every task holds (16 MB); the rest are joined.
HEAD_WORDS = 1_000_000
BITS_PER_ENTRY = 12
PROBES = 4
# Training tokens whose n-grams share a slice of the filter.
SLICE_TOKENS = 2_000_000
# Bytes of the filter that are sent to the workers at once.
BROADCAST_BYTES = 64 << 20
BIGRAM_WEIGHT = 0.1
# Hash of the end of a text; no word holds a line break.
END = xxhash.xxh64_intdigest(b"\n")


def _steps(most: int = 1 << 62) -> np.ndarray:
    """The smallest count of each level: 1, 2, 3, 4, 5, 7, 9, 12 and so on."""
    steps = [1]
    while steps[-1] < most:
        steps.append(max(steps[-1] + 1, steps[-1] * 7 // 5))
    return np.array(steps)


STEPS = _steps()
# The count that a level stands for: the middle of its range. A level's least
# and greatest counts are what a pair has at least and a word at most.
VALUES = np.concatenate([[0.0], (STEPS[:-1] + STEPS[1:] - 1) / 2])
LEAST = np.concatenate([[0.0], STEPS[:-1]])
GREATEST = np.concatenate([[1.0], STEPS[1:] - 1.0])


def word_hashes(text: bytes) -> np.ndarray:
    """64-bit hashes of a text's words and of its end."""
    digest = xxhash.xxh64_intdigest
    return np.array([*map(digest, text.translate(ASCII_LOWER).split()), END], np.uint64)


def mix(keys: np.ndarray) -> np.ndarray:
    """Scramble 64-bit keys so that all bits depend on all bits."""
    keys = (keys ^ (keys >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> np.uint64(31))


def pairs_of(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Keys of word pairs."""
    return mix(first * np.uint64(3) + np.uint64(1)) ^ second


def _bits(keys: np.ndarray, level: np.ndarray | int, size: int) -> Iterator[np.ndarray]:
    """The bit positions of (key, level) entries in a slice of ``size`` bits."""
    base = mix(keys + np.asarray(level, np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    low, high = base & np.uint64(0xFFFFFFFF), (base >> np.uint64(32)) | np.uint64(1)
    for probe in range(PROBES):
        yield (low + np.uint64(probe) * high) % np.uint64(size)


def levels_of(keys: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """The level of each n-gram of a slice with the bytes ``bits``: how many
    successive levels are present."""
    found = np.zeros(len(keys), np.uint8)
    alive = np.arange(len(keys))
    for level in range(1, len(STEPS)):
        present = np.ones(len(alive), bool)
        for bit in _bits(keys[alive], level, len(bits) * 8):
            byte = bits[(bit >> np.uint64(3)).astype(np.int64)]
            present &= ((byte >> (bit & np.uint64(7)).astype(np.uint8)) & 1).astype(bool)
        alive = alive[present]
        if not len(alive):
            break
        found[alive] = level
    return found


def place_in(keys: np.ndarray, slices: int) -> np.ndarray:
    """Where n-grams lie in a filter of so many slices: the slice, and 40 bits
    that tell them apart within it."""
    mixed = mix(keys)
    return ((mixed >> np.uint64(40)) % np.uint64(slices)) << np.uint64(40) | mixed & np.uint64((1 << 40) - 1)


def pack(places: np.ndarray) -> bytes:
    """Sorted places of one slice as their differences, byte by byte. The upper
    bytes are mostly 0, so they take no space once compressed."""
    inside = places & np.uint64((1 << 40) - 1)
    steps = np.diff(inside, prepend=np.uint64(0)).astype("<u8")
    return steps.view(np.uint8).reshape(-1, 8)[:, :5].T.tobytes()


def unpack(packed: bytes) -> np.ndarray:
    steps = np.zeros((len(packed) // 5, 8), np.uint8)
    steps[:, :5] = np.frombuffer(packed, np.uint8).reshape(5, -1).T
    return np.cumsum(steps.reshape(-1).view("<u8"), dtype=np.uint64)


def by_slice(places: np.ndarray) -> Iterator[tuple[int, slice]]:
    """The slice numbers of sorted places, with the range that each has."""
    numbers, starts = np.unique(places >> np.uint64(40), return_index=True)
    for number, start, end in zip(numbers, starts, [*starts[1:], len(places)], strict=True):
        yield int(number), slice(start, end)


def _counted(docs: DataFrame, text_col: str, keys_of) -> DataFrame:
    """Total counts of the 64-bit keys that ``keys_of`` finds in each text.
    Tasks add up their own counts before the shuffle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush() -> pa.RecordBatch:
            keys, counts = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], names=["key", "c"])

        held, size = [], 0
        for batch in batches:
            for text in batch.column(0):
                held.append(keys_of(text.as_py() or b""))
                size += len(held[-1])
                if size > 4_000_000:
                    yield flush()
                    held, size = [], 0
        if held:
            yield flush()

    source = docs.select(F.col(text_col).cast("binary"))
    return source.mapInArrow(run, "key bigint, c bigint").groupBy("key").agg(F.sum("c").alias("c"))


def _packed_counts(keys: np.ndarray, counts: np.ndarray, slices: int, least: int) -> pa.RecordBatch:
    places = place_in(keys, slices)
    order = np.argsort(places)
    places, counts = places[order], counts[order].astype("<i8")
    rows = [(number, least, pack(places[part]), counts[part].tobytes()) for number, part in by_slice(places)]
    types = {"slice": pa.int64(), "least": pa.int32(), "places": pa.binary(), "counts": pa.binary()}
    columns = list(zip(*rows, strict=True)) or [[]] * len(types)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types.values(), strict=True)], names=list(types))


def build_filter(words: DataFrame, training: DataFrame, text_col: str, slices: int) -> DataFrame:
    """Count the training texts' word pairs and store them with the counted
    ``words`` (key, c) as levels in a Bloom filter.

    An n-gram of level 3 has the entries 1, 2 and 3. All words are kept, and
    pairs that occur more than once. Returns a row (slice, bits) for each slice,
    built by one task that gets the counts of all its n-grams. A slice has as
    many bits as its entries need, however large the corpus is.
    """
    schema = "slice bigint, least int, places binary, counts binary"

    def send_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _packed_counts(batch.column(0).to_numpy().view(np.uint64), batch.column(1).to_numpy(), slices, 1)

    def send_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush() -> pa.RecordBatch:
            return _packed_counts(*np.unique(np.concatenate(held), return_counts=True), slices, 2)

        held, size = [], 0
        for batch in batches:
            for text in batch.column(0):
                found = word_hashes(text.as_py() or b"")
                held.append(pairs_of(found[:-1], found[1:]))
                size += len(found)
                if size > 4_000_000:
                    yield flush()
                    held, size = [], 0
        if held:
            yield flush()

    def fill(group: pa.Table) -> pa.Table:
        parts = group.to_pylist()
        keys, levels = [], []
        for least in (1, 2):
            own = [p for p in parts if p["least"] == least]
            if own:
                found, at = np.unique(np.concatenate([unpack(p["places"]) for p in own]), return_inverse=True)
                counts = np.bincount(at, np.concatenate([np.frombuffer(p["counts"], "<i8") for p in own])).astype(np.int64)
                keys.append(found[counts >= least])
                levels.append(np.searchsorted(STEPS, counts[counts >= least], side="right"))
        keys, levels = np.concatenate(keys), np.concatenate(levels)
        # The spare bytes hold a frequent n-gram's many levels in a small slice.
        bits = np.zeros(BITS_PER_ENTRY * int(levels.sum()) // 8 + 128, np.uint8)
        for level in range(1, int(levels.max(initial=0)) + 1):
            for bit in _bits(keys[levels >= level], level, len(bits) * 8):
                np.bitwise_or.at(bits, (bit >> np.uint64(3)).astype(np.int64), np.uint8(1) << (bit & np.uint64(7)).astype(np.uint8))
        return pa.table({"slice": [parts[0]["slice"]], "bits": [bits.tobytes()]})

    pairs = training.select(F.col(text_col).cast("binary")).mapInArrow(send_pairs, schema)
    counts = words.select("key", "c").mapInArrow(send_words, schema).unionByName(pairs)
    return counts.groupBy("slice").applyInArrow(fill, "slice bigint, bits binary")


def bundle_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Put texts together in bundles of about 16 MB, so that what many of them
    hold is asked for once. A bundle has the ids of its texts, their ends in
    its tokens, its distinct words and the place of each token among these."""
    source = docs.select(id_col, F.col(text_col).cast("binary"))
    ids_field = T.StructField("ids", T.ArrayType(source.schema[0].dataType))
    others = T.StructType.fromDDL("bundle bigint, tokens bigint, ends binary, words binary, places binary")
    schema = T.StructType([ids_field, *others])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush() -> pa.RecordBatch:
            names = pa.concat_arrays(ids)
            words, places = np.unique(np.concatenate(found), return_inverse=True)
            ends = np.cumsum([len(f) for f in found])
            values = [pa.ListArray.from_arrays(pa.array([0, len(names)], pa.int32()), names), [first + number], [len(places)]]
            values += [[a.tobytes()] for a in (ends, words, places.astype(np.int32))]
            return pa.RecordBatch.from_arrays([v if isinstance(v, pa.Array) else pa.array(v) for v in values], names=schema.names)

        first, number = TaskContext.get().partitionId() << 32, 0
        ids, found, size = [], [], 0
        for batch in batches:
            start = 0
            for at, text in enumerate(batch.column(1)):
                text = text.as_py() or b""
                found.append(word_hashes(text))
                size += len(text)
                if size >= SLICE_BYTES:
                    ids.append(batch.column(0).slice(start, at + 1 - start))
                    yield flush()
                    ids, found, size, start, number = [], [], 0, at + 1, number + 1
            if start < len(batch):
                ids.append(batch.column(0).slice(start))
        if found:
            yield flush()

    return source.mapInArrow(run, schema)


def ngrams_of(words: bytes, places: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A bundle's distinct words, the place of each token among them, its
    distinct pairs, and the place of each two neighbours among those."""
    own, at = np.frombuffer(words, np.uint64), np.frombuffer(places, np.int32)
    flat = own[at]
    pairs, pair_at = np.unique(pairs_of(flat[:-1], flat[1:]), return_inverse=True)
    return own, at, pairs, pair_at


def look_up_levels(bundles: DataFrame, kept: DataFrame, slices: int) -> DataFrame:
    """The levels of every bundle's distinct n-grams as rows (bundle, slice,
    levels), in the order of their places.

    The filter goes to the workers in groups of slices of a fixed total size.
    The n-grams are laid out by group first, so each group's pass reads only
    those that its slices know, and all passes together read them once.
    """
    spark = bundles.sparkSession
    sizes = {r["slice"]: r["n"] for r in kept.select("slice", F.length("bits").alias("n")).collect()}
    group_of, group, filled = [], 0, 0
    for number in range(slices):
        filled += sizes.get(number, 0)
        if filled > BROADCAST_BYTES and group_of:
            group, filled = group + 1, sizes.get(number, 0)
        group_of.append(group)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                own, _, pairs, _ = ngrams_of(row["words"], row["places"])
                places = np.sort(place_in(np.concatenate([own, pairs]), slices))
                rows = [(group_of[n], n, row["bundle"], pack(places[part])) for n, part in by_slice(places)]
                types = [pa.int32(), pa.int64(), pa.int64(), pa.binary()]
                columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names=["group", "slice", "bundle", "keys"])

    asked = bundles.select("bundle", "words", "places").mapInArrow(ask, "group int, slice bigint, bundle bigint, keys binary")
    asked = stage(asked, "asked-ngrams", "group")
    schema = "bundle bigint, slice bigint, levels binary"
    folder = f"{shared_root(spark)}/staged/levels-{uuid.uuid4().hex}"
    for number in range(group + 1):
        own = [s for s, g in enumerate(group_of) if g == number]
        rows = kept.filter(F.col("slice").between(own[0], own[-1])).toArrow()
        known = spark.sparkContext.broadcast(dict(zip(rows["slice"].to_pylist(), rows["bits"].to_pylist(), strict=True)))

        def answer(batches: Iterator[pa.RecordBatch], known=known) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                levels = []
                for one, keys in zip(batch["slice"].to_pylist(), batch["keys"].to_pylist(), strict=True):
                    bits = np.frombuffer(known.value.get(one, bytes(128)), np.uint8)
                    levels.append(levels_of(unpack(keys), bits).tobytes())
                columns = [batch["bundle"], batch["slice"], pa.array(levels, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["bundle", "slice", "levels"])

        part = asked.filter(F.col("group") == number).select("slice", "bundle", "keys")
        part.mapInArrow(answer, schema).write.mode("append").option("compression", "zstd").parquet(folder)
        known.unpersist()
    return spark.read.schema(schema).parquet(folder)


def score_texts(docs: DataFrame, in_training: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text by a model learned from the rows ``in_training``.

    Words are lower-cased (A-Z) and end at ASCII white space; the end of a text
    is one more token. Returns ``id_col``, ``n_tokens``, ``n_known`` (tokens
    seen in training), ``train_tokens``, ``base_score`` (exact unigrams with
    one added to each count) and ``score``, the model's log10 probability.

    The model mixes word pairs with single words. Their counts are rounded to
    levels and kept in a Bloom filter that is probed level by level. All
    single words are in it, and all pairs that occur more than once. It grows
    with them and is broadcast a bounded part at a time. A pair counts with the
    least count of its level and its first word with the greatest, so that the
    chances of all next words add up to at most 1.

    The base needs exact counts: tasks hold those of the million most frequent
    words, and the others are joined in Spark, so no table of the whole
    vocabulary is sent around.

    A null or empty text has one token, its end. ``id_col`` must tell the rows
    apart. Without training rows all counts are 0.
    """
    spark = docs.sparkSession
    training = docs.filter(in_training)
    words = stage(_counted(training, text_col, word_hashes), "word-counts")
    sizes = words.groupBy("c").count().orderBy(F.desc("c")).collect()
    tokens, types = sum(r["c"] * r["count"] for r in sizes), sum(r["count"] for r in sizes)
    floor, held = 1 << 62, 0
    for r in sizes:
        if held + r["count"] > HEAD_WORDS:
            break
        floor, held = r["c"], held + r["count"]
    head = words.filter(F.col("c") >= floor).toArrow()
    keys, counts = head.column("key").to_numpy().view(np.uint64), head.column("c").to_numpy()
    order = np.argsort(keys)
    shared = spark.sparkContext.broadcast((keys[order], counts[order]))

    def look_up(found: np.ndarray) -> np.ndarray:
        keys, counts = shared.value
        if not len(keys):
            return np.zeros(len(found), np.int64)
        at = np.minimum(np.searchsorted(keys, found), len(keys) - 1)
        return np.where(keys[at] == found, counts[at], 0)

    slices = tokens // SLICE_TOKENS + 1
    kept = stage(build_filter(words, training, text_col, slices), "ngram-filter")
    bundles = stage(bundle_texts(docs, id_col, text_col), "text-bundles")
    answers = look_up_levels(bundles, kept, slices)
    mass = sum(r["count"] * VALUES[np.searchsorted(STEPS, r["c"], side="right")] for r in sizes)

    def score(bundle: pa.Table, answers: pa.Table) -> pa.Table:
        row = bundle.select(["ends", "words", "places"]).to_pylist()[0]
        own, where, pairs, pair_at = ngrams_of(row["words"], row["places"])
        order = np.argsort(place_in(np.concatenate([own, pairs]), slices))
        found = np.zeros(len(order), np.uint8)
        found[order] = np.frombuffer(b"".join(answers.sort_by("slice").column("levels").to_pylist()), np.uint8)
        level, pair_level = found[: len(own)], found[len(own) :]
        ends = np.frombuffer(row["ends"], np.int64)
        starts = np.concatenate([[0], ends[:-1]])
        exact = look_up(own)
        single = (VALUES[level] + 1) / (mass + types + 1)
        first = np.concatenate([[0.0], LEAST[pair_level][pair_at] / GREATEST[level[where[:-1]]]])
        first[ends[:-1]] = 0  # no pair reaches across two texts
        chance = np.log10(BIGRAM_WEIGHT * np.minimum(first, 1) + (1 - BIGRAM_WEIGHT) * single[where])
        tail = exact[where] == 0
        tail_ends = np.concatenate([[0], np.cumsum(tail)])[np.concatenate([[0], ends])]
        columns = [
            bundle.column("ids").combine_chunks().flatten(),
            pa.array(ends - starts),
            pa.array(np.add.reduceat((~tail).astype(np.int64), starts)),
            pa.array(np.add.reduceat(np.log10(exact + 1.0)[where], starts)),
            pa.array(np.add.reduceat(chance, starts)),
            pa.ListArray.from_arrays(pa.array(tail_ends, pa.int32()), pa.array(own[where[tail]].view(np.int64))),
        ]
        return pa.table(columns, names=schema.names)

    added = T.StructType.fromDDL("n_tokens bigint, _known bigint, _logs double, score double, _tail array<bigint>")
    schema = T.StructType([docs.select(id_col).schema[0], *added])
    told = bundles.groupBy("bundle").cogroup(answers.groupBy("bundle")).applyInArrow(score, schema)
    scored = stage(told, "scored-texts")
    rare = words.filter(F.col("c") < floor)
    tail = (
        scored.select(id_col, F.explode("_tail").alias("key"))
        .join(rare, "key")
        .groupBy(id_col)
        .agg(F.count("*").alias("_more"), F.sum(F.log10(F.col("c") + 1.0)).alias("_more_logs"))
    )
    none = F.lit(0)
    spread = float(np.log10(tokens + types + 1))
    return scored.join(tail, id_col, "left").select(
        id_col,
        "n_tokens",
        (F.col("_known") + F.coalesce("_more", none)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("_logs") + F.coalesce("_more_logs", F.lit(0.0)) - F.col("n_tokens") * spread).alias("base_score"),
        "score",
    )
