"""Remove passages that occur more than once in a corpus, word for word."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.tables import stage, without

WINDOW = 35

# Words in a run. The run with the smallest hash in a window decides its bucket.
RUN = 8

# Bits of the filter that tells which runs were seen twice: 32 MB.
FILTER_BITS = 1 << 28
BITMAP_BITS = 32768  # of one of Spark's bitmaps

# Passages that a task compares at once.
BUCKET = 20_000

# Runs of more than this share of all passages are dealt to several tasks.
HOT_SHARE = 1 / 4096

KEY = ["_row1", "_row2"]


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` successive values."""
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def passages(words: list[bytes], window: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Split a text's windows into passages of successive windows whose
    smallest run is the same one.

    Returns the first window of each passage, the hash of its run, and the
    number of windows. Equal windows have equal runs, wherever they stand.
    """
    import xxhash

    count = len(words) - window + 1
    if count < 1:
        return np.empty(0, np.int64), np.empty(0, np.uint64), 0
    length = min(RUN, window)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    runs = np.zeros(len(words) - length + 1, np.uint64)
    for i in range(length):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + len(runs)]
    runs ^= runs >> np.uint64(32)
    runs *= np.uint64(0xD6E8FEB86659FD93)
    # The upper half of a hash ranks the run; its place settles a tie.
    ranked = (runs & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(runs), dtype=np.uint64)
    chosen = (_smallest(ranked, window - length + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.r_[True, chosen[1:] != chosen[:-1]])
    return first, runs[chosen[first]], count


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int, list[bytes]]]:
    for batch in batches:
        for row1, row2, text in zip(*[c.to_pylist() for c in batch.columns], strict=True):
            yield row1, row2, (text or b"").split()


def _count_runs(docs: DataFrame, window: int) -> DataFrame:
    """How many passages of the corpus have each run."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [passages(words, window)[1] for _, _, words in _texts([batch])]
            runs, n = np.unique(np.concatenate([*found, np.empty(0, np.uint64)]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(runs.view(np.int64)), pa.array(n)], names=["run", "n"])

    return docs.mapInArrow(count, "run bigint, n bigint").groupBy("run").agg(F.sum("n").alias("n"))


def _repeated_filter(repeated: DataFrame) -> np.ndarray:
    """A bit for each run that several passages have. The filter's size is
    fixed; where runs share a bit, passages are compared that needn't be."""
    place = F.pmod("run", F.lit(FILTER_BITS))
    maps = repeated.groupBy(F.floor(place / BITMAP_BITS).cast("int").alias("number")).agg(
        F.bitmap_construct_agg(place % BITMAP_BITS).alias("bits")
    )
    bits = np.zeros((FILTER_BITS // BITMAP_BITS, BITMAP_BITS // 8), np.uint8)
    for row in maps.toLocalIterator():
        bits[row["number"]] = np.frombuffer(row["bits"], np.uint8)
    return bits.reshape(-1)


def _candidates(docs: DataFrame, window: int, bits, hot) -> DataFrame:
    """The passages whose run others may have too, with their text."""
    schema = "run bigint, part int, passage binary, start int, _row1 bigint, _row2 int"
    names = ["run", "part", "passage", "start", *KEY]

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, parts = bits.value, hot.value
        types = [pa.int64(), pa.int32(), pa.binary(), pa.int32(), pa.int64(), pa.int32()]
        rows, size = [], 0
        for row1, row2, words in _texts(batches):
            first, runs, count = passages(words, window)
            place = (runs & np.uint64(FILTER_BITS - 1)).astype(np.int64)
            ends = np.append(first[1:], count)
            for k in np.flatnonzero(seen[place >> 3] >> (place & 7).astype(np.uint8) & 1):
                start, run = int(first[k]), int(runs[k].view(np.int64))
                passage = b" ".join(words[start : ends[k] + window - 1])
                # Part 0 holds all of a run; a hot run has the parts from 1 on.
                part = 1 + (row1 + start) % parts[run] if run in parts else 0
                rows.append((run, part, passage, start, row1, row2))
                size += len(passage)
            if size > 8 << 20:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)
                rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    return docs.mapInArrow(send, schema)


def repeated_windows(texts: list[bytes], window: int) -> dict[bytes, list[tuple[bytes, bool]]]:
    """For each distinct passage its windows, and whether each occurs again in
    any of the passages. The windows are sorted, so equal ones are neighbours."""
    copies = Counter(texts)
    found, order = {}, []
    for text in copies:
        words = text.split(b" ")
        ends = np.cumsum([len(w) + 1 for w in words]).tolist()
        starts = [0, *ends]
        slices = [text[starts[i] : ends[i + window - 1] - 1] for i in range(len(words) - window + 1)]
        found[text] = [(s, copies[text] > 1) for s in slices]
        if len(copies) > 1:
            order += [(s, text, i) for i, s in enumerate(slices)]
    order.sort()
    for (one, text1, i), (other, text2, j) in zip(order, order[1:]):
        if one == other:
            found[text1][i] = found[text2][j] = (one, True)
    return found


def _compare(candidates: DataFrame, window: int, bucket: int) -> DataFrame:
    """Compare the passages of each run.

    Returns the word spans that repeated windows cover. Where a run's passages
    were dealt to several parts, or are more than ``bucket``, one place of each
    window is returned with its text too, to be compared across parts.
    """
    schema = "_row1 bigint, _row2 int, start int, end int, open binary"
    types = [pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.binary()]

    def judge(group: list[tuple], whole: bool) -> Iterator[tuple]:
        if whole and len(group) == 1:
            return
        spans, told = {}, set()
        for text, windows in repeated_windows([g[2] for g in group], window).items():
            spans[text] = merged = []
            for i, (one, again) in enumerate(windows):
                if again and merged and merged[-1][1] == i + window - 1 and merged[-1][2] is None:
                    merged[-1][1] = i + window
                elif again:
                    merged.append([i, i + window, None])
                if not whole and one not in told:  # each part names each of its windows once
                    told.add(one)
                    merged.append([i, i + window, one])
        named = set()
        for _, _, text, start, row1, row2 in group:
            for low, high, one in spans[text]:
                if one is None or text not in named:
                    yield row1, row2, start + low, start + high, one
            named.add(text)

    def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[tuple], bool]]:
        group, whole = [], True
        for batch in batches:
            for row in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                if group and row[:2] != group[0][:2]:
                    yield group, whole
                    group, whole = [], row[1] == 0
                elif len(group) == bucket:
                    yield group, False
                    group, whole = [], False
                elif not group:
                    whole = row[1] == 0
                group.append(row)
        if group:
            yield group, whole

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, rows = ["_row1", "_row2", "start", "end", "open"], []
        for group, whole in groups(batches):
            for row in judge(group, whole):
                rows.append(row)
                if len(rows) == 50_000:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)
                    rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    dealt = candidates.repartition("run", "part").sortWithinPartitions("run", "part")
    return dealt.mapInArrow(compare, schema)


def _without_spans(docs: DataFrame, text_col: str, columns: list[str]) -> DataFrame:
    """Cut the words inside ``_spans`` out of each text."""
    added = "n_words bigint, n_removed bigint, kept_text binary"
    source = docs.select(*columns, F.col(text_col).cast("binary").alias("_text"), "_spans")
    kept = source.select(*columns)
    schema = ", ".join([*[f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema], added])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, texts = [], [], []
            for text, spans in zip(batch["_text"].to_pylist(), batch["_spans"].to_pylist(), strict=True):
                words = (text or b"").split()
                keep, end = [], 0
                for span in sorted(spans or [], key=lambda s: s["start"]):
                    keep += words[end : span["start"]]
                    end = max(end, span["end"])
                keep += words[end:]
                counts.append(len(words))
                removed.append(len(words) - len(keep))
                texts.append(b" ".join(keep))
            own = [batch.column(i) for i in range(len(columns))]
            new = [pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.binary())]
            yield pa.RecordBatch.from_arrays([*own, *new], names=[*columns, "n_words", "n_removed", "kept_text"])

    return source.mapInArrow(cut, schema).withColumn("kept_text", F.col("kept_text").cast("string"))


def remove_repeated_passages(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    window: int = WINDOW,
    keep: list[str] | None = None,
    bucket: int = BUCKET,
) -> DataFrame:
    """Remove every word that lies in a window found more than once.

    Words are separated by ASCII white space and compared as they are. A
    window is ``window`` successive words of one text; all its occurrences go,
    in the same text or in others. Adds ``n_words``, ``n_removed`` and
    ``kept_text``, the words that stay joined by single spaces. ``keep`` names
    the columns to carry through, by default all; columns named like an added
    one are replaced.

    Successive windows with the same smallest run of words travel to that
    run's bucket as one passage, and only if several passages of the corpus
    have the run. There, sorting brings equal windows together. A run that very
    many passages have is dealt to several tasks, whose windows are compared
    with each other afterwards.

    A null text has no words. Repeated rows count as copies, so they lose all
    their windows. Texts shorter than a window stay whole.
    """
    docs = without(docs, "n_words", "n_removed", "kept_text")
    spark = docs.sparkSession
    keep = docs.columns if keep is None else [c for c in keep if c in docs.columns]
    named = [F.col(id_col), F.col(text_col)]
    keyed = docs.withColumns({"_row1": F.xxhash64(*named), "_row2": F.hash(*named)})
    texts = keyed.select(*KEY, F.col(text_col).cast("binary").alias("_text"))

    counts = stage(_count_runs(texts, window).filter("n > 1"), "repeated-runs")
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).collect()[0][0]
    most = max(bucket, int(total * HOT_SHARE))
    hot = {r["run"]: -(-r["n"] // most) for r in counts.filter(F.col("n") > most).collect()}
    share = spark.sparkContext.broadcast
    candidates = _candidates(texts, window, share(_repeated_filter(counts)), share(hot))

    found = stage(_compare(candidates, window, bucket), "repeated-spans")
    single = found.filter("open IS NOT NULL")
    again = single.join(single.groupBy("open").count().filter("count > 1"), "open")
    columns = [*KEY, F.struct("start", "end").alias("span")]
    spans = found.filter("open IS NULL").select(*columns).unionByName(again.select(*columns))
    spans = stage(spans.groupBy(*KEY).agg(F.collect_set("span").alias("_spans")), "removed-spans")
    return _without_spans(keyed.join(spans, KEY, "left"), text_col, keep)
