"""Benchmark decontamination by multi-pattern search over words."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.tables import ASCII_LOWER, map_text, stage, without

WINDOW = 10
BLOCK = 2
# Windows searched for in one pass of the documents; about 50 MB in a task.
PASS_WINDOWS = 200_000

# ASCII bytes that are neither digits nor letters part words.
_GAPS = bytes(b for b in range(128) if not (48 <= b <= 57 or 65 <= b <= 90 or 97 <= b <= 122))
WORDS = bytearray(ASCII_LOWER)
for _b in _GAPS:
    WORDS[_b] = 32
WORDS = bytes(WORDS)


def words_of(text: bytes) -> list[bytes]:
    """Lower-cased runs of digits, letters and all non-ASCII characters."""
    return text.translate(WORDS).split()


class Search:
    """Wu-Manber search for windows of one length, with words as symbols.

    ``shift`` says for a block of words how far the search may move before a
    window could end; a block that occurs in no window lets it move by almost
    a whole window. A block that ends windows leads to its bucket, which is
    keyed by the first block as well, and the windows there are compared
    word by word.
    """

    def __init__(self, length: int, windows: dict[tuple, set[str]]) -> None:
        self.length, self.block = length, min(BLOCK, length)
        self.far = length - self.block + 1
        self.shift: dict[tuple, int] = {}
        self.buckets: dict[tuple, dict[tuple, list]] = defaultdict(lambda: defaultdict(list))
        for window, items in windows.items():
            for end in range(self.block, length + 1):
                block = window[end - self.block : end]
                self.shift[block] = min(self.shift.get(block, self.far), length - end)
            self.buckets[window[-self.block :]][window[: self.block]].append((window, items))

    def find(self, words: list[bytes]) -> Iterator[tuple[int, set[str]]]:
        """(end position, items) of every occurrence, in order."""
        shift, far, block, length = self.shift.get, self.far, self.block, self.length
        end, last = length, len(words)
        while end <= last:
            suffix = tuple(words[end - block : end])
            step = shift(suffix, far)
            if not step:
                start = end - length
                for window, items in self.buckets[suffix].get(tuple(words[start : start + block]), ()):
                    if tuple(words[start:end]) == window:
                        yield end, items
                step = 1
            end += step


def searches(items: Iterable[tuple[str, list[bytes]]], window: int) -> list[Search]:
    """One search for each window length; an item with fewer words than a
    window is itself one."""
    by_length: dict[int, dict[tuple, set[str]]] = defaultdict(lambda: defaultdict(set))
    for item, words in items:
        length = min(window, len(words))
        for start in range(len(words) - length + 1 if length else 0):
            by_length[length][tuple(words[start : start + length])].add(item)
    return [Search(length, windows) for length, windows in by_length.items()]


def _passes(benchmark: DataFrame, item_col: str, text_col: str) -> Iterator[list[tuple[str, list[bytes]]]]:
    """The benchmark's items, a bounded number of words at a time."""
    block, size = [], 0
    items = benchmark.select(F.coalesce(F.col(item_col).cast("string"), F.lit("")), F.coalesce(text_col, F.lit("")))
    for item, text in items.toLocalIterator():
        words = words_of(text.encode())
        if block and size + len(words) > PASS_WINDOWS:
            yield block
            block, size = [], 0
        block.append((item, words))
        size += len(words)
    yield block


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = WINDOW,
    keep: list[str] | None = None,
) -> DataFrame:
    """Find the benchmark windows that occur in each document.

    A window is ``window`` consecutive words of an item. Adds ``n_words``,
    ``hit_spans`` (word positions covered by an occurrence, as overlapping
    start and end pairs), ``n_hit`` (words inside any occurrence),
    ``hit_items`` (ids of the items found, sorted) and ``contaminated``.
    ``keep`` names the columns to carry through, by default all; columns
    named like an added one are replaced.

    The documents are read in place, without a shuffle. A task holds at most
    200,000 windows: a larger benchmark is searched in several passes. A null
    or empty text has no words and no hits, on either side; repeated rows are
    searched each; an empty benchmark leaves every document clean.
    """
    keep = docs.columns if keep is None else keep
    added = ("n_words", "hit_spans", "n_hit", "hit_items", "contaminated")
    keep = [c for c in keep if c.lower() not in added]
    found, parts = docs, []
    sc = docs.sparkSession.sparkContext
    blocks = list(map(sc.broadcast, _passes(benchmark, item_col, item_text_col)))
    for number, items in enumerate(blocks):

        def make(items=items):
            tables = searches(items.value, window)

            def compute(texts: list[bytes]) -> list:
                counts, spans, hits = [], [], []
                for text in texts:
                    words, where, which = words_of(text), [], set()
                    for table in tables:
                        for end, ids in table.find(words):
                            which |= ids
                            if where and where[-1]["end"] >= end - table.length >= where[-1]["start"]:
                                where[-1]["end"] = max(end, where[-1]["end"])
                            else:
                                where.append({"start": end - table.length, "end": end})
                    counts.append(len(words))
                    spans.append(where)
                    hits.append(list(which))
                return [counts, spans, hits]

            return compute

        parts.append((f"_spans{number}", f"_items{number}"))
        spans, ids = parts[-1]
        schema = f"n_words bigint, {spans} array<struct<start:int,end:int>>, {ids} array<string>"
        last = number == len(blocks) - 1
        carried = [*keep, *[c for p in parts[:-1] for c in p]]
        if not last and text_col not in carried:
            carried.append(text_col)
        found = map_text(found, text_col, make, schema, carried)
        if not last:
            found = stage(found, "searched-texts")
    spans = F.array_sort(F.flatten(F.array(*[p[0] for p in parts])))
    covered = F.aggregate(
        "hit_spans",
        F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n")),
        lambda a, s: F.struct(
            F.greatest(a["end"], s["end"]).alias("end"),
            (a["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(a["end"], s["start"]))).alias("n"),
        ),
        lambda a: a["n"],
    )
    return (
        found.withColumn("hit_spans", spans)
        .withColumn("hit_items", F.array_sort(F.array_distinct(F.flatten(F.array(*[p[1] for p in parts])))))
        .withColumn("n_hit", covered)
        .select(*keep, "n_words", "hit_spans", "n_hit", "hit_items", (F.col("n_hit") > 0).alias("contaminated"))
    )
