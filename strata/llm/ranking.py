"""Rank documents for each item of a query set by the words they share.

The words of the query set are dealt to a few owners, the rarest first. A
bundle of items visits one owner after another for every slice of the
documents, and carries the scores gathered so far.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.tables import map_text, stage

# Items of a bundle, and documents of a slice: a task holds one score for each
# pair of them.
BUNDLE = 256
SLICE = 4096

# Shares of the documents up to which an owner's words occur. Scores for the
# most frequent words come last, so they aren't carried on.
OWNERS = [0.001, 0.02]

NO_ID = (1 << 63) - 1  # stands for a missing id, so that it comes last

# Turns A-Z to a-z and everything in ASCII that is no letter or digit to a space.
_TERMS = bytes(c + 32 if 65 <= c < 91 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


def terms_of(text: bytes) -> list[bytes]:
    """The maximal runs of ASCII letters and digits and non-ASCII characters,
    with A-Z in lower case."""
    return text.translate(_TERMS).split()


def _bundles(items: DataFrame, id_col: str, text_col: str) -> Iterator[list[tuple]]:
    """The query set, a bounded number of items at a time."""
    bundle = []
    for item, text in items.select(id_col, F.coalesce(text_col, F.lit(""))).toLocalIterator():
        bundle.append((item, Counter(terms_of(text.encode()))))
        if len(bundle) == BUNDLE:
            yield bundle
            bundle = []
    if bundle:
        yield bundle


def _postings(docs: DataFrame, id_col: str, text_col: str, terms) -> DataFrame:
    """Each document's number of terms, and how often it has the given ones."""

    def make():
        number = terms.value

        def compute(texts: list[bytes]) -> list:
            sizes, found = [], []
            for text in texts:
                words = terms_of(text)
                sizes.append(len(words))
                found.append(Counter(number[w] for w in words if w in number))
            return [sizes, [list(f) for f in found], [list(f.values()) for f in found]]

        return compute

    source = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("_id"), F.col(text_col).alias("_text"))
    found = map_text(source, "_text", make, "size bigint, terms array<int>, counts array<int>", ["_id"])
    return found.withColumn("_row", F.monotonically_increasing_id())


def _visit(bundle: DataFrame | None, owned: DataFrame, weights, best: int | None = None) -> DataFrame:
    """Let a bundle of items visit one owner of terms, for every slice.

    ``bundle`` holds the scores above 0 so far: an item's place in the bundle,
    a document and a score. The owner adds what its terms contribute. The last
    owner returns only the ``best`` documents of each item and slice.
    """
    schema = "slice bigint, item int, _row bigint, _id bigint, score bigint"

    def add(key: tuple, scores: pa.Table, postings: pa.Table) -> pa.Table:
        uses = weights.value
        both = [np.concatenate([scores[c].to_numpy(), postings[c].to_numpy()]) for c in ("_row", "_id")]
        rows, where, place = np.unique(both[0], return_index=True, return_inverse=True)
        ids, carried, posted = both[1][where], place[: scores.num_rows], place[scores.num_rows :]
        total = np.zeros((BUNDLE, len(rows)), np.int64)
        total[scores["item"].to_numpy(), carried] = scores["score"].to_numpy()
        term, impact = postings["term"].to_numpy(), postings["impact"].to_numpy()
        order = np.argsort(term, kind="stable")
        for part in np.split(order, np.flatnonzero(np.diff(term[order])) + 1):
            if len(part):
                items, weight = uses[int(term[part[0]])]
                total[np.ix_(items, posted[part])] += weight[:, None] * impact[part]
        if best is not None:
            for line in total:
                hits = np.flatnonzero(line)
                line[hits[np.lexsort((rows[hits], ids[hits], -line[hits]))][best:]] = 0
        item, at = np.nonzero(total)
        columns = [np.full(len(item), key[0].as_py()), item.astype(np.int32), rows[at], ids[at], total[item, at]]
        return pa.Table.from_arrays([pa.array(c) for c in columns], names=["slice", "item", "_row", "_id", "score"])

    if bundle is None:
        bundle = owned.sparkSession.createDataFrame([], schema)
    return bundle.groupBy("slice").cogroup(owned.groupBy("slice")).applyInArrow(add, schema)


def _scores(docs: DataFrame, bundle: list[tuple], id_col: str, text_col: str, top: int) -> DataFrame | None:
    """The best documents of each slice for the items of one bundle."""
    spark = docs.sparkSession
    share = spark.sparkContext.broadcast
    number = {t: i for i, t in enumerate(dict.fromkeys(t for _, terms in bundle for t in terms))}
    postings = stage(_postings(docs, id_col, text_col, share(number)), "postings")
    n_docs, n_terms = postings.agg(F.count_if(F.col("size") > 0), F.sum("size")).collect()[0]
    if not n_docs:
        return None
    held = postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect()
    weight = {r["term"]: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * r["count"] + 1))) for r in held}
    uses = defaultdict(list)
    for place, (_, terms) in enumerate(bundle):
        for term, times in terms.items():
            if weight.get(number[term]):
                uses[number[term]].append((place, times * weight[number[term]]))
    weights = share({t: tuple(np.array(c) for c in zip(*u, strict=True)) for t, u in uses.items()})

    owners = [(r["term"], sum(r["count"] > s * n_docs for s in OWNERS)) for r in held if r["term"] in uses]
    length = 25 + F.expr(f"(75 * size * {n_docs}L) div {n_terms}L")
    single = postings.select(
        F.pmod(F.xxhash64("_row"), F.lit(-(-n_docs // SLICE))).alias("slice"),
        "_row",
        "_id",
        length.alias("_length"),
        F.inline(F.arrays_zip("terms", "counts")).alias("term", "times"),
    ).withColumn("impact", F.expr("(1000000000L * times) div (1000L * times + 8L * _length)"))
    owned = single.join(spark.createDataFrame(owners, "term int, owner int"), "term")
    found = None
    for owner in range(len(OWNERS) + 1):
        own = owned.filter(F.col("owner") == owner).select("slice", "_row", "_id", "term", "impact")
        found = _visit(found, own, weights, top if owner == len(OWNERS) else None)
    return found


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    top: int = 10,
) -> DataFrame:
    """The ``top`` documents for each item, by the words both have.

    Returns the item's id, ``rank`` from 1, the document's id and ``score``. A
    word counts more the fewer documents have it and the shorter the document
    is; all steps but the word's weight are whole numbers, so results don't
    depend on the order of additions. Documents with equal scores are ranked by
    id, those without an id last. Only scores above 0 are returned.

    Ids of documents are whole numbers. A null text, on either side, has no
    words and no results; rows that share an id are ranked each. Items are
    taken in bundles of 256, each with one pass over the documents.
    """
    spark = docs.sparkSession
    names = items.select(item_col).schema
    schema = f"`{item_col}` {names[0].dataType.simpleString()}, rank int, `{id_col}` bigint, score bigint"
    result = spark.createDataFrame([], schema)
    order = Window.partitionBy("item").orderBy(F.desc("score"), "_id", "_row")
    for bundle in _bundles(items, item_col, item_text_col):
        found = _scores(docs, bundle, id_col, text_col, top)
        if found is None:
            continue
        places = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(bundle)], f"item int, _item {names[0].dataType.simpleString()}")
        ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
        result = result.unionByName(
            ranked.join(places, "item").select(
                F.col("_item").alias(item_col), "rank", F.nullif("_id", F.lit(NO_ID)).alias(id_col), "score"
            )
        )
    return result
