"""Passage removal, ranking and fill-in-the-middle against brute force."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import pytest

from strata.llm.fill_in_middle import rearrange_texts, restore_texts
from strata.llm.ranking import rank_documents
from strata.llm.repeated_passages import remove_repeated_passages


def without_repeats(texts, window):
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    seen = Counter(tuple(w[i : i + window]) for w in words for i in range(len(w) - window + 1))
    kept = []
    for w in words:
        gone = set()
        for i in range(len(w) - window + 1):
            if seen[tuple(w[i : i + window])] > 1:
                gone |= set(range(i, i + window))
        kept.append(" ".join(x for i, x in enumerate(w) if i not in gone))
    return kept


@pytest.fixture(scope="module")
def passage_texts():
    """Made-up texts that share passages, with copies and loops."""
    draw = random.Random(4)
    vocabulary = [f"w{i}" for i in range(300)] + ["É", "a.b", "the"]
    shared = [" ".join(draw.choices(vocabulary, k=k)) for k in (12, 20, 45)]
    texts = [None, "", "  \t\n ", "one two", "a " * 90, "a b " * 60]
    for i in range(120):
        parts = [" ".join(draw.choices(vocabulary, k=draw.randrange(1, 60))) for _ in range(3)]
        if i % 3:
            parts.insert(i % 4, shared[i % 3])
        texts.append("\n".join(parts))
    return texts + texts[10:40]


@pytest.mark.parametrize("bucket", [20_000, 3])
def test_repeated_passages(spark, odd_docs, passage_texts, bucket):
    docs = spark.createDataFrame(list(enumerate(passage_texts)), "doc_id bigint, text string")
    got = {r["doc_id"]: r for r in remove_repeated_passages(docs, window=10, bucket=bucket).collect()}
    for i, kept in enumerate(without_repeats(passage_texts, 10)):
        words = len((passage_texts[i] or "").split())
        assert (got[i]["kept_text"], got[i]["n_words"]) == (kept, words)
        assert got[i]["n_removed"] == words - len(kept.split())


def test_repeated_passages_of_odd_rows(odd_docs, no_docs):
    rows = odd_docs.select("doc_id", "text").collect()
    wanted = Counter(zip([r["doc_id"] for r in rows], without_repeats([r["text"] for r in rows], 35), strict=True))
    found = remove_repeated_passages(odd_docs)
    assert Counter((r["doc_id"], r["kept_text"]) for r in found.collect()) == wanted
    assert found.columns == [*[c for c in odd_docs.columns if c != "n_words"], "n_words", "n_removed", "kept_text"]
    assert remove_repeated_passages(no_docs).isEmpty()


def ranking(docs, items, top):
    terms = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    bags = [(i, Counter(terms(t))) for i, t in docs]
    bags = [(i, b, b.total()) for i, b in bags if b]
    n_all, length = len(bags), sum(n for _, _, n in bags)
    held = Counter(t for _, b, _ in bags for t in b)
    rows = []
    for item, text in items:
        scores = []
        for doc, bag, n in bags:
            m, score = 25 + (75 * n * n_all) // length, 0
            for t in terms(text):
                w = math.floor(1000 * math.log((2 * n_all + 2) / (2 * held[t] + 1)))
                score += w * ((10**9 * bag[t]) // (1000 * bag[t] + 8 * m))
            scores.append((-score, doc is None, doc, score))
        for rank, (_, _, doc, score) in enumerate(sorted(s for s in scores if s[3])[:top], 1):
            rows.append((item, rank, doc, score))
    return rows


def test_ranking(spark, odd_docs, no_docs, passage_texts, monkeypatch):
    docs = [(i, t) for i, t in enumerate(passage_texts)] + [(None, "w1 w2 w2 É"), (900, "W1 w2! É-w2")]
    items = [(f"i{i}", t) for i, t in enumerate(passage_texts[:40])] + [("again", "w1 W1 w1"), ("again", "w2"), (None, "É"), ("none", "nowhere")]
    frame = spark.createDataFrame(docs, "doc_id bigint, text string")
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    wanted = Counter(ranking(docs, items, 5))
    assert Counter(map(tuple, rank_documents(frame, benchmark, top=5).collect())) == wanted
    monkeypatch.setattr("strata.llm.ranking.BUNDLE", 17)
    monkeypatch.setattr("strata.llm.ranking.SLICE", 13)
    assert Counter(map(tuple, rank_documents(frame, benchmark, top=5).collect())) == wanted
    rows = [(r["doc_id"], r["text"]) for r in odd_docs.collect()]
    odd = spark.createDataFrame([("a", "one copy LOREM b")], "item_id string, text string")
    assert Counter(map(tuple, rank_documents(odd_docs, odd).collect())) == Counter(ranking(rows, [("a", "one copy LOREM b")], 10))
    assert rank_documents(no_docs, benchmark).isEmpty() and rank_documents(frame, benchmark.limit(0)).isEmpty()


def rearranged(doc, text):
    digest = hashlib.sha256(f"1:{'' if doc is None else doc}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    low, high = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = ("".join(u) for u in (units[:low], units[low:high], units[high:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_middles_move_and_come_back(spark, odd_docs, no_docs):
    rows = [(r["doc_id"], r["text"]) for r in odd_docs.collect()]
    rows += [(None, "no id"), (7, "has <S> in it"), (9, "<"), (10, "\r\n\n  €uro ÀÉ 日本 a1b2 < P>")]
    rows += [(i, "ab, é<" * (i % 9)) for i in range(20, 120)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumnRenamed("doc_id", "doc_id")
    found = restore_texts(rearrange_texts(docs)).collect()
    assert len(found) == len(rows) and {r["form"] for r in found} == {"plain", "psm", "spm"}
    for r in found:
        text = r["text"] or ""
        assert (r["units"], r["form"], r["prefix_chars"], r["middle_chars"], r["arranged"]) == rearranged(r["doc_id"], text)
        assert r["restored"] == text
    assert rearrange_texts(odd_docs).columns[: len(odd_docs.columns)] == odd_docs.columns
    assert restore_texts(rearrange_texts(no_docs)).isEmpty()
