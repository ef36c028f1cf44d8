"""Operators against slow versions that follow their definitions."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
import xxhash

from strata.llm import packing
from strata.llm.chat import MARK, render, token_mask
from strata.llm.decontamination import find_contamination
from strata.llm.sharding import place
from strata.llm.simhash import fingerprint


def test_contamination_is_what_sliding_every_window_finds(spark):
    rng = random.Random(3)

    def text(words):
        return " ".join(rng.choice(["A", "b", "cé", "7"]) + rng.choice(["", ",", "-"]) for _ in range(words))

    items = {f"i{n}": text(rng.choice([1, 3, 9, 10, 11, 14])) for n in range(12)}
    docs = {n: text(rng.randint(0, 60)) for n in range(60)}
    for n in range(0, 60, 3):  # passages of the items, some cut short
        item = items[f"i{rng.randrange(12)}"].split()
        docs[n] += " x " + " ".join(item[: rng.randint(1, len(item))]).upper() + " y"

    def words(t):
        t = re.sub("[A-Z]", lambda m: m[0].lower(), t)
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", t)

    expected = {}
    for doc, t in docs.items():
        have, hit, names = words(t), set(), set()
        for name, item in items.items():
            item = words(item)
            size = min(10, len(item))
            windows = [item[i : i + size] for i in range(len(item) - size + 1)]
            for at in range(len(have) - size + 1):
                if have[at : at + size] in windows:
                    hit |= set(range(at, at + size))
                    names.add(name)
        expected[doc] = (len(have), len(hit), sorted(names))
    found = find_contamination(
        spark.createDataFrame(list(docs.items()), "doc_id bigint, text string"),
        spark.createDataFrame(list(items.items()), "item_id string, text string"),
    )
    assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["hit_items"]) for r in found.collect()} == expected
    assert any(hit for _, hit, _ in expected.values()) and not all(hit for _, hit, _ in expected.values())


@pytest.mark.parametrize("text", ["", "one", "One two", "a b a b a b", "É x\ty\nZ z " * 9, "q w e r t y u i o p"])
def test_fingerprint_counts_every_bit_of_every_shingle(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text))
    runs = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64(r.encode(), seed=42).intdigest() for r in runs]
    bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert fingerprint(text.encode(), 3) % 2**64 == bits


def test_full_shards_pass_rows_on_clockwise():
    rng = random.Random(5)
    for _ in range(50):
        owners = [rng.randrange(4) for _ in range(20)] + [0, 1, 2, 3]
        counts = {c: rng.randint(1, 9) for c in rng.sample(range(24), 15)}
        total = sum(counts.values())
        room = [total // 4 + (s < total % 4) for s in range(4)]
        got = Counter()
        for cell, first, end, shard, _ in place(counts, owners, room):
            got[cell, shard] += end - first

        wanted, free, waiting = Counter(), list(room), []
        for cell in sorted(counts):
            for _ in range(counts[cell]):
                if free[owners[cell]]:
                    free[owners[cell]] -= 1
                    wanted[cell, owners[cell]] += 1
                else:
                    waiting.append(cell)
        for cell in waiting:  # one row at a time, one step at a time
            at = cell
            while not free[owners[at]]:
                at = (at + 1) % len(owners)
            free[owners[at]] -= 1
            wanted[cell, owners[at]] += 1
        assert got == wanted


def test_mask_holds_exactly_the_tokens_inside_assistant_texts():
    # Made-up turns.
    turns = [{"role": r, "text": t} for r, t in [("user", "hi"), ("assistant", "a <| b"), ("assistant", ""), ("user", None), ("assistant", "c")]]
    text, spans = render(turns)
    # Tokens of one to three characters that don't reach across a mark.
    offsets, rng = [], random.Random(1)
    for m in re.finditer(re.escape(MARK) + r"|(?:(?!" + re.escape(MARK) + r").)+", text):
        at = m.start()
        while at < m.end():
            end = m.end() if m[0] == MARK else min(m.end(), at + rng.randint(1, 3))
            offsets.append((at, end))
            at = end
    inside = {c for start, end in spans for c in range(start, end)}
    assert token_mask(offsets, spans) == [set(range(*o)) <= inside for o in offsets]
    assert [text[a:b] for a, b in spans] == ["a <\\| b", "c"]


def test_crowded_lengths_are_ranked_in_more_parts(spark, monkeypatch):
    monkeypatch.setattr(packing, "PARTS", 2)
    monkeypatch.setattr(packing, "PART_PIECES", 5)
    pieces = [(n, 0, 2048 if n % 3 else 100 + n % 7) for n in range(200)]
    packed = packing.pack_pieces(spark.createDataFrame(pieces, "doc_id bigint, start bigint, length bigint")).collect()
    used = Counter()
    for r in packed:
        used[r["sequence_id"]] += r["length"]
    assert sorted((r["doc_id"], r["start"], r["length"]) for r in packed) == pieces
    assert max(used.values()) <= 2048 and len(used) <= 133 + 5
