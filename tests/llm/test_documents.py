"""Operators on whole documents against brute force on small odd tables."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import language_model
from strata.llm.chat import format_conversations, loss_text, read_turns
from strata.llm.decontamination import find_contamination, words_of
from strata.llm.exact_dedup import exact_duplicates
from strata.llm.language_model import score_texts
from strata.llm.licenses import find_notices, notices
from strata.llm.packing import pack_pieces, plan_sequences, token_pieces
from strata.llm.secrets import find_candidates, find_secrets
from strata.llm.sharding import assign_shards
from strata.llm.simhash import fingerprint, near_duplicates, similar_links
from strata.llm.toxicity import FEATURES, features_of, score_toxicity, word_weights


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_exact_copies(odd_docs, no_docs):
    texts = defaultdict(list)
    for r in odd_docs.collect():
        texts[r["text"] or ""].append(r["doc_id"])
    for r in exact_duplicates(odd_docs).collect():
        group = texts[r["text"] or ""]
        assert (r["keep_id"], r["group_size"], r["kept"]) == (max(group), len(group), r["doc_id"] == max(group))
    assert exact_duplicates(odd_docs).count() == odd_docs.count()
    assert exact_duplicates(no_docs).count() == 0


def test_shards_are_even_and_slots_have_no_gaps(odd_docs, no_docs):
    slots = defaultdict(list)
    for r in assign_shards(odd_docs, 5).collect():
        slots[r["shard"]].append(r["slot"])
    sizes = [len(s) for s in slots.values()]
    assert sum(sizes) == odd_docs.count() and max(sizes) - min(sizes) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert assign_shards(no_docs, 5).count() == 0


def test_contamination(spark, odd_docs, no_docs):
    words = "dolor sit amet consectetur lorem ipsum dolor sit amet consectetur lorem"
    items = [("long", words), ("short", "Two, THREE"), ("none", None), ("other", "not in there"), ("short", "two three")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    got = {r["doc_id"]: r for r in find_contamination(odd_docs, benchmark).collect()}
    assert (got[1]["n_words"], got[1]["n_hit"], got[1]["hit_items"]) == (3, 2, ["short"])
    assert (got[2]["n_words"], got[2]["contaminated"]) == (0, False)
    assert got[5]["hit_items"] == ["long"] and got[5]["n_hit"] == len(words_of(got[5]["text"].encode())) - 2
    assert find_contamination(odd_docs, benchmark.limit(0)).filter("contaminated").isEmpty()
    assert find_contamination(no_docs, benchmark).isEmpty()


def test_packed_ids_make_the_documents_again(odd_docs, no_docs):
    from tokenizers import Tokenizer

    path = tokenizer("word_bpe_49k.json")
    docs = odd_docs.dropDuplicates(["doc_id"])
    packed = pack_pieces(token_pieces(docs, path)).orderBy("doc_id", "start").collect()
    ids, sequences = defaultdict(bytes), defaultdict(list)
    for r in packed:
        assert r["start"] * 4 == len(ids[r["doc_id"]])
        ids[r["doc_id"]] += bytes(r["ids"])
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    encode = Tokenizer.from_file(path).encode
    for r in docs.collect():
        wanted = [*encode(r["text"] or "", add_special_tokens=False).ids, 1]
        assert np.frombuffer(ids[r["doc_id"]], "<u4").tolist() == wanted
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 2048
    assert pack_pieces(token_pieces(no_docs, path)).isEmpty()


def test_plan_holds_every_piece_with_little_waste():
    counts = {3: 70, 5: 41, 8: 30, 13: 12, 16: 3}
    held = defaultdict(int)
    sequences = 0
    for pattern, times in plan_sequences(counts, 16):
        assert sum(s * c for s, c in pattern.items()) <= 16
        sequences += times
        for s, c in pattern.items():
            held[s] += c * times
    assert dict(held) == counts
    assert sequences <= sum(s * c for s, c in counts.items()) / 16 * 1.1 + 2


def components(values, distance):
    group = {v: v for v in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if ((a ^ b) & (2**64 - 1)).bit_count() <= distance and group[b] < group[a]:
                    group[a], changed = group[b], True
    return {frozenset(v for v in values if group[v] == g) for g in group.values()}


@pytest.mark.parametrize("limit", [16_384, 4])
def test_links_connect_all_near_fingerprints(spark, limit):
    rng = np.random.default_rng(5)
    values = set()
    for centre in rng.integers(-(2**62), 2**62, 12).tolist():
        values |= {centre ^ sum({1 << int(b) for b in rng.integers(0, 62, n % 5)}) for n in range(8)}
    points = spark.createDataFrame([(v,) for v in values], "fp bigint")
    links = [(r["a"], r["b"]) for r in similar_links(points, 3, limit).collect()]
    root = {v: v for v in values}
    for _ in values:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    assert {frozenset(v for v in values if root[v] == r) for r in root.values()} == components(values, 3)


def test_near_duplicates(odd_docs, no_docs):
    got = {r["doc_id"]: r for r in near_duplicates(odd_docs).collect()}
    assert got[2]["fingerprint"] == 0 and got[3]["component_id"] == 2
    assert got[7]["component_id"] == 5 and got[129]["component_id"] == 100
    assert got[1]["fingerprint"] == fingerprint(b"ONE two three", 3)
    assert near_duplicates(no_docs).isEmpty()


def test_chat_round_trip(spark, no_docs):
    # Made up: texts that hold turn marks, escapes and odd spacing.
    texts = ["<|endoftext|>", "\\<|", "  a\n", None, "", "é\\", "<\\|x|>"]
    rows = [(1, i, "assistant" if i % 2 else "user", t) for i, t in enumerate(texts)] + [(2, None, None, "<|"), (3, 0, "assistant", "\\")]
    chats = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    found = format_conversations(chats, tokenizer("byte_bpe_50k.json"))
    got = {r[0]: r for r in found.select("conv_id", read_turns("formatted"), loss_text("formatted", "loss_spans")).collect()}
    assert [(t["role"], t["text"]) for t in got[1][1]] == [(r[2], r[3] or "") for r in rows[:7]]
    assert got[1][2] == "\\<|" + "é\\" and got[3][2] == "\\" and got[2][2] == ""
    assert format_conversations(chats.limit(0), tokenizer("byte_bpe_50k.json")).isEmpty()


def test_license_notices(spark, no_docs):
    changed = "x y Permission is hereby granted free of any charge to any person getting a copy of this software and associated documentation files the Software to deal in the Software without restriction z"
    docs = spark.createDataFrame([(1, "a. Released under the MIT License. b"), (2, changed), (3, "the license"), (4, None)], "doc_id int, text string")
    got = {r["doc_id"]: [(n["license"], n["first_word"]) for n in r["notices"]] for r in find_notices(docs).collect()}
    assert got == {1: [("MIT", 1)], 2: [("MIT", 2)], 3: [], 4: []}
    assert find_notices(no_docs).isEmpty()


def test_license_notices_are_found_each_time_and_in_any_context(spark):
    line = "Released under the MIT License. "
    around = [f"{a} {b} license {line} {b} the {a} version" for a in ("software", "this", "under", "license") for b in ("is", "to", "the", "and", "of", "in")]
    texts = [line * 40, "Released under the MIT. " + line, *around]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r["doc_id"]: sorted(n["first_word"] for n in r["notices"] if n["license"] == "MIT") for r in find_notices(docs).collect()}
    assert got == {0: list(range(0, 200, 5)), 1: [0, 4], **{i: [3] for i in range(2, len(texts))}}


LICENSED = {
    "This work is licensed under the GNU General Public License, version 2": ["GPL-2.0"],
    "This work is licensed under the GNU General Public License, version 3.": ["GPL-3.0"],
    "It is licensed under the GNU Lesser General Public License, version 3": ["LGPL-3.0"],
    "licensed under the GNU Affero General Public License, version 3 or later": ["AGPL-3.0"],
    "Licensed under CC BY 4.0": ["CC-BY-4.0"],
    "Licensed under CC BY-SA 4.0": ["CC-BY-SA-4.0"],
    "Licensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"],
    "licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License": ["CC-BY-NC-SA-4.0"],
    "subject to the terms of the Mozilla Public License 1.1 and released under the Mozilla Public License 1.1": ["MPL-1.1"],
    "// SPDX-License-Identifier: MIT": ["MIT"],
    "# SPDX-License-Identifier: GPL-3.0-or-later": ["GPL-3.0"],
    "released under the ISC License": ["ISC"],
    "This is free and unencumbered software released into the public domain.": ["Unlicense"],
    "Licensed under the Apache License, Version 2.0 (the License)": ["Apache-2.0"],
    "This is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License "
    "as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.": ["LGPL-2.1"],
    "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License "
    "as published by the Free Software Foundation; either version 2 of the License, or any later version.": ["GPL-2.0"],
    "We met under the MIT dome and asked for a license to sell version 2 of the public guide.": [],
    "The General wrote a letter under the public eye, version 3.": [],
}


def test_licenses_are_not_taken_for_their_relatives(spark):
    docs = spark.createDataFrame(list(enumerate(LICENSED)), "doc_id int, text string")
    got = {r["doc_id"]: [n["license"] for n in r["notices"]] for r in find_notices(docs).collect()}
    assert [got[i] for i in range(len(LICENSED))] == list(LICENSED.values())


def longest_match(notice, words):
    """The most notice words that stand in the text in order, by a full table."""
    row = [0] * (len(words) + 1)
    for a in notice:
        last, row = row, [0]
        for j, b in enumerate(words):
            row.append(last[j] + 1 if a == b else max(last[j + 1], row[j]))
    return row[-1]


def test_edited_notices_are_found_if_enough_words_match(spark):
    draw = random.Random(5)
    notice = [w.decode() for w in words_of(notices()["MIT"][0].encode())]
    texts = []
    for edits in range(60):  # made-up changes: words left out, put in or replaced
        words = list(notice)
        for _ in range(edits % 15):
            at = draw.randrange(len(words))
            words[at : at + draw.randrange(2)] = ["other"] * draw.randrange(2)
        texts.append(words)
    docs = spark.createDataFrame([(i, " ".join(["x", *t, "y"])) for i, t in enumerate(texts)], "doc_id int, text string")
    got = {r["doc_id"]: [n["matched"] for n in r["notices"]] for r in find_notices(docs).collect()}
    for i, words in enumerate(texts):
        matched = longest_match(notice, words)
        assert got[i] == ([matched] if matched >= 0.8 * len(notice) else [])


def test_toxicity_features():
    weight = word_weights({"awful": 2.0, "terri-": 3.0})
    assert [weight(w) for w in ("awful", "terrible", "terri", "nice")] == [2.0, 3.0, 0.0, 0.0]
    # Made up: a word with its letters set apart, two with signs between letters, and plain numbers.
    got = dict(zip(FEATURES, features_of("You AWFUL a w f u l b@d s**d 10 3 x 4 terrible", weight), strict=True))
    assert got["hits"] == 2 and got["kinds"] == 2
    assert got["spelled"] * len(re.findall(r"[^\W\d_]+", "You AWFUL a w f u l b@d s**d x terrible")) == pytest.approx(3)
    assert features_of("", weight)[0] == 0


def test_toxicity_finds_held_out_rows(spark, odd_docs, no_docs):
    rows = [(i, f"word{i % 7} this that {'you awful fool' if i % 3 == 0 else 'a nice day'} more {i}", int(i % 3 == 0)) for i in range(300)]
    docs = spark.createDataFrame([r[:2] for r in rows] + [(900, None)], "doc_id bigint, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows if r[0] % 4], "doc_id bigint, toxic int")
    got = {r["doc_id"]: r["predicted"] for r in score_toxicity(docs, labels).collect()}
    assert [got[r[0]] for r in rows] == [r[2] for r in rows] and got[900] == 0
    assert score_toxicity(odd_docs, labels.limit(0)).filter("score <> 0").isEmpty()
    assert score_toxicity(no_docs, labels).isEmpty()


def test_language_model_base_is_exact(odd_docs, no_docs):
    docs = odd_docs.dropDuplicates(["doc_id"])
    got = {r["doc_id"]: r for r in score_texts(docs, F.col("doc_id") < 5).collect()}
    # Four training texts: "one two three" twice and two empty ones, so 10 tokens of 4 types.
    assert got[1]["train_tokens"] == 10 and (got[1]["n_tokens"], got[1]["n_known"]) == (4, 4)
    assert got[1]["base_score"] == pytest.approx(3 * np.log10(3 / 15) + np.log10(5 / 15))
    assert got[8]["n_known"] == 1 and got[8]["score"] < 0
    assert score_texts(no_docs, F.lit(True)).isEmpty()


def test_language_model_knows_pairs_of_rare_words(spark, monkeypatch):
    texts = ["the the the the the the", "rare pair", "rare pair", "rare pair", "pair rare"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    scores = []
    for held in (1_000_000, 1):
        monkeypatch.setattr(language_model, "HEAD_WORDS", held)
        scores.append({r["doc_id"]: pytest.approx(r["score"]) for r in score_texts(docs, F.lit(True)).collect()})
    assert scores[0] == scores[1] and scores[0][1].expected > scores[0][4].expected


def test_language_model_scores_do_not_depend_on_broadcast_groups(spark, monkeypatch):
    texts = [" ".join(f"w{i * j % 97}" for j in range(120)) for i in range(60)] + ["", None]
    docs = spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "name string, text string")
    monkeypatch.setattr(language_model, "SLICE_TOKENS", 300)
    monkeypatch.setattr(language_model, "SLICE_BYTES", 2000)
    scores = []
    for size in (64 << 20, 8000, 1):
        monkeypatch.setattr(language_model, "BROADCAST_BYTES", size)
        scores.append({r["name"]: pytest.approx(r["score"]) for r in score_texts(docs, F.length("name") == 2, "name").collect()})
    assert len(scores[0]) == len(texts) and scores[0] == scores[1] == scores[2]


def test_language_model_chances_of_next_words_add_up_to_one_at_most(spark):
    texts = ["a b"] * 5 + ["a c"] * 6 + ["a d", "e a f", "b", "c c c"]
    counts = Counter(w for t in texts for w in [*t.split(), "end"])
    values = {w: language_model.VALUES[np.searchsorted(language_model.STEPS, c, side="right")] for w, c in counts.items()}
    first = {w: (1 - language_model.BIGRAM_WEIGHT) * (v + 1) / (sum(values.values()) + len(counts) + 1) for w, v in values.items()}
    words = [w for w in counts if w != "end"]
    asked = [*words, *[f"{x} {y}" for x in words for y in words]]
    docs = spark.createDataFrame([(f"t{i}", t) for i, t in enumerate(texts)] + [(t, t) for t in asked], "name string, text string")
    found = {r["name"]: 10 ** r["score"] for r in score_texts(docs, F.col("name").startswith("t"), "name").collect()}
    for x in words:
        # The score of "x y" holds the chance of y after x, beside those of x and of the end after y.
        after = [found[f"{x} {y}"] / found[y] * first[y] / first[x] for y in words]
        assert 0.5 < sum(after) + found[x] / first[x] <= 1


def test_packed_places_come_back():
    keys = np.arange(1000, dtype=np.uint64) ** np.uint64(5)
    places = np.sort(language_model.place_in(keys, 7))
    back = [number << 40 | int(p) for number, part in language_model.by_slice(places) for p in language_model.unpack(language_model.pack(places[part]))]
    assert back == places.tolist() and {p >> 40 for p in back} == set(range(7))


def test_secret_candidates_are_whole_values_of_any_length(spark):
    # Made-up credentials.
    texts = {
        'password = "Tr0ub4dor&3"': ["Tr0ub4dor&3"],
        "API_KEY=0a9f8e7d6c5b4a392817 end": ["0a9f8e7d6c5b4a392817"],
        "{'token': 'a b!@#$', \"pwd\": \"it's\"}": ["a b!@#$", "it's"],
        "the_production_server_password: x1!y, and": ["x1!y"],
        "QUJDREVGR0hJSktMTU5PUA== is long": ["QUJDREVGR0hJSktMTU5PUA=="],
        'password = "" or the author: me': [],
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {i: [] for i in range(len(texts))}
    for r in find_candidates(docs).orderBy("doc_id", "number").collect():
        got[r["doc_id"]].append(r["candidate"])
    assert list(got.values()) == list(texts.values())


def test_secrets(spark, no_docs):
    # Made-up credentials and lookalikes.
    rows = [(f"{i:x}9f8e7d6c5b4a39281706f5e4d3c2b1a{i:04x}", 'token = "' if i % 2 else "commit ", '" x', i % 2) for i in range(200)]
    findings = spark.createDataFrame(rows, "candidate string, before string, after string, is_secret int")
    text = 'a token = "0a9f8e7d6c5b4a39281706f5e4d3c2b1a" and commit 1b9f8e7d6c5b4a39281706f5e4d3c2b1b end'
    docs = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id int, text string")
    assert [r["before"][-5:] for r in find_candidates(docs).orderBy("number").collect()] == ['n = "', "mmit "]
    assert [r["is_secret"] for r in find_secrets(docs, findings).orderBy("number").collect()] == [True, False]
    assert find_secrets(no_docs, findings).isEmpty()
