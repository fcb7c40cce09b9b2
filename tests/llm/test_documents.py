"""Operators on document texts, against brute force and exact round trips."""

from __future__ import annotations

import os
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lexicount.llm import (
    bucket_links,
    encoding,
    fingerprints,
    licenses,
    mixing,
    near_duplicates,
    packing,
    quality,
    sharding,
    token_counts,
)
from lexicount.llm.components import connected_components
from lexicount.llm.shingles import shingle_set, sketches

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
SCHEMA = "doc_id bigint, text string, lang string, source string, position int, _part string"


def made_up_documents(n=120):
    """Made-up texts: near copies of a few originals, copies, NULL, blank and long ones."""
    draw = np.random.default_rng(3)
    words = [f"w{i}" for i in range(400)]
    originals = [list(draw.choice(words, 60)) for _ in range(6)]
    rows = []
    for i in range(n):
        text = list(originals[i % 6])
        for _ in range(i % 5):
            text[draw.integers(60)] = "changed"
        rows.append((i, " ".join(text), "en" if i % 3 else None, f"s{i % 4}" if i % 7 else None, i, "x"))
    odd = [None, "", " \t\n ", "one", "One  two", "a long text " * 3000, "same same", "same same"]
    return rows + [(n + i, text, None, "s0", None, None) for i, text in enumerate(odd)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_documents(), SCHEMA).repartition(3)


def test_sketches_estimate_similarity_for_any_set_size():
    full = np.arange(1, 4001, dtype=np.uint64)
    for size in (1, 7, 4000):
        one, other = sketches([full[:size], full[:size]])
        assert (one == other).all() and one.all()
    a, b = sketches([full[:3000], full[1000:]], 1024)
    assert abs((a == b).mean() - 0.5) < 0.08


@pytest.mark.parametrize("block", [512, 16])
def test_near_duplicates_equal_brute_force(spark, docs, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    monkeypatch.setattr(near_duplicates, "SHARED_MEMBERS", min(16, block // 4))
    sets = {i: set(shingle_set(text).tolist()) for i, text, *_ in made_up_documents()}
    links = [(i, j) for i in sets for j in sets if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])]
    component = {i: i for i in sets}
    for _ in range(20):
        for i, j in links:
            component[i] = min(component[i], component[j])
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(docs).collect()}
    assert {i: r.component_id for i, r in got.items()} == component
    assert all(r.kept == (component[i] == i) and r.n_shingles == len(sets[i]) for i, r in got.items())


def test_near_pairs_are_found_beside_unrelated_members_of_their_bands(spark):
    """Made-up sketches: every band also holds an unrelated document with a lower id."""
    draw = np.random.default_rng(9)
    sketch = draw.integers(0, 256, (4, 128), dtype=np.uint8)
    sketch[3] = np.where(np.arange(128) < 100, sketch[2], sketch[3])
    rows = [(i, list(range(32)), bytearray(sketch[i].tobytes())) for i in range(4)]
    classes = spark.createDataFrame(rows, "id bigint, bands array<bigint>, sketch binary")
    assert sorted(map(tuple, near_duplicates.candidate_families(classes).collect())) == [(2, 2), (3, 2)]


@pytest.mark.parametrize("block", [4096, 8])
def test_bucket_links_connect_all_alike_entries(spark, block):
    draw = np.random.default_rng(10)
    codes = draw.integers(0, 12, 150)
    codes[:60] = 3
    entries = spark.createDataFrame([(i, i % 2, bytearray([c])) for i, c in enumerate(codes.tolist())], "id bigint, key bigint, code binary")
    links = bucket_links.bucket_links(entries.select("id", "key"), entries.select("id", "code"), lambda a, b: (a == b)[:, 0], block)
    found = {r.node: r.component for r in connected_components(links).collect()}
    lowest = {}
    for i, c in enumerate(codes.tolist()):
        lowest.setdefault((i % 2, c), i)
    assert [found.get(i, i) for i in range(150)] == [lowest[i % 2, c] for i, c in enumerate(codes.tolist())]


def test_components_of_busy_nodes_and_long_chains(spark):
    """Two nodes with hundreds of links each, joined by a chain, beside small groups."""
    links = [(5000, i) for i in range(1000, 1700)] + [(i, 4000) for i in range(2000, 2400)]
    links += [(1000, 7), (7, 9), (9, 3), (3, 2000), (20, 21), (22, 21), (30, 30), (None, 31)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    joined = {5000, 4000, 7, 9, *range(1000, 1700), *range(2000, 2400)}
    assert found == {**dict.fromkeys(joined, 3), 21: 20, 22: 20}


def test_distinct_documents_keep_one_row_per_group(docs):
    kept = near_duplicates.distinct_documents(docs.union(docs))
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert len(ids) == len(set(ids)) < docs.count()


def test_null_and_reused_ids_pass_deduplication_and_mixing(spark):
    texts = ["one two three", "four five six", "seven eight nine", "ten eleven twelve", "one two three"]
    rows = [(i, text, "s") for i, text in zip([None, None, 7, 7, 8], texts, strict=True)] + [(7, texts[2], "s")]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    expected = sorted(rows[:5], key=str)
    kept = near_duplicates.distinct_documents(table)
    assert sorted(map(tuple, kept.collect()), key=str) == expected
    assert sorted(map(tuple, mixing.mixed_documents(kept).collect()), key=str) == expected
    assert sorted(map(tuple, mixing.mixed_documents(table).collect()), key=str) == sorted(rows, key=str)


def test_encoder_equals_encoding_whole_texts(spark):
    encoder = encoding.Encoder(encoding.read_ranks(spark, RANKS))
    texts = ["a  b", "a b ", " a", "a\n b", "a \nb", "a   b", "don't stop", "x \t y", " ", "", None, "é　ü z", "a\r\n b"]
    for text, ids in zip(texts, encoder.encode(texts), strict=True):
        assert ids.tolist() == encoder.whole(text or "").tolist()


def test_encoder_equals_the_json_tokenizer(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(RANKS.replace(".tiktoken", ".json"))
    encoder = encoding.Encoder(encoding.read_ranks(spark, RANKS))
    texts = [text or "" for _, text, *_ in made_up_documents(12)]
    for text, ids in zip(texts, encoder.encode(texts), strict=True):
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_packing_round_trip(spark, docs):
    rows = packing.pack_documents(docs, RANKS, capacity=256).collect()
    encoder = encoding.Encoder(encoding.read_ranks(spark, RANKS))
    ids = {i: encoder.whole(text or "").tolist() + [2] for i, text, *_ in made_up_documents()}
    used, spans = Counter(), {}
    for r in rows:
        part = np.array(ids[r.doc_id][r.start : r.start + r.length], "<u4")
        assert len(part) == r.length <= 256 and zlib.crc32(part.tobytes()) == r.ids_crc32
        assert r.piece == 0 or r.length == 256
        used[r.doc_id] += r.length
        spans.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert used == {i: len(x) for i, x in ids.items()}
    for span in spans.values():
        end = 0
        for offset, length in sorted(span):
            assert offset == end
            end += length
        assert end <= 256


def test_packing_plan_stays_near_the_bound():
    draw = np.random.default_rng(5)
    counts = dict(Counter(draw.integers(1, 1025, 20_000).tolist()))
    runs = packing.plan(counts, 1024)
    placed = Counter()
    for run in runs:
        assert run.used <= 1024
        placed.update({length: run.n * n for length, n in Counter(length for length, _ in run.slots).items()})
    assert placed == counts
    assert sum(run.n for run in runs) <= 1.01 * sum(k * n for k, n in counts.items()) / 1024


def test_mix_takes_each_source_to_its_budget(docs):
    rows = mixing.mix_sources(docs).join(docs.select("doc_id", "source"), "doc_id").collect()
    assert len(rows) == docs.count()
    totals, taken, targets = Counter(), Counter(), {}
    for r in rows:
        totals[r.source] += r["size"]
        taken[r.source] += r.taken
        targets[r.source] = r.target
        assert 0 <= r.taken <= 3 * r["size"]
    assert all(abs(taken[s] - targets[s]) <= 1 for s in targets)
    assert abs(sum(targets.values()) - sum(totals.values())) < 1e-6 * sum(totals.values())
    assert sorted(map(tuple, rows), key=str) == sorted(
        map(tuple, mixing.mix_sources(docs.repartition(5)).join(docs.select("doc_id", "source"), "doc_id").collect()), key=str
    )


def test_shards_are_even_and_numbered_without_gaps(docs):
    dims = [sharding.category_cell(F.col("source")), sharding.numeric_cell(F.length("text"))]
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 16
    short = docs.where("doc_id <> 125")
    rows = sharding.kd_shards(short, dims, size, n_shards=5).collect()
    assert len(rows) == short.count()
    slots, sizes = {}, Counter()
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
        sizes[r.shard] += r["size"]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and sorted(slots) == list(range(5))
    largest = max(r["size"] for r in rows)
    assert max(sizes.values()) - min(sizes.values()) <= 3 * largest
    by_bytes = sharding.kd_shards(short, dims, size, target_bytes=sum(sizes.values()) // 3 + 1)
    assert by_bytes.select("shard").distinct().count() == 3


def test_edited_fingerprints(docs):
    rows = {r.doc_id: r for r in fingerprints.edited_fingerprints(docs).collect()}
    texts = {i: text or "" for i, text, *_ in made_up_documents()}
    assert len(rows) == len(texts) and all(rows[i].n_chars == len(text) for i, text in texts.items())
    assert rows[126].fingerprint == rows[127].fingerprint and len(rows[0].fingerprint) == 32
    assert rows[120].fingerprint == "0" * 32
    assert np.mean([rows[i].near_edited for i in range(100)]) > np.mean([rows[i].near_next for i in range(100)]) + 0.1


def test_fingerprint_search_finds_all_within_the_radius(spark):
    draw = np.random.default_rng(2)
    base = [int(x) for x in draw.integers(-(1 << 62), 1 << 62, 2)]
    rows = [(0, *base)]
    for i in range(1, 40):
        high, low = base
        for bit in draw.choice(126, i % 6, replace=False).tolist():
            high, low = (high ^ (1 << bit), low) if bit < 63 else (high, low ^ (1 << (bit - 63)))
        rows.append((i, high, low))
    table = spark.createDataFrame(rows, "id bigint, high bigint, low bigint")
    got = {(r.query_id, r.id): r.distance for r in fingerprints.fingerprints_within(table, table).collect()}
    apart = lambda a, b: ((a[1] ^ b[1]) & (2**64 - 1)).bit_count() + ((a[2] ^ b[2]) & (2**64 - 1)).bit_count()
    assert got == {(a[0], b[0]): apart(a, b) for a in rows for b in rows if a[0] != b[0] and apart(a, b) <= 3}


def test_quality_learns_preferences_on_held_out_documents(spark):
    draw = np.random.default_rng(4)
    rows = []
    for i in range(600):
        words = draw.choice(["river", "stone", "light", "walks", "over"], 40)
        rows.append((i, " ".join(words) if i % 4 else "### ".join(words).upper(), int(i % 4 > 0)))
    table = spark.createDataFrame(rows, "doc_id bigint, text string, quality int")
    model = quality.learn_quality(table.select("doc_id", "text"), table.where(~quality.held_out(F.col("doc_id"))))
    scored = quality.score_quality(table, model).join(table, "doc_id").where("held_out").collect()
    assert len(scored) > 50 and all(r.predicted == r.quality and 0 <= r.score <= 1 for r in scored)
    odd = spark.createDataFrame([(1, None), (None, "")], "doc_id bigint, text string")
    assert len({r.score for r in quality.score_quality(odd, model).collect()}) == 1


def test_token_counts_equal_the_best_cut(spark, docs):
    scores = token_counts.zipf_scores(encoding.read_ranks(spark, RANKS))

    def brute(word):
        best = [(0.0, 0)]
        for end in range(1, len(word) + 1):
            cuts = [(best[a][0] + scores[word[a:end]], best[a][1] - 1) for a in range(end) if word[a:end] in scores]
            best.append(max(cuts))
        return -best[-1][1]

    texts = {i: text or "" for i, text, *_ in made_up_documents()}
    for r in token_counts.count_tokens(docs, RANKS).collect():
        words = texts[r.doc_id].split(" ") if texts[r.doc_id] else []
        assert r.n_words == len(words)
        if len(words) < 100:
            assert r.n_tokens == sum(brute((" " * (k > 0) + w).encode()) for k, w in enumerate(words))


def test_license_notices(spark):
    lines = [
        "Licensed under the Apache License, Version 2.0.", "This file is released under the MIT license",
        "This work is licensed under the GNU Lesser General Public License, version 3.", "Licensed under CC BY-NC 4.0.",
        "My driving licence is from the city of Bern", None, "",
    ]
    docs = spark.createDataFrame([(i, x if x is None else f"text\n{x}\nmore") for i, x in enumerate(lines)], "doc_id bigint, text string")
    found = {r.doc_id: r.license for r in licenses.find_licenses(docs).collect()}
    assert found == {0: "Apache", 1: "MIT", 2: "LGPL", 3: "CC BY-NC"}


def test_license_notices_inside_paragraphs_and_over_line_breaks():
    finder = licenses.NoticeFinder(licenses.NOTICES)
    prose = " ".join(f"Sentence {w} tells of rivers, stones and {w} light." for w in ("one", "two", "red", "blue", "old", "new") * 3)
    paragraph = f"{prose} This tool is released under the MIT License. {prose} The text is licensed under CC BY-SA 4.0. {prose}"
    wrapped = f"{prose}\nThis work is licensed under the GNU Lesser General\nPublic License, version 3.\n{prose}"
    assert [(line, hit[0]) for line, _, hit in licenses.notices(paragraph, finder)] == [(0, "MIT"), (0, "CC BY-SA")]
    assert [(line, hit[0]) for line, _, hit in licenses.notices(wrapped, finder)] == [(1, "LGPL")]


PROSE = "Here the story goes on with rivers, stones and light. " * 6


@pytest.mark.parametrize(
    ("text", "license_"),
    [
        ("SPDX-License-Identifier: MIT", "MIT"),
        ("// SPDX-License-Identifier: GPL-3.0-or-later", "GPL"),
        ("# SPDX-License-Identifier: BSD-3-Clause", "BSD"),
        (licenses.NOTICES["MIT"][2].replace("(the Software)", '(the "Software")'), "MIT"),
        (licenses.NOTICES["BSD"][2], "BSD"),
        (licenses.NOTICES["LGPL"][1].replace("<n>", "2.1").replace("program", "library"), "LGPL"),
        (licenses.NOTICES["GPL"][1].replace("<n>", "3"), "GPL"),
        ("This work is licensed under a Creative Commons Attribution 4.0 International License.", "CC BY"),
        ("This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License.", "CC BY-SA"),
        ("This file is not released under the MIT License.", None),
        ("Permission to enter is hereby granted to all guests, free of charge.", None),
        ("The GNU Free Documentation License covers manuals.", None),
    ],
)
def test_customary_wordings(text, license_):
    finder = licenses.NoticeFinder(licenses.NOTICES)
    parts = text.split(" ")
    wrapped = "\n * ".join(" ".join(parts[i : i + 8]) for i in range(0, len(parts), 8))
    for page in (text, f"{PROSE}{text} {PROSE}", f"{PROSE}\n/*\n * {wrapped}\n */\n{PROSE}"):
        assert [hit[0] for _, _, hit in licenses.notices(page, finder)] == [license_] * bool(license_)


def test_long_notice_of_a_caller_over_many_lines():
    notice = "The owner keeps all rights under this private license. " + " ".join(f"Clause{chr(97 + i)} binds reader{chr(97 + i)}" for i in range(18))
    finder = licenses.NoticeFinder({"Private": notice})
    (found,) = licenses.notices(f"{PROSE}\n" + notice.replace(" ", "\n") + f"\n{PROSE}", finder)
    assert found[0] == 1 and found[1] == notice.replace(" ", "\n") and found[2][0] == "Private"


def test_encoder_finds_added_tokens_like_the_json_tokenizer(spark):
    from tokenizers import Tokenizer

    path = RANKS.replace(".tiktoken", ".json")
    vocabulary = encoding.read_vocabulary(spark, path)
    assert vocabulary.ranks == encoding.read_ranks(spark, RANKS)
    mark = "<|endoftext|>"
    texts = [mark, f"{mark}a b", f"a {mark} b", f"a b{mark}", f" {mark}", f"{mark} {mark}", f"one{mark}two three", "x\n y", "z \ny", "x\n", "a  b "]
    tokenizer, encoder = Tokenizer.from_file(path), encoding.Encoder(*vocabulary)
    for _ in range(3):
        for text, ids in zip(texts, encoder.encode(texts), strict=True):
            assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids
        texts = texts[::-1] + texts[:3]
    rows = packing.pack_documents(spark.createDataFrame([(1, f"a {mark} b")], "doc_id bigint, text string"), path).collect()
    assert [r.length for r in rows] == [len(tokenizer.encode(f"a {mark} b").ids) + 1]


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert not near_duplicates.near_duplicates(none).collect()
    assert not packing.pack_documents(none, RANKS).collect()
    assert not mixing.mix_sources(none).collect()
    assert not fingerprints.edited_fingerprints(none).collect()
    assert not sharding.kd_shards(none, [sharding.category_cell(F.col("lang"))], F.lit(1), n_shards=4).collect()
    assert not token_counts.count_tokens(none, RANKS).collect()
    assert not licenses.find_licenses(none).collect()
