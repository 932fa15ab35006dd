"""Text operators against plain Python on small made-up rows: nulls, empty and repeated texts included."""

import hashlib
import math
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from chainsift.llm import sharding
from chainsift.llm.components import connected_components
from chainsift.llm.language_model import score_documents
from chainsift.llm.licenses import scan_licenses
from chainsift.llm.mixing import apportion, mix_documents, plan_mix, source_targets
from chainsift.llm.packing import pack_documents, plan_places
from chainsift.llm.quality import judge_quality, keep_good
from chainsift.llm.simhash import drop_near_duplicates, fingerprint_links, near_duplicate_groups
from chainsift.llm.sketches import as_text, compare_neighbours, from_text, sketch
from chainsift.llm.token_files import count_document_tokens
from chainsift.llm.tokens import TextEncoder, default_vocabulary
from chainsift.llm.toxicity import score_text, train_model

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DDL = "doc_id long, text string, source string, size long, length int, row string, fingerprint string, shard int, kept string"


def _texts():
    rng = random.Random(3)
    words = [f"w{i}" for i in range(300)] + ["été", "the", "Of", "|", "%%%"]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 400))) for _ in range(40)]
    base = texts[0].split(" ")
    near = [" ".join(base[:i] + ["changed"] + base[i + 1 :]) for i in (5, 50)]
    return [*texts, *near, texts[1], texts[1], "", None, "  \n\t ", "a b\nc d\nc d\n" * 30, "x" * 5000, " ".join(words) * 40]


@pytest.fixture(scope="module")
def rows():
    """Texts with odd columns whose names the operators use themselves, a repeated row and a null id."""
    out = [(i, t, None if i % 7 == 0 else f"s{i % 3}", 1, 2, "r", "f", 3, "k") for i, t in enumerate(_texts())]
    return [*out, out[2], (None, "no id at all", "s1", 1, 2, "r", "f", 3, "k")]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, DDL).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DDL)


def _best_fit_decreasing(lengths, capacity):
    rooms = []
    for n in sorted(lengths, reverse=True):
        fits = [i for i, r in enumerate(rooms) if r >= n]
        i = min(fits, key=lambda i: rooms[i]) if fits else len(rooms)
        rooms[i : i + 1] = [(rooms[i] if fits else capacity) - n]
    return sorted(rooms)


def test_planned_places_are_those_of_best_fit_decreasing():
    rng = random.Random(1)
    for capacity in (1, 7, 16, 50):
        for _ in range(30):
            lengths = [rng.randint(1, capacity) for _ in range(rng.randint(0, 120))]
            filled = defaultdict(int)
            for length, _, pieces, fit, first, offset in plan_places(Counter(lengths), capacity):
                for k in range(pieces):
                    assert filled[first + k // fit] == offset + k % fit * length
                    filled[first + k // fit] += length
            assert sorted(capacity - x for x in filled.values()) == _best_fit_decreasing(lengths, capacity)


def test_packed_pieces_hold_every_token_once(documents, rows, empty):
    packed = [r.asDict() for r in pack_documents(documents, capacity=64).collect()]
    places = defaultdict(list)
    for p in packed:
        places[p["sequence_id"]].append((p["offset"], p["length"]))
    for own in places.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= 64
    reference = Tokenizer.from_file(default_vocabulary())
    expected = Counter()
    for doc_id, text, *_ in rows:
        ids = [*reference.encode(text or "", add_special_tokens=False).ids, 2]
        first = len(ids) % 64 or min(64, len(ids))
        cuts = [0, *range(first, len(ids) + 1, 64)]
        for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
            expected[doc_id, k, a, b - a, zlib.crc32(np.array(ids[a:b], dtype="<u4").tobytes())] += 1
    assert Counter((p["doc_id"], p["piece"], p["start"], p["length"], p["ids_crc32"]) for p in packed) == expected
    assert pack_documents(empty).count() == 0


def test_fast_encoder_agrees_with_the_vocabulary_file():
    path = default_vocabulary()
    reference, fast = Tokenizer.from_file(path), TextEncoder(path)
    for text in ["", " ", "a<|endoftext|>b", "\x00\x01 é 　 \n\n  x", "🙂🙂 don't '", "9" * 500, *(t or "" for t in _texts())]:
        assert fast.encode(text) == reference.encode(text, add_special_tokens=False).ids


def test_seats_go_to_the_highest_quotients():
    rng = random.Random(2)
    for _ in range(60):
        weights, seats = [rng.randint(0, 50) for _ in range(rng.randint(1, 8))], rng.randint(0, 90)
        given = [0] * len(weights)
        for _ in range(seats if any(weights) else 0):
            given[max(range(len(weights)), key=lambda i: (weights[i] / (2 * given[i] + 1), -i))] += 1
        assert apportion(weights, seats) == given
    assert source_targets([100, 10, 10], [1, 5, 2], 120, 3) == [60, 30, 30]


def test_mix_meets_its_targets_and_its_texts(documents, rows, empty):
    plan = plan_mix(documents, block_words=8).collect()
    assert sorted(map(str, plan)) == sorted(map(str, plan_mix(documents.repartition(5), block_words=8).collect()))
    assert sum(r["size"] for r in plan) == sum(len(WORD.findall(r[1] or "")) for r in rows)
    by_source = defaultdict(int)
    for r in plan:
        assert r["taken"] <= 3 * r["size"]
        by_source[r["source"], r["target"]] += r["taken"]
    assert all(abs(taken - target) <= 16 for (_, target), taken in by_source.items())
    mixed = mix_documents(documents, block_words=8)
    assert mixed.columns == documents.columns
    words = Counter()
    for r in mixed.collect():
        words[r["source"]] += len(WORD.findall(r["text"]))
    assert words == Counter({source: taken for (source, _), taken in by_source.items()})
    assert mix_documents(empty).count() == 0


def test_a_mix_of_many_shards_meets_its_targets(spark):
    rng = random.Random(5)
    texts = [(i, "w " * rng.choice([0, 1, 30, 31, 400]), "large" if i % 3 else rng.choice(["small", None])) for i in range(600)]
    documents = spark.createDataFrame(texts, "doc_id long, text string, source string")
    plan = plan_mix(documents, block_words=8, shard_documents=20).collect()
    assert len(plan) == 600 and all(r["taken"] <= 3 * r["size"] for r in plan)
    taken, size = Counter(), Counter()
    for r in plan:
        taken[r["source"], r["target"]] += r["taken"]
        size[r["source"]] += r["size"]
    wanted = source_targets([size["large"], size["small"], size[None]], [5, 2, 1], sum(size.values()), 3)
    assert {source: target for source, target in taken} == dict(zip(["large", "small", None], wanted))
    # Each of the 31 shards may miss up to one block.
    assert all(abs(words - target) <= 31 * 8 for (_, target), words in taken.items())


def _simhash(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicate_groups_are_those_of_all_pairs(documents, rows, empty):
    prints = [_simhash(r[1]) for r in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 2 and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    found = near_duplicate_groups(documents).collect()
    expected = Counter((r[0], p, least[g]) for r, p, g in zip(rows, prints, group))
    assert Counter((r["doc_id"], r["fingerprint"] % 2**64, r["component_id"]) for r in found) == expected
    left = drop_near_duplicates(documents)
    assert left.columns == documents.columns
    assert sorted(str(r["doc_id"]) for r in left.collect()) == sorted(str(least[g]) for g in set(group))
    assert near_duplicate_groups(empty).count() == 0


def test_crowded_table_entries_lose_no_link(spark):
    rng = random.Random(4)
    start = rng.getrandbits(63)
    values = {start} | {start ^ (1 << rng.randrange(63)) ^ (1 << rng.randrange(63)) ^ (rng.randrange(2) << rng.randrange(63)) for _ in range(150)}
    values |= {rng.getrandbits(63) for _ in range(50)}
    prints = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    for bits in (1, 2):
        roots = {v: v for v in values}
        for a in values:
            for b in values:
                if (a ^ b).bit_count() <= bits and roots[a] != roots[b]:
                    old, new = max(roots[a], roots[b]), min(roots[a], roots[b])
                    roots = {k: new if r == old else r for k, r in roots.items()}
        linked = {k: r for k, r in roots.items() if sum(x == r for x in roots.values()) > 1}
        for crowded in (4, 10_000):
            found = connected_components(fingerprint_links(prints, bits, crowded))
            assert {r["node"]: r["root"] for r in found.collect()} == linked


def _plain_sketch(text):
    """The kept shingle hashes, computed one by one."""
    data, full = text.encode(), 2**64 - 1
    if 0 < len(data) < 32:
        data = bytes(15) + data + bytes(15)

    def mixed(x):
        x = x * 0x9E3779B97F4A7C15 & full
        x = (x ^ x >> 32) * 0xFF51AFD7ED558CCD & full
        return x ^ x >> 29

    halves = [int.from_bytes(data[i : i + 8], "little") for i in range(len(data) - 7)]
    hashes = {mixed(mixed(a) ^ b) >> 40 for a, b in zip(halves, halves[8:])}
    return {h for h in hashes if h < 2**22}


def _plain_likeness(a, b):
    return float(not a and not b) if not a or not b else len(a & b) / min(len(a), len(b))


def test_edited_texts_are_compared_in_order(documents, rows, empty):
    order = sorted((r for r in rows if r[0] not in (None, 2)), key=lambda r: -r[0])
    compared = compare_neighbours(documents, bucket_rows=4).collect()
    found = {r["doc_id"]: r for r in compared}
    assert len(compared) == len(rows)
    for own, following in zip(order, order[1:]):
        if own[0] == 3:  # followed by the repeated row
            continue
        text, after = own[1] or "", following[1] or ""
        third = len(text) // 3
        changed, r = text[: len(text) - third] + after[:third], found[own[0]]
        one, edit, other = map(_plain_sketch, (text, changed, after))
        assert (r["n_chars"], r["edited_sha256"]) == (len(text), hashlib.sha256(changed.encode()).hexdigest())
        assert (set(from_text(r["fingerprint"])), set(from_text(r["edited_fingerprint"]))) == (one, edit)
        assert (r["near_edited"], r["near_next"]) == (_plain_likeness(one, edit), _plain_likeness(one, other))
    first, last = found[order[0][0]], found[None]
    ending = "no id at all"
    assert last["edited_sha256"] == hashlib.sha256((ending[:8] + (order[0][1] or "")[:4]).encode()).hexdigest()
    assert last["near_next"] == _plain_likeness(_plain_sketch(ending), set(from_text(first["fingerprint"])))
    assert compare_neighbours(empty).count() == 0


def test_parts_are_found_in_longer_texts(spark):
    rng = random.Random(5)
    wholes = ["".join(rng.choices("abcdefghij ", k=600)) for _ in range(200)]
    parts = [whole[200 : 300 + i % 60] for i, whole in enumerate(wholes)]
    for part, whole in zip(parts, wholes):
        assert set(sketch(part)) <= set(sketch(whole))
    texts = [text for pair in zip(wholes, parts) for text in pair]  # by falling id, each part is followed by its whole
    found = compare_neighbours(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [r["near_next"] for r in found if r["doc_id"] % 2] == [1.0] * len(parts)


def test_fingerprints_hold_any_hashes():
    rng = random.Random(6)
    for hashes in ([], [0], [2**22 - 1], [0, 1, 127, 128, 2**21, 2**24 - 1], sorted(rng.sample(range(2**22), 5000))):
        assert from_text(as_text(np.array(hashes, dtype=np.uint32))).tolist() == hashes


def test_model_scores_equal_a_plain_count(documents, rows, empty):
    held = F.coalesce(F.col("doc_id") % 5 == 1, F.lit(False))
    streams = [([w.lower() for w in WORD.findall(r[1] or "")] + ["</s>"], r[0] is not None and r[0] % 5 == 1, r[0]) for r in rows]
    seen = Counter()
    for s, out, _ in streams:
        for n in range(1, 4) if not out else ():
            seen.update(g for g in zip(*(["<s>", *s][i:] for i in range(n))) if g != ("<s>",))
    seen["<s>",] = sum(not out for _, out, _ in streams)
    words = {g: n for g, n in seen.items() if len(g) == 1 and g != ("<s>",)}

    def probability(context, word):
        """Walks failure arcs from the longest context that was seen."""
        if not context:
            return (words.get((word,), 0) + 0.5) / (sum(words.values()) + 0.5 * (len(words) + 1))
        shorter, weight = probability(context[1:], word), {1: 200, 2: 5}[len(context)]
        return (seen[*context, word] + weight * shorter) / (seen[context] + weight) if seen[context] else shorter

    expected = []
    for stream, _, doc_id in streams:
        base = sum(math.log10(probability((), w)) for w in stream)
        text = ["<s>", *stream]
        score = sum(math.log10(probability(tuple(text[max(0, i - 2) : i]), w)) for i, w in enumerate(text) if i)
        expected.append((str(doc_id), len(stream), round(base, 4), round(score, 4)))
    found = score_documents(documents, held, block_bytes=5000, bucket_keys=500).collect()
    assert sorted((str(r["doc_id"]), r["n_tokens"], round(r["base_score"], 4), round(r["score"], 4)) for r in found) == sorted(expected)
    assert score_documents(empty, held).count() == 0


def test_quality_measures_equal_a_plain_count(spark, documents, rows, empty):
    labels = spark.createDataFrame([(i, 1) for i in range(20)], "doc_id long, quality int")
    found = {r["row"]["doc_id"]: r for r in judge_quality(documents, labels).collect()}
    for doc_id, text, *_ in rows:
        words = WORD.findall(text or "")
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        times = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(8)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        r = found[doc_id]
        assert (r["n_words"], r["word_chars"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated)
        )
        assert r["n_symbols"] == sum(c in "#*$%&|<>" for c in text or "")
    assert keep_good(documents, labels).columns == documents.columns
    assert keep_good(empty, labels).count() == 0


def test_shards_are_even_and_numbered_without_gaps(spark, documents, tmp_path, empty):
    found = sharding.shard_documents(documents, 4, str(tmp_path / "map")).collect()
    assert len(found) == documents.count()
    shards = defaultdict(list)
    for r in found:
        shards[r["shard"]].append(r["slot"])
        assert r["next_shard"] in (r["shard"], 4)
    assert all(sorted(s) == list(range(len(s))) for s in shards.values())
    cells = [{"virtual_slot": i, "part": p, "bytes": 10_000 if i == 0 else 10, "records": 1} for i in range(2000) for p in range(4)]
    held = Counter()
    for c in sharding.new_slot_map(cells, 8):
        held[c["shard"]] += c["bytes"]
    assert max(held.values()) - min(held.values()) <= 40
    assert sharding.shard_documents(empty, 4, str(tmp_path / "none")).count() == 0


def test_one_common_text_spreads_over_many_shards(spark, tmp_path):
    texts = [(i, "the same text" if i % 3 == 0 else f"text {i:08d}") for i in range(30_000)]
    found = sharding.shard_documents(spark.createDataFrame(texts, "doc_id long, text string"), 100, str(tmp_path / "map"))
    held = [r["bytes"] for r in found.groupBy("shard").agg(F.sum("size").alias("bytes")).collect()]
    assert len(held) == 100 and max(held) < 1.1 * sum(held) / 100


def test_documents_run_across_blocks_of_token_files(spark, tmp_path):
    files = {"a": [5, 6, 0, 0, 7, 8, 9, 10, 11, 12, 0], "b": [3, 0, 4], "c": [], "d": [1] * 9}
    for name, ids in files.items():
        (tmp_path / name).write_bytes(np.array(ids, dtype="<u2").tobytes())
    found = count_document_tokens(spark, str(tmp_path), end_id=0, block_tokens=3).collect()
    rows = sorted((os.path.basename(r["file"]), r["document"], r["start"], r["tokens"]) for r in found)
    assert rows == [("a", 0, 0, 2), ("a", 1, 3, 0), ("a", 2, 4, 6), ("b", 0, 0, 1), ("b", 1, 2, 1), ("d", 0, 0, 9)]
    (tmp_path / "none").mkdir()
    assert count_document_tokens(spark, str(tmp_path / "none")).count() == 0

    # Random ids against a plain split, in blocks that hold many ends or none.
    rng = np.random.default_rng(4)
    ids = np.where(rng.random(5000) < np.repeat([0.5, 0.001], 2500), 0, 7)
    (tmp_path / "none" / "e").write_bytes(ids.astype("<u2").tobytes())
    found = count_document_tokens(spark, str(tmp_path / "none"), end_id=0, block_tokens=64).orderBy("document").collect()
    plain = "".join("x" if i else "." for i in ids).split(".")
    plain = plain if plain[-1] else plain[:-1]
    assert [(r["document"], r["tokens"]) for r in found] == list(enumerate(map(len, plain)))
    assert [r["start"] for r in found] == [sum(map(len, plain[:i])) + i for i in range(len(plain))]


def test_license_notices_are_found_with_their_place(spark, empty):
    texts = ["one two Released under the MIT License. three", "Licensed under the new Apache License, Version 2.0", "license of a kind", None, ""]
    found = scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["license"], r["start"], r["end"], r["matched"]) for r in found) == [(0, "MIT", 2, 7, 5), (1, "Apache-2.0", 0, 8, 7)]
    assert scan_licenses(empty).count() == 0


MIT_TEXT = """The MIT License. Copyright (c) 2001 Nobody. Permission is hereby granted, free of charge, to any person obtaining a copy of
this software and associated documentation files (the “Software”), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission
notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED “AS IS”, WITHOUT WARRANTY OF
ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN
ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE."""
GNU_HEADER = """/* This {} is free software; you can redistribute it and/or
 * modify it under the terms of the GNU {} as
 * published by the Free Software Foundation; either version {} of
 * the License, or (at your option) any later version. */"""


def test_licenses_are_told_apart_in_whole_texts_headers_and_lines(spark):
    # Made-up documents around the wording of real licenses.
    cases = [
        (MIT_TEXT, {"MIT"}),
        (GNU_HEADER.format("program", "General Public License", "2"), {"GPL-2.0"}),
        (GNU_HEADER.format("library", "Lesser General Public License", "2.1"), {"LGPL-2.1"}),
        (GNU_HEADER.format("program", "Affero General Public License", "3"), {"AGPL-3.0"}),
        ("Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided "
         "that the above copyright notice and this permission notice appear in all copies. The software is provided \"as is\" and the "
         "author disclaims all warranties with regard to this software including all implied warranties of merchantability and fitness. "
         "In no event shall the author be liable for any special, direct, indirect, or consequential damages or any damages whatsoever "
         "resulting from loss of use, data or profits, whether in an action of contract, negligence or other tortious action, arising "
         "out of or in connection with the use or performance of this software.", {"ISC"}),
        ("Released under the 3-clause BSD license.", {"BSD-3-Clause"}),
        ("This work is licensed under a Creative Commons Attribution 4.0 International License.", {"CC-BY-4.0"}),
        ("Licensed under the Apache License, Version 2.0 or the MIT license at your option.", {"Apache-2.0", "MIT"}),
        ("// SPDX-License-Identifier: MPL-2.0", {"MPL-2.0"}),
        ("# License: MIT", {"MIT"}),
        ("License: GPLv3", {"GPL-3.0"}),
        ("It is licensed under GPL version 3.", {"GPL-3.0"}),
        ("Distributed under the MIT/X11 license.", {"MIT"}),
        ("Released under the GNU GPL v2.", {"GPL-2.0"}),
        ("SPDX-License-Identifier: MIT OR Apache-2.0", {"MIT", "Apache-2.0"}),
        ("SPDX-License-Identifier: ISC\n" * 5000, {"ISC"}),
        ("Released under the Unheard-of License.", set()),
    ]
    texts = [(i, f"some words before\n{text}\nand after it") for i, (text, _) in enumerate(cases)]
    found = scan_licenses(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert [{r["license"] for r in found if r["doc_id"] == i} for i in range(len(cases))] == [wanted for _, wanted in cases]
    whole = next(r for r in found if r["doc_id"] == 0)
    assert (whole["start"], whole["end"]) == (4, 3 + len(MIT_TEXT.split())) and whole["coverage"] > 0.98


def test_unseen_misspellings_count_as_toxic():
    """The insults are made up for the test."""
    rng = random.Random(6)
    plain = [f"{a}{b}" for a in ("ta", "re", "mo", "lin", "su") for b in ("ner", "vol", "dis", "kat", "pem")]
    texts, labels = [], []
    for i in range(300):
        words = rng.choices(plain, k=rng.randint(5, 80))
        if i % 3 == 0:
            words[rng.randrange(len(words))] = "grobzwack" + rng.choice(["", "s", "er", "ig"])
        texts.append(" ".join(words))
        labels.append(i % 3 == 0)
    model = train_model(texts, np.array(labels))
    table = model.logits()
    assert score_text(" ".join(plain * 3 + ["grobzwacko"]), table, model.bias) > 0.5
    assert all(score_text(t, table, model.bias) < 0.3 for t in (" ".join(plain * 3), "", None))


def test_learning_toxicity_takes_little_memory_beside_its_texts():
    """The texts and the insult are made up for the test."""
    rng = random.Random(8)
    plain = ["".join(rng.choices("abcdefghij", k=rng.randint(3, 8))) for _ in range(2000)]
    texts = [" ".join(rng.choices(plain, k=400) + ["grobzwack"] * (i % 3 == 0)) for i in range(600)]
    tracemalloc.start()
    try:
        train_model(texts, np.array([i % 3 == 0 for i in range(600)]), rounds=1, steps=1)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 70e6
