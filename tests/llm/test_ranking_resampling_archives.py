"""Ranked search, importance resampling and WARC archives against plain Python on small made-up rows."""

import base64
import gzip
import hashlib
import math
import os
import random
import re
import tempfile
import zlib
from collections import Counter

import pyarrow.fs
import pytest
from pyspark.sql import functions as F

from chainsift.llm.radix import radix_ordered
from chainsift.llm.ranking import search_documents
from chainsift.llm.resampling import resample
from chainsift.llm.warc import EMPTY_MEMBER, Archive, page_record, read_archives, write_archives

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DDL = "doc_id long, text string, score long, rank int, query int, place long, item_id string"


def _terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts with odd ones: null, empty, no terms, very long, equal to others, beyond ASCII."""
    rng = random.Random(11)
    words = [f"w{i}" for i in range(120)] + ["Été", "ñu", "THE", "the"]
    out = [" ".join(rng.choices(words, k=rng.randint(1, 90))) for _ in range(150)]
    return [*out, None, "", " .,;!", "the " * 30_000, out[3], out[3], "w1-w2/w3\x00w4  　 İ"]


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i * 7 - 300, t, 1, 2, 3, 4, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[5], (None, texts[3], 1, 2, 3, 4, "x"), (None, "w5 w6", 1, 2, 3, 4, "x")], DDL).repartition(5)


@pytest.fixture(scope="module")
def queries(spark, texts):
    rows = [(i, texts[i][:100]) for i in range(12)] + [(12, None), (13, "unseen words only"), (14, "w7 w7 w7 zz"), (14, "w8"), (None, "the")]
    return spark.createDataFrame([(*r, 5, "y") for r in rows], "item_id long, text string, doc_id long, score string")


def _ranked(documents, queries, k):
    docs = [(r["doc_id"], Counter(_terms(r["text"]))) for r in documents]
    docs = [(i, c) for i, c in docs if c]
    n, length = len(docs), sum(c.total() for _, c in docs)
    df = Counter(t for _, c in docs for t in c)
    out = Counter()
    for q in queries:
        found = []
        for i, c in docs:
            m = 75 + 25 * c.total() * n // length
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in _terms(q["text"]))
            if score > 0:
                found.append((-score, i is None, i))
        for rank, (score, _, i) in enumerate(sorted(found, key=lambda x: (x[0], x[1], x[2] or 0))[:k], 1):
            out[q["item_id"], rank, i, -score] += 1
    return out


@pytest.mark.parametrize("k, width, block", [(20, 1024, 4 << 20), (3, 8, 400), (500, 64, 4 << 20)])
def test_search_finds_what_scoring_every_document_finds(documents, queries, k, width, block):
    found = search_documents(documents, queries, k, width, block)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert Counter(map(tuple, found.collect())) == _ranked(documents.collect(), queries.collect(), k)


def test_search_without_documents_or_queries_finds_nothing(documents, queries):
    assert search_documents(documents.limit(0), queries).count() == 0
    assert search_documents(documents, queries.limit(0)).count() == 0


def _resampled(documents, target, percent, least, buckets, seed):
    def features(text):
        words = _terms(text)
        return [zlib.crc32(f.encode()) % buckets for f in [*words, *(" ".join(p) for p in zip(words, words[1:]))]]

    s, t = (Counter(b for r in rows for b in features(r["text"])) for rows in (documents, target))
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets)))) for b in range(buckets)}
    out, able = [], []
    for r in documents:
        f = features(r["text"])
        weight = sum(gain[b] for b in f) // len(f) if f else 0
        h = int(hashlib.sha256(f"{seed}:{'' if r['doc_id'] is None else r['doc_id']}".encode()).hexdigest()[:8], 16)
        row = (r["doc_id"], len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))))
        (able if len(_terms(r["text"])) >= least else out).append(row)
    able.sort(key=lambda r: (-r[3], r[0] is None, r[0]))
    drawn = len(able) * percent // 100
    return Counter([(*r, None) for r in out] + [(*r, i + 1 if i < drawn else None) for i, r in enumerate(able)])


@pytest.mark.parametrize("percent, least, buckets", [(25, 20, 10_000), (100, 0, 50)])
def test_resampling_draws_the_highest_scores(documents, queries, percent, least, buckets):
    drawn = resample(documents, queries, percent, least, buckets)
    assert drawn.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert Counter(map(tuple, drawn.collect())) == _resampled(documents.collect(), queries.collect(), percent, least, buckets, 7)


def test_resampling_of_nothing_or_towards_nothing(documents):
    assert resample(documents.limit(0), documents).count() == 0
    assert resample(documents, documents.limit(0)).where("rank is not null").count() == documents.where(F.size(F.split("text", " ")) >= 20).count() // 4


def test_radix_sort_orders_signed_keys_and_keeps_ties_in_order(spark):
    rng = random.Random(4)
    rows = [(rng.choice([-(2**63), -5, -1, 0, 3, 2**40, 2**63 - 1]), rng.randint(-3, 3), i) for i in range(700)]
    table = spark.createDataFrame(rows, "a long, b long, i long").coalesce(1)
    placed = radix_ordered(table, [F.col("a"), F.col("b")], digit_bits=16, block_rows=50).orderBy("place").collect()
    assert [r["place"] for r in placed] == list(range(700))
    assert [(r["a"], r["b"], r["i"]) for r in placed] == sorted(rows, key=lambda r: r[:2])
    alike = radix_ordered(table, [F.lit(5).cast("long")], block_rows=50).orderBy("place").collect()
    assert [(r["place"], r["i"]) for r in alike] == [(i, i) for i in range(700)]
    assert radix_ordered(table.limit(0), [F.col("a")]).count() == 0


def _sha1(data):
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


@pytest.fixture(scope="module")
def pages(spark):
    """Made-up pages: equal, empty and null ones, a very long one, one that holds a record, and a repeated row."""
    inner = "WARC/1.0\r\nContent-Length: 1\r\n\r\nx\r\n\r\n"
    html = ["<p>a</p>", "<p>b</p>", "<p>a</p>", "", None, "<p>a</p>", "é" * 400_000, inner, "<p>b</p>", "a\r\n\r\nb\x00"]
    rows = [(i, f"http://example.org/{i} ü\r\nx", h, "z") for i, h in enumerate(html)]
    return spark.createDataFrame([*rows, rows[9], (None, None, "<p>a</p>", "z"), (None, None, "alone", "z")], "page_id long, url string, html string, payload string")


def test_archives_hold_every_page_and_refer_to_the_first_of_equal_ones(spark, pages):
    folder = tempfile.mkdtemp() + "/warc"
    write_archives(pages.repartition(3), folder)
    found = read_archives(spark, folder).collect()
    assert not [r for r in found if r["damage"]]
    def urn(i):
        return f"<urn:page:{'' if i is None else i}>"

    first = {}
    for r in pages.collect():
        if r["page_id"] is not None:
            first[r["html"] or ""] = min(r["page_id"], first.get(r["html"] or "", r["page_id"]))
    expected = Counter()
    for r in pages.collect():
        data = (r["html"] or "").encode()
        refers = first.get(r["html"] or "")
        again = refers is not None and refers != r["page_id"]
        expected[urn(r["page_id"]), "revisit" if again else "response", urn(refers) if again else None, len(data), _sha1(data), b"" if again else data] += 1
    keys = ["record_id", "record_type", "refers_to", "payload_bytes", "payload_digest"]
    assert Counter((*(r[k] for k in keys), bytes(r["payload"])) for r in found) == expected
    for name in os.listdir(folder):
        if name.startswith("part-"):
            with gzip.open(f"{folder}/{name}") as f:
                assert f.read()[:5] in (b"", b"WARC/")
    write_archives(pages.limit(0), folder + "-none")
    assert read_archives(spark, folder + "-none").count() == 0


@pytest.mark.parametrize("compressed", [True, False])
def test_records_after_damage_are_found_and_the_gap_is_reported(spark, compressed):
    """The archive is made up and damaged on purpose: a changed byte, lost bytes, foreign bytes and a cut end."""
    folder = tempfile.mkdtemp()
    records = [page_record(i, "http://example.org", f"page {i} ".encode() * 200, None, "2024-01-01T00:00:00Z") for i in range(8)]
    parts = [gzip.compress(r, mtime=0) for r in records] if compressed else list(records)
    whole = [bytearray(p) for p in parts]
    whole[1][len(whole[1]) // 2] ^= 0x55
    del whole[3][-60:-40]
    whole[5] = bytearray(b"not a record" * 30_000) + whole[5]
    del whole[7][-15:]
    with open(f"{folder}/a.warc", "wb") as f:
        f.write(b"".join(whole))
    found = sorted(read_archives(spark, folder).collect(), key=lambda r: r["start"])
    assert [r["record_id"] for r in found if not r["damage"]] == [f"<urn:page:{i}>" for i in (0, 2, 4, 5, 6)]
    gaps = [(r["start"], r["end"]) for r in found if r["damage"]]
    starts = [sum(map(len, whole[:i])) for i in range(9)]
    assert gaps == [(starts[1], starts[2]), (starts[3], starts[4]), (starts[5], starts[6] - len(parts[5])), (starts[7], starts[8])]
    assert all(a["end"] == b["start"] for a, b in zip(found, found[1:])) and found[-1]["end"] == starts[8]


def test_a_member_of_nothing_is_no_gap():
    path = tempfile.mkdtemp() + "/a.warc"
    with open(path, "wb") as f:
        f.write(EMPTY_MEMBER * 3)
    with pyarrow.fs.LocalFileSystem().open_input_file(path) as f:
        assert list(Archive(f).salvage()) == []
