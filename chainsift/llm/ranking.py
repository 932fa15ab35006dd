"""Ranked lexical search: the highest-scoring documents for each of many queries, exactly.

A document's sketch holds, per hashed coordinate, the greatest impact of any term that falls there.
Looking up a query's terms in a sketch therefore never gives less than the document's score, and
documents need an exact score only while that bound reaches the worst result found so far.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainsift.llm.storage import stored
from chainsift.llm.terms import terms, text_runs
from chainsift.session import ship_package

#: Stands for a missing document id, so that it comes last among equal scores.
NO_ID = 2**63 - 1
FOUND = "query int, doc_id long, score long"
#: Keys of the two corpus totals among the counts of query terms.
DOCUMENTS, LENGTH = -1, -2


class Impacts:
    """What a term adds to a document's score before its weight: more for repeats, less in long documents."""

    def __init__(self, documents: int, length: int):
        self.documents, self.length = documents, length

    def __call__(self, repeats: np.ndarray, n_terms: np.ndarray) -> np.ndarray:
        slack = 75 + 25 * n_terms * self.documents // self.length
        return 1_000_000_000 * repeats // (1000 * repeats + 12 * slack)


class QueryBlock:
    """Some queries with the vocabulary they share."""

    def __init__(self, texts: list[bytes | None]):
        counted = [Counter(terms(t)) for t in texts]
        self.vocabulary = {t: i for i, t in enumerate(sorted(set().union(*counted)))}
        self.terms = [np.array([self.vocabulary[t] for t in c], dtype=np.int64) for c in counted]
        self.repeats = [np.fromiter(c.values(), dtype=np.int64, count=len(c)) for c in counted]

    def weigh(self, counts: dict[int, int]) -> None:
        """Sets each term's weight from the number of documents that hold it; unseen terms can't add anything."""
        n = counts.get(DOCUMENTS, 0)
        held = [counts.get(i, 0) for i in range(len(self.vocabulary))]
        weights = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) if df else 0 for df in held], dtype=np.int64)
        self.weights = [r * weights[t] for t, r in zip(self.terms, self.repeats)]

    def lookup(self, width: int) -> np.ndarray:
        """A matrix that turns sketches into upper bounds of all queries' scores."""
        places = np.fromiter(map(crc32, self.vocabulary), dtype=np.int64, count=len(self.vocabulary)) % width
        out = np.zeros((width, len(self.terms)))
        for q, (t, w) in enumerate(zip(self.terms, self.weights)):
            np.add.at(out[:, q], places[t], w)
        return out


class Postings:
    """The sketches of a run of documents and their impacts for the query vocabulary."""

    def __init__(self, texts: list[bytes | None], vocabulary: dict[bytes, int], impacts: Impacts, width: int):
        counted = [Counter(terms(t)) for t in texts]
        sizes = np.array([len(c) for c in counted])
        total = int(sizes.sum())
        lengths = np.array([c.total() for c in counted], dtype=np.int64)
        rows = np.repeat(np.arange(len(texts)), sizes)
        repeats = np.fromiter((n for c in counted for n in c.values()), dtype=np.int64, count=total)
        places = np.fromiter((h for c in counted for h in map(crc32, c)), dtype=np.int64, count=total) % width
        known = np.fromiter((i for c in counted for i in map(vocabulary.get, c, repeat(-1))), dtype=np.int64, count=total)
        values = impacts(repeats, lengths[rows])
        self.sketches = np.zeros((len(texts), width))
        np.maximum.at(self.sketches.reshape(-1), rows * width + places, values)
        self.stride = len(vocabulary) + 1
        keys = rows * self.stride + known
        order = np.argsort(np.where(known < 0, -1, keys), kind="stable")[int((known < 0).sum()) :]
        self.keys, self.values = np.append(keys[order], np.iinfo(np.int64).max), np.append(values[order], 0)

    def scores(self, rows: np.ndarray, query_terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Exact scores of some documents for one query."""
        wanted = rows[:, None] * self.stride + query_terms[None, :]
        at = np.searchsorted(self.keys, wanted)
        return np.where(self.keys[at] == wanted, self.values[at], 0) @ weights


class Best:
    """The best documents seen so far for one query: higher scores first, then smaller ids."""

    def __init__(self, size: int):
        self.size = size
        self.scores = self.ids = np.empty(0, dtype=np.int64)

    def least(self) -> int:
        """The score that a further document has to reach."""
        return int(self.scores[-1]) if len(self.scores) == self.size else 1

    def offer(self, scores: np.ndarray, ids: np.ndarray) -> None:
        good = scores > 0
        scores, ids = np.append(self.scores, scores[good]), np.append(self.ids, ids[good])
        order = np.lexsort((ids, -scores))[: self.size]
        self.scores, self.ids = scores[order], ids[order]


def _count_terms(vocabulary: dict[bytes, int]):
    """Documents per query term, and the totals of documents and terms."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[int] = Counter()
        for batch in batches:
            for text in batch.column("text"):
                found = terms(text.as_py())
                if found:
                    seen[DOCUMENTS] += 1
                    seen[LENGTH] += len(found)
                    seen.update(map(vocabulary.__getitem__, vocabulary.keys() & set(found)))
        yield pa.RecordBatch.from_pydict({"term": pa.array(list(seen), pa.int64()), "n": pa.array(list(seen.values()), pa.int64())})

    return count


def _search(block: QueryBlock, impacts: Impacts, k: int, width: int, step: int = 64):
    lookup = block.lookup(width)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(k) for _ in block.terms]
        for run in text_runs(batches):
            postings = Postings(run.column("text").to_pylist(), block.vocabulary, impacts, width)
            ids = run.column("doc_id").fill_null(NO_ID).to_numpy()
            bounds = postings.sketches @ lookup
            for q, top in enumerate(best):
                rows = np.flatnonzero(bounds[:, q] >= top.least())
                rows = rows[np.argsort(-bounds[rows, q])]
                for begin in range(0, len(rows), step):
                    if bounds[rows[begin], q] < top.least():
                        break
                    near = rows[begin : begin + step]
                    top.offer(postings.scores(near, block.terms[q], block.weights[q]), ids[near])
        yield pa.RecordBatch.from_pydict(
            {
                "query": pa.array(np.repeat(np.arange(len(best)), [len(b.ids) for b in best]), pa.int32()),
                "doc_id": pa.array(np.concatenate([b.ids for b in best]), pa.int64()),
                "score": pa.array(np.concatenate([b.scores for b in best]), pa.int64()),
            }
        )

    return search


def _top(found: DataFrame, k: int) -> DataFrame:
    """The best ``k`` per query with their rank, first within 64 hashed parts so that no task sorts all of a query's."""
    order = [F.desc("score"), F.asc("doc_id")]
    part = F.pmod(F.xxhash64("doc_id"), F.lit(64))
    parts = found.withColumn("part", part).withColumn("rank", F.row_number().over(Window.partitionBy("query", "part").orderBy(*order)))
    return parts.where(F.col("rank") <= k).withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(*order))).where(F.col("rank") <= k)


def search_documents(documents: DataFrame, queries: DataFrame, k: int = 20, width: int = 1024, block_bytes: int = 4 << 20) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``k`` highest-scoring ``documents`` for each row of ``queries``.

    ``queries`` has ``item_id, text`` and ``documents`` has ``doc_id, text``; further columns are ignored.
    Terms are runs of letters and digits, A-Z as a-z.  A rare term weighs more, repeats add less and
    less, and long documents count their terms for less.  Equal scores stand by rising ``doc_id``,
    missing ids last.  Null and empty texts have no terms: such documents are never found and such
    queries find nothing.  Repeated documents take a rank each, and each repeated query has its own
    results.  Without documents or queries there are no rows.

    Queries are taken in blocks of about ``block_bytes``, each with two passes over the documents:
    one counts the documents that hold each query term, one searches.  Every task keeps only its own
    best ``k``, so what is shuffled doesn't depend on how many documents match.
    """
    spark = documents.sparkSession
    ship_package(spark)
    asked = queries.select("item_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    blocks = (asked.agg(F.sum(F.length("text"))).first()[0] or 0) // block_bytes + 1
    ids = asked.schema["item_id"].dataType.simpleString()
    out = spark.createDataFrame([], f"item_id {ids}, rank int, doc_id long, score long")
    for number in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == number).collect()
        block = QueryBlock([bytes(r["text"]) for r in rows])
        counted = texts.select("text").mapInArrow(_count_terms(block.vocabulary), "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
        counts = {r["term"]: r["n"] for r in counted.collect()}
        if not rows or not counts.get(LENGTH):
            continue
        block.weigh(counts)
        found = texts.mapInArrow(_search(block, Impacts(counts[DOCUMENTS], counts[LENGTH]), k, width), FOUND)
        names = spark.createDataFrame([(i, r["item_id"]) for i, r in enumerate(rows)], f"query int, item_id {ids}")
        best = _top(found, k).join(F.broadcast(names), "query").select(
            "item_id", "rank", F.when(F.col("doc_id") != NO_ID, F.col("doc_id")).alias("doc_id"), "score"
        )
        out = out.unionByName(stored(best, "search-results") if blocks > 1 else best)
    return out
