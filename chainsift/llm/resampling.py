"""Importance resampling: draws the documents whose words look most like a target's."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainsift.llm.radix import radix_ordered
from chainsift.llm.storage import stored
from chainsift.llm.terms import terms
from chainsift.session import ship_package

SCORED = "doc_id long, n_words long, n_features long, weight long, score long"


def feature_buckets(words: list[bytes], buckets: int) -> np.ndarray:
    """The hash buckets of all words and of all pairs of neighbours, which are joined by a space."""
    single = list(map(crc32, words))
    # A checksum goes on from where another ended, so pairs are never put together.
    pairs = map(crc32, words[1:], map(crc32, repeat(b" "), single))
    return np.fromiter([*single, *pairs], dtype=np.int64, count=max(0, 2 * len(words) - 1)) % buckets


def bucket_counts(texts: DataFrame, buckets: int) -> np.ndarray:
    """How many features of a ``text`` column fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for text in batch.column("text"):
                seen += np.bincount(feature_buckets(terms(text.as_py()), buckets), minlength=buckets)
        held = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(seen[held])], ["bucket", "n"])

    binary = texts.select(F.col("text").cast("binary").alias("text"))
    out = np.zeros(buckets, dtype=np.int64)
    for row in binary.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row["bucket"]] = row["n"]
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket a thousand times the logarithm of how much likelier it is in the target, smoothed by one and floored."""
    s, t = int(corpus.sum()) + len(corpus), int(target.sum()) + len(target)
    return np.array([math.floor(1000 * math.log((int(b) + 1) * s / ((int(a) + 1) * t))) for a, b in zip(corpus, target)], dtype=np.int64)


def lot(seed: int, doc_id: int | None) -> int:
    """A document's Gumbel-distributed lot in thousandths.  Adding it to log-weights and taking the highest draws by weight."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return math.floor(-1000 * math.log(-math.log((int(digest[:8], 16) + 0.5) / 2**32)))


def resample(documents: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, buckets: int = 10_000, seed: int = 7) -> DataFrame:
    """``(doc_id, n_features, weight, score, rank)`` of every document; ``rank`` numbers the drawn ones from 1.

    Features are words (runs of letters and digits, A-Z as a-z) and pairs of neighbours, hashed into
    ``buckets``.  A document's weight is the mean gain of its features, and its score the weight plus
    a lot that depends on ``seed`` and ``doc_id`` alone.  Of the documents with ``least_words`` words
    or more, the ``percent`` with the highest scores are drawn without replacement, equal scores by
    rising ``doc_id`` with missing ids last; ranks follow that order.  Null and empty texts have no
    features and weigh 0.  Repeated rows count and are drawn one by one.  An empty ``documents``
    gives no rows; an empty ``target`` prefers documents of rare features.  Other columns are ignored.

    Only ``buckets`` sums reach the driver.  The order comes from a radix sort, whose passes move
    one short row a document.
    """
    ship_package(documents.sparkSession)
    gains = bucket_gains(bucket_counts(documents, buckets), bucket_counts(target, buckets))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                words = terms(text.as_py())
                found = gains[feature_buckets(words, buckets)]
                weight = int(found.sum()) // max(1, len(found))
                rows.append((doc_id, len(words), len(found), weight, weight + lot(seed, doc_id)))
            names = [c.split()[0] for c in SCORED.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)] or [pa.array([], pa.int64())] * 5, names)

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    scored = stored(rows.mapInArrow(score, SCORED), "resampling-scores")
    able = F.col("n_words") >= least_words
    falling = F.bitwise_not(F.col("score"))
    ordered = radix_ordered(scored.where(able), [falling, F.coalesce("doc_id", F.lit(2**63 - 1))])
    drawn = scored.where(able).count() * percent // 100
    rank = F.when(F.col("place") < drawn, F.col("place") + 1)
    every = ordered.withColumn("rank", rank).unionByName(scored.where(~able), allowMissingColumns=True)
    return every.select("doc_id", "n_features", "weight", "score", "rank")
