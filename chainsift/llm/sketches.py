"""Document fingerprints: threshold-scaled sketches of text shingles."""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainsift.session import ship_package

SHINGLE_BYTES = 16
HASH_BITS = 24
FRACTION = 1 / 4

_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xFF51AFD7ED558CCD], dtype="<u8")


def _mixed(x: np.ndarray) -> np.ndarray:
    x = x * _MULTIPLIERS[0]
    x ^= x >> np.uint64(32)
    x *= _MULTIPLIERS[2]
    x ^= x >> np.uint64(29)
    return x


def sketch(text: str, fraction: float = FRACTION) -> np.ndarray:
    """The sorted distinct 24-bit hashes, below ``fraction`` of their range, of a text's 16-byte shingles.

    Nothing else is kept, so the sketch of several texts is the union of theirs, and a text's sketch
    holds that of every part of it.  A text of under two shingles also counts those that run over its
    ends, so that it has some; a sketch of few hashes is a rough measure all the same, and one text in
    a hundred of very few letters has none.  The empty text has none.
    """
    data = text.encode()
    if not data:
        return np.empty(0, dtype=np.uint32)
    if len(data) < 2 * SHINGLE_BYTES:
        data = bytes(SHINGLE_BYTES - 1) + data + bytes(SHINGLE_BYTES - 1)
    padded = np.frombuffer(data, dtype=np.uint8)
    words = np.ndarray((len(padded) - 7,), dtype="<u8", buffer=padded, strides=(1,))
    hashes = (_mixed(_mixed(words[:-8]) ^ words[8:]) >> np.uint64(64 - HASH_BITS)).astype(np.uint32)
    return np.unique(hashes[hashes < int(fraction * 2**HASH_BITS)])


def containment(a: np.ndarray, b: np.ndarray) -> float:
    """How much of the smaller sketch the larger one holds; two empty ones are alike."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    return len(np.intersect1d(a, b, assume_unique=True)) / min(len(a), len(b))


def as_text(hashes: np.ndarray) -> str:
    """A sketch as base64 text of the steps between its hashes, each in as few bytes as it needs.

    A byte holds seven bits, the lowest first, and its top bit says that more follow.
    """
    steps = np.diff(hashes.astype(np.int64), prepend=0)
    spread = (steps[:, None] >> np.arange(0, HASH_BITS, 7)) & 127
    used = np.maximum(1, sum(steps >> shift > 0 for shift in range(0, HASH_BITS, 7)))
    place = np.arange(spread.shape[1])
    more = place < used[:, None] - 1
    return base64.b64encode((spread | more << 7).astype(np.uint8)[place < used[:, None]].tobytes()).decode()


def from_text(fingerprint: str) -> np.ndarray:
    """The hashes that ``as_text`` wrote."""
    data = np.frombuffer(base64.b64decode(fingerprint), dtype=np.uint8).astype(np.int64)
    ends = np.flatnonzero(data < 128)
    begins = np.concatenate([[0], ends[:-1] + 1]) if len(ends) else ends
    place = np.arange(len(data)) - np.repeat(begins, ends - begins + 1)
    steps = np.add.reduceat((data & 127) << 7 * place, begins) if len(ends) else data
    return np.cumsum(steps).astype(np.uint32)


def edited(text: str, following: str) -> str:
    """``text`` with its last third replaced by as much of the start of ``following``."""
    third = len(text) // 3
    return text[: len(text) - third] + following[:third]


COMPARED = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
)


def compare_neighbours(documents: DataFrame, bucket_rows: int = 4096) -> DataFrame:
    """Each document's fingerprint beside those of its edited text and of the next document.

    Documents follow each other by falling ``doc_id``, nulls last, and the first follows the
    last; rows with one id stand by text hash.  Null text counts as empty.  An empty table gives no rows.

    Sorting the ids alone finds every ``bucket_rows``-th one, a power of two.  These cut the order
    into buckets that hold about as many rows at any table size.  The first document of each goes
    to the bucket before it as well, so the text is shuffled once and no task sees a whole order.
    """
    ship_package(documents.sparkSession)
    position = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("position")
    # The numbers begin anew at a multiple of 2^33 in each sorted part.
    numbered = documents.select(position).orderBy(F.desc("position")).select("position", F.monotonically_increasing_id().alias("n"))
    cuts = np.array(sorted({r[0] for r in numbered.where(F.col("n") % bucket_rows == 0).collect()}), dtype=np.int64)

    @F.pandas_udf("array<long>")
    def buckets(positions: pd.Series) -> pd.Series:
        """The bucket of a row, named by its first position; then, if the row begins it, the one before."""
        at = np.searchsorted(cuts, positions.to_numpy())
        begins = cuts[at] == positions
        before = cuts[(at + 1) % len(cuts)]
        return pd.Series([[own, other] if first else [own] for own, other, first in zip(cuts[at], before, begins)])

    rows = documents.select("doc_id", position, F.coalesce("text", F.lit("")).alias("text"))
    dealt = (
        rows.withColumn("places", buckets("position"))
        .select("doc_id", "position", "text", F.posexplode("places").alias("edge", "bucket"))
        .repartition("bucket")
        .sortWithinPartitions("bucket", "edge", F.desc("position"), F.xxhash64("text"))
        .select("doc_id", "bucket", (F.col("edge") == 1).alias("edge"), "text")
    )
    return dealt.mapInArrow(_compare, COMPARED)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows in order, each compared with the one after it; a bucket's first edge row closes it."""
    schema = pa.schema(
        [("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string())]
        + [("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64())]
    )
    last = None
    for batch in batches:
        rows = []
        for doc_id, bucket, edge, text in zip(*(batch.column(i) for i in range(4))):
            doc_id, bucket, edge, text = doc_id.as_py(), bucket.as_py(), edge.as_py(), text.as_py()
            if last is None and edge:
                continue
            own = sketch(text)
            if last is not None:
                before_id, before, before_sketch = last
                changed = edited(before, text)
                changed_sketch = sketch(changed)
                rows.append(
                    (before_id, len(before), hashlib.sha256(changed.encode()).hexdigest(), as_text(before_sketch), as_text(changed_sketch))
                    + (containment(before_sketch, changed_sketch), containment(before_sketch, own))
                )
            last = None if edge else (doc_id, text, own)
        if rows:
            yield pa.RecordBatch.from_pydict(dict(zip(schema.names, zip(*rows))), schema=schema)
