"""Best-fit decreasing packing of token pieces into fixed-length training sequences."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainsift.llm.storage import stored
from chainsift.llm.tokens import default_vocabulary, token_array
from chainsift.session import ship_package

PIECES = "doc_id long, piece int, start long, length long, ids binary"
PLACES = "length long, first_rank long, pieces long, per_sequence long, first_sequence long, first_offset long"


def cut_documents(documents: DataFrame, capacity: int = 1024, end_id: int = 2, vocabulary: str | None = None) -> DataFrame:
    """Token pieces of every document: ``doc_id, piece, start, length, ids``.

    ``ids`` holds little-endian unsigned 32-bit token ids.  A document is its text's ids and
    ``end_id``; null text counts as empty.  Only documents over ``capacity`` are cut: all their
    pieces are full but the first, which takes the remainder.
    """
    ship_package(documents.sparkSession)
    path = vocabulary or default_vocabulary()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, 500):
                rows = []
                part = batch.slice(begin, 500)
                for doc_id, text in zip(part.column("doc_id"), part.column("text")):
                    ids = token_array(text.as_py(), path, end_id)
                    ends = range(len(ids) % capacity or capacity, len(ids) + 1, capacity) if len(ids) > capacity else [len(ids)]
                    start = 0
                    for piece, end in enumerate(ends):
                        rows.append((doc_id.as_py(), piece, start, end - start, ids[start:end].tobytes()))
                        start = end
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
                columns = [pa.array(c, k) for c, k in zip(zip(*rows), kinds)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, PIECES)


class OpenSequences:
    """Open sequences by remaining capacity, under a segment tree that finds the tightest fit.

    A leaf holds the sequences with that much room left, as runs ``(first sequence, count)``;
    an inner node tells whether any leaf below it holds one.
    """

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.any = [False] * (2 * self.size)
        self.runs: list[list[tuple[int, int]]] = [[] for _ in range(self.size)]

    def _mark(self, room: int) -> None:
        node = room + self.size
        self.any[node] = bool(self.runs[room])
        while node > 1:
            node //= 2
            self.any[node] = self.any[2 * node] or self.any[2 * node + 1]

    def push(self, room: int, first: int, count: int) -> None:
        if count and room:
            self.runs[room].append((first, count))
            self._mark(room)

    def pop(self, room: int) -> tuple[int, int]:
        run = self.runs[room].pop()
        self._mark(room)
        return run

    def tightest(self, length: int) -> int | None:
        """The least room of at least ``length`` that an open sequence has."""
        node = length + self.size
        while not self.any[node]:
            while node & 1:  # a right child: go up until there is something to the right
                node //= 2
            if node == 0:
                return None
            node += 1
            if node & (node - 1) == 0:  # walked off the right edge
                return None
        while node < self.size:
            node = 2 * node if self.any[2 * node] else 2 * node + 1
        return node - self.size


def plan_places(counts: dict[int, int], capacity: int) -> list[tuple[int, ...]]:
    """Where best-fit decreasing puts ``counts[length]`` pieces of each length, as rows of ``PLACES``.

    Pieces of one length are alike, and after one goes into the tightest sequence, that
    sequence stays the tightest while another fits.  So whole runs of sequences are filled at
    a time, with the outcome of placing the pieces one by one.  The work and the plan depend on
    the capacity, not on the number of pieces.
    """
    sequences, places, total = OpenSequences(capacity), [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            room = sequences.tightest(length)
            if room is None:
                room, first, count = capacity, total, -(-left // (capacity // length))
                total += count
            else:
                first, count = sequences.pop(room)
            fit = room // length
            full = min(count, left // fit)
            if full:
                places.append((length, rank, full * fit, fit, first, capacity - room))
                sequences.push(room - fit * length, first, full)
                rank, left, first, count = rank + full * fit, left - full * fit, first + full, count - full
            if count and left:
                places.append((length, rank, left, fit, first, capacity - room))
                sequences.push(room - left * length, first, 1)
                left, first, count = 0, first + 1, count - 1
            sequences.push(room, first, count)
    return places


def pack_pieces(pieces: DataFrame, capacity: int = 1024, group_rows: int = 16_384) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: each piece's sequence and its place there.

    Needs a ``length`` column with values from 1 to ``capacity``; other columns stay as they
    are, and existing columns of the two new names are replaced.  Only the number of pieces per
    length reaches the driver.  Pieces are numbered within their length in groups of about
    ``group_rows``, so a very common length is spread over many tasks.  Which of several equal
    rows gets which place does not matter, so retried tasks agree.
    """
    spark = pieces.sparkSession
    pieces = pieces.drop("sequence_id", "offset")
    order = F.xxhash64(*[c for c in pieces.columns])
    total = pieces.count()
    groups = total // group_rows + 1
    rows = pieces.select(F.struct("*").alias("row"), F.col("length").alias("length"), order.alias("mark")).withColumn(
        "part", F.pmod("mark", F.lit(groups))
    )
    sizes = rows.groupBy("length", "part").count()
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("part_start"))
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    if counts and not 1 <= min(counts) <= max(counts) <= capacity:
        raise ValueError(f"piece lengths must be from 1 to {capacity}")
    places = spark.createDataFrame(plan_places(counts, capacity), PLACES)

    within = Window.partitionBy("length", "part").orderBy("mark")
    ranked = (
        rows.withColumn("in_part", F.row_number().over(within) - 1)
        .join(starts, ["length", "part"])
        .select("row", F.col("length").alias("own_length"), (F.col("part_start") + F.col("in_part")).alias("rank"))
    )
    step = F.col("rank") - F.col("first_rank")
    return ranked.join(
        F.broadcast(places),
        (F.col("own_length") == F.col("length")) & (F.col("rank") >= F.col("first_rank")) & (step < F.col("pieces")),
    ).select(
        "row.*",
        (F.col("first_sequence") + F.floor(step / F.col("per_sequence"))).alias("sequence_id"),
        (F.col("first_offset") + step % F.col("per_sequence") * F.col("own_length")).alias("offset"),
    )


def pack_documents(documents: DataFrame, capacity: int = 1024, end_id: int = 2, vocabulary: str | None = None) -> DataFrame:
    """Every document's pieces with the CRC-32 of their ids and their place in the packed sequences."""
    pieces = cut_documents(documents, capacity, end_id, vocabulary)
    digests = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack_pieces(stored(digests, "pieces"), capacity)
