"""Scoring documents with a smoothed word model learned from the corpus itself."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainsift.session import ship_package

#: Stand-ins for the end of a text and for what precedes its first word.
END, START = np.uint64(1), np.uint64(2)
_ODD = np.uint64(0x9E3779B97F4A7C15)

COUNTED = "bucket long, block long, keys binary, counts binary"
TOTALS = "block long, bucket long, totals binary"
SCORED = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def tokens(text: str | None) -> np.ndarray:
    """64-bit hashes of a text's words, A-Z as a-z, and the end token."""
    words = (text or "").encode().lower().split()
    return np.append(np.fromiter(map(xxhash.xxh64_intdigest, words), dtype=np.uint64, count=len(words)), END)


def joined(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """One 64-bit hash for each n-gram and the token that follows it."""
    x = (before * _ODD + after) * _ODD
    return (x ^ (x >> np.uint64(31))) * _ODD


def to_planes(x: np.ndarray) -> bytes:
    """An integer array byte by byte: all lowest bytes, then all next ones.  Compressed, small numbers take few bits so."""
    return zstandard.compress(x.view(np.uint8).reshape(len(x), x.itemsize).T.tobytes(), 1)


def from_planes(data: bytes, kind: str) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), dtype=np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind)[:, 0]


def pack_keys(keys: np.ndarray) -> bytes:
    """Rising keys as the steps between them."""
    return to_planes(np.diff(keys, prepend=np.uint64(0)))


def unpack_keys(data: bytes) -> np.ndarray:
    return np.cumsum(from_planes(data, "<u8"), dtype=np.uint64)


class Block:
    """The token stream of one block of documents and the distinct n-grams in it, of up to three tokens.

    A key's top bit tells n-grams from single tokens.  Tokens keep 63 bits of their hash, as their
    counts have to be exact; n-grams keep ``gram_bits``.
    """

    def __init__(self, texts: pa.ChunkedArray, held_out: pa.ChunkedArray, gram_bits: int):
        streams = [tokens(t.as_py()) for t in texts]
        self.lengths = np.array([len(s) for s in streams], dtype=np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        words = np.concatenate(streams)
        pairs = joined(self.shifted(words, START), words)
        triples = joined(self.shifted(pairs, START), words)
        # What precedes a text's first word is one token, so it ends no triple.
        triples[self.starts] = pairs[self.starts]
        self.learned = np.repeat(~np.asarray(held_out.to_numpy(zero_copy_only=False), dtype=bool), self.lengths)
        kept = np.uint64(2**63 - 2 ** (63 - min(63, gram_bits)))
        grams = [(g >> np.uint64(1)) & kept | np.uint64(2**63) for g in (pairs, triples)]
        self.keys, index = np.unique(np.concatenate([words >> np.uint64(1), *grams]), return_inverse=True)
        self.word, self.pair, self.triple = np.split(index.astype(np.int32), 3)

    def shifted(self, x: np.ndarray, first) -> np.ndarray:
        """Each token's predecessor in ``x``, and ``first`` where a text begins."""
        out = np.empty_like(x)
        out[1:] = x[:-1]
        out[self.starts] = first
        return out

    def counts(self) -> np.ndarray:
        """How often the block's learned documents have each key."""
        inner = self.learned.copy()
        inner[self.starts] = False
        seen = ((self.word, self.learned), (self.pair, self.learned), (self.triple, inner))
        return sum(np.bincount(index[chosen], minlength=len(self.keys)) for index, chosen in seen).astype("<u4")


class BackoffAutomaton:
    """A smoothed trigram model as states with failure arcs.

    A state is the longest part of what was just read, of up to two tokens, that learning has seen;
    the root is the empty part.  A state has an arc for every token seen to follow it.  Any other
    token takes the state's failure arc to the state that is one token shorter, and so on to the
    root, which has an arc for every token.  With c for counts, K for the state's ``weights`` entry
    and p for the probability in the shorter state, an arc weighs log10((c(h, w) + K p) / (c(h) + K))
    and a failure arc log10(K / (c(h) + K)), so each state's probabilities add up to one.
    """

    def __init__(self, learned_tokens: int, vocabulary: int, weights: tuple[float, float]):
        self.scale = learned_tokens + 0.5 * (vocabulary + 1)
        self.weights = weights

    def root_arcs(self, word_counts: np.ndarray) -> np.ndarray:
        return np.log10((word_counts + 0.5) / self.scale)

    def walk(self, root: np.ndarray, followed: list[np.ndarray], states: list[np.ndarray]) -> np.ndarray:
        """Log-probabilities of a token stream, read left to right.

        ``root`` has the weights of the root's arcs.  For states of one token and of two, ``states``
        has the counts of those that each token finds (0: never seen, so the automaton stands in a
        shorter one), and ``followed`` those of the token after them.
        """
        out = root
        for weight, seen, state in zip(self.weights, followed, states):
            fail = np.log10(weight / (state + weight)) + out
            arc = np.log10((seen + weight * 10**out) / (state + weight))
            out = np.where(state == 0, out, np.where(seen > 0, arc, fail))
        return out


def _vocabulary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for begin in range(0, batch.num_rows, 2000):
            texts = batch.column("text").slice(begin, 2000)
            words, counts = np.unique(np.concatenate([tokens(t.as_py()) for t in texts]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], ["word", "count"])


def score_documents(
    documents: DataFrame,
    held_out: Column,
    weights: tuple[float, float] = (200.0, 5.0),
    block_bytes: int = 8 << 20,
    bucket_keys: int = 1 << 21,
) -> DataFrame:
    """Every document's log10 probability under unigram and backoff models of those not ``held_out``.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``.  Null text
    counts as empty and has the end token alone; repeated rows stay repeated.

    ``weights`` say how much the states of one token and of two lean on shorter ones.

    Documents are dealt by hash into blocks of about ``block_bytes`` of text.  A block sends each
    distinct word, pair and triple once, packed by hash range; a range adds up the counts of all
    blocks and answers each block with the totals of what it asked for, and the block then walks
    its texts through that part of the automaton.  A frequent word costs one entry per block, so
    no task gathers its occurrences, and no part of the model goes through the driver.
    """
    ship_package(documents.sparkSession)
    held = F.coalesce(held_out, F.lit(False)).alias("held_out")
    rows = documents.select(F.col("doc_id").cast("long"), held, F.coalesce("text", F.lit("")).alias("text"))
    words = rows.where(~F.col("held_out")).select("text").mapInArrow(_vocabulary, "word long, count long").groupBy("word").agg(F.sum("count").alias("n"))
    known = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count("*").alias("distinct")).first()
    size = rows.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = size // block_bytes + 1
    # A pair and a triple per six bytes, and far fewer words, which have half of the ranges.
    buckets = 2 << max(0, (size // 3 // bucket_keys)).bit_length()
    # Of n-grams that were never seen, fewer than one in 65,536 is taken for another.
    gram_bits = 16 + size.bit_length()
    shift = np.uint64(64 - buckets.bit_length() + 1)
    learned_tokens, vocabulary = known["tokens"], known["distinct"]

    def ask(table: pa.Table) -> pa.Table:
        block = Block(table["text"], table["held_out"], gram_bits)
        counts = block.counts()
        cuts = np.searchsorted(block.keys >> shift, np.arange(buckets + 1, dtype=np.uint64))
        parts = [(i, a, b) for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
        return pa.table(
            {
                "bucket": pa.array([i for i, _, _ in parts], pa.int64()),
                "block": pa.array([table["block"][0].as_py()] * len(parts), pa.int64()),
                "keys": pa.array([pack_keys(block.keys[a:b]) for _, a, b in parts], pa.binary()),
                "counts": pa.array([to_planes(counts[a:b]) for _, a, b in parts], pa.binary()),
            }
        )

    def add_up(table: pa.Table) -> pa.Table:
        keys = [unpack_keys(k.as_py()) for k in table["keys"]]
        counts = np.concatenate([from_planes(c.as_py(), "<u4") for c in table["counts"]])
        _, index = np.unique(np.concatenate(keys), return_inverse=True)
        totals = np.bincount(index, weights=counts).astype("<i8")[index]
        ends = np.cumsum([len(k) for k in keys])
        answers = [to_planes(t) for t in np.split(totals, ends[:-1])]
        return pa.table({"block": table["block"], "bucket": table["bucket"], "totals": pa.array(answers, pa.binary())})

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        block = Block(table["text"], table["held_out"], gram_bits)
        answers = answers.sort_by("bucket")
        totals = np.concatenate([from_planes(t.as_py(), "<i8") for t in answers["totals"]])
        words, pairs, triples = totals[block.word], totals[block.pair], totals[block.triple]
        triples[block.starts] = 0
        # As many texts begin as end.
        begun = words[block.starts + block.lengths - 1]
        automaton = BackoffAutomaton(learned_tokens, vocabulary, weights)
        root = automaton.root_arcs(words)

        def by_text(x: np.ndarray) -> np.ndarray:
            return np.add.reduceat(x, block.starts)

        return pa.table(
            {
                "doc_id": table["doc_id"],
                "held_out": table["held_out"],
                "n_tokens": block.lengths,
                "n_known": by_text((words > 0).astype(np.int64)),
                "train_tokens": np.full(len(block.lengths), learned_tokens, dtype=np.int64),
                "base_score": by_text(root),
                "score": by_text(automaton.walk(root, [pairs, triples], [block.shifted(words, begun), block.shifted(pairs, 0)])),
            }
        )

    dealt = rows.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)))
    totals = dealt.groupBy("block").applyInArrow(ask, COUNTED).groupBy("bucket").applyInArrow(add_up, TOTALS)
    return dealt.groupBy("block").cogroup(totals.groupBy("block")).applyInArrow(score, SCORED)
