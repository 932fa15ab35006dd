"""A toxicity score from subword embeddings averaged into a linear softmax."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainsift.session import ship_package

BUCKETS = 1 << 17
GRAM_BYTES = (3, 4, 5, 6)
WINDOW_WORDS = 8
#: A window with fewer subwords is averaged as if padded to this many with zero vectors.
LEAST_SUBWORDS = 100
#: Random windows that stand for the texts in the first round of learning.
FIRST_WINDOWS = 40_000
#: Share of the toxic class in learning.
TOXIC_WEIGHT = 0.15
#: Log-odds of toxic for a text that says nothing; learning starts from it and leaves it as it is.
BIAS = -3.0
#: Learning goes through its windows in parts of about so many subwords.
PART_SUBWORDS = 1 << 18
_ODD = np.uint64(0x9E3779B97F4A7C15)
_PIECE_WORDS = WINDOW_WORDS * 8192


def subwords(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed character n-grams of words, and the window of eight words that each lies in.

    N-grams are 3 to 6 bytes and may hold the space before or after their word.
    """
    data = np.frombuffer(b" " + b" ".join(words) + b" " * 8, dtype=np.uint8)
    units = np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1
    size = int(units.sum())
    at = np.ndarray((size,), dtype="<u8", buffer=data, strides=(1,))
    to_space = np.repeat(np.cumsum(units), units) - np.arange(size)
    window = np.repeat(np.arange(len(words)) // WINDOW_WORDS, units)
    grams, windows = [], []
    for n in GRAM_BYTES:
        whole = to_space >= n - 1
        x = (at[whole] & np.uint64((1 << 8 * n) - 1)) * _ODD
        grams.append((((x ^ (x >> np.uint64(32))) * _ODD) >> np.uint64(47)).astype(np.int64))
        windows.append(window[whole])
    return np.concatenate(grams), np.concatenate(windows)


def words_of(text: str | None) -> list[bytes]:
    """A text's words, A-Z as a-z; a word repeated in a row counts once."""
    return [word for word, _ in groupby((text or "").encode().lower().split())]


@dataclass
class ToxicityModel:
    """Subword embeddings and the softmax over their mean, for the classes clean and toxic.

    A text's score is that of its most toxic window, so a few words count as much in a long
    text as in a short one.
    """

    embeddings: np.ndarray
    softmax: np.ndarray
    bias: float

    def logits(self) -> np.ndarray:
        """Each subword's own part in the log-odds of toxic: the layers are linear, so they fold into one table."""
        return (self.embeddings @ (self.softmax[:, 1] - self.softmax[:, 0])).astype(np.float32)


def pieces_of(words: list[bytes]) -> list[list[bytes]]:
    """The words in pieces of whole windows, which bounds the memory that a very long text takes."""
    return [words[i : i + _PIECE_WORDS] for i in range(0, len(words), _PIECE_WORDS)]


def window_logits(words: list[bytes], table: np.ndarray) -> np.ndarray:
    """The part that each window's subwords have in the log-odds of toxic."""
    parts = [np.zeros(0)]
    for piece in pieces_of(words):
        grams, windows = subwords(piece)
        n = np.bincount(windows)
        parts.append(np.bincount(windows, weights=table[grams]) / np.maximum(n, LEAST_SUBWORDS))
    return np.concatenate(parts)


def score_text(text: str | None, table: np.ndarray, bias: float) -> float:
    """The probability of toxic; a text without words has that of the bias alone."""
    best = float(window_logits(words_of(text), table).max(initial=-np.inf))
    return float(1 / (1 + np.exp(-((best if best > -np.inf else 0.0) + bias))))


def train_model(texts: list[str], toxic: np.ndarray, dimensions: int = 16, rounds: int = 5, steps: int = 50, least_texts: int = 3, seed: int = 5) -> ToxicityModel:
    """Fit embeddings and softmax together by gradient descent (Adam) on windows of labelled texts.

    Only whole texts are labelled.  In the first round each text stands for some random windows;
    later, for the window that the model so far finds most toxic, and a clean text for one random
    window more.  Subwords of fewer than ``least_texts`` texts stay at zero, so that no text is
    learned by heart.
    """
    rng = np.random.default_rng(seed)
    # A list of words takes many times the memory of their text, so words are split off again when needed.
    documents = [(b" ".join(words_of(t)), float(y)) for t, y in zip(texts, toxic)]
    documents = [(d, y) for d, y in documents if d]
    seen = np.zeros(BUCKETS, dtype=np.int32)
    for text, _ in documents:
        here = np.zeros(BUCKETS, dtype=bool)
        for piece in pieces_of(text.split()):
            here[subwords(piece)[0]] = True
        seen += here
    common = np.flatnonzero(seen >= least_texts)
    model = ToxicityModel(np.zeros((BUCKETS, dimensions), dtype=np.float32), rng.normal(0, 0.1, (dimensions, 2)), BIAS)
    if len({y for _, y in documents}) < 2:  # nothing to tell apart
        return model
    # Only the rows of common subwords are learned; the others stay out of every step.
    row_of = np.full(BUCKETS, -1, dtype=np.int32)
    row_of[common] = np.arange(len(common))
    layers = [rng.normal(0, 0.1, (len(common), dimensions)).astype(np.float32), model.softmax.astype(np.float32)]
    mean, square = ([np.zeros_like(x) for x in layers] for _ in range(2))
    for turn in range(rounds):
        parts, y = _windows(documents, row_of, model.logits() if turn else None, rng)
        importance = np.where(y == 1, TOXIC_WEIGHT / (y == 1).sum(), (1 - TOXIC_WEIGHT) / (y == 0).sum())
        for step in range(turn * steps + 1, (turn + 1) * steps + 1):
            embeddings, softmax = layers
            direction = softmax[:, 1] - softmax[:, 0]
            # einsum stays on one core, where a threaded product would cost more than it gives.
            table = np.einsum("ij,j->i", embeddings, direction)
            pull, done = np.zeros(len(common)), 0
            for rows, bag, lengths in parts:
                here = slice(done, done := done + len(lengths))
                sizes = np.maximum(lengths, LEAST_SUBWORDS)
                logit = np.bincount(bag, weights=table[rows], minlength=len(lengths)) / sizes + model.bias
                error = (1 / (1 + np.exp(-np.clip(logit, -60, 60))) - y[here]) * importance[here]
                np.add.at(pull, rows, (error / sizes)[bag])
            pull = pull.astype(np.float32)
            slope = np.einsum("ij,i->j", embeddings, pull)
            for layer, m, s, g in zip(layers, mean, square, (np.outer(pull, direction), np.stack([-slope, slope], axis=1))):
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                layer -= 0.05 / (1 - 0.9**step) * m / (np.sqrt(s / (1 - 0.99**step)) + 1e-9)
        model.embeddings[common], model.softmax = layers
    return model


def _windows(
    documents: list[tuple[bytes, float]], row_of: np.ndarray, table: np.ndarray | None, rng: np.random.Generator
) -> tuple[list[tuple[np.ndarray, ...]], np.ndarray]:
    """The windows that stand for the documents in one round, and the label of each.

    They come in parts of some hundred thousand subwords, so that a step of learning needs little
    memory beside them.  A part holds the rows of its common subwords, the window of the part that
    each lies in, and per window the number of all its subwords.
    """
    parts, labels, rows, bags, lengths = [], [], [], [], []
    first = min(max(FIRST_WINDOWS // len(documents), 8), 128)
    for i, (text, label) in enumerate(documents, 1):
        words = text.split()
        count = -(-len(words) // WINDOW_WORDS)
        if table is None:
            picks = set(rng.integers(count, size=first).tolist())
        else:
            picks = {int(window_logits(words, table).argmax())} | ({int(rng.integers(count))} if not label else set())
        # Only a text's last window can be short, so the picked ones stay apart when joined.
        grams, windows = subwords([w for p in sorted(picks) for w in words[p * WINDOW_WORDS : (p + 1) * WINDOW_WORDS]])
        found = row_of[grams]
        rows.append(found[found >= 0])
        bags.append((windows[found >= 0] + sum(map(len, lengths))).astype(np.int32))
        lengths.append(np.bincount(windows, minlength=len(picks)))
        labels += [label] * len(picks)
        if sum(map(len, rows)) >= PART_SUBWORDS or i == len(documents):
            parts.append((np.concatenate(rows), np.concatenate(bags), np.concatenate(lengths)))
            rows, bags, lengths = [], [], []
    return parts, np.array(labels)


def fit_toxicity(documents: DataFrame, labels: DataFrame, learn: Column, rows_per_class: int = 3000, seed: int = 5) -> ToxicityModel:
    """A model of the documents whose label and ``learn`` condition allow learning.

    At most ``rows_per_class`` whole texts of each class, chosen by a seeded hash of the id,
    reach the driver; the model's size is fixed.  Rows without id, text or label teach nothing.
    """
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    mark = F.xxhash64(F.lit(seed), "doc_id")
    texts = documents.where(learn & F.col("text").isNotNull()).select("doc_id", "text")
    chosen = [known.where(F.col("toxic") == c).orderBy(mark, "doc_id").limit(rows_per_class) for c in (0, 1)]
    rows = texts.join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").orderBy("doc_id", "text").select("text", "toxic").collect()
    return train_model([r["text"] for r in rows], np.array([r["toxic"] for r in rows], dtype=float))


def toxicity_column(text: Column, model: ToxicityModel) -> Column:
    """The model's score of a text column."""
    ship_package()
    table, bias = model.logits(), model.bias

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([score_text(t, table, bias) for t in texts], dtype="float64")

    return score(text)
