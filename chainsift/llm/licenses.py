"""License notices in documents: winnowed fingerprints find candidates, bit-parallel alignment measures them."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainsift.llm.license_wordings import Wording, known_wordings, short_names
from chainsift.session import ship_package

GRAM_WORDS = 3
WINDOW_GRAMS = 2
SPDX_LABEL = b"spdx-license-identifier"
LABELS = {b"license", b"license-expression"}
FOUND = "doc_id long, license string, start long, end long, matched long, coverage double"


def notice_words(text: str | None) -> list[bytes]:
    """A text's words, A-Z as a-z, without punctuation at their ends; a comment mark leaves an empty word."""
    text = text or ""
    if not text.isascii():
        text = text.replace("\u201c", '"').replace("\u201d", '"').replace("\u2018", "'").replace("\u2019", "'")
    return [w.strip(b".,;:!?\"'()[]*#/<>-") for w in text.encode().lower().split()]


def winnow(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and places of the three-word shingles that are the smallest of some two neighbours.

    Any four words in a row that two texts share give both a common fingerprint.
    """
    if len(words) < GRAM_WORDS:
        return np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int64)
    own = np.fromiter(map(xxhash.xxh64_intdigest, words), dtype=np.uint64, count=len(words))
    grams = own[:-2] * np.uint64(0x9E3779B97F4A7C15) + own[1:-1] * np.uint64(0xC2B2AE3D27D4EB4F) + own[2:]
    if len(grams) <= WINDOW_GRAMS:
        at = np.array([int(grams.argmin())])
    else:
        first = np.arange(len(grams) - 1)
        at = np.unique(np.where(grams[1:] < grams[:-1], first + 1, first))
    return grams[at], at


def matches(bits: dict[bytes, int], size: int, words: Sequence[bytes]) -> list[int]:
    """How long the longest common subsequence of a notice and each beginning of ``words`` is.

    ``bits`` has the places of each of the notice's ``size`` words as set bits, so one word of the
    text takes a few operations on whole numbers.
    """
    full = row = (1 << size) - 1
    found, n = [0], 0
    for word in words:
        if held := bits.get(word):
            both = row & held
            row = ((row + both) | (row - both)) & full
            n = size - row.bit_count()
        found.append(n)
    return found


def _densest(found: list[int]) -> int:
    """Where a match ends: words further on count only if one in four or more of them match."""
    return max(range(len(found)), key=lambda i: 4 * found[i] - i)


class Notice:
    """One wording as words, with the places of each word from either end as bits."""

    def __init__(self, wording: Wording):
        self.license = wording.license
        self.words = [w for w in notice_words(wording.text) if w]
        self.telling = frozenset(notice_words(wording.telling))
        self.sides: tuple[dict[bytes, int], dict[bytes, int]] | None = None

    def align(self, words: list[bytes]) -> tuple[int, int, int]:
        """The part of ``words`` that holds the notice: matching words, start, end."""
        if self.sides is None:
            self.sides = {}, {}
            for side, own in zip(self.sides, (self.words, self.words[::-1])):
                for i, word in enumerate(own):
                    side[word] = side.get(word, 0) | 1 << i
        end = _densest(matches(self.sides[0], len(self.words), words))
        back = matches(self.sides[1], len(self.words), words[:end][::-1])
        length = _densest(back)
        return back[length], end - length, end


class NoticeIndex:
    """An inverted index from winnowed fingerprints to the notices, and places in them, that hold them."""

    def __init__(self, wordings: list[Wording]):
        self.notices = [Notice(w) for w in wordings]
        held = {w.license for w in wordings}
        self.names = {name.lower().encode(): name for name in held} | {s.encode(): name for s, name in short_names().items() if name in held}
        entries = [(h, np.full(len(h), n), at) for n, notice in enumerate(self.notices) for h, at in [winnow(notice.words)]]
        hashes, owners, places = (np.concatenate(column) for column in zip(*entries))
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.owners, self.places = hashes[order], owners[order], places[order]
        self.held = np.zeros(1 << 20, dtype=bool)
        self.held[self.hashes >> np.uint64(44)] = True

    def _candidates(self, words: list[bytes]) -> Iterator[tuple[int, np.ndarray]]:
        """Notices that share fingerprints with the words, and where each of these would have the notice begin, in order."""
        hashes, places = winnow(words)
        hits = np.flatnonzero(self.held[hashes >> np.uint64(44)])
        first = np.searchsorted(self.hashes, hashes[hits], side="left")
        counts = np.searchsorted(self.hashes, hashes[hits], side="right") - first
        if not counts.sum():
            return
        entries = np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        owners, begins = self.owners[entries], np.repeat(places[hits], counts) - self.places[entries]
        order = np.lexsort((begins, owners))
        owners, begins = owners[order], begins[order]
        cuts = np.flatnonzero(np.diff(owners)) + 1
        yield from zip(owners[np.concatenate(([0], cuts))].tolist(), np.split(begins, cuts))

    def _aligned(self, words: list[bytes], least_coverage: float) -> Iterator[tuple[Notice, int, int, int]]:
        """``(notice, start, end, matched)`` of every wording found, also where several fit one place."""
        vocabulary = None
        longer: list[tuple[int, int, int]] = []
        for n, begins in sorted(self._candidates(words), key=lambda c: -len(self.notices[c[0]].words)):
            notice = self.notices[n]
            vocabulary = vocabulary or set(words)
            if not notice.telling <= vocabulary:
                continue
            size = len(notice.words)
            band = max(2, size // 8)
            ends = np.searchsorted(begins, begins + 2 * band, side="right")
            votes = ends - np.arange(len(begins))
            # A notice with x words changed keeps a run between any two of them, and long runs keep
            # one fingerprint in two words at least; half of that allows for words put in.
            least = max(1, int((4 * least_coverage - 3) * size / 4))
            free = votes >= least
            for start, end, worth in longer:  # no notice inside a better one can be taken
                if worth > size:
                    free &= (np.maximum(begins - band, 0) < start) | (np.minimum(begins + 3 * band + size, len(words)) > end)
            for i in np.argsort(-votes, kind="stable") if free.any() else ():
                if not free[i]:
                    continue
                free[np.searchsorted(begins, begins[i] - band) : np.searchsorted(begins, begins[i] + band, side="right")] = False
                low = max(0, int(begins[i]) - band)
                matched, start, end = notice.align(words[low : int(begins[ends[i] - 1]) + size + band])
                if matched >= least_coverage * size and notice.telling <= set(words[low + start : low + end]):
                    longer.append((low + start, low + end, 2 * matched - size))
                    yield notice, low + start, low + end, matched

    def _tags(self, text: str, words: list[bytes]) -> Iterator[tuple[str, int, int, int, float]]:
        """Licenses that follow a label such as ``SPDX-License-Identifier:``, each from the label to its name.

        ``words`` are those of the text, with an empty one for each comment mark.
        """
        lower = text.encode().lower()
        if b"license" not in lower:
            return
        # Of the word "license", only one with a colon is a label.
        labels = [i for i, w in enumerate(lower.split()) if words[i] == SPDX_LABEL or words[i] in LABELS and w.endswith(b":")]
        for at in labels:
            for i in range(at + 1, len(words)):
                name = words[i].removesuffix(b"-only").removesuffix(b"-or-later").removesuffix(b"+")
                if name in self.names:
                    yield self.names[name], at, i + 1, 2, 1.0
                elif name not in (b"", b"or", b"and"):
                    break

    def find(self, text: str | None, least_coverage: float) -> list[tuple[str, int, int, int, float]]:
        """Every notice in a text as ``(license, start, end, matched, coverage)``, in words of the text.

        Where several wordings fit one place, the one with most words found and fewest missing is taken.
        """
        every = notice_words(text)
        at = [i for i, w in enumerate(every) if w]
        words = [every[i] for i in at] if len(at) < len(every) else every
        tags = list(self._tags(text or "", every))
        rows, taken = [], []
        found = {(n.license, start, end, matched, len(n.words)): n for n, start, end, matched in self._aligned(words, least_coverage)}
        for row in sorted(found, key=lambda r: (r[4] - 2 * r[3], r)):
            license, start, end, matched, size = row
            # Two licenses can share a beginning ("under the A or the B"); then their names tell them apart.
            own = [i for i in range(start, end) if words[i] in found[row].telling] or [start, end - 1]
            near = bisect_left(taken, (own[-1] + 1,))
            if near and taken[near - 1][1] > own[0]:
                continue
            insort(taken, (own[0], own[-1] + 1) if any(s < end and start < e for s, e in taken[max(0, near - 1) : near + 1]) else (start, end))
            rows.append((license, start, end, matched, matched / size))
        return sorted(tags + [(name, at[start], at[end - 1] + 1, matched, coverage) for name, start, end, matched, coverage in rows])


def scan_licenses(documents: DataFrame, wordings: list[Wording] | None = None, least_coverage: float = 0.8) -> DataFrame:
    """``(doc_id, license, start, end, matched, coverage)`` for each license notice in a document.

    ``start`` and ``end`` are word positions, ``matched`` the notice's words found there in order and
    ``coverage`` their share of the notice.  Whole texts are read; documents without a notice, empty
    and null texts give no rows, and repeated rows repeat theirs.
    """
    ship_package(documents.sparkSession)
    index = NoticeIndex(known_wordings() if wordings is None else wordings)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.float64()]
        for batch in batches:
            rows = [
                (doc_id.as_py(), *row)
                for doc_id, text in zip(batch.column("doc_id"), batch.column("text"))
                for row in index.find(text.as_py(), least_coverage)
            ]
            if rows:
                columns = [pa.array(c, k) for c, k in zip(zip(*rows), kinds)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "license", "start", "end", "matched", "coverage"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(scan, FOUND)
