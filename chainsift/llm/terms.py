"""Letter and digit runs of a text, as lexical search and resampling read it."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc

# A-Z as a-z; digits, a-z and every byte beyond ASCII as they are; anything else ends a term.
_FOLDED = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def terms(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text in order; null has none."""
    return (text or b"").translate(_FOLDED).split()


def text_runs(batches: Iterator[pa.RecordBatch], most_bytes: int = 8 << 20, most_rows: int = 2048) -> Iterator[pa.RecordBatch]:
    """The same rows in short runs, so that what is computed for a run fits in memory; one text may exceed the bytes."""
    for batch in batches:
        sizes = [0 if n is None else n for n in pc.binary_length(batch.column("text")).to_pylist()]
        begin = held = 0
        for at, size in enumerate(sizes):
            if at > begin and (held + size > most_bytes or at - begin == most_rows):
                yield batch.slice(begin, at - begin)
                begin, held = at, 0
            held += size
        if batch.num_rows:
            yield batch.slice(begin)
