"""Token ids of texts under a byte-level BPE vocabulary file."""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# The split pattern and the byte alphabet that byte-level BPE vocabularies of this kind use:
# printable Latin-1 characters stand for their own byte, the other 68 bytes for code points from 256.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


def default_vocabulary() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class TextEncoder:
    """Encodes texts to the ids that ``tokenizers`` gives for the same file, several times faster.

    The vocabulary goes into ``tiktoken``.  A text that holds the literal of a special token, or
    that ``tiktoken`` gives up on, is left to ``tokenizers``.
    """

    def __init__(self, path: str):
        self._reference = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self._special = [t["content"] for t in spec.get("added_tokens", [])]
        others = [b for b in range(256) if b not in PRINTABLE]
        byte_of = {chr(b): b for b in PRINTABLE} | {chr(256 + i): b for i, b in enumerate(others)}
        ranks = {bytes(byte_of[c] for c in piece): i for piece, i in spec["model"]["vocab"].items() if piece not in self._special}
        self._fast = tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> list[int]:
        if not any(s in text for s in self._special):
            try:
                return self._fast.encode_ordinary(text)
            except BaseException as e:  # a Rust panic is no Exception
                if isinstance(e, (KeyboardInterrupt, SystemExit, MemoryError)):
                    raise
        return self._reference.encode(text, add_special_tokens=False).ids


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """One encoder per file and Python worker."""
    return TextEncoder(path)


def token_array(text: str | None, path: str, end_id: int) -> np.ndarray:
    """A text's ids and the end-of-document id, as little-endian unsigned 32-bit integers."""
    return np.array([*encoder(path).encode(text or ""), end_id], dtype="<u4")
