"""Words and their hashes, shared by the corpus operators that work on Arrow batches.

A word is a run of characters other than the six ASCII white-space characters, which is
what `bytes.split()` yields on UTF-8 text. A missing text has no words.
"""

from __future__ import annotations

import string

import numpy as np
import pandas as pd

_LOWER = bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode())
_MIX = np.uint64(0x9E3779B97F4A7C15)


def split_words(text: str | None, lower: bool = True) -> list[bytes]:
    """The words of one text; with `lower`, A to Z (only) are lower-cased."""
    if not text:
        return []
    data = text.encode("utf-8", "surrogatepass")
    return (data.translate(_LOWER) if lower else data).split()


def hash_words(words: list[bytes]) -> np.ndarray:
    """64-bit hashes, equal on every machine and in every run."""
    if not words:
        return np.empty(0, np.uint64)
    return pd.util.hash_array(np.array(words, dtype=object), categorize=False)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    values = (values ^ (values >> np.uint64(29))) * _MIX
    return values ^ (values >> np.uint64(32))


def hash_windows(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every window of `size` words, from the word hashes; a shorter, non-empty
    sequence is one window."""
    size = min(size, len(words))
    if size == 0:
        return np.empty(0, np.uint64)
    count = len(words) - size + 1
    out = np.full(count, np.uint64(size))
    for shift in range(size):
        out = mix(out + words[shift:shift + count])
    return out
