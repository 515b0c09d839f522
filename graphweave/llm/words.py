"""Words and word shingles of whole texts, hashed in bulk.

A word is a maximal run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

SHINGLE_WORDS = 5
_ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    with np.errstate(over="ignore"):
        z = values + np.uint64((seed * 0xD1B54A32D192ED03 + 0x8CB92BA72F3D8DD7) % 2**64)
        z = (z ^ (z >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        z = (z ^ (z >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return z ^ (z >> np.uint64(32))


def words(text: str | None, lower: bool = True) -> list[bytes]:
    """The words of a text as UTF-8, A to Z in lower case if asked; a null text has none."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    return (raw.lower() if lower else raw).split()


def hashed(tokens: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word."""
    if not tokens:
        return np.empty(0, np.uint64)
    return pd.util.hash_array(np.array(tokens, dtype=object), categorize=False)


def windows(hashes: np.ndarray, width: int = SHINGLE_WORDS) -> np.ndarray:
    """A hash of each ``width``-word window; a shorter text is one window, no words none."""
    if len(hashes) == 0:
        return hashes
    width = min(width, len(hashes))
    n = len(hashes) - width + 1
    total = np.zeros(n, np.uint64)
    with np.errstate(over="ignore"):
        for k in range(width):
            total = total * _ODD + hashes[k : k + n]
    return mix(total, width)
