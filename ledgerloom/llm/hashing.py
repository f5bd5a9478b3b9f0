"""Stable 64-bit hashes of words and of runs of words, as numpy arrays."""

from __future__ import annotations

import numpy as np
import xxhash

from ledgerloom.llm.decontamination import FOLD

MIX = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(words: list[bytes]) -> np.ndarray:
    """The hash of each word. Hashing a word again costs less than looking it up among many, and no memory."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def folded_words(text: str) -> list[bytes]:
    """The words of a text: lower-cased runs of letters, digits and non-ASCII characters."""
    return text.encode().translate(FOLD).split()


def mixed(values: np.ndarray) -> np.ndarray:
    """A new hash of each hash."""
    values = (values ^ (values >> np.uint64(32))) * MIX
    return values ^ (values >> np.uint64(29))


def unmixed(values: np.ndarray) -> np.ndarray:
    """What ``mixed`` made ``values`` from."""
    values = values ^ (values >> np.uint64(29)) ^ (values >> np.uint64(58))
    values = values * np.uint64(pow(int(MIX), -1, 1 << 64))
    return values ^ (values >> np.uint64(32))


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` words; one for all of them where there are fewer."""
    count = max(len(hashes) - size + 1, min(len(hashes), 1))
    found = np.zeros(count, np.uint64)
    for k in range(min(size, len(hashes))):
        found = mixed(found + hashes[k : k + count])
    return found
