"""Word shingles of texts as 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash

# Odd multipliers (fractions of the golden ratio and primes) that spread bits.
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_SPREAD_AGAIN = np.uint64(0xD6E8FEB86659FD93)
_HALF = np.uint64(32)
SLICE_BYTES, SLICE_ROWS = 1 << 20, 1000
KNOWN_WORDS = 200_000


class WordHashes(dict):
    """word -> 64-bit hash, remembered while one batch of texts is read."""

    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def utf8(texts: pa.Array) -> list[bytes | None]:
    """The texts as UTF-8 bytes, without decoding them."""
    return texts.cast(pa.binary()).to_pylist()


def ascii_words(text: bytes | None) -> list[bytes]:
    """Words of a UTF-8 text: A-Z lower-cased, split at ASCII white space only."""
    return text.lower().split() if text else []


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    values = (values ^ (values >> _HALF)) * _SPREAD
    values = (values ^ (values >> _HALF)) * _SPREAD_AGAIN
    return values ^ (values >> _HALF)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each window of ``size`` consecutive word hashes."""
    count = max(0, len(words) - size + 1)
    total = words[:count]
    for i in range(1, size):
        total = mix(total) + words[i : count + i]
    return mix(total + np.uint64(size))


def in_slices(texts: list[bytes | None]) -> Iterator[list[bytes | None]]:
    """Consecutive texts, at most SLICE_ROWS of about SLICE_BYTES together, so that they need little memory at once."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text or b"")
        if size >= SLICE_BYTES or i - start + 1 >= SLICE_ROWS or i == len(texts) - 1:
            yield texts[start : i + 1]
            start, size = i + 1, 0


def shingle_sets(texts: list[bytes | None], size: int) -> Iterator[list[np.ndarray]]:
    """Slice by slice, the sorted distinct shingle hashes of each text.

    A text with fewer than ``size`` words has its whole word sequence as one
    shingle; a null text or one without words has none.
    """
    hashes = WordHashes()
    for part in in_slices(texts):
        sets = []
        split = [ascii_words(text) for text in part]
        count = sum(map(len, split))
        words = np.fromiter(map(hashes.__getitem__, chain.from_iterable(split)), np.uint64, count)
        windows = window_hashes(words, size)
        end = 0
        for own in split:
            start, end = end, end + len(own)
            if len(own) >= size:
                found = np.sort(windows[start : end - size + 1])
                sets.append(found[np.append(True, found[1:] != found[:-1])])
            else:
                sets.append(window_hashes(words[start:end], len(own)) if own else words[:0])
        yield sets
        if len(hashes) > KNOWN_WORDS:
            hashes.clear()
