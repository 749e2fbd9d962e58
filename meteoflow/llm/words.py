"""Words of many texts at once, as positions in one UTF-8 buffer.

A word is a longest run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. These are single bytes that occur in no other UTF-8
character, so words are found on bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19
ODD = 0x9E3779B97F4A7C15  # an odd multiplier, so that its powers can be inverted modulo 2**64
_powers = np.zeros((2, 0), np.uint64)


@dataclass
class Words:
    """`data[start[i]:end[i]]` is word i; text k of the slice has the words `of[k]` to `of[k + 1]`."""

    rows: slice
    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    of: np.ndarray


def word_slices(texts: pa.Array) -> Iterator[Words]:
    """Words of whole texts, some megabytes of text at a time; a null has none."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    binary = texts.fill_null("").cast(pa.large_string()).cast(pa.large_binary())
    _, offsets, values = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[binary.offset : binary.offset + len(binary) + 1]
    data = np.frombuffer(values, np.uint8) if values else np.zeros(0, np.uint8)
    low = 0
    while low < len(texts):
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + SLICE_BYTES, "right")) - 1)
        yield _find(slice(low, high), data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low])
        low = high


def _find(rows: slice, data: np.ndarray, offsets: np.ndarray) -> Words:
    inside = (data != 32) & ((data < 9) | (data > 13))
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    begins = offsets[:-1][offsets[:-1] < offsets[1:]]
    first[begins] = inside[begins]
    last[begins[1:] - 1] = inside[begins[1:] - 1]
    start = np.flatnonzero(first)
    return Words(rows, data, start, np.flatnonzero(last) + 1, np.searchsorted(start, offsets))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit over the whole number (the finaliser of the SplitMix64 generator)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(ODD))


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of each word: a polynomial over its bytes, from running sums over the whole slice."""
    global _powers
    n = len(words.data)
    if _powers.shape[1] < n:
        factors = np.full((2, max(n, SLICE_BYTES)), [[ODD], [pow(ODD, -1, 1 << 64)]], np.uint64)
        factors[:, 0] = 1
        _powers = np.cumprod(factors, axis=1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTES[words.data] * _powers[0, :n], out=sums[1:])
    return mixed((sums[words.end] - sums[words.start]) * _powers[1, words.start])


def run_hashes(hashes: np.ndarray, of: np.ndarray, length: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of `length` words of one text: positions of the first words, and the hashes."""
    room = np.repeat(of[1:], np.diff(of)) - np.arange(len(hashes))
    start = np.flatnonzero(room >= length)
    total = np.zeros(max(0, len(hashes) - length + 1), np.uint64)
    for k in range(length):
        total = total * np.uint64(ODD + 2 * seed) + hashes[k : k + len(total)]
    return start, mixed(total[start])
