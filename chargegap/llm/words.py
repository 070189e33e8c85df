"""Words of many texts at once, as flat numpy arrays.

A word is a run of digits, ASCII letters and non-ASCII characters; A-Z count as a-z.
Every word has a 64-bit hash, so runs of words can be hashed and compared without
building a string for each.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C17)
_STEP = np.uint64(0xD6E8FEB86659FD93)


class Words(NamedTuple):
    hashes: np.ndarray  # uint64
    text: np.ndarray    # index of the word's text
    start: np.ndarray   # byte offsets in data
    end: np.ndarray
    data: np.ndarray    # lower-cased bytes of all texts


def slices(batch: pa.RecordBatch, column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about ``most`` bytes of text: memory then
    follows the longest text, not the batch."""
    ends = np.cumsum(batch.column(column).fill_null("").cast(pa.large_binary())
                     .to_pandas().str.len().to_numpy(dtype=np.int64)) if batch.num_rows else []
    first = 0
    while first < batch.num_rows:
        done = ends[first - 1] if first else 0
        stop = max(first + 1, int(np.searchsorted(ends, done + most, side="right")))
        yield batch.slice(first, stop - first)
        first = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts (NULL as empty) and the offset of each, and of the end."""
    texts = pa.concat_arrays([texts.fill_null("").cast(pa.large_string())])
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    lower = np.arange(256, dtype=np.uint8)
    lower[65:91] += 32
    inside = np.zeros(256, bool)
    inside[48:58] = inside[97:123] = inside[128:] = True
    values = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
    return lower, inside, values


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    inverse = np.uint64(pow(int(_BASE), -1, 2**64))
    both = []
    for base in (_BASE, inverse):
        p = np.full(size, base, np.uint64)
        p[0] = 1
        both.append(np.cumprod(p))
    return both[0], both[1]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(30))


def words_of(texts: pa.Array) -> Words:
    raw, offsets = text_bytes(texts)
    lower, is_word, values = _tables()
    data = lower[raw]
    inside = is_word[data]
    if not inside.any():
        none = np.zeros(0, np.int64)
        return Words(none.astype(np.uint64), none, none, none, data)
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    begins[edges] = inside[edges]
    start = np.flatnonzero(begins)
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | begins[1:]
    end = np.flatnonzero(ends) + 1
    size = 1 << int(len(data)).bit_length()
    power, inverse = _powers(size)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * power[:len(data)], out=sums[1:])
    hashes = mixed((sums[end] - sums[start]) * inverse[start] + (end - start).astype(np.uint64))
    return Words(hashes, np.searchsorted(offsets, start, side="right") - 1, start, end, data)


def run_hashes(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the ``length`` words from each word on, and whether they lie in one text."""
    n = len(words.hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, bool)
    total = np.full(n, length, np.uint64)
    for i in range(length):
        total = total * _STEP + words.hashes[i:i + n]
    return mixed(total), words.text[:n] == words.text[length - 1:]


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of the bytes between each start and end.  Spans are in order and apart; they are
    worked through in pieces, so that memory beyond the result stays small."""
    out, first = np.zeros(len(start), np.uint64), 0
    while first < len(start):
        origin = start[first]
        stop = max(first + 1, int(np.searchsorted(end, origin + SLICE_BYTES, side="right")))
        piece = data[origin:end[stop - 1]]
        power, inverse = _powers(1 << int(len(piece)).bit_length())
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(_tables()[2][piece] * power[:len(piece)], out=sums[1:])
        a, b = start[first:stop] - origin, end[first:stop] - origin
        out[first:stop] = mixed((sums[b] - sums[a]) * inverse[a] + (b - a).astype(np.uint64))
        first = stop
    return out
