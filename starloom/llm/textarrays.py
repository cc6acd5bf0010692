"""Words of whole Arrow string columns as NumPy arrays.

Per-word Python objects would dominate the cost of every word-based operator, so words
are found and hashed on the UTF-8 bytes of many texts at once. Token rules are byte
classes: a token is a longest run of bytes of one non-zero class, never across texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BLOCK = 1 << 20  # bytes hashed at once, which bounds the temporary arrays
_BASE = 0x9E3779B97F4A7C15
SPACES = b" \t\n\x0b\x0c\r"


def byte_classes(separators: bytes, punctuation: bytes = b"") -> np.ndarray:
    """Class per byte value: 0 for separators, 2 for punctuation, 1 for the rest."""
    classes = np.ones(256, np.uint8)
    classes[list(separators)] = 0
    classes[list(punctuation)] = 2
    return classes


#: Words between white space, punctuation included.
BY_SPACE = byte_classes(SPACES)
#: Runs of ASCII letters, digits and all bytes of non-ASCII characters.
ALPHANUMERIC = byte_classes(bytes(b for b in range(128) if not chr(b).isalnum()))
#: As ALPHANUMERIC, with runs of punctuation as tokens of their own.
WITH_PUNCTUATION = byte_classes(SPACES, bytes(b for b in range(128) if not chr(b).isalnum() and b not in SPACES))

_powers: tuple[np.ndarray, np.ndarray] | None = None


class Words(NamedTuple):
    """Tokens in order: the row each belongs to, its byte range in ``data``, its hash."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    data: np.ndarray


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    global _powers
    if _powers is None:
        made = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            steps = np.full(_BLOCK + 1, base, np.uint64)
            steps[0] = 1
            made.append(np.cumprod(steps, dtype=np.uint64))
        _powers = made[0], made[1]
    return _powers


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and their n + 1 offsets; NULL counts as empty."""
    array = pc.fill_null(texts, "").cast(pa.large_binary())
    offsets = np.frombuffer(array.buffers()[1], np.int64)[array.offset : array.offset + len(array) + 1]
    buffer = array.buffers()[2]
    data = np.frombuffer(buffer, np.uint8)[offsets[0] : offsets[-1]] if buffer is not None and len(array) else np.empty(0, np.uint8)
    return data, offsets - (offsets[0] if len(offsets) else 0)


def range_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range; equal bytes hash alike wherever they stand.

    Ranges must be in order of their start and may not overlap.
    """
    up, down = powers()
    hashes = np.zeros(len(start), np.uint64)
    first = 0
    while first < len(start):
        origin = int(start[first])
        last = max(int(np.searchsorted(end, origin + _BLOCK, "right")), first + 1)
        stop = int(end[last - 1])
        if stop - origin > _BLOCK:  # one token longer than a block: hash it piece by piece
            total = np.uint64(0)
            for at in range(origin, stop, _BLOCK):
                part = data[at : min(at + _BLOCK, stop)].astype(np.uint64) + np.uint64(1)
                total = mix(np.array([total + np.sum(part * up[: len(part)], dtype=np.uint64)]))[0]
            hashes[first] = total
        else:
            sums = np.zeros(stop - origin + 1, np.uint64)
            np.cumsum((data[origin:stop].astype(np.uint64) + np.uint64(1)) * up[: stop - origin], out=sums[1:])
            a, b = start[first:last] - origin, end[first:last] - origin
            hashes[first:last] = (sums[b] - sums[a]) * down[a]
        first = last
    return mix(hashes)


def find_words(texts: pa.Array, classes: np.ndarray, lower: bool = True) -> Words:
    """The tokens of all texts under the byte classes, A-Z lower-cased on request."""
    data, offsets = text_bytes(texts)
    plain = data.tobytes()
    if lower:
        plain = plain.lower()
        data = np.frombuffer(plain, np.uint8)
    kind = np.frombuffer(plain.translate(classes.tobytes()), np.uint8)
    change = np.empty(len(data) + 1, bool)
    change[0] = change[-1] = True
    np.not_equal(kind[1:], kind[:-1], out=change[1:-1])
    change[offsets] = True
    edges = np.flatnonzero(change)
    start, end = edges[:-1], edges[1:]
    token = kind[start] > 0 if len(start) else np.empty(0, bool)
    start, end = start[token], end[token]
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(np.searchsorted(start, offsets)))
    return Words(row, start, end, range_hashes(data, start, end), data)


def slices(batch: pa.RecordBatch, column: str = "text", size: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about ``size`` bytes of text each, and at least one row."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(lengths, dtype=np.int64)
    first = 0
    while first < batch.num_rows:
        before = int(ends[first - 1]) if first else 0
        last = max(int(np.searchsorted(ends, before + size, "right")), first + 1)
        yield batch.slice(first, last - first)
        first = last


def rolling(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` tokens within a row, and the index of its first token."""
    n = len(words.row) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    at = np.flatnonzero(words.row[:n] == words.row[size - 1 :])
    value = words.hash[at]
    for step in range(1, size):
        value = value * np.uint64(_BASE) + words.hash[at + step]
    return mix(value), at
