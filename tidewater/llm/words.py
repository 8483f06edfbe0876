"""Words of text columns as 64-bit hashes, computed on whole Arrow batches.

Words are runs of "word bytes" of the UTF-8 text. Both alphabets used here treat every byte of a
non-ASCII character alike, so working on bytes gives the same words as working on characters.
Lower-casing touches A-Z only.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Word bytes when only ASCII white space (space, tab to carriage return) separates words.
NOT_SPACE = np.array([b not in b" \t\n\v\f\r" for b in range(256)])
#: Word bytes when words are ASCII letters, digits and non-ASCII characters.
ALPHANUMERIC = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])

_AS_IS = np.arange(256, dtype=np.uint8)
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)

# The hash of a word is a polynomial of its bytes modulo 2**64; the multipliers are random odd numbers.
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_BYTE_VALUES = np.random.default_rng(20240301).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0xD6E8FEB86659FD93)
_PIECE_BYTES = 1 << 20
_powers: dict[str, np.ndarray] = {}


@dataclass
class Words:
    """Words of a batch of texts: text ``i`` has the words ``offsets[i]`` to ``offsets[i + 1]``."""

    offsets: np.ndarray  # int64, one more than there are texts
    starts: np.ndarray  # int64, byte places in data
    ends: np.ndarray
    hashes: np.ndarray  # uint64
    data: np.ndarray  # uint8, the texts' bytes as stored


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (a bijection)."""
    h = h ^ (h >> np.uint64(32))
    h = h * _STEP
    h ^= h >> np.uint64(32)
    h *= _STEP
    h ^= h >> np.uint64(32)
    return h


def _power(name: str, base: np.uint64, n: int) -> np.ndarray:
    if name not in _powers or len(_powers[name]) < n:
        steps = np.full(max(n, _PIECE_BYTES + 4096), base, np.uint64)
        steps[0] = 1
        _powers[name] = np.multiply.accumulate(steps)
    return _powers[name][:n]


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the byte offsets of its rows; null rows are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8) if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def words(column: pa.Array | pa.ChunkedArray, alphabet: np.ndarray, lower: bool) -> Words:
    """Split every text of a string column into words and hash them; null texts have none."""
    data, bounds = text_bytes(column)
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(np.zeros(len(bounds), np.int64), none, none, none.astype(np.uint64), data)
    inside = alphabet[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    firsts = bounds[:-1][np.diff(bounds) > 0]
    begins[firsts] = inside[firsts]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    lasts = bounds[1:][np.diff(bounds) > 0] - 1
    closes[lasts] = inside[lasts]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(closes) + 1
    offsets = np.searchsorted(starts, bounds)
    hashes = np.empty(len(starts), np.uint64)
    values = _BYTE_VALUES[_LOWER if lower else _AS_IS]
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + _PIECE_BYTES, "right")))
        first, last = starts[i], ends[j - 1]
        sums = np.zeros(last - first + 1, np.uint64)
        np.cumsum(values[data[first:last]] * _power("up", _BASE, last - first), out=sums[1:])
        at = starts[i:j] - first
        hashes[i:j] = (sums[ends[i:j] - first] - sums[at]) * _power("down", _INVERSE, last - first)[at]
        i = j
    return Words(offsets, starts, ends, mix(hashes), data)


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of the ``width`` consecutive words from each place on; the last ``width - 1`` places have none."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = hashes[:n].copy()
    for k in range(1, width):
        total *= _BASE
        total += hashes[k : k + n]
    return mix(total)


def blocks(batches, column: str, most: int = 1 << 20):
    """Cut Arrow batches into slices of about ``most`` bytes of text, one row at least.

    The arrays of words take many times the memory of their text, so slices are small.
    """
    for batch in batches:
        _, bounds = text_bytes(batch.column(column))
        start = 0
        while start < batch.num_rows:
            end = max(start + 1, int(np.searchsorted(bounds, bounds[start] + most, "right")) - 1)
            yield batch.slice(start, end - start)
            start = end


def owners(offsets: np.ndarray) -> np.ndarray:
    """The text of each word."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def covered(starts: np.ndarray, widths: np.ndarray | int, n: int) -> np.ndarray:
    """Which of ``n`` places lie in any run of ``widths`` places from ``starts`` on."""
    change = np.bincount(starts, minlength=n + 1)[: n + 1] - np.bincount(starts + widths, minlength=n + 1)[: n + 1]
    return np.cumsum(change)[:n] > 0
