"""Split Arrow text columns into hashed tokens with numpy, one bounded block at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

_SPACES = [0x20, *range(0x09, 0x0E)]
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32

# Byte classes; a token is a longest run of one non-zero class.
WORDS = np.ones(256, np.uint8)
WORDS[_SPACES] = 0
WORDS_AND_MARKS = np.full(256, 2, np.uint8)
WORDS_AND_MARKS[_SPACES] = 0
for _run in ("09", "AZ", "az"):
    WORDS_AND_MARKS[ord(_run[0]):ord(_run[1]) + 1] = 1
WORDS_AND_MARKS[0x80:] = 1

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, row offsets) for runs of rows of about ``block_bytes``.

    Null texts are empty. A text longer than a block is a block of its own.
    """
    column = column.cast(pa.large_binary()).fill_null(b"")
    if len(column) == 0:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + block_bytes, "right")) - 1)
        yield row, data[offsets[row]:offsets[stop]], offsets[row:stop + 1] - offsets[row]
        row = stop


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any of them can serve as a bucket."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1), modulo 2**64."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def hashed_tokens(data: np.ndarray, offsets: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit hash of every token (A-Z lower-cased) and the row that holds it, in text order."""
    n = len(data)
    if n == 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    kind = classes[data]
    cut = np.ones(n + 1, bool)  # a run begins or ends before this byte
    cut[1:n] = kind[1:] != kind[:-1]
    cut[offsets] = True
    edges = np.flatnonzero(cut)
    solid = kind[edges[:-1]] > 0
    starts, ends = edges[:-1][solid], edges[1:][solid]
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((_LOWER[data].astype(np.uint64) + np.uint64(1)) * powers(_BASE, n), out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * powers(_BASE_INVERSE, n)[starts]
    return mix(hashes + (ends - starts).astype(np.uint64)), np.searchsorted(offsets, starts, "right") - 1


def token_pieces(column: pa.Array, classes: np.ndarray, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (hashes, rows) of all tokens of a text column, in text order and for about ``block_bytes`` at a time.

    Long texts are cut between tokens, so memory is bounded whatever a text's length.
    """
    for first, data, offsets in text_blocks(column, block_bytes):
        if len(offsets) > 2 or len(data) <= block_bytes:
            hashes, rows = hashed_tokens(data, offsets, classes)
            yield hashes, rows + first
            continue
        at = 0
        while at < len(data):
            size, cuts = block_bytes, []
            while not len(cuts) and at + size < len(data):  # more than once if a single token is longer
                kinds = classes[data[at:at + size + 1]]
                cuts = np.flatnonzero(kinds[1:] != kinds[:-1])
                size *= 2
            stop = at + int(cuts[-1]) + 1 if len(cuts) else len(data)
            hashes, rows = hashed_tokens(data[at:stop], np.array([0, stop - at]), classes)
            yield hashes, rows + first
            at = stop
