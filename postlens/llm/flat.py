"""Whole Arrow columns of text as flat NumPy arrays: bytes, words, shingles, hashes.

The tasks of several operators look at every byte of their texts.  They take a
column's bytes as one array, half a megabyte at a time, and work on all texts
of such a piece at once; ``offsets`` says where each text begins and ends.

Words are runs of digits, ASCII letters and non-ASCII characters, A-Z lowered.
Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Bytes taken at once; a longer text is taken alone.  Work on a piece takes some 60 times its size in memory.
PIECE_BYTES = 1 << 19

U64 = np.uint64
# Odd multipliers with well-spread bits, for polynomial hashes modulo 2**64.
BASE = 0x9E3779B97F4A7C15
STEP = U64(0xD6E8FEB86659FD93)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
IS_WORD = np.zeros(256, dtype=bool)
for _first, _last in ((ord("0"), ord("9")), (ord("a"), ord("z")), (ord("A"), ord("Z")), (0x80, 0xFF)):
    IS_WORD[_first : _last + 1] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, one to one."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


BYTE_CODES = mix(np.arange(1, 257, dtype=U64))
LOWER_CODES = BYTE_CODES[LOWER]


class _Powers:
    """Powers of BASE and of its inverse, as many as the longest piece so far needs."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=U64)

    def reach(self, n: int) -> None:
        if n > len(self.up):
            n = max(n, PIECE_BYTES)
            self.up, self.down = (
                np.cumprod(np.concatenate([np.ones(1, dtype=U64), np.full(n - 1, f, dtype=U64)]), dtype=U64)
                for f in (U64(BASE), U64(pow(BASE, -1, 1 << 64)))
            )


_POWERS = _Powers()


def prefix_hashes(data: np.ndarray, codes: np.ndarray = BYTE_CODES) -> np.ndarray:
    """Polynomial hashes of all prefixes of ``data``; ``span_hash`` reads them."""
    _POWERS.reach(len(data) + 1)
    out = np.zeros(len(data) + 1, dtype=U64)
    np.cumsum(codes[data] * _POWERS.up[: len(data)], out=out[1:])
    return out


def span_hash(prefixes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the spans ``start:end``; equal spans have equal hashes wherever they stand."""
    return (prefixes[end] - prefixes[start]) * _POWERS.down[start]


def run_hashes(prefixes: np.ndarray, places: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all spans from one of the ``places`` to the one ``size`` further on."""
    at = prefixes[places]
    hashes = at[size:] - at[:-size]
    hashes *= _POWERS.down[places[:-size]]
    return hashes


@dataclass
class Piece:
    """Some consecutive texts of a column: rows ``first`` and on, bytes and offsets."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Index of the text that holds each byte position."""
        return np.searchsorted(self.offsets, positions, side="right") - 1


def pieces(column: pa.Array, size: int = PIECE_BYTES) -> Iterator[Piece]:
    """The texts of a string or binary column in pieces of at most ``size`` bytes, or one longer text."""
    column = column.fill_null(b"" if pa.types.is_binary(column.type) else "")
    if not len(column):
        return
    _, offsets, values = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(values, dtype=np.uint8) if values is not None else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1)
        yield Piece(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


@dataclass
class Words:
    """Start and end of every word, and the range of words of each text."""

    start: np.ndarray
    end: np.ndarray
    ranges: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.ranges)


def words(piece: Piece, is_word: np.ndarray = IS_WORD) -> Words:
    """The words of a piece; ``is_word`` tells of every byte whether it belongs to one."""
    inside = is_word[piece.data]
    change = np.empty(len(inside) + 1, dtype=bool)
    change[1:-1] = inside[1:] != inside[:-1]
    change[0], change[-1] = (inside[0], inside[-1]) if len(inside) else (False, False)
    starts = change[:-1] & inside
    ends = change[1:] & inside
    edges = piece.offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(inside))]
    starts[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    start = np.flatnonzero(starts)
    return Words(start, np.flatnonzero(ends) + 1, np.searchsorted(start, piece.offsets))


def word_hashes(piece: Piece, found: Words) -> np.ndarray:
    return mix(span_hash(prefix_hashes(piece.data, LOWER_CODES), found.start, found.end))


def grams(hashes: np.ndarray, ranges: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` items that stay within their text, and the texts' ranges.

    A text of fewer items, but not none, gives one run of all it has.
    """
    counts = np.diff(ranges)
    end = np.repeat(ranges[1:], counts)
    at = np.arange(len(hashes))
    total = np.zeros(len(hashes), dtype=U64)
    factor = U64(1)
    for j in range(size):
        rest = len(hashes) - j
        if rest <= 0:
            break
        total[:rest] += np.where(at[j:] < end[:rest], hashes[j:] * factor, U64(0))
        factor = U64((int(factor) * int(STEP)) % (1 << 64))
    whole = (at + size <= end) | ((at == np.repeat(ranges[:-1], counts)) & (np.repeat(counts, counts) < size))
    return mix(total[whole]), np.concatenate([[0], np.cumsum(whole)])[ranges]


def signatures(hashes: np.ndarray, ranges: np.ndarray, size: int, first: int = 0) -> np.ndarray:
    """``size`` min-hashes of each range of ``hashes``, a row each; empty ranges get the largest value.

    Signatures that begin at a ``first`` beyond the end of others are independent of them.

    Every permutation gives two of them: its smallest value and, half a row
    on, its largest, which is as good a sample of the range as the smallest.
    """
    out = np.full((len(ranges) - 1, size), np.iinfo(np.uint32).max, dtype=np.uint32)
    full = np.flatnonzero(np.diff(ranges) > 0)
    short = (hashes >> U64(32)).astype(np.uint32)
    half = (size + 1) // 2
    seeds = mix(np.arange(1000 + first, 1000 + first + half, dtype=U64))
    factors, masks = (seeds >> U64(32)).astype(np.uint32) | np.uint32(1), seeds.astype(np.uint32)
    # Runs of texts that fit the processor's cache, each hashed `half` times there.
    step, at = 1 << 15, 0
    while at < len(full):
        begin = ranges[full[at]]
        stop = max(at + 1, int(np.searchsorted(ranges[full + 1], begin + step, side="right")))
        part = full[at:stop]
        block = short[begin : ranges[part[-1] + 1]]
        starts = ranges[part] - begin
        hashed, ends = np.empty_like(block), np.empty((size, len(part)), dtype=np.uint32)
        for i in range(half):
            np.multiply(np.bitwise_xor(block, masks[i], out=hashed), factors[i], out=hashed)
            np.minimum.reduceat(hashed, starts, out=ends[i])
            if half + i < size:
                np.maximum.reduceat(hashed, starts, out=ends[half + i])
        out[part] = ends.T
        at = stop
    return out


def keys(signature: np.ndarray, trees: int, depth: int) -> np.ndarray:
    """One 64-bit key for the first ``depth`` values of each of ``trees`` equal parts of a signature."""
    parts = signature.reshape(len(signature), trees, signature.shape[1] // trees)[:, :, :depth].astype(U64)
    total = np.zeros(parts.shape[:2], dtype=U64)
    for j in range(depth):
        total = mix(total * STEP + parts[:, :, j])
    return total
