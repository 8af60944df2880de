"""Vectorised word splitting and hashing of Arrow text columns.

Task-side helpers of the operators that work on word sequences. A whole batch of texts is
handled as one byte buffer, so no Python object is made per word. Memory stays bounded
because ``slices`` cuts a batch into runs of documents of a few megabytes of text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 8_000_000

_ASCII = np.arange(256)
# Words are runs of bytes outside the ASCII blanks (space, tab to carriage return).
NOT_BLANK = ~((_ASCII == 0x20) | ((_ASCII >= 0x09) & (_ASCII <= 0x0D)))
# Letters and digits of ASCII, and every byte of a longer UTF-8 character.
ALPHANUMERIC = (
    ((_ASCII >= 0x30) & (_ASCII <= 0x39))
    | ((_ASCII >= 0x41) & (_ASCII <= 0x5A))
    | ((_ASCII >= 0x61) & (_ASCII <= 0x7A))
    | (_ASCII >= 0x80)
)
_LOWER = np.where((_ASCII >= 0x41) & (_ASCII <= 0x5A), _ASCII + 32, _ASCII).astype(np.uint8)

_LANE_MASK = np.array([(1 << (8 * n)) - 1 for n in range(9)], dtype=np.uint64)
_ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every input bit over the output."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@dataclass
class Words:
    """The words of a run of documents.

    ``data`` holds the words joined by single spaces, document after document, and eight
    spare bytes; word i is ``data[starts[i]:ends[i]]``; document d has the words
    ``first[d]`` to ``first[d + 1] - 1``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def __post_init__(self) -> None:
        # lanes[i] is the eight bytes from byte i on, as one integer.
        self.lanes = np.ndarray((len(self.data) - 7,), "<u8", self.data, 0, (1,))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each whole word."""
        length = self.ends - self.starts
        out = mix(length.astype(np.uint64) + _ODD)
        active, at = np.arange(len(length)), self.starts
        while len(active):
            left = self.ends[active] - at
            lane = self.lanes[at] & _LANE_MASK[np.minimum(left, 8)]
            out[active] = mix(out[active] * _ODD ^ lane)
            more = left > 8
            active, at = active[more], at[more] + 8
        return out

    def left_in_document(self) -> np.ndarray:
        """For each word, how many words its document has from it on."""
        counts = np.diff(self.first)
        return np.repeat(self.first[1:], counts) - np.arange(len(self.starts))

    def text(self, start: int, stop: int) -> bytes:
        """Words start to stop - 1 of one document, joined by single spaces."""
        return self.data[self.starts[start] : self.ends[stop - 1]].tobytes() if stop > start else b""


def split(texts: pa.Array, word_bytes: np.ndarray = NOT_BLANK, lower: bool = False) -> Words:
    """The words of each text; a null text has none. ``lower`` folds A-Z only."""
    values = texts.cast(pa.large_binary()).fill_null(b"")
    buffers = values.buffers()
    bounds = np.frombuffer(buffers[1], np.int64)[values.offset : values.offset + len(values) + 1]
    size = int(bounds[-1] - bounds[0]) if len(values) else 0
    if not size:
        return Words(np.zeros(8, np.uint8), *np.zeros((2, 0), np.int64), np.zeros(len(values) + 1, np.int64))
    data = np.frombuffer(buffers[2], np.uint8)[bounds[0] : bounds[-1]]
    bounds = bounds - bounds[0]
    inside = word_bytes[data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    edges = bounds[1:-1][(bounds[1:-1] > 0) & (bounds[1:-1] < size)]
    begins[edges] = inside[edges]
    stops[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    first = np.searchsorted(starts, bounds)
    # Close up: each word is followed by exactly one space.
    length = ends - starts
    moved = np.zeros(len(starts), np.int64)
    np.cumsum(length[:-1] + 1, out=moved[1:])
    packed = np.full(int(length.sum()) + len(length) + 8, 0x20, np.uint8)
    inside_out = np.ones(len(packed) - 8, bool)
    inside_out[moved + length] = False
    kept = data[inside]
    packed[:-8][inside_out] = _LOWER[kept] if lower else kept
    return Words(packed, moved, moved + length, first)


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``limit`` bytes of text each; one longer text stands alone."""
    values = texts.cast(pa.large_binary())
    sizes = np.diff(np.frombuffer(values.buffers()[1], np.int64)[values.offset : values.offset + len(values) + 1]) if len(values) else []
    start, held = 0, 0
    for row, size in enumerate(sizes):
        if held and held + size > limit:
            yield start, row
            start, held = row, 0
        held += int(size)
    if start < len(values):
        yield start, len(values)


def sliced(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The batches cut by the size of a text column."""
    for batch in batches:
        for start, stop in slices(batch.column(column), limit):
            yield batch.slice(start, stop - start)


def chained(hashes: np.ndarray, count: int) -> np.ndarray:
    """For each position, a hash of the ``count`` hashes from it on (cut at the end).

    Positions within ``count`` of the end of their document mix in the next document's
    words, so callers keep only positions with enough words left.
    """
    have, out = 1, hashes
    while have < count:
        step = min(have, count - have)
        after = np.zeros_like(out)
        after[: max(0, len(out) - step)] = out[step:]
        out = mix(out * _ODD + (after ^ np.uint64(have + step)))
        have += step
    return out


def shingles(words: Words, count: int, shorter: Iterable[int] = ()) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``count`` words, and the document of each.

    A document with some but fewer words gives its whole word sequence as one shingle. Runs
    of the lengths in ``shorter`` are added, hashed like a whole document of that length.
    """
    hashes = words.hashes()
    left = words.left_in_document()
    sizes = np.diff(words.first)
    document = np.repeat(np.arange(len(sizes)), sizes)
    runs = chained(hashes, count)
    valid = left >= count
    for d in np.flatnonzero((sizes > 0) & (sizes < count)):
        at = words.first[d]
        runs[at] = chained(hashes[at : words.first[d + 1]], int(sizes[d]))[0] ^ np.uint64(sizes[d])
        valid[at] = True
    found, owner = [runs[valid]], [document[valid]]
    for length in shorter:
        found.append(chained(hashes, length)[left >= length] ^ np.uint64(length))
        owner.append(document[left >= length])
    if len(found) == 1:
        return found[0], owner[0]
    owner = np.concatenate(owner)
    order = np.argsort(owner, kind="stable")
    return np.concatenate(found)[order], owner[order]


def distinct_shingles(words: Words, count: int, shorter: Iterable[int] = ()) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each document, sorted within it, and where each
    document's begin (with the total at the end)."""
    runs, document = shingles(words, count, shorter)
    bounds = np.searchsorted(document, np.arange(len(words.first)))
    for start, stop in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        runs[start:stop].sort()
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:] != runs[:-1]) | (document[1:] != document[:-1])
    return runs[new], np.searchsorted(document[new], np.arange(len(words.first)))
