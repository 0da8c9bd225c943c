"""Words of many texts at once, as numpy arrays over the UTF-8 bytes of an Arrow column.

Splitting a text into Python strings costs more than most of what is done
with its words.  These helpers look at the bytes of a whole Arrow slice
instead: a 256-entry table says which bytes belong to words (every byte of a
non-ASCII character is 0x80 or more, so one table serves all of UTF-8), runs
of such bytes are words, and each word gets a 64-bit hash.  Slices are kept
small, so memory does not grow with the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)
# Words of more bytes than this are hashed one by one.
_LONG_WORD = 512


def byte_table(is_word, lower: bool = True) -> np.ndarray:
    """Table byte -> byte to hash, 0 for separators; `is_word` judges the ASCII characters after lower-casing."""
    table = np.zeros(256, np.uint8)
    for code in range(1, 256):
        low = code + 32 if lower and 65 <= code <= 90 else code
        if code >= 128 or is_word(chr(low)):
            table[code] = low
    return table


# Lower-cased letters and digits of ASCII and every other character beyond it.
ALNUM = byte_table(lambda c: c in "0123456789abcdefghijklmnopqrstuvwxyz")
# Everything but white space and control characters, lower-cased.
VISIBLE = byte_table(lambda c: "!" <= c <= "~")


def slices(batch: pa.RecordBatch, text: str = "text", max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of a batch, each of about `max_bytes` of text (one text at least)."""
    if not batch.num_rows:
        return
    size = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    part = (np.cumsum(size, dtype=np.int64) - size) // max_bytes
    first = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
    for a, b in zip(first, first[1:]):
        yield batch.slice(a, b - a)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column, one text after another, and the n + 1 text bounds. Null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    n = len(column)
    if not n:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, bounds, data = column.buffers()
    bounds = np.frombuffer(bounds, np.int64)[column.offset: column.offset + n + 1]
    data = np.frombuffer(data, np.uint8)[bounds[0]: bounds[-1]] if data is not None else np.zeros(0, np.uint8)
    return data, bounds - bounds[0]


@dataclass
class Words:
    """Words in reading order: byte range, index of their text, and hash."""

    start: np.ndarray
    end: np.ndarray
    doc: np.ndarray
    hash: np.ndarray

    def per_doc(self, n_docs: int) -> np.ndarray:
        return np.bincount(self.doc, minlength=n_docs)

    def grams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of n consecutive words of one text."""
        m = len(self.hash) - n + 1
        if m <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        at = np.flatnonzero(self.doc[:m] == self.doc[n - 1:])
        return at, combine([self.hash[at + j] for j in range(n)])


def mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * _MIX
    h = (h ^ (h >> np.uint64(29))) * _MULTIPLIER
    return h ^ (h >> np.uint64(32))


def combine(hashes: list[np.ndarray]) -> np.ndarray:
    """Hash of a sequence of word hashes, given by position."""
    total = np.zeros_like(hashes[0])
    for h in hashes:
        total = total * _MULTIPLIER + h
    return mix(total)


def words(data: np.ndarray, bounds: np.ndarray, table: np.ndarray = ALNUM) -> Words:
    """Maximal runs of word bytes; a run never crosses the bound of a text."""
    n = len(data)
    low = np.zeros(n + 8, np.uint8)
    np.take(table, data, out=low[:n])
    inside = low[: n + 1] != 0
    change = np.zeros(n + 1, bool)
    change[1:] = inside[1:] != inside[:-1]
    change[0] = True
    change[bounds] = True
    edge = np.flatnonzero(change)
    first = np.flatnonzero(inside[edge])
    start, end = edge[first], edge[np.minimum(first + 1, len(edge) - 1)]
    doc = np.searchsorted(bounds, start, side="right") - 1
    return Words(start, end, doc, _hash(low, start, end))


def _hash(low: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte range, eight bytes a step."""
    length = end - start
    h = length.astype(np.uint64) * _MULTIPLIER
    eight = np.ndarray((max(len(low) - 7, 0),), "<u8", low.data, strides=(1,))
    keep = np.array([(1 << (8 * k)) - 1 for k in range(9)], np.uint64)
    at, step = np.flatnonzero(length <= _LONG_WORD), 0
    while len(at):
        left = length[at] - step
        part = eight[start[at] + step] & keep[np.minimum(left, 8)]
        h[at] = mix(h[at] ^ part) * _MULTIPLIER + part
        step += 8
        at = at[left > 8]
    for i in np.flatnonzero(length > _LONG_WORD):
        h[i] = int.from_bytes(blake2b(low[start[i]: end[i]].tobytes(), digest_size=8).digest(), "little")
    return mix(h)
