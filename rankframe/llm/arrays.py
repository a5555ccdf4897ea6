"""Word and shingle arrays of Arrow text columns, computed with NumPy for a chunk of rows at once.

A chunk is a few megabytes of text, so the arrays stay small however many rows a batch holds; one
text longer than a chunk is a chunk of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2 << 20
#: Bytes of text that are hashed at a time, which bounds the memory that one very long text takes.
HASH_BYTES = 1 << 20

_BITS = (1 << 64) - 1
_BYTE_BASE, _WORD_BASE = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93
_BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """A table over the 256 bytes that is true within the given inclusive ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


#: Bytes of words between white space: all but tab to carriage return and the blank.
SPACED_WORD = ~byte_set((0x09, 0x0D), (0x20, 0x20))
#: Bytes of words of letters and digits; every byte of a non-ASCII character counts as a letter.
LETTER_WORD = byte_set((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))


class _Powers:
    """Powers of an odd base and of its inverse modulo 2**64, extended on demand."""

    def __init__(self, base: int):
        self._bases = np.array([base, pow(base, -1, 1 << 64)], np.uint64)
        self._table = np.ones((2, 1), np.uint64)

    def upto(self, n: int) -> np.ndarray:
        if self._table.shape[1] < n:
            steps = np.repeat(self._bases[:, None], n + n // 4, axis=1)
            steps[:, 0] = 1
            self._table = np.cumprod(steps, axis=1, dtype=np.uint64)
        return self._table[:, :n]


_byte_powers, _word_powers = _Powers(_BYTE_BASE), _Powers(_WORD_BASE)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; one-to-one, so distinct values stay distinct."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@dataclass
class Words:
    """The words of a chunk of texts.

    ``data`` holds the texts' bytes; word ``i`` is ``data[start[i]:end[i]]`` with 64-bit hash
    ``code[i]``; text ``r`` owns the words ``first[r]`` to ``first[r + 1]``.
    """

    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    code: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def row_of(self, words: np.ndarray) -> np.ndarray:
        """The text to which each word number belongs."""
        return np.searchsorted(self.first, words, side="right") - 1


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and each row's offsets; a null text has no bytes."""
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def words_of(texts: pa.Array, word_bytes: np.ndarray = SPACED_WORD, lower: bool = False) -> Words:
    """Find and hash the words of every text: the longest runs of ``word_bytes``.

    ``lower`` takes A-Z as a-z in the hashes; ``data`` keeps the texts as they are.
    """
    data, offsets = text_bytes(texts)
    n = len(data)
    inside = np.zeros(n + 1, bool)
    inside[:n] = word_bytes[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < n)]
    begins[cuts] = inside[cuts]
    ends[cuts - 1] = inside[cuts - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    codes = _BYTE_CODES
    if lower:
        codes = codes.copy()
        codes[0x41:0x5B] = codes[0x61:0x7B]
    return Words(data, offsets, start, end, _word_codes(data, start, end, codes), np.searchsorted(start, offsets))


def _word_codes(data: np.ndarray, start: np.ndarray, end: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """The hash of each word ``data[start[i]:end[i]]``, as a polynomial in the codes of its bytes."""
    code = np.empty(len(start), np.uint64)
    low = 0
    while low < len(start):
        a = int(start[low])
        high = int(np.searchsorted(end, a + HASH_BYTES, side="right"))
        if high <= low:  # one word longer than all that
            total, factor = 0, pow(_BYTE_BASE, HASH_BYTES, 1 << 64)
            for at in reversed(range(a, int(end[low]), HASH_BYTES)):
                block = codes[data[at:min(at + HASH_BYTES, int(end[low]))]]
                total = (total * factor + int((block * _byte_powers.upto(len(block))[0]).sum())) & _BITS
            code[low] = total
            low += 1
            continue
        b = int(end[high - 1])
        powers = _byte_powers.upto(b - a + 1)
        sums = np.zeros(b - a + 1, np.uint64)
        np.cumsum(codes[data[a:b]] * powers[0, :b - a], out=sums[1:])
        first, last = start[low:high] - a, end[low:high] - a
        code[low:high] = (sums[last] - sums[first]) * powers[1, first]
        low = high
    return mix(code)


def without_words(texts: pa.Array, words: Words, gone: np.ndarray) -> pa.Array:
    """The texts without the words marked in ``gone`` and the white space after them; null ones stay null."""
    places = np.flatnonzero(gone)
    if not len(places):
        return texts
    after = np.append(words.start, len(words.data))[places + 1]
    after = np.minimum(after, words.offsets[words.row_of(places) + 1])
    change = np.zeros(len(words.data) + 1, np.int8)
    np.add.at(change, words.start[places], 1)
    np.add.at(change, after, -1)
    keep = np.cumsum(change[:-1], dtype=np.int8) == 0
    offsets = np.append(0, np.cumsum(keep))[words.offsets]
    kept = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets), pa.py_buffer(words.data[keep]))
    return pc.if_else(texts.is_valid(), kept.cast(pa.string()), pa.scalar(None, pa.string()))


def window_codes(code: np.ndarray, length: int) -> np.ndarray:
    """Hash of ``length`` consecutive words from each word on; the last ``length - 1`` have none."""
    n = len(code)
    if n < length:
        return np.zeros(0, np.uint64)
    powers = _word_powers.upto(n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(code * powers[0, :n], out=sums[1:])
    return mix((sums[length:] - sums[:-length]) * powers[1, :n - length + 1])


def span_codes(code: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Hash of the words ``first[i]`` to ``last[i]`` (exclusive) for each ``i``."""
    powers = _word_powers.upto(len(code) + 1)
    sums = np.zeros(len(code) + 1, np.uint64)
    np.cumsum(code * powers[0, :len(code)], out=sums[1:])
    spans = (sums[last] - sums[first]) * powers[1, first]
    return mix(spans + (last - first).astype(np.uint64))


def row_chunks(batch: pa.RecordBatch, column: str, most: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of a batch whose texts hold about ``most`` bytes, one row at least."""
    _, offsets = text_bytes(batch.column(column))
    low = 0
    while low < batch.num_rows:
        high = int(np.searchsorted(offsets, offsets[low] + most, side="right")) - 1
        high = min(max(high, low + 1), batch.num_rows)
        yield batch.slice(low, high - low)
        low = high


def per_chunk(function: Callable[[pa.RecordBatch], pa.RecordBatch], column: str = "text",
              most: int = CHUNK_BYTES):
    """A ``mapInArrow`` function that applies ``function`` to chunks of rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in row_chunks(batch, column, most):
                out = function(chunk)
                if out.num_rows:
                    yield out
    return run


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers ``starts[i] … starts[i] + lengths[i] - 1`` of all ``i``, one after another."""
    total = int(lengths.sum())
    before = np.cumsum(lengths) - lengths
    return np.arange(total) + np.repeat(starts - before, lengths)
