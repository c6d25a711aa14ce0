"""Arrow text batches as byte arrays, and polynomial fingerprints of their parts.

Spark hands a task its rows in Arrow batches. ``text_blocks`` cuts them into
blocks of a quarter of a megabyte, whatever the number of rows, so a task's memory
does not depend on the batch size; a single longer text makes a block of its own.

Fingerprints are 64-bit polynomial hashes with wrap-around. With one running sum
over a block, the fingerprint of any part costs one subtraction and one
multiplication, and equal parts have equal fingerprints wherever they stand.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 18
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (one-to-one)."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(size, _BASE), np.full(size, _BASE_INVERSE)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of the base and of its inverse."""
    return _powers(max(1 << int(size).bit_length(), 2 * BLOCK_BYTES))


class TextBlock:
    """Some rows' texts, one after the other, each followed by a newline.

    ``data`` holds the UTF-8 bytes; text ``i`` is ``data[starts[i]:ends[i]]``.
    Null texts are empty.
    """

    def __init__(self, rows: pa.RecordBatch, texts: pa.Array):
        self.rows = rows
        joined = pc.binary_join_element_wise(texts, *(pa.scalar(x, pa.large_string()) for x in ("", "\n")))
        offsets = np.frombuffer(joined.buffers()[1], np.int64)[joined.offset : joined.offset + len(joined) + 1]
        data = joined.buffers()[2]
        self.data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)
        self.starts = offsets[:-1] - offsets[0]
        self.ends = offsets[1:] - offsets[0] - 1

    def running_sum(self, data: np.ndarray | None = None) -> np.ndarray:
        """The running sum from which ``part_hash`` takes fingerprints."""
        return running_sum(_BYTE_VALUES[self.data if data is None else data])


def running_sum(values: np.ndarray) -> np.ndarray:
    """The running sum of any 64-bit values from which ``part_hash`` takes fingerprints."""
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(len(values) + 1)[0][: len(values)], out=total[1:])
    return total


def part_hash(total: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Unmixed fingerprints of the parts ``[starts, ends)`` of a block."""
    return (total[ends] - total[starts]) * powers(len(total))[1][starts]


def text_blocks(batches: Iterable[pa.RecordBatch], column: str, size: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Blocks of about ``size`` bytes of text, in row order."""
    for batch in batches:
        texts = pc.fill_null(batch.column(column).cast(pa.large_string()), "")
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
        start = 0
        while start < len(texts):
            end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1)
            yield TextBlock(batch.slice(start, end - start), texts.slice(start, end - start))
            start = end
    # Spark keeps its Python workers for later tasks, and they keep what is not given back.
    pa.default_memory_pool().release_unused()


def word_places(data: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of some bytes start, and where they end."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = word_bytes[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


class Words:
    """The words of a block: fingerprints, byte ranges and counts by text.

    ``word_bytes`` says for each of the 256 byte values whether it belongs to a
    word. Letters A to Z count as a to z, unless ``exact``. Words never cross texts:
    the newline between texts must not be a word byte.
    """

    def __init__(self, block: TextBlock, word_bytes: np.ndarray, exact: bool = False):
        data = block.data if exact else _LOWER[block.data]
        self.starts, self.ends = word_places(data, word_bytes)
        self.hashes = mix(part_hash(block.running_sum(data), self.starts, self.ends))
        self.first = np.searchsorted(self.starts, block.starts)
        self.counts = np.searchsorted(self.starts, block.ends) - self.first


_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def split_by(separators: str) -> np.ndarray:
    """Word bytes: every byte but the given ASCII separators."""
    inside = np.ones(256, bool)
    inside[np.frombuffer(separators.encode("ascii"), np.uint8)] = False
    return inside


def signed(values: np.ndarray) -> pa.Array:
    """64-bit fingerprints as Spark's LONG, with the same bits."""
    return pa.array(np.ascontiguousarray(values).view(np.int64))


def ranges(first: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers ``first[i] .. first[i] + counts[i] - 1`` for every ``i``, in order."""
    ends = np.cumsum(counts)
    return np.repeat(first - ends + counts, counts) + np.arange(ends[-1] if len(ends) else 0)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of each text's runs of ``size`` words, and their number by text.

    A text of fewer words, but not none, has one shingle: all of its words.
    """
    counts = np.where(words.counts >= size, words.counts - size + 1, np.minimum(words.counts, 1))
    begin = ranges(words.first, counts)
    padded = np.append(words.hashes, np.zeros(size, np.uint64))
    length = np.repeat(np.minimum(words.counts, size), counts)
    total = length.astype(np.uint64)
    for place in range(size):
        total = total * _BASE + np.where(length > place, padded[begin + place], np.uint64(0))
    return mix(total), counts


def whole_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[tuple[pa.Table, list[int]]]:
    """Rows that come sorted by ``key``, as tables that hold whole groups.

    Each table comes with the row numbers at which its groups start, and its end.
    """
    rest = None
    for batch in chain(batches, [None]):
        if batch is not None:
            rest = pa.concat_tables([rest, pa.table(batch)] if rest is not None else [pa.table(batch)])
        if rest is None or not len(rest):
            continue
        keys = rest.column(key).to_numpy()
        starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])).tolist()
        end = len(keys) if batch is None else starts[-1]
        if end:
            yield rest.slice(0, end).combine_chunks(), [*(x for x in starts if x < end), end]
        rest = rest.slice(end)
