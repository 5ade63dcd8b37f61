"""Texts as byte arrays: cutting record batches into bounded blocks and hashing stretches of them.

Tasks that look at every byte or word of a collection work on blocks of documents whose texts lie
behind one another in a single numpy array, so no Python object is made per word. A block holds about
``BLOCK_BYTES`` of text; a longer document forms a block of its own. The arrays derived from a block
take up to about 80 bytes per byte of text.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BLOCK_BYTES = 1 << 18
PRIME = np.uint64((1 << 61) - 1)
HALF, LOW = np.uint64(31), np.uint64((1 << 31) - 1)
_random = np.random.default_rng(20)
BASE, OTHER_BASE = (int(n) for n in _random.integers(1 << 60, (1 << 61) - 1, 2))
#: Values that numpy works on at a time, so that what lies between stays in the processor's cache.
STRIDE = 1 << 13


@dataclass
class Block:
    """Documents behind one another: ``data[offsets[i]:offsets[i + 1]]`` is the text of ``ids[i]``."""

    ids: np.ndarray
    data: np.ndarray
    offsets: np.ndarray


def release_memory() -> None:
    """Give freed memory back to the system.

    Python workers live on between stages, and each would keep the most that it ever needed.
    """
    if hasattr(libc := ctypes.CDLL(None), "malloc_trim"):  # only the GNU C library keeps what arrays have freed
        libc.malloc_trim(0)
    pa.default_memory_pool().release_unused()


def released_after(work: Callable[[pa.Table], pa.Table]) -> Callable[[pa.Table], pa.Table]:
    """``work`` on a group of rows that then gives back the memory it took."""

    def tidy(group: pa.Table) -> pa.Table:
        result = work(group)
        release_memory()
        return result

    return tidy


def text_blocks(batches: Iterable[pa.RecordBatch], size: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut batches of (id, text) into blocks in which ids ascend. A null text counts as empty."""
    for batch in batches:
        release_memory()
        ids = batch.column(0)
        if batch.num_rows == 0:
            continue
        order = pc.sort_indices(ids)
        ids = ids.take(order).to_numpy(zero_copy_only=False)
        texts = pc.fill_null(batch.column(1).cast(pa.large_binary()), b"").take(order)
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        first = 0
        while first < len(ids):
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
            yield Block(ids[first:last], data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
            first = last
        del batch, ids, texts, offsets, data, order
    release_memory()  # an idle worker holds no texts


def _squeezed(texts: pa.Array) -> pa.Array:
    packer = zstandard.ZstdCompressor(3, write_checksum=False)
    return pa.array([packer.compress(text.as_buffer()) if text.is_valid else None for text in texts], pa.binary())


def unsqueezed(texts: pa.Array) -> pa.Array:
    """The texts that ``with_squeezed_text`` compressed."""
    return pa.array([zstandard.decompress(text.as_buffer()) if text.is_valid else None for text in texts], pa.binary()).cast(pa.string())


def with_squeezed_text(documents: DataFrame) -> DataFrame:
    """``documents`` with their texts compressed for a shuffle."""
    return documents.withColumn("text", F.arrow_udf(_squeezed, "binary")(F.col("text").cast("string")))


def small_batches(spark: SparkSession) -> None:
    """Let Python tasks of this session take rows in small batches, as texts are long."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "16m")


def text_bytes(documents: DataFrame) -> int:
    """UTF-8 bytes of all texts, from which jobs derive how many pieces their data is dealt into."""
    return documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def pieces(total_bytes: int, piece_bytes: int, least: int) -> int:
    """The power of two, at least ``least``, that keeps pieces of ``total_bytes`` under ``piece_bytes``."""
    n = least
    while n * piece_bytes < total_bytes:
        n *= 2
    return n


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, in place, so that any of them may select a bucket."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    values ^= values >> np.uint64(31)
    return values


def _folded(values: np.ndarray) -> np.ndarray:
    """64-bit values modulo ``PRIME``."""
    values = (values & PRIME) + (values >> np.uint64(61))
    return np.minimum(values, values - PRIME)  # below the prime, the difference wraps around to a large value


def _times(left: np.ndarray, right: np.ndarray | np.uint64) -> np.ndarray:
    """Products modulo ``PRIME`` of values below it, put together from halves of 31 bits."""
    left_high, left_low, right_high, right_low = left >> HALF, left & LOW, right >> HALF, right & LOW
    middle = left_low * right_high + left_high * right_low
    return _folded((left_high * right_high << np.uint64(1)) + _lifted(middle) + left_low * right_low)


def _lifted(values: np.ndarray) -> np.ndarray:
    """Values below 2**62 times 2**31, modulo ``PRIME`` but not below it."""
    return (values >> np.uint64(30)) + ((values & np.uint64((1 << 30) - 1)) << HALF)


def _powers_of(base: int, size: int) -> np.ndarray:
    powers = np.ones(1, np.uint64)
    while len(powers) < size:
        powers = np.append(powers, _times(powers, np.uint64(pow(base, len(powers), int(PRIME)))))
    return powers


@lru_cache(maxsize=2)
def _powers(size: int, base: int) -> tuple[np.ndarray, np.ndarray]:
    return _powers_of(base, size), _powers_of(pow(base, -1, int(PRIME)), size)


class RollingHash:
    """Rabin-Karp hashes of any stretches of a sequence of bytes or of 64-bit values, each from two prefix sums.

    They are polynomials modulo the prime 2**61 - 1 at a random base, so two different stretches of n values
    agree with a probability of at most n / 2**61, whatever their pattern. Hashes at another ``base`` are
    independent of them.
    """

    def __init__(self, values: np.ndarray, base: int = BASE):
        up, self.down = _powers(max(2 * BLOCK_BYTES, 1 << (len(values) + 1).bit_length()), base)
        self.sums = np.zeros(len(values) + 1, np.uint64)
        high = low = np.uint64(0)
        for at in range(0, len(values), STRIDE):
            part, power = values[at : at + STRIDE], up[at : min(at + STRIDE, len(values))]
            if values.dtype == np.uint8:  # products of halves of the power stay small
                part = part.astype(np.uint64) + np.uint64(1)
                highs, lows = part * (power >> HALF), part * (power & LOW)
            else:
                terms = _times(_folded(part), power)
                highs, lows = terms >> HALF, terms & LOW
            highs[0] += high
            lows[0] += low
            highs, lows = np.cumsum(highs), np.cumsum(lows)  # below 2**62
            high, low = highs[-1] % PRIME, lows[-1] % PRIME
            self.sums[at + 1 : at + 1 + len(part)] = _folded(_lifted(highs) + lows)

    def _between(self, before: np.ndarray, after: np.ndarray, down: np.ndarray) -> np.ndarray:
        hashes = np.empty(len(before), np.uint64)
        for at in range(0, len(before), STRIDE):
            part = slice(at, at + STRIDE)
            hashes[part] = mixed(_times(_folded(after[part] + PRIME - before[part]), down[part]))
        return hashes

    def stretches(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of ``values[start:end]`` for each pair of bounds."""
        return self._between(self.sums[starts], self.sums[ends], self.down[starts])

    def windows(self, length: int) -> np.ndarray:
        """Hashes of every ``length`` consecutive values."""
        return self._between(self.sums[:-length], self.sums[length:], self.down[: max(0, len(self.sums) - length)])


def word_bounds(block: Block, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word, and how many words precede each document.

    ``in_word[byte]`` says which bytes belong to words; words never cross documents.
    """
    inside = in_word[block.data]
    edges = block.offsets[:-1][np.diff(block.offsets) > 0]
    before = np.zeros(len(inside), bool)
    before[1:] = inside[:-1]
    before[edges] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.zeros(len(inside), bool)
    after[:-1] = inside[1:]
    after[edges[1:] - 1] = False
    ends = np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(starts, block.offsets)
