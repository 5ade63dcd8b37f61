"""Finding benchmark passages in documents by Wu-Manber multi-pattern search.

Words are runs of ASCII letters and digits and of all characters beyond ASCII, compared in lower case.
Each ``window`` consecutive words of a benchmark item are a test string; an item with fewer words is one.
Documents are rewritten as words between single blanks and searched for all test strings at once:

- a shift table says for each block of a few characters how far the search may jump ahead, as no test
  string holds the block nearer to its end;
- where it may not jump, the hash of that block selects the test strings that end their shortest common
  length there;
- these are compared with the document directly.

A task searches many stretches of its documents side by side with numpy. Test strings of similar length
share a table, since the shortest limits the jumps.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskscope.llm.blocks import Block, small_batches, text_blocks, text_bytes, word_bounds
from riskscope.session import checkpoint_dir

WORD_BYTES = np.isin(np.arange(256), list(b"0123456789abcdefghijklmnopqrstuvwxyz")) | (np.arange(256) >= 128)
LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256)).astype(np.uint8)
SHIFT_BITS = 18
LANES = 4096
NOTHING = (np.zeros(0, np.int64), np.zeros(0, np.int64))
#: Benchmark text that is searched for in one pass over the documents; its tables are broadcast.
PASS_BYTES = 1 << 20
FOUND = "struct<n_words:long,starts:array<long>,ends:array<long>,items:array<string>>"
FOUND_TYPE = pa.struct([("n_words", pa.int64()), ("starts", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64())), ("items", pa.list_(pa.string()))])


def spaced_words(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words of a block between single blanks, where each starts, and how many precede each document.

    A line feed between documents keeps test strings from matching across them.
    """
    data = LOWER[block.data]
    starts, ends, before = word_bounds(Block(block.ids, data, block.offsets), WORD_BYTES)
    sizes = ends - starts
    doc = np.repeat(np.arange(len(block.ids)), np.diff(before))
    places = np.cumsum(sizes) - sizes + np.arange(len(sizes)) + 1 + 2 * doc
    out = np.full(int(places[-1] + sizes[-1]) + 1 if len(places) else 1, 32, np.uint8)
    word_bytes = data[WORD_BYTES[data]]
    out[np.repeat(places - np.cumsum(sizes) + sizes, sizes) + np.arange(len(word_bytes))] = word_bytes
    out[places[np.flatnonzero(np.diff(doc)) + 1] - 2] = 10
    return out, places, before


def _eights(data: np.ndarray) -> np.ndarray:
    """The 8 bytes from each position of ``data`` on, as one number."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


@dataclass
class Table:
    """Shift table and suffix buckets for test strings of at least ``shortest`` bytes."""

    shortest: int
    block: int
    shifts: np.ndarray
    suffixes: np.ndarray  # hash of the block that ends each string's first ``shortest`` bytes, ascending
    strings: np.ndarray  # the strings as rows of 8-byte numbers, padded with zeros
    lengths: np.ndarray
    numbers: np.ndarray

    @classmethod
    def of(cls, strings: list[bytes], numbers: list[int]) -> Table:
        shortest = min(map(len, strings))
        block = min(8, shortest)
        width = -(-max(map(len, strings)) // 8) + 1
        padded = np.zeros((len(strings), width * 8), np.uint8)
        for row, string in zip(padded, strings):
            row[: len(string)] = np.frombuffer(string, np.uint8)
        shifts = np.full(1 << SHIFT_BITS, shortest - block + 1, np.int64)
        for jump in range(shortest - block, -1, -1):
            at = shortest - block - jump
            hashes = cls.hashes(np.ascontiguousarray(padded[:, at : at + 8]).view("<u8").ravel(), block)
            shifts[hashes] = jump
        order = np.argsort(hashes, kind="stable")
        return cls(shortest, block, shifts, hashes[order], padded.view("<u8")[order], np.array(list(map(len, strings)))[order], np.array(numbers)[order])

    @staticmethod
    def hashes(eights: np.ndarray, block: int) -> np.ndarray:
        return (((eights << np.uint64(64 - 8 * block)) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - SHIFT_BITS)).astype(np.int64)

    def search(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and number of each occurrence. ``text`` ends in zeros, more than the longest test string."""
        eights = _eights(text)
        last = len(text) - self.strings.shape[1] * 8 - self.block  # the last place of a block within the text
        lanes = np.linspace(self.shortest - self.block, max(last, 0) + 1, LANES + 1).astype(np.int64)
        at, ends, stops = lanes[:-1].copy(), lanes[1:], []
        while (going := at < ends).any():
            at, ends = at[going], ends[going]
            shifts = self.shifts[self.hashes(eights[at], self.block)]
            stops.append(at[shifts == 0])
            at = at + np.maximum(shifts, 1)
        stops = np.concatenate([np.zeros(0, np.int64), *stops])
        suffix = self.hashes(eights[stops], self.block)
        first, past = (np.searchsorted(self.suffixes, suffix, side) for side in ("left", "right"))
        counts = past - first
        row = np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        starts = np.repeat(stops - (self.shortest - self.block), counts)
        for column in range(self.strings.shape[1]):  # direct comparison, 8 bytes at a time
            left = np.clip(self.lengths[row] - 8 * column, 0, 8).astype(np.uint64)
            mask = np.where(left > 0, ~np.uint64(0) >> (np.uint64(64) - np.uint64(8) * np.maximum(left, np.uint64(1))), np.uint64(0))
            same = (eights[starts + 8 * column] & mask) == self.strings[row, column]
            row, starts = row[same], starts[same]
        return starts, self.numbers[row]


@dataclass
class TestStrings:
    """All test strings of some benchmark items."""

    __test__ = False
    tables: list[Table]
    words: np.ndarray
    items: list[list[str]]

    @classmethod
    def of(cls, rows: list[tuple[str, str]], window: int) -> TestStrings | None:
        items = defaultdict(set)
        for item, text in rows:
            block = next(text_blocks([pa.record_batch({"id": [0], "text": [text]})]))
            words = spaced_words(block)[0].tobytes().split()
            for i in range(max(1, len(words) - window + 1) if words else 0):
                items[b" %s " % b" ".join(words[i : i + window])].add(item)
        strings, by_length = list(items), defaultdict(list)
        for number, string in enumerate(strings):
            by_length[min(len(string), 64).bit_length()].append(number)
        tables = [Table.of([strings[n] for n in numbers], numbers) for numbers in by_length.values()]
        return cls(tables, np.array([len(s.split()) for s in strings], np.int64), [sorted(items[s]) for s in strings])

    def found(self, texts: pa.Array) -> pa.Array:
        """Per text: its word count, the word intervals covered by test strings, and the items they come from."""
        rows = [None] * len(texts)
        longest = max([t.strings.shape[1] for t in self.tables], default=0) * 8
        for block in text_blocks([pa.record_batch([pa.array(np.arange(len(texts))), texts], ["id", "text"])]):
            spaced, places, before = spaced_words(block)
            spaced = np.append(spaced, np.zeros(longest + 8, np.uint8))
            starts, numbers = (np.concatenate(x) for x in zip(NOTHING, *(t.search(spaced) for t in self.tables)))
            first = np.searchsorted(places, starts + 1)
            cover = np.bincount(first, minlength=len(places) + 1) - np.bincount(first + self.words[numbers], minlength=len(places) + 1)
            hit = np.cumsum(cover)[:-1] > 0
            doc = np.searchsorted(before, first, "right") - 1
            items = defaultdict(set)
            for d, number in set(zip(doc.tolist(), numbers.tolist())):
                items[d].update(self.items[number])
            for d, (row, a, b) in enumerate(zip(block.ids.tolist(), before[:-1].tolist(), before[1:].tolist())):
                edges = np.flatnonzero(np.diff(hit[a:b].astype(np.int8), prepend=0, append=0)).tolist() if d in items else []
                rows[row] = {"n_words": b - a, "starts": edges[::2], "ends": edges[1::2], "items": sorted(items.get(d, ()))}
        return pa.array(rows, FOUND_TYPE)



def _covered(starts: list[list[int]], ends: list[list[int]]) -> int:
    """Words in the union of interval lists."""
    total = reach = 0
    for a, b in sorted(pair for lists in zip(starts, ends) for pair in zip(*lists)):
        total += max(0, b - max(a, reach))
        reach = max(reach, b)
    return total


def _hits(starts: pd.Series, ends: pd.Series) -> pd.Series:
    return pd.Series([_covered(a, b) for a, b in zip(starts, ends)], dtype="int64")


def find_benchmark_text(documents: DataFrame, benchmark: DataFrame, window: int = 13) -> DataFrame:
    """The documents with the benchmark text each holds.

    New columns, which replace input columns of these names: ``n_words``, ``n_hit`` (words inside a test
    string), ``items`` (the item_ids, as strings in order), ``hit_starts`` and ``hit_ends`` (word intervals;
    those found in different passes may overlap) and ``contaminated``: whether test strings cover at least
    a twentieth of the words. A null or empty text has no words; items without text or id are passed over.

    Test strings are broadcast, ``PASS_BYTES`` of benchmark text at a time. A larger benchmark takes further
    passes over the documents. These are then stored with a number for each row, by which finds are joined, as
    a doc_id may be null or repeated.
    """
    spark = documents.sparkSession
    small_batches(spark)
    passes = max(1, -(-text_bytes(benchmark) // PASS_BYTES))
    items = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("string"), "text")

    def search(number: int):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == number).collect()
        strings = spark.sparkContext.broadcast(TestStrings.of([tuple(r) for r in rows], window))

        def found(texts: pa.Array) -> pa.Array:
            return strings.value.found(texts)

        return F.arrow_udf(found, FOUND)("text")

    if passes > 1:
        checkpoint_dir(spark)
        documents = documents.withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    found = documents.withColumn("_found", search(0))
    if passes > 1:
        more = [documents.select("_row", search(n).alias("_more")).where("size(_more.items) > 0") for n in range(1, passes)]
        more = reduce(DataFrame.unionAll, more).groupBy("_row").agg(F.collect_list("_more").alias("_more"))
        found = found.join(more, "_row", "left")
        parts = F.concat(F.array("_found"), F.coalesce("_more", F.array().cast(f"array<{FOUND}>")))
    else:
        parts = F.array("_found")
    found = found.withColumn("_parts", parts)
    columns = {
        "n_words": F.col("_found.n_words"),
        "n_hit": F.pandas_udf(_hits, "long")("_parts.starts", "_parts.ends"),
        "items": F.array_sort(F.array_distinct(F.flatten("_parts.items"))),
        "hit_starts": F.flatten("_parts.starts"),
        "hit_ends": F.flatten("_parts.ends"),
    }
    found = found.withColumns(columns).drop("_found", "_more", "_parts", "_row")
    return found.withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))


def contamination_report(spark, data_dir: str) -> DataFrame:
    """Per document, how much of it is benchmark text and a digest of the items it comes from."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = find_benchmark_text(documents, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    items = F.sha2(F.array_join("items", ","), 256).alias("items_sha256")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), items, "contaminated")
