"""Groups of nearly equal documents by MinHash bands and odd sketches.

A document is the set of its shingles, runs of ``words`` consecutive words in lower case. Two documents are
linked when the Jaccard similarity of their sets reaches a threshold; groups are what links connect.

1. Documents with equal sets form a class, of which only the smallest doc_id goes on.
2. MinHash values are cut into bands. Each document is paired with the smallest one of every band it shares.
   At the threshold, the chance that two documents share no band is below one in a million.
3. The MinHash values, folded into a bitmap of parities (an odd sketch), estimate a pair's similarity from
   the bits in which two bitmaps differ, most precisely for similar documents. Hopeless pairs end here.
4. Full sets confirm the pairs that stay; what they link forms components.
5. Where a band holds several components, links between them may be missing. Its documents are joined on
   their rarest shingles: two sets that reach the threshold share one of those. Sketches and then full sets
   decide on the pairs that meet. So no link is lost, though a group of copies never has all its pairs listed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskscope.llm.blocks import Block, RollingHash, mixed, small_batches, text_blocks, word_bounds
from riskscope.session import checkpoint_dir

IN_WORD = ~np.isin(np.arange(256), list(b" \t\n\v\f\r"))
LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256)).astype(np.uint8)
SAMPLES = 128
SKETCH_BITS = 256
MISS = 1e-6
#: Counters that tell rare shingles from common ones; shingles that share one count as equally common.
COUNTERS = 1 << 20
#: A shingle of up to the square of this many sets is joined in one part.
PART_ROOT = 32
FEATURES = "doc_id long, n_shingles long, set_key array<long>, bands array<long>, sketch array<long>"
_random = np.random.default_rng(8)
FACTORS, TERMS = _random.integers(0, 2**32, (2, SAMPLES), dtype=np.uint32)
FACTORS |= np.uint32(1)


def band_rows(threshold: float) -> int:
    """MinHash values in a band: as many as still find all but ``MISS`` of the pairs at the threshold."""
    fitting = [rows for rows in range(1, SAMPLES + 1) if (1 - threshold**rows) ** (SAMPLES // rows) <= MISS]
    return max(fitting, default=1)


@lru_cache
def differing_bits(threshold: float) -> int:
    """Bits in which the sketches of a pair at the threshold differ at most, but for ``MISS`` of such pairs.

    Each MinHash value that differs flips two random bits, which may coincide with others.
    """
    odd = np.eye(1, SKETCH_BITS + 1)[0]  # chance of each number of differing bits
    bits, total = np.arange(SKETCH_BITS + 1), np.zeros(SKETCH_BITS + 1)
    for differing in range(SAMPLES + 1):
        total += comb(SAMPLES, differing) * (1 - threshold) ** differing * threshold ** (SAMPLES - differing) * odd
        for _ in range(2):
            up, down = odd * (1 - bits / SKETCH_BITS), odd * bits / SKETCH_BITS
            odd = np.append(0, up[:-1]) + np.append(down[1:], 0)
    above = np.cumsum(total[::-1])[::-1] - total
    return int(np.argmax(above <= MISS))


def shingle_sets(block: Block, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of all documents of a block, as 64-bit numbers, and where each document's begin.

    A document with fewer words than a shingle has one, of all its words; without words it has none.
    """
    block = Block(block.ids, LOWER[block.data], block.offsets)
    starts, ends, before = word_bounds(block, IN_WORD)
    hashes = RollingHash(RollingHash(block.data).stretches(starts, ends))
    counts = np.diff(before)
    runs = np.where(counts > 0, np.maximum(counts - words + 1, 1), 0)
    doc = np.repeat(np.arange(len(counts)), runs)
    until = np.append(0, np.cumsum(runs))
    first = np.arange(until[-1]) - until[doc] + before[doc]
    shingles = hashes.stretches(first, np.minimum(first + words, before[doc + 1]))
    sets = [np.unique(shingles[a:b]) for a, b in zip(until, until[1:])]
    return np.concatenate([shingles[:0], *sets]), np.append(0, np.cumsum([len(one) for one in sets], dtype=np.int64))


def _longs(values: np.ndarray) -> pa.Array:
    """Rows of 64-bit numbers as lists."""
    values = np.ascontiguousarray(values).view(np.int64)
    return pa.ListArray.from_arrays(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1], values.ravel())


def _features(block: Block, words: int, rows: int) -> pa.RecordBatch:
    shingles, bounds = shingle_sets(block, words)
    sizes = np.diff(bounds)
    full = sizes > 0
    heads = bounds[:-1][full]
    low = shingles.astype(np.uint32)
    least = np.zeros((len(sizes), SAMPLES), np.uint32)
    if len(heads):
        for n, (factor, term) in enumerate(zip(FACTORS, TERMS)):
            least[full, n] = np.minimum.reduceat(low * factor + term, heads)
    bands = np.zeros((len(sizes), SAMPLES // rows), np.uint64)
    for n in range(rows):
        bands = bands * np.uint64(0x9E3779B97F4A7C15) + least[:, n :: rows][:, : bands.shape[1]]
    bands = mixed(bands + np.arange(bands.shape[1], dtype=np.uint64) * np.uint64(0xD1B54A32D192ED03))
    places = mixed(least.astype(np.uint64) + (np.arange(SAMPLES, dtype=np.uint64) << np.uint64(32))) % np.uint64(SKETCH_BITS)
    places += np.arange(len(sizes), dtype=np.uint64)[:, None] * np.uint64(SKETCH_BITS)
    odd = np.bincount(places.ravel().astype(np.int64), minlength=len(sizes) * SKETCH_BITS).astype(np.uint8) & 1
    sketches = np.packbits(odd.reshape(-1, SKETCH_BITS), axis=1)
    keys = np.zeros((len(sizes), 3), np.uint64)
    keys[:, 0] = sizes
    if len(heads):
        keys[full, 1] = np.add.reduceat(shingles, heads)
        keys[full, 2] = np.bitwise_xor.reduceat(mixed(shingles * np.uint64(3)), heads)
    columns = [pa.array(block.ids), pa.array(sizes), _longs(keys), _longs(bands), _longs(sketches)]
    return pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_key", "bands", "sketch"])


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each node of the links (a, b) is connected with: (node, label)."""
    both = links.select("a", "b").unionAll(links.select("b", "a")).distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min(F.least("a", "b")).alias("label")).checkpoint()
    while True:
        near = both.join(labels.select(F.col("node").alias("b"), "label"), "b").groupBy(F.col("a").alias("node")).agg(F.min("label").alias("near"))
        lower = labels.join(near, "node").select("node", F.col("label").alias("old"), F.least("label", "near").alias("via"))
        onward = labels.select(F.col("node").alias("via"), F.col("label").alias("further"))
        moved = lower.join(onward, "via").select("node", "old", F.least("via", "further").alias("label")).checkpoint()
        labels = moved.select("node", "label")
        if moved.where("label < old").isEmpty():
            return labels


def _similar(threshold: float):
    """Whether two shingle sets, packed as sorted numbers, reach the threshold."""

    def linked(left: pa.Array, right: pa.Array) -> pa.Array:
        out = []
        for a, b in zip(left, right):
            a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
            shared = len(np.intersect1d(a, b, assume_unique=True))
            out.append(_reaches(shared, len(a) + len(b) - shared, threshold))
        return pa.array(out, pa.bool_())

    return F.arrow_udf(linked, "boolean")


def _reaches(shared, union, threshold: float):
    """Exact for thresholds in whole thousandths."""
    return 1000 * shared >= round(1000 * threshold) * union


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many shingles fall to each counter."""
    counts = np.zeros(COUNTERS, np.int64)
    for batch in batches:
        for packed in batch.column(0):
            np.add.at(counts, np.frombuffer(packed.as_buffer(), np.uint64) % np.uint64(COUNTERS), 1)
    used = np.flatnonzero(counts)
    yield pa.record_batch({"counter": used, "n": counts[used]})


def _rarest(sets: DataFrame, threshold: float):
    """The first shingles of a packed set, from rare to common, of which sets that reach the threshold share one.

    Those that no other set holds are null.
    """
    rows = sets.select("shingles").mapInArrow(_counted, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(COUNTERS, np.int64)
    counts[rows["counter"].to_numpy()] = rows["n"].to_numpy()
    shared = sets.sparkSession.sparkContext.broadcast(counts)

    def rarest(packed: pa.Array) -> pa.Array:
        values, common, sizes = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [0]
        for one in packed:
            own = np.frombuffer(one.as_buffer(), np.uint64)
            n = shared.value[own % np.uint64(COUNTERS)]
            first = np.lexsort((own, n))[_reaches(len(own) - np.arange(len(own)), len(own), threshold)]
            values.append(own[first])
            common.append(n[first])
            sizes.append(len(first))
        values = pa.array(np.concatenate(values).view(np.int64), mask=np.concatenate(common) < 2)
        return pa.ListArray.from_arrays(pa.array(np.cumsum(sizes), pa.int32()), values)

    return F.arrow_udf(rarest, "array<long>")


def _may_reach(shared: Column, union: Column, threshold: float) -> Column:
    return 1000 * shared >= round(1000 * threshold) * union


def pairs_by_rare_shingles(sets: DataFrame, threshold: float) -> DataFrame:
    """Pairs (a, b) of sets with different labels that can reach the threshold, from (doc_id, label, sketch, shingles).

    In the order from rare to common, the first shingle that two sets share has ``ahead`` others before it in
    each, which the other lacks. That limits what they can share, so pages that only have a template in common
    don't meet. A shingle of many sets is dealt out in parts, whose number grows with the square root of theirs.
    """
    size = (F.octet_length("shingles") / 8).cast("long").alias("size")
    rare = sets.select("doc_id", "label", "sketch", size, F.posexplode(_rarest(sets, threshold)("shingles")).alias("ahead", "shingle"))
    rare = rare.where("shingle is not null").checkpoint()
    holders = rare.groupBy("shingle", "label").agg(F.count("*").alias("n"), F.min("ahead").alias("least"))
    main = F.max_by("label", F.struct("n", "label")).alias("main")
    parts = F.ceil(F.sqrt(F.sum("n")) / PART_ROOT).alias("parts")
    holders = holders.groupBy("shingle").agg(main, parts, F.min("least").alias("least"), F.count("*").alias("labels")).where("labels > 1")
    able = rare.join(holders, "shingle").where(_may_reach(F.col("size") - F.col("ahead"), F.col("size") + F.col("least"), threshold))
    right = able.withColumn("part", F.pmod(F.xxhash64("doc_id"), "parts"))
    left = able.where("label <> main").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    left = left.select("shingle", "part", *(F.col(c).alias(f"_{c}") for c in ("doc_id", "label", "sketch", "size", "ahead")))
    most = F.least(F.col("size") - F.col("ahead"), F.col("_size") - F.col("_ahead"))
    met = left.join(right, ["shingle", "part"]).where("label <> _label and (label = main or doc_id < _doc_id)")
    met = met.where(_may_reach(most, F.col("size") + F.col("_size") - most, threshold) & (_bits("sketch", "_sketch") <= differing_bits(threshold)))
    return met.select(F.least("doc_id", "_doc_id").alias("a"), F.greatest("doc_id", "_doc_id").alias("b")).distinct()


def _bits(left: str, right: str) -> Column:
    return sum((F.bit_count(F.col(left)[n].bitwiseXOR(F.col(right)[n])) for n in range(SKETCH_BITS // 64)), F.lit(0))


def near_duplicate_groups(documents: DataFrame, words: int = 5, threshold: float = 0.8) -> DataFrame:
    """Group of every document: (doc_id, n_shingles, component_id, kept).

    ``component_id`` is the smallest doc_id that links reach, and the document of that id is kept. Null, empty
    and blank texts have no shingles, are linked with nothing and stay. Rows without doc_id are kept and have
    no component. Rows that repeat a doc_id are kept or go together.
    """
    small_batches(documents.sparkSession)
    checkpoint_dir(documents.sparkSession)
    rows = band_rows(threshold)
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            yield _features(block, words, rows)

    described = texts.where("doc_id is not null").mapInArrow(features, FEATURES).checkpoint()
    classes = described.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("first"))
    ranked = described.select("doc_id", "n_shingles", "set_key").join(classes, "set_key", "left").select("doc_id", "n_shingles", "first").checkpoint()
    firsts = described.join(ranked.where("doc_id = first").select("doc_id").distinct(), "doc_id").select("doc_id", "bands", "sketch").dropDuplicates(["doc_id"])

    banded = firsts.select("doc_id", "sketch", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min_by(F.struct("doc_id", "sketch"), "doc_id").alias("head"), F.count("*").alias("n")).where("n > 1")
    near = _bits("sketch", "_head") <= differing_bits(threshold)
    met = banded.join(shared, "band").withColumn("_head", F.col("head.sketch")).select("band", "doc_id", F.col("head.doc_id").alias("head"), near.alias("near")).checkpoint()
    pairs = met.where("near and doc_id <> head").select(F.col("head").alias("a"), F.col("doc_id").alias("b")).distinct().checkpoint()

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            shingles, bounds = shingle_sets(block, words)
            packed = [np.sort(shingles[a:b]).tobytes() for a, b in zip(bounds, bounds[1:])]
            yield pa.record_batch({"doc_id": pa.array(block.ids), "shingles": pa.array(packed, pa.binary())})

    members = texts.join(met.select("doc_id").distinct(), "doc_id", "left_semi").mapInArrow(sets, "doc_id long, shingles binary").dropDuplicates(["doc_id"]).checkpoint()

    def confirmed(pairs: DataFrame) -> DataFrame:
        a, b = (members.select(F.col("doc_id").alias(c), F.col("shingles").alias(f"set_{c}")) for c in "ab")
        return pairs.join(a, "a").join(b, "b").where(_similar(threshold)("set_a", "set_b")).select("a", "b").checkpoint()

    labels = components(confirmed(pairs)).select(F.col("node").alias("doc_id"), "label")
    placed = members.select("doc_id").join(labels, "doc_id", "left").select("doc_id", F.coalesce("label", "doc_id").alias("label")).checkpoint()
    mixed_bands = met.join(placed, "doc_id").groupBy("band").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
    unsettled = met.join(mixed_bands, "band").select("doc_id").distinct()
    unsettled = unsettled.join(placed, "doc_id").join(firsts.select("doc_id", "sketch"), "doc_id").join(members, "doc_id").checkpoint()
    more = confirmed(pairs_by_rare_shingles(unsettled, threshold))

    joined = more.join(placed.select(F.col("doc_id").alias("a"), F.col("label").alias("from")), "a").join(placed.select(F.col("doc_id").alias("b"), F.col("label").alias("to")), "b")
    merged = components(joined.select(F.col("from").alias("a"), F.col("to").alias("b")))
    final = placed.join(merged.select(F.col("node").alias("label"), F.col("label").alias("lowest")), "label", "left")
    final = final.select(F.col("doc_id").alias("first"), F.coalesce("lowest", "label").alias("group"))
    grouped = ranked.join(final, "first", "left").select("doc_id", "n_shingles", F.coalesce("group", "first", "doc_id").alias("component_id"))
    return grouped.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def remove_near_duplicates(documents: DataFrame, words: int = 5, threshold: float = 0.8) -> DataFrame:
    """The documents without those that ``near_duplicate_groups`` doesn't keep; all columns stay as they are."""
    gone = near_duplicate_groups(documents, words, threshold).where("not kept").select("doc_id").distinct()
    return documents.join(gone, "doc_id", "left_anti")


def near_duplicate_report(spark, data_dir: str) -> DataFrame:
    """Group of every document by three-word shingles and a similarity of 0.85."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return near_duplicate_groups(documents, words=3, threshold=0.85)
