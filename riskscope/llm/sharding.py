"""Dealing documents into shards along a Hilbert curve over their metadata.

Several metadata columns are quantised into as many bits each, by quantiles over the whole table, and give a
point whose place on a Hilbert curve keeps points that are near in all dimensions near in order. Documents are
sorted by that place and cut into runs of equal row counts. Each shard then covers a small box of the
metadata, so its file statistics let readers skip it for filters on any of the columns.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskscope.session import checkpoint_dir

BITS = 5
#: Columns of the intermediate table.
CURVE, PART, ROW = "_curve", "_part", "_row"


def hilbert_index(point: np.ndarray, bits: int) -> np.ndarray:
    """Places on the Hilbert curve of rows of ``bits``-bit coordinates.

    Coordinates become the transposed index by undoing, from the highest bit down, the exchanges and
    inversions that the curve makes in each of its cells; the bits are then interleaved.
    """
    x = point.astype(np.int64).T.copy()
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for axis in range(len(x)):
            inverted = x[axis] >> bit & 1 == 1
            swapped = np.where(inverted, 0, (x[0] ^ x[axis]) & low)
            x[0] ^= np.where(inverted, low, swapped)
            x[axis] ^= swapped
    for axis in range(1, len(x)):
        x[axis] ^= x[axis - 1]
    flips = reduce(np.bitwise_xor, [np.where(x[-1] >> bit & 1 == 1, (1 << bit) - 1, 0) for bit in range(1, bits)], np.zeros_like(x[0]))
    x ^= flips
    index = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            index = index << 1 | axis >> bit & 1
    return index


def _number(documents: DataFrame, column: str) -> Column:
    """The column as a number that keeps its order; for text, its characters after the prefix all values share."""
    if dict(documents.dtypes)[column] != "string":
        return F.col(column).cast("double")
    low, high = documents.agg(F.min(column), F.max(column)).first()
    shared = next((i for i, (a, b) in enumerate(zip(low or "", high or "")) if a != b), min(len(low or ""), len(high or "")))
    codes = [F.coalesce(F.ascii(F.substring(column, shared + i, 1)), F.lit(0)).cast("double") / 1114112.0**i for i in range(1, 4)]
    return F.when(F.col(column).isNotNull(), reduce(Column.__add__, codes))


def _level(number: Column, cuts: list[float]) -> Column:
    """How many of ``cuts`` lie below the number; a null lies below all."""
    array = F.array(*map(F.lit, cuts)).cast("array<double>")
    return F.aggregate(array, F.lit(0), lambda n, cut: n + F.when(cut < number, 1).otherwise(0))


def _places(points: pd.Series) -> pd.Series:
    return pd.Series(hilbert_index(np.stack(points.to_numpy()), BITS) if len(points) else [], dtype="int64")


def hilbert_shards(documents: DataFrame, shards: int, dimensions: list[str]) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (from 0 within the shard) to every row.

    Shard sizes differ by at most one row. A null coordinate counts as the lowest. Rows at the same place on
    the curve are ordered by their other columns, and equal rows get a slot each. Input columns named
    ``shard`` or ``slot`` are replaced. All given columns are sorted and stored once in the checkpoint folder,
    so pass narrow rows and join the texts to the result where shards are written.
    """
    checkpoint_dir(documents.sparkSession)
    documents = documents.drop("shard", "slot")
    numbers = {d: _number(documents, d) for d in dimensions}
    grid = [i / (1 << BITS) for i in range(1, 1 << BITS)]
    cuts = documents.select(*(n.alias(d) for d, n in numbers.items())).agg(*(F.percentile_approx(d, grid).alias(d) for d in dimensions)).first()
    levels = [_level(number, cuts[d] or []) for d, number in numbers.items()]
    placed = documents.withColumn(CURVE, F.pandas_udf(_places, "long")(F.array(*levels)))
    keys = [CURVE, *(c for c, kind in documents.dtypes if "map<" not in kind)]
    ranked = placed.repartitionByRange(*keys).sortWithinPartitions(*keys)
    row = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)  # counts from 0 in each partition
    ranked = ranked.withColumns({PART: F.spark_partition_id(), ROW: row}).checkpoint()
    before, offsets = 0, []
    for part, count in sorted(map(tuple, ranked.groupBy(PART).count().collect())):  # one row for each partition
        offsets.append((part, before))
        before += count
    total, rank = F.lit(before), F.col("_before") + F.col(ROW)
    offsets = F.broadcast(ranked.sparkSession.createDataFrame(offsets, f"{PART} int, _before long"))
    ranked = ranked.join(offsets, PART).withColumn("shard", F.floor(rank * shards / total).cast("int"))
    return ranked.withColumn("slot", rank - F.ceil(F.col("shard") * total / shards)).drop(CURVE, PART, ROW, "_before")


def shard_plan(spark, data_dir: str, shards: int = 24) -> DataFrame:
    """Shard and slot of every document, along a curve over source, language, size and id."""
    text = F.coalesce("text", F.lit(""))
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", "source", "lang", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    dealt = hilbert_shards(documents, shards, ["source", "lang", "size", "doc_id"])
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
