"""Removal of word passages that occur earlier in a collection, by Rabin-Karp hashes of word windows.

Every window of ``window`` consecutive words gets a rolling hash. The hashes are counted over the whole
collection; each window that also starts earlier (smaller doc_id, or same document and earlier start) is a
repeat, and overlapping or adjacent repeats merge into maximal intervals, which are cut from the text.
Windows are judged on the input, so the first occurrence of a passage always stays.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskscope.llm.blocks import BASE, OTHER_BASE, RollingHash, pieces, small_batches, text_blocks, text_bytes, with_squeezed_text, word_bounds
from riskscope.llm.repeats import PACKED, later_stretches, merged_spans, packed_stretches

#: Words are separated by blanks, tabs, line feeds, vertical tabs, form feeds and carriage returns.
IN_WORD = ~np.isin(np.arange(256), list(b" \t\n\v\f\r"))
WORD = re.compile(rb"[^ \t-\r]+")
#: Text bytes whose windows one task holds at a time when hashes are compared.
RANGE_BYTES = 4 << 20


def repeated_windows(documents: DataFrame, window: int = 20) -> DataFrame:
    """Word intervals covered by windows that also occur earlier: (doc_id, starts, ends), ends exclusive.

    Documents without repeats have no row; neither have documents of fewer than ``window`` words or rows
    without doc_id.
    """
    small_batches(documents.sparkSession)
    buckets = pieces(text_bytes(documents), RANGE_BYTES, 256)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
        for block in text_blocks(batches):
            starts, ends, words_before = word_bounds(block, IN_WORD)
            words = RollingHash(block.data).stretches(starts, ends)
            hashes, checks = (RollingHash(words, base).windows(window) for base in (BASE, OTHER_BASE))
            doc = np.repeat(np.arange(len(block.ids)), np.diff(words_before))[: len(hashes)]
            at = np.arange(len(hashes))
            whole = at + window <= words_before[doc + 1]
            doc, at = doc[whole], at[whole]
            yield hashes[whole], checks[whole] >> np.uint64(32), block.ids[doc], at - words_before[doc]

    rows = documents.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    return merged_spans(later_stretches(rows.mapInArrow(lambda batches: packed_stretches(windows(batches), buckets), PACKED), buckets), window)


def _cut(squeezed: bytes | None, starts: list[int] | None, ends: list[int] | None) -> tuple[str | None, int, int]:
    data = b"" if squeezed is None else zstandard.decompress(squeezed)
    if starts is None:
        return None if squeezed is None else data.decode(), len(data.split()), 0
    words = [m.start() for m in WORD.finditer(data)] + [len(data)]
    kept, at = [], 0
    for start, end in zip(starts, ends):
        kept.append(data[at : words[start]])
        at = words[end]
    kept.append(data[at:])
    return b"".join(kept).decode(), len(words) - 1, int(sum(ends) - sum(starts))


def _without(text: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([_cut(*row) for row in zip(text, starts, ends)], columns=["text", "n_words", "n_removed"])


def remove_repeated_windows(documents: DataFrame, window: int = 20) -> DataFrame:
    """The documents without the passages that occur earlier, with two more columns.

    Text between removed intervals keeps its own white space. ``n_words`` counts the words before removal
    and ``n_removed`` those removed; columns of these names in the input are replaced. A null text stays
    null and has no words. Rows without doc_id come back unchanged. Rows that repeat a doc_id count as one
    document: they don't remove each other's text, and what is cut from one is cut from all.
    """
    spans = repeated_windows(documents, window).select("doc_id", F.struct("starts", "ends").alias("_repeated_spans"))
    cut = F.pandas_udf(_without, "text string, n_words long, n_removed long")("text", F.col("_repeated_spans.starts"), F.col("_repeated_spans.ends"))
    joined = with_squeezed_text(documents).join(spans, "doc_id", "left").withColumn("_cut", cut)
    return joined.withColumns({c: F.col(f"_cut.{c}") for c in ("text", "n_words", "n_removed")}).drop("_cut", "_repeated_spans")


def _words_sha256(text: pd.Series) -> pd.Series:
    return pd.Series([sha256(b" ".join((t or "").encode().split())).hexdigest() for t in text])


def repeated_window_report(spark, data_dir: str) -> DataFrame:
    """Per document, how many words occur earlier in 20-word passages, and a digest of the words that stay."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    cut = remove_repeated_windows(documents.select("doc_id", "text"))
    return cut.select("doc_id", "n_words", "n_removed", F.pandas_udf(_words_sha256, "string")("text").alias("kept_sha256"))
