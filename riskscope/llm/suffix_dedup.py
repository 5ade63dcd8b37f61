"""Removal of byte passages that occur earlier in a collection, by sparse suffix arrays in a logarithmic index.

A string of ``match`` bytes is repeated when it also starts earlier (smaller doc_id, or same document and
earlier start). Every such string contains the seed, among all its substrings of ``SEED`` bytes, whose hash
is smallest, and equal strings contain it at the same offset. So it is enough to index the suffixes that
begin at such seeds, about one in 35 bytes.

1. Each batch of documents gets the suffix array of its seeds, ordered by their fingerprints, since only
   equality matters. Fingerprint ranges are dealt over the cluster; each range keeps a logarithmic family of
   arrays. A new array enters as the lowest level and merges with levels of its size or less, as carries do
   in a binary counter. A merge scan finds the suffixes that share a seed.
2. Suffixes whose whole context, all strings of ``match`` bytes that rest on the seed, agrees are repeats of
   the earliest. Where contexts differ, at the edges of copied passages, the strings of the earliest suffix
   of each context are hashed one by one and compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskscope.llm.blocks import BASE, OTHER_BASE, Block, RollingHash, pieces, small_batches, text_blocks, text_bytes, unsqueezed, with_squeezed_text
from riskscope.llm.repeats import PACKED, known_rows, later_stretches, merged_spans, pack, packed_stretches, unpack
from riskscope.session import checkpoint_dir

SEED = 32
#: Text bytes whose suffixes one task indexes at a time.
RANGE_BYTES = 8 << 20
#: Suffixes that a task sorts into one array.
TOGETHER = 250_000
#: A packed suffix array of one block and fingerprint range, or decided suffixes (``edge``: to be hashed string by string).
LEVEL = "bucket long, known boolean, edge boolean, base long, values binary, docs binary, starts binary, seeds binary, contexts binary"


@dataclass
class Suffixes:
    """Suffixes by ascending seed fingerprint. ``starts`` and ``runs``: where strings resting on the seed start."""

    seeds: np.ndarray
    contexts: np.ndarray
    docs: np.ndarray
    starts: np.ndarray
    runs: np.ndarray
    edge: np.ndarray

    def __getitem__(self, which) -> Suffixes:
        return Suffixes(*(column[which] for column in vars(self).values()))

    def merged(self, other: Suffixes) -> tuple[Suffixes, Suffixes]:
        """Both arrays as one, and the suffixes that turned out to repeat an earlier one."""
        both = Suffixes(*map(np.concatenate, zip(vars(self).values(), vars(other).values())))
        return both[np.argsort(both.seeds, kind="stable")].scanned()  # merges the two runs

    def scanned(self) -> tuple[Suffixes, Suffixes]:
        """Split into the earliest suffix of each context and those that repeat it; mark seeds with several contexts."""
        same = self.seeds[1:] == self.seeds[:-1]
        shared = np.flatnonzero(np.append(same, False) | np.append(False, same))
        if not len(shared):
            return self, self[shared]
        part = self[shared]
        order = np.lexsort((part.starts, part.docs, part.contexts, part.seeds))
        shared, part = shared[order], part[order]
        new_seed = np.append(True, part.seeds[1:] != part.seeds[:-1])
        first = new_seed | np.append(True, part.contexts[1:] != part.contexts[:-1])
        heads = np.flatnonzero(first)
        groups = np.cumsum(new_seed) - 1
        self.edge[shared] |= (np.bincount(groups, first) > 1)[groups]
        head = heads[np.cumsum(first) - 1]
        later = (part.docs != part.docs[head]) | (part.starts != part.starts[head])
        keep = np.ones(len(self.seeds), bool)
        keep[shared[~first]] = False
        return self[keep], part[later]


def _suffix_array(block: Block, match: int) -> Suffixes:
    """The suffixes of a block, in text order, at the seeds on which its strings of ``match`` bytes rest."""
    size = len(block.data)
    valid = np.zeros(max(0, size - match + 1), bool)
    for start, end in zip(block.offsets[:-1], block.offsets[1:] - match + 1):
        valid[start : max(start, end)] = True
    if not valid.any():
        none = np.zeros(0, np.int64)
        return Suffixes(none.astype(np.uint64), none.astype(np.uint64), none, none, none, none.astype(bool))
    rolling = RollingHash(block.data)
    hashes = rolling.windows(SEED)
    low = np.uint64((1 << 32) - 1)
    least = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)  # the hash decides, then the position
    width, seeds_in_match = 1, match - SEED + 1
    while width < seeds_in_match:
        step = min(width, seeds_in_match - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    at = (least & low).astype(np.int64)
    edges = np.flatnonzero(np.append(True, (at[1:] != at[:-1]) | (valid[1:] != valid[:-1])))
    ends = np.append(edges[1:], len(at))
    edges, ends = edges[valid[edges]], ends[valid[edges]]
    doc = np.searchsorted(block.offsets, edges, "right") - 1
    seeds = hashes[at[edges]] >> np.uint64(16)
    contexts = rolling.stretches(edges, ends - 1 + match)
    return Suffixes(seeds, contexts, block.ids[doc], edges - block.offsets[doc], ends - edges, np.zeros(len(seeds), bool))


def _level_batch(rows: list[tuple]) -> pa.RecordBatch:
    schema = [("bucket", pa.int64()), ("known", pa.bool_()), ("edge", pa.bool_()), ("base", pa.int64())]
    schema = pa.schema(schema + [(c, pa.binary()) for c in ("values", "docs", "starts", "seeds", "contexts")])
    return pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def _decided(suffixes: Suffixes, edge: bool, slices: int) -> list[tuple]:
    rows = known_rows(suffixes.docs, suffixes.starts, slices, suffixes.runs)
    return [(bucket, True, edge, base, values, docs, starts, b"", b"") for bucket, _, base, values, docs, starts, _ in rows]


def _array_rows(suffixes: Suffixes, buckets: int) -> list[tuple]:
    """A packed row for each fingerprint range."""
    home = (suffixes.seeds >> np.uint64(48 - buckets.bit_length() + 1)).astype(np.int64)
    cuts = np.append(np.flatnonzero(np.diff(home, prepend=-1)), len(home))
    rows = []
    for first, last in zip(cuts[:-1], cuts[1:]):
        s = suffixes[first:last]
        base = int(s.docs.min())
        runs = s.runs * 2 + s.edge
        rows.append((int(home[first]), False, None, base, pack(runs), pack(s.docs - base), pack(s.starts), pack(np.diff(s.seeds, prepend=np.uint64(0))), pack(s.contexts)))
    return rows


def _unpacked(row: dict) -> Suffixes:
    runs = unpack(row["values"]).astype(np.int64)
    return Suffixes(np.cumsum(unpack(row["seeds"])), unpack(row["contexts"]), unpack(row["docs"]).astype(np.int64) + row["base"], unpack(row["starts"]).astype(np.int64), runs >> 1, runs & 1 == 1)


def _index(slices: int):
    def indexed(group: pa.Table) -> pa.Table:
        rows = group.to_pylist()
        out = [tuple(r.values()) for r in rows if r["known"]]
        levels: list[Suffixes] = []
        repeats = []

        def merge_last_two():
            above = levels.pop()
            merged, repeated = levels.pop().merged(above)
            levels.append(merged)
            repeats.append(repeated)

        for row in rows:
            if not row["known"]:
                levels.append(_unpacked(row))
                while len(levels) > 1 and len(levels[-2].seeds) <= len(levels[-1].seeds):
                    merge_last_two()
        while len(levels) > 1:
            merge_last_two()
        for repeated in repeats:
            if len(repeated.seeds):
                out += _decided(repeated, False, slices)
        if levels:
            out += _decided(levels[0][levels[0].edge], True, slices)
        return pa.Table.from_batches([_level_batch(out)])

    return indexed


def _strings(match: int):
    """Hash the strings of ``match`` bytes that start at the given places of each compressed text."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
        for batch in batches:
            batch = batch.set_column(1, "text", unsqueezed(batch.column(1)))
            places = dict(zip(batch.column(0).to_pylist(), zip(batch.column("starts"), batch.column("ends"))))
            for block in text_blocks([batch]):
                bounds = [[np.asarray(side.values) + offset for side in places[doc]] for doc, offset in zip(block.ids.tolist(), block.offsets)]
                firsts, ends = (np.concatenate(side) for side in zip(*bounds))
                runs = ends - firsts
                starts = np.repeat(firsts - np.cumsum(runs) + runs, runs) + np.arange(runs.sum())
                doc = np.searchsorted(block.offsets, starts, "right") - 1
                inside = starts + match <= block.offsets[doc + 1]  # another row with the same id may be shorter
                starts, doc = starts[inside], doc[inside]
                hashes, checks = (RollingHash(block.data, base).stretches(starts, starts + match) for base in (BASE, OTHER_BASE))
                yield hashes, checks >> np.uint64(32), block.ids[doc], starts - block.offsets[doc]

    return hashed


def repeated_bytes(documents: DataFrame, match: int = 100) -> DataFrame:
    """Byte intervals covered by strings of ``match`` bytes that also start earlier: (doc_id, starts, ends).

    Documents without repeats have no row; neither have texts shorter than ``match`` or rows without doc_id.
    ``match`` must be at least twice ``SEED``.
    """
    if match < 2 * SEED:
        raise ValueError(f"match must be at least {2 * SEED}")
    small_batches(documents.sparkSession)
    slices = pieces(text_bytes(documents), RANGE_BYTES, 256)
    texts = documents.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[Suffixes] = []
        for block in chain(text_blocks(batches), [None]):
            if held and (block is None or sum(len(s.seeds) for s in held) >= TOGETHER):
                both = Suffixes(*map(np.concatenate, zip(*(vars(s).values() for s in held))))
                kept, repeats = both[np.argsort(both.seeds)].scanned()
                yield _level_batch(_array_rows(kept, slices) + _decided(repeats, False, slices))
                held = []
            if block is not None:
                held.append(_suffix_array(block, match))

    hashed = _strings(match)
    checkpoint_dir(documents.sparkSession)
    decided = texts.mapInArrow(arrays, LEVEL).groupBy("bucket").applyInArrow(_index(slices), LEVEL).checkpoint()
    packed = ["bucket", "known", "base", "values", "docs", "starts", F.lit(None).cast("binary").alias("checks")]
    edges = merged_spans(decided.where("edge").select(packed), 1)
    strings = with_squeezed_text(texts).join(edges, "doc_id").mapInArrow(lambda batches: packed_stretches(hashed(batches), slices), PACKED)
    return merged_spans(decided.where("not edge").select(packed).unionByName(later_stretches(strings, slices)), match)


def _cut(squeezed: bytes | None, starts: list[int] | None, ends: list[int] | None) -> tuple[bytes, int, int, int]:
    data = b"" if squeezed is None else zstandard.decompress(squeezed)
    if starts is None:
        return data, len(data), 0, 0
    kept = b"".join(data[a:b] for a, b in zip([0, *ends], [*starts, len(data)]))
    return kept, len(data), len(data) - len(kept), len(starts)


def _without(text: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([_cut(*row) for row in zip(text, starts, ends)], columns=["kept", "n_bytes", "n_removed", "n_spans"])


def remove_repeated_bytes(documents: DataFrame, match: int = 100) -> DataFrame:
    """The documents with the bytes that stay in ``kept``, and how many there were, were removed, in how many runs.

    The new columns are ``kept`` (binary, as a cut may split a character), ``n_bytes``, ``n_removed`` and
    ``n_spans``; columns of these names in the input are replaced. A null text counts as empty. Rows without
    doc_id keep all their bytes. Rows that repeat a doc_id count as one document: they don't remove each
    other's text, and what is cut from one is cut from all.
    """
    spans = repeated_bytes(documents, match).select("doc_id", F.struct("starts", "ends").alias("_repeated_spans"))
    cut = F.pandas_udf(_without, "kept binary, n_bytes long, n_removed long, n_spans long")
    joined = with_squeezed_text(documents).join(spans, "doc_id", "left").withColumn("_cut", cut("text", "_repeated_spans.starts", "_repeated_spans.ends"))
    columns = {c: F.col(f"_cut.{c}") for c in ("kept", "n_bytes", "n_removed", "n_spans")}
    return joined.withColumns({"text": F.arrow_udf(unsqueezed, "string")("text"), **columns}).drop("_cut", "_repeated_spans")


def repeated_byte_report(spark, data_dir: str) -> DataFrame:
    """Per document, how many bytes lie in 100-byte strings that also start earlier, and a digest of the rest."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    cut = remove_repeated_bytes(documents.select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
