"""Finding which stretches of text also occur earlier, from hashes dealt over the cluster.

Tasks describe stretches by (hash, document id, start). The hashes of a block are sorted and
dealt into key ranges, so the stretches that share a hash meet in one range; the range answers with every
stretch but the earliest. "Earlier" means a smaller document id, or the same document and an earlier start.

A hash that a block holds many times leaves the block once: its later copies are already known to be
repeats there and bypass the ranges. So a passage found in a third of all documents sends one entry
for each block, not one for each document, to its range. Entries travel as packed arrays of about 14
bytes each. Beside its hash of 61 random bits a stretch has a check of 32 others, so among the 2 * 10**13 stretches
of 100 TB of text, the chance that any two different ones are taken for equal is about 2 %.

The more ranges there are, the more stretches are packed at once, so that each range gets enough of them in
one row. Beyond ``FAN`` ranges, rows are dealt to groups of ranges first and packed anew for each range there.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from riskscope.llm.blocks import release_memory, released_after

#: Entries come in the order of documents, with the gaps between ids in ``docs`` and hashes in ``values``. In rows
#: whose stretches are known to be repeats, ``docs`` holds the ids above ``base``, and ``values`` how many
#: consecutive starts each entry stands for (empty: one each).
PACKED = "bucket long, known boolean, base long, values binary, docs binary, starts binary, checks binary"
#: Stretches packed at once: this many for each range, within these limits.
PER_RANGE, LEAST, MOST = 256, 300_000, 2_000_000
FAN = 8192
SPANS = "doc_id long, starts array<long>, ends array<long>"


def pack(values: np.ndarray) -> bytes:
    """Non-negative integers, byte plane by byte plane, compressed; random bits stay as long as they are."""
    values = np.ascontiguousarray(values, dtype="<u8")
    width = (int(values.max()).bit_length() + 7) // 8 if len(values) else 0
    return len(values).to_bytes(8, "little") + zstandard.compress(values.view(np.uint8).reshape(-1, 8).T[:width].tobytes(), 1)


def unpack(data: bytes) -> np.ndarray:
    """The integers that ``pack`` stored, as unsigned 64-bit values."""
    count = int.from_bytes(data[:8], "little")
    values = np.zeros((count, 8), np.uint8)
    if count and (planes := np.frombuffer(zstandard.decompress(data[8:]), np.uint8)).size:
        planes = planes.reshape(-1, count)
        values[:, : len(planes)] = planes.T
    return values.view("<u8").ravel()


def _cuts(bucket: np.ndarray) -> list[slice]:
    """Runs of equal numbers."""
    cuts = np.flatnonzero(np.diff(bucket, prepend=-1)) if len(bucket) else []
    return [slice(first, last) for first, last in zip(cuts, [*cuts[1:], len(bucket)])]


def _open_rows(hashes: np.ndarray, checks: np.ndarray, docs: np.ndarray, starts: np.ndarray, buckets: int) -> list[tuple]:
    """A packed row for each range, of stretches in the order of documents."""
    home = (hashes >> np.uint64(64 - buckets.bit_length() + 1)).astype(np.int64)
    order = np.argsort(home.astype(np.uint16) if buckets <= 1 << 16 else home, kind="stable")
    home, hashes, checks, docs, starts = home[order], hashes[order], checks[order], docs[order], starts[order]
    return [(int(home[p.start]), False, int(docs[p.start]), pack(hashes[p]), pack(np.diff(docs[p], prepend=docs[p.start])), pack(starts[p]), pack(checks[p])) for p in _cuts(home)]


def packed_batch(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int64(), pa.bool_(), pa.int64(), pa.binary(), pa.binary(), pa.binary(), pa.binary()]
    names = ["bucket", "known", "base", "values", "docs", "starts", "checks"]
    columns = list(zip(*rows)) if rows else [()] * 7
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def known_rows(docs: np.ndarray, starts: np.ndarray, slices: int, runs: np.ndarray | None = None) -> list[tuple]:
    """Packed rows of stretches that are known to be repeats, dealt by document."""
    home = docs % slices
    order = np.argsort(home, kind="stable")
    home, docs, starts = home[order], docs[order], starts[order]
    runs = None if runs is None else runs[order]
    return [(int(home[p.start]), True, base := int(docs[p].min()), b"" if runs is None else pack(runs[p]), pack(docs[p] - base), pack(starts[p]), b"") for p in _cuts(home)]


def packed_stretches(parts: Iterable[tuple[np.ndarray, ...]], buckets: int) -> Iterator[pa.RecordBatch]:
    """Rows for ``later_stretches`` from (hashes, checks, document ids, starts) of each block, in order of start."""
    held: list[tuple[np.ndarray, ...]] = []
    together = min(max(PER_RANGE * buckets, LEAST), MOST)

    def packed() -> pa.RecordBatch:
        columns = [np.concatenate(column) for column in zip(*held)]
        held.clear()
        return _packed(*columns, min(buckets, FAN))

    for part in parts:
        if held and sum(len(hashes) for hashes, *_ in held) + len(part[0]) > together:
            yield packed()
        if len(part[0]):
            held.append(part)
    part = None
    if held:
        yield packed()
    release_memory()


def _by_hash(hashes: np.ndarray, checks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order in which equal stretches lie side by side, and which of them differ from the one before."""
    order = np.argsort(hashes)
    same, checked = hashes[order[1:]] == hashes[order[:-1]], checks[order[1:]] == checks[order[:-1]]
    if (same & ~checked).any():  # different stretches share a hash
        order = np.lexsort((checks, hashes))
        same, checked = hashes[order[1:]] == hashes[order[:-1]], checks[order[1:]] == checks[order[:-1]]
    return order, np.append(True, ~(same & checked))[: len(order)]


def _packed(hashes: np.ndarray, checks: np.ndarray, docs: np.ndarray, starts: np.ndarray, buckets: int) -> pa.RecordBatch:
    hashes = hashes & ~np.uint64(7)  # they have 61 random bits, and the others would travel for nothing
    if (docs[1:] < docs[:-1]).any():
        order = np.argsort(docs, kind="stable")
        hashes, checks, docs, starts = hashes[order], checks[order], docs[order], starts[order]
    order, new = _by_hash(hashes, checks)
    heads = np.flatnonzero(new)
    firsts = np.minimum.reduceat(order, heads)
    later = np.ones(len(hashes), bool)
    later[firsts] = False
    if later.any():  # rows that repeat a document id describe the same stretch, which doesn't precede itself
        first = np.empty(len(hashes), np.int64)
        first[order] = np.repeat(firsts, np.diff(heads, append=len(hashes)))
        later &= (docs != docs[first]) | (starts != starts[first])
    firsts.sort()
    return packed_batch(_open_rows(hashes[firsts], checks[firsts], docs[firsts], starts[firsts], buckets) + known_rows(docs[later], starts[later], buckets))


def _stretches(rows: list[dict]) -> tuple[np.ndarray, ...]:
    """Hashes, checks, document ids and starts from packed rows."""
    docs = [np.cumsum(unpack(r["docs"]).astype(np.int64)) + r["base"] for r in rows]
    return tuple(map(np.concatenate, ([unpack(r["values"]) for r in rows], [unpack(r["checks"]) for r in rows], docs, [unpack(r["starts"]).astype(np.int64) for r in rows])))


def _dealt_on(rows: DataFrame, buckets: int) -> DataFrame:
    """Packed rows of ``FAN`` ranges as rows of all ranges."""
    reached = FAN
    while reached < buckets:
        reached = min(reached * FAN, buckets)

        def split(batches: Iterator[pa.RecordBatch], ranges: int = reached) -> Iterator[pa.RecordBatch]:
            held: list[dict] = []

            def ready() -> pa.RecordBatch:
                known = [r for r in held if r["known"]]
                out = []
                if known:
                    docs = np.concatenate([unpack(r["docs"]).astype(np.int64) + r["base"] for r in known])
                    runs = np.concatenate([unpack(r["values"] or pack(np.ones(int.from_bytes(r["docs"][:8], "little")))) for r in known])
                    out = known_rows(docs, np.concatenate([unpack(r["starts"]).astype(np.int64) for r in known]), ranges, runs)
                if len(known) < len(held):
                    hashes, checks, docs, starts = _stretches([r for r in held if not r["known"]])
                    order = np.argsort(docs, kind="stable")
                    out += _open_rows(hashes[order], checks[order], docs[order], starts[order], ranges)
                held.clear()
                return packed_batch(out)

            size = 0
            for batch in batches:
                for row in batch.to_pylist():
                    held.append(row)
                    size += int.from_bytes(row["docs"][:8], "little")
                    if size >= MOST:
                        yield ready()
                        size = 0
            yield ready()

        rows = rows.repartition("bucket").mapInArrow(split, PACKED)
    return rows


def _answer(slices: int):
    def later(group: pa.Table) -> pa.Table:
        rows = group.to_pylist()
        known = [tuple(r.values()) for r in rows if r["known"]]
        rows = [r for r in rows if not r["known"]]
        if rows:
            hashes, checks, docs, starts = _stretches(rows)
            order, new = _by_hash(hashes, checks)
            shared = ~new
            shared[:-1] |= ~new[1:]
            group_of = np.cumsum(new)[shared]
            order = order[shared]
            sort = np.lexsort((starts[order], docs[order], group_of))
            order, group_of = order[sort], group_of[sort]
            if len(order):
                docs, starts = docs[order], starts[order]
                heads = np.flatnonzero(np.append(True, group_of[1:] != group_of[:-1]))
                first = np.repeat(heads, np.diff(heads, append=len(order)))
                late = (docs != docs[first]) | (starts != starts[first])
                known += known_rows(docs[late], starts[late], slices)
        return pa.Table.from_batches([packed_batch(known)])

    return later


def _spans(length: int):
    def merged(group: pa.Table) -> pa.Table:
        rows = group.to_pylist()
        docs = np.concatenate([unpack(r["docs"]).astype(np.int64) + r["base"] for r in rows])
        starts = np.concatenate([unpack(r["starts"]).astype(np.int64) for r in rows])
        runs = np.concatenate([unpack(r["values"] or pack(np.ones(int.from_bytes(r["docs"][:8], "little")))).astype(np.int64) for r in rows])
        order = np.lexsort((starts, docs))
        docs, starts = docs[order], starts[order]
        ends = starts + runs[order] - 1 + length
        new = np.concatenate([[True], docs[1:] != docs[:-1]])
        lift = np.cumsum(new) * (int(ends.max()) + 1)  # keeps each document's ends above those of the one before
        ends = np.maximum.accumulate(ends + lift) - lift
        heads = np.flatnonzero(new | np.concatenate([[True], starts[1:] > ends[:-1]]))
        ends = ends[np.append(heads[1:], len(docs)) - 1]
        docs, starts = docs[heads], starts[heads]
        cuts = np.flatnonzero(np.concatenate([[True], docs[1:] != docs[:-1]]))
        lists = pa.array(np.append(cuts, len(docs)), pa.int32())
        return pa.table({"doc_id": docs[cuts], "starts": pa.ListArray.from_arrays(lists, starts), "ends": pa.ListArray.from_arrays(lists, ends)})

    return merged


def later_stretches(stretches: DataFrame, slices: int) -> DataFrame:
    """From the rows of ``packed_stretches``, packed rows of every stretch that also occurs earlier."""
    answers = _dealt_on(stretches, slices).groupBy("bucket").applyInArrow(released_after(_answer(min(slices, FAN))), PACKED)
    return _dealt_on(answers, slices)


def merged_spans(known: DataFrame, length: int) -> DataFrame:
    """The maximal spans that known repeats of ``length`` units cover: (doc_id, starts, ends), ends exclusive.

    There is one row for each document that has any. Spans ascend and don't touch one another.
    """
    return known.groupBy("bucket").applyInArrow(released_after(_spans(length)), SPANS)
