"""Detection and removal of periodic runs: stretches of text that say the same words over and over.

A run is a stretch of consecutive words with smallest period q that is at least ``LEAST`` words and three periods
long, and that no neighbouring word extends. In a run, some window of ``SAME`` words starts again one period
later. So hashes find the few stretches that can hold runs, and suffix trees of those stretches find all runs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskscope.llm.blocks import Block, RollingHash, mixed, small_batches, text_blocks, word_bounds
from riskscope.llm.suffix_tree import periodic_runs

#: Words are separated by blanks, tabs, line feeds, vertical tabs, form feeds and carriage returns.
IN_WORD = ~np.isin(np.arange(256), list(b" \t\n\v\f\r"))
LEAST, REPEATS = 24, 3
#: A run of n words and period q repeats n - q words, the fewest if q is a third of LEAST.
SAME = LEAST - LEAST // REPEATS
FOUND = "struct<n_words:long,runs:array<struct<start:long,length:long,period:long>>,collapsed:string>"


def _stretches(words: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Bounds of the word stretches that may hold runs: what windows that occur twice in a document cover."""
    doc = np.repeat(np.arange(len(before) - 1), np.diff(before))[: max(0, len(words) - SAME + 1)]
    at = np.flatnonzero(np.arange(len(doc)) + SAME <= before[doc + 1])
    keys = RollingHash(words).windows(SAME)[at] ^ mixed(doc[at].astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    at = np.sort(at[order[np.append(same, False) | np.append(False, same)]])
    heads = np.flatnonzero(np.append(True, (at[1:] > at[:-1] + SAME) | (doc[at[1:]] != doc[at[:-1]])))[: len(at)]
    bounds = np.stack([at[heads], at[np.append(heads[1:], len(at))[: len(heads)] - 1] + SAME], axis=1)
    return bounds[bounds[:, 1] - bounds[:, 0] >= LEAST]


def _runs(block: Block, starts: np.ndarray, ends: np.ndarray, before: np.ndarray) -> np.ndarray:
    """The runs of a block by ascending start and period, as rows of (start, length, period)."""
    stretches = _stretches(RollingHash(block.data).stretches(starts, ends), before)
    if not len(stretches):
        return np.zeros((0, 3), np.int64)
    data, numbers, sequence, places = block.data.tobytes(), {}, [], []
    for a, b in stretches.tolist():
        sequence += [numbers.setdefault(data[x:y], len(numbers) + 1) for x, y in zip(starts[a:b].tolist(), ends[a:b].tolist())]
        sequence.append(numbers.setdefault(a, len(numbers) + 1))  # a mark of its own, which no run contains
        places.append(np.arange(a, b + 1))
    runs = periodic_runs(sequence)
    runs = runs[runs[:, 1] >= np.maximum(LEAST, REPEATS * runs[:, 2])]
    runs[:, 0] = np.concatenate(places)[runs[:, 0]]
    return runs


def _found(texts: pa.Array) -> pa.Array:
    counts, runs, first, collapsed = [], [np.zeros((0, 3), np.int64)], [0], []
    for block in text_blocks([pa.record_batch([pa.array(np.arange(len(texts))), texts], ["row", "text"])]):
        starts, ends, before = word_bounds(block, IN_WORD)
        found = _runs(block, starts, ends, before)
        change = np.zeros(len(starts) + 1, np.int64)
        np.add.at(change, found[:, 0] + found[:, 2], 1)
        np.add.at(change, found[:, 0] + found[:, 1], -1)
        stays = np.cumsum(change)[:-1] == 0
        doc = np.searchsorted(before, found[:, 0], "right") - 1
        cuts = np.searchsorted(found[:, 0], before)
        found[:, 0] -= before[doc]
        for n, (a, b) in enumerate(zip(block.offsets.tolist(), block.offsets[1:].tolist())):
            words = block.data[a:b].tobytes().split()
            if cuts[n] < cuts[n + 1]:
                words = [word for word, stay in zip(words, stays[before[n] :].tolist()) if stay]
            collapsed.append(b" ".join(words))
        counts.append(np.diff(before))
        runs.append(found)
        first += (first[-1] + cuts[1:]).tolist()
    runs = np.concatenate(runs)
    kinds = [pa.array(runs[:, n]) for n in range(3)]
    lists = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.StructArray.from_arrays(kinds, ["start", "length", "period"]))
    return pa.StructArray.from_arrays([pa.array(np.concatenate([np.zeros(0, np.int64), *counts])), lists, pa.array(collapsed, pa.binary()).cast(pa.string())], ["n_words", "runs", "collapsed"])


def find_runs(text: Column | str = "text") -> Column:
    """A struct of ``n_words``, the ``runs`` of a text and the text ``collapsed`` to one period of each run.

    Runs come by start, then period; ``start`` is a word's number from 0, ``length`` and ``period`` count words. A
    word stays unless some run contains it after that run's first period. Kept words are joined by one blank.
    Null and blank texts have no words, no runs and collapse to the empty text. Rows are judged one by one, so
    repeated rows get equal results. Texts without runs take about 80 bytes of memory per byte, those with
    runs some hundred more for each word that may belong to one.
    """
    return F.arrow_udf(_found, FOUND)(text)


def run_report(documents: DataFrame) -> DataFrame:
    """Per document, how many runs it has, the one with most repetitions, and digests of all runs and of the rest.

    Of runs that repeat equally often, the one that starts first and then the one with the smaller period counts.
    """
    small_batches(documents.sparkSession)
    found = documents.select("doc_id", find_runs().alias("found")).select("doc_id", "found.*")
    order = F.transform("runs", lambda r: F.struct((-r.length / r.period).alias("less"), r.start.alias("start"), r.period.alias("period"), r.length.alias("length")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    found = found.withColumn("most", F.array_min(order))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"), F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
