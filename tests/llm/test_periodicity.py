"""Periodic runs against a search of all periods, odd texts included."""

from __future__ import annotations

import random
import re
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from riskscope.llm.periodicity import find_runs, run_report
from riskscope.llm.suffix_tree import periodic_runs


def runs_of(words, least=2, repeats=2):
    """Every stretch that keeps a period, unless a smaller period holds in it too."""
    found = set()
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            run = words[at : end + period]
            smaller = any(all(x == y for x, y in zip(run, run[q:])) for q in range(1, period))
            if len(run) >= max(least, repeats * period) and not smaller:
                found.add((at, len(run), period))
            at = max(end, at + 1)
    return sorted(found)


def test_runs_of_random_sequences():
    choose = random.Random(3)
    for _ in range(1500):
        sequence = [choose.randint(1, choose.choice([1, 2, 3, 6])) for _ in range(choose.randint(0, 40))]
        assert [tuple(run) for run in periodic_runs(sequence).tolist()] == runs_of(sequence), sequence


def texts():
    """Made-up texts: nulls, blanks, limits met exactly, runs inside runs, one text many times."""
    choose = random.Random(4)
    some = [f"w{n}" for n in range(90)]
    yield from [None, "", " \n\t", "x", "x " * 23, "x " * 24, " ".join(["a b c d e f g h"] * 3), " ".join(["a b c d e f g h i"] * 3) + " a", "é ü\n" * 40]
    yield " ".join(some + some + some)
    yield " ".join(some + some + some[:-1])
    yield " ".join((["in"] * 30 + some[:4]) * 5 + some)
    for _ in range(60):
        block = [choose.choice("abc") for _ in range(choose.randint(1, 12))]
        yield " ".join(some[: choose.randint(0, 9)] + block * choose.randint(1, 9) + some[: choose.randint(0, 9)] + block * 4)
    yield from ["same text over and over " * 20] * 3


def test_runs_and_collapsed_texts(spark):
    rows = list(enumerate(texts()))
    documents = spark.createDataFrame([*((n, t, "mine", n) for n, t in rows), (None, "z " * 50, None, None)], "doc_id long, text string, runs string, n_words long")
    found = {r.doc_id: r for r in documents.select("doc_id", find_runs().alias("found")).collect()}
    report = {r.doc_id: r for r in run_report(documents).collect()}
    for n, text in [*rows, (None, "z " * 50)]:
        words = re.findall(r"[^ \t-\r]+", text or "")
        runs = runs_of(words, 24, 3)
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        kept = " ".join(word for i, word in enumerate(words) if i not in gone)
        assert (found[n].found.n_words, [tuple(r) for r in found[n].found.runs], found[n].found.collapsed) == (len(words), runs, kept), text
        r = report[n]
        most = min(runs, key=lambda run: (-run[1] / run[2], run[0], run[2]), default=(None, None, None))
        assert (r.n_runs, r.start, r.length, r.period) == (len(runs), *most)
        assert r.exponent_milli == (1000 * most[1] // most[2] if runs else None)
        assert r.runs_sha256 == sha256("".join("%d,%d,%d\n" % run for run in runs).encode()).hexdigest()
        assert r.collapsed_sha256 == sha256(kept.encode()).hexdigest()
    assert run_report(documents.where("false")).count() == 0


@pytest.mark.parametrize("length", [24, 200])
def test_long_texts(spark, length):
    """A text of 30,000 words that repeats itself, behind as many that don't."""
    words = [f"v{n}" for n in range(30_000)] + [f"u{n % length}" for n in range(30_000)]
    found = spark.createDataFrame([(" ".join(words),)], "text string").select(find_runs().alias("f")).select(F.col("f.runs"), F.col("f.collapsed")).first()
    assert [tuple(r) for r in found.runs] == [(30_000, 30_000, length)]
    assert found.collapsed == " ".join(words[: 30_000 + length])
