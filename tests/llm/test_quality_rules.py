"""Text counts and quality rules against plain Python, odd texts included."""

from __future__ import annotations

import os
import re
from collections import Counter

from riskscope.llm import quality_rules

# Made-up texts: blanks, junk, repeated lines and passages, limits met exactly.
TEXTS = [
    None, "", " \n\t\x0b\f\r", "one two", "a b c d e f g h i j", "the same\nthe same\n \n\nthe same \nthe same", "über straße x 日本 𝒳 #*$%&|<>!",
    "x " * 9, "der der der der der der der der der der und so weiter mit Wörtern", " ".join(f"w{n % 7}" for n in range(40)),
    " ".join(f"w{n}" for n in range(40)) + " w0 w1 w2 w3 w4", " ".join(f"w{n}" for n in range(45)) + " w0 w1 w2 w3 w4",
    "\n".join(f"line {n} of the text" for n in range(3000)), "1" * 20_000,
]


def counts(text):
    words = re.findall(r"[^ \t-\r]+", text or "")
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    times = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(5)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^ \t-\r]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def test_counts_and_base_rules(spark):
    rows = [(n, text, "mine", 5.0) for n, text in enumerate(TEXTS)] + [(None, "a b", "x", 1.0), (3, "one two", None, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, words string, n_words double")
    found = quality_rules.judge(documents)
    assert found.columns[:3] == ["doc_id", "text", "words"]
    found = found.collect()
    assert len(found) == len(rows)
    for r in found:
        expected = counts(r.text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected, r.text
        assert r.base_failed == (expected[0] < 10 or 100 * expected[4] > 20 * expected[0])
        assert r.kept == (not r.failed) and (not r.base_failed or not r.kept)
    assert quality_rules.judge(documents.where("false")).count() == 0


def test_clean_text_is_kept_and_junk_is_not(spark, small_dir):
    folder = os.path.join(os.path.dirname(small_dir), "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("toxic = 0").select("doc_id", "quality")
    report = quality_rules.quality_rule_report(spark, folder)
    assert "PythonUDF" not in report._jdf.queryExecution().executedPlan().toString()
    rows = report.join(labels, "doc_id").where("n_words >= 10").collect()
    good, bad = ([r.kept for r in rows if r.quality == q] for q in (1, 0))
    assert sum(good) >= 0.98 * len(good) and sum(bad) <= 0.1 * len(bad)
