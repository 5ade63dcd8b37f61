"""Each stage of the corpus pipeline, and all of them in a row, on small and odd tables."""

from __future__ import annotations

import pytest

import corpus_pipeline

# Made-up texts: good ones in three topics, junk, copies, a shared passage, a benchmark item, nulls and blanks.
PASSAGE = " ".join(f"shared{n}" for n in range(60))
ITEM = " ".join(f"question{n}" for n in range(20))
OWN = {n: " ".join(f"topic{n} word{n * k % 97} text{k}" for k in range(60)) for n in range(12)}
TEXTS = {n: text for n, text in OWN.items()} | {
    20: OWN[1], 21: f"{OWN[2]} more", 22: f"intro {PASSAGE} {OWN[3][::-1]}", 23: f"{OWN[4][::-1]} {PASSAGE} end", 24: f"{ITEM} {ITEM[::-1]}",
    25: None, 26: "", 27: " \n", **{30 + n: " ".join(f"###{k * n}$$$ %%%" for k in range(70)) for n in range(1, 12)},
}
JUNK = set(range(31, 42))
COLUMNS = "doc_id long, text string, lang string, source string, n_chars int, n_words string, n_removed int, contaminated string, items int, starts string, label string"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = [(n, text, None if n % 5 == 0 else "en", "s", len(text or ""), "mine", n, "mine", n, None, "mine") for n, text in TEXTS.items()]
    spark.createDataFrame([*rows, rows[0], (None, "no id", None, None, None, *rows[0][5:])], COLUMNS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(n, int(n < 30), 0) for n in TEXTS], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([("q", ITEM), ("none", None)], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def ids(df):
    return {r.doc_id for r in df.collect()}


@pytest.mark.parametrize("number", range(4))
def test_stages_keep_all_columns(spark, folder, number):
    """Columns that are named like an operator's own results come back as they were."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = corpus_pipeline.STAGES[number][1](spark, docs, folder)
    assert left.schema.simpleString() == docs.schema.simpleString()
    before = {tuple(r)[5:] for r in docs.collect()}
    assert {tuple(r)[5:] for r in left.collect()} <= before
    assert corpus_pipeline.STAGES[number][1](spark, docs.where("false"), folder).count() == 0


def test_decisions(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    quality, copies, passages, benchmark, tokens = (stage for _, stage in corpus_pipeline.STAGES)
    good = ids(quality(spark, docs, folder))
    assert good >= set(OWN) and len(good & JUNK) <= 1  # learned from some thirty texts
    assert ids(docs) - ids(copies(spark, docs, folder)) == {20, 21}
    cut = {r.doc_id: r for r in passages(spark, docs.where("doc_id in (22, 23, 25)"), folder).collect()}
    assert PASSAGE in cut[22].text and "shared" not in cut[23].text and cut[25].text is None
    assert cut[23].n_chars == len(cut[23].text) and cut[22].n_chars == len(TEXTS[22])
    assert ids(docs) - ids(benchmark(spark, docs, folder)) == {24}
    assert tokens(spark, docs.where("false"), folder).count() == 0


def test_whole_run(spark, folder):
    final = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert set(final) >= set(OWN) | {22, 23} and not set(final) & {20, 21, 24} and len(set(final) & JUNK) <= 1
    assert all(len(r.tokens) == r.n_tokens for r in final.values())
