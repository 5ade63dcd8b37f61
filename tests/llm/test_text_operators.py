"""Training-data operators on small texts, odd ones included, against plain Python."""

from __future__ import annotations

import os
import re
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from riskscope.llm import blocks, decontamination, near_dedup, quality, repeats, sharding, suffix_dedup, tokens, window_dedup

# Made-up texts: copies, near copies, nulls, blanks, control marks, a long text and a repeated one.
BASE = " ".join(f"word{n}" for n in range(60))
TEXTS = {
    1: BASE, 2: BASE, 3: BASE.replace("word30 ", ""), 4: None, 5: "", 6: " \n\t", 7: "one", 8: "Ünï <|endoftext|> İx 42'll", 9: "again and " * 60,
    10: "start\n" + BASE + "\nend", 11: " ".join(f"other{n * n}" for n in range(4000)), 12: "short text here",
}


@pytest.fixture(scope="module")
def documents(spark):
    """Rows with further columns, some named like the operators' own results."""
    rows = [(n, t, None if n % 3 else "en", "x", n) for n, t in TEXTS.items()]
    return spark.createDataFrame([*rows, rows[11]], "doc_id long, text string, lang string, starts string, n_words long")


def texts_of(df, column="text"):
    return {r.doc_id: r[column] for r in df.collect()}


def test_repeated_word_windows(documents):
    seen, expected = set(), {}
    for n, text in TEXTS.items():
        words = (text or "").encode().split()
        stays = [True] * len(words)
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            if window in seen:
                stays[i : i + 20] = [False] * 20
            seen.add(window)
        expected[n] = [w for w, stay in zip(words, stays) if stay]
    found = texts_of(window_dedup.remove_repeated_windows(documents))
    assert {n: (t or "").encode().split() for n, t in found.items()} == expected
    assert found[4] is None and found[11] == TEXTS[11]


def test_repeated_bytes(documents):
    seen, expected = set(), {}
    for n, text in TEXTS.items():
        data = (text or "").encode()
        stays = bytearray(b"\1" * len(data))
        for i in range(len(data) - 99):
            if data[i : i + 100] in seen:
                stays[i : i + 100] = bytes(100)
            seen.add(data[i : i + 100])
        expected[n] = bytes(b for b, stay in zip(data, stays) if stay)
    assert {n: bytes(kept) for n, kept in texts_of(suffix_dedup.remove_repeated_bytes(documents), "kept").items()} == expected


def test_near_duplicates(documents):
    sets = {}
    for n, text in TEXTS.items():
        words = re.findall(r"[^ \t-\r]+", (text or "").lower())
        sets[n] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    rows = near_dedup.near_duplicate_groups(documents).collect()
    assert {r.doc_id: r.n_shingles for r in rows} == {n: len(s) for n, s in sets.items()}
    linked = {n: min([n, *(m for m in sets if sets[n] and len(sets[n] & sets[m]) >= 0.8 * len(sets[n] | sets[m]))]) for n in sets}
    assert {r.doc_id: r.component_id for r in rows} == linked
    assert near_dedup.remove_near_duplicates(documents).columns == documents.columns


def test_links_beyond_the_first_document_are_found(spark):
    """A chain in which each text resembles only its neighbours is one group."""
    words = [f"w{n}" for n in range(400)]
    chain = [(n, " ".join(words[15 * n : 15 * n + 200])) for n in range(10)]
    rows = near_dedup.near_duplicate_groups(spark.createDataFrame(chain, "doc_id long, text string"), 3, 0.85).collect()
    assert {r.component_id for r in rows} == {0}


def test_copies_behind_longer_documents_are_linked(spark):
    """Two edited copies of a passage are one group, though many longer documents with smaller ids embed it."""
    # Made-up texts: a passage with more text behind it, and two copies with two changed words each.
    passage = [f"p{n}" for n in range(200)]
    longer = [(n, " ".join(passage + [f"d{n}x{m}" for m in range(120)])) for n in range(3000)]
    copies = [(5000 + c, " ".join("changed" if n % 100 == 20 + 50 * c else w for n, w in enumerate(passage))) for c in (0, 1)]
    rows = near_dedup.near_duplicate_groups(spark.createDataFrame(longer + copies, "doc_id long, text string"), 3, 0.85).collect()
    assert {r.doc_id: r.component_id for r in rows} == {n: n for n in range(3000)} | {5000: 5000, 5001: 5000}


def test_template_pages_do_not_meet(spark):
    """Pages that share a template, but too little to be linked, make no pairs; one real pair among them does."""
    # Made-up pages: a common template, then words of their own. Page 1 repeats most of page 0.
    pages = [np.arange(200) + np.where(np.arange(200) < 178, 0, 1000 * (n + 1)) for n in range(1500)]
    pages[1] = np.append(pages[0][:-5], np.arange(5) + 10**7)
    rows = [(n, n, [0] * 4, np.sort(near_dedup.mixed(page.astype(np.uint64))).tobytes()) for n, page in enumerate(pages)]
    sets = spark.createDataFrame(rows, "doc_id long, label long, sketch array<long>, shingles binary")
    assert [tuple(r) for r in near_dedup.pairs_by_rare_shingles(sets, 0.85).collect()] == [(0, 1)]


def test_patterned_words_differ(spark):
    """Words of a and b in the Thue-Morse pattern, which hashes modulo a power of two take for equal, stay apart."""
    from tokenizers import Tokenizer

    pattern = [n.bit_count() % 2 for n in range(1024)]
    one, other = ("".join("ab"[bit ^ flip] for bit in pattern) for flip in (0, 1))
    texts = {1: " ".join([one] * 20), 2: " ".join([other] * 20), 3: one, 4: other}
    documents = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert texts_of(window_dedup.remove_repeated_windows(documents)) == texts
    assert texts_of(near_dedup.near_duplicate_groups(documents), "kept") == dict.fromkeys(texts, True)
    definition = tokens.read_definition("word_bpe_49k.json")
    library = Tokenizer.from_str(definition)
    ids = texts_of(tokens.with_tokens(documents, definition, "ids"), "ids")
    assert ids == {n: library.encode(text, add_special_tokens=False).ids for n, text in texts.items()}


@pytest.mark.parametrize("threshold", [0.8, 0.85])
def test_sketches_keep_pairs_at_the_threshold(threshold):
    random, missed = np.random.default_rng(1), 0
    for _ in range(20):
        flips = 2 * random.binomial(near_dedup.SAMPLES, 1 - threshold, 10_000)
        places = np.repeat(np.arange(10_000), flips) * near_dedup.SKETCH_BITS + random.integers(0, near_dedup.SKETCH_BITS, flips.sum())
        odd = np.bincount(places, minlength=10_000 * near_dedup.SKETCH_BITS).reshape(10_000, -1) % 2
        missed += (odd.sum(1) > near_dedup.differing_bits(threshold)).sum()
    assert missed <= 2


def test_benchmark_text(spark, documents, monkeypatch):
    items = [("a", " ".join(BASE.split()[5:25])), ("b", "ONE"), ("c", None), (None, "one"), ("d", "here short")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    columns = ["doc_id", "n_words", "n_hit", "items", "contaminated"]
    found = decontamination.find_benchmark_text(documents, benchmark).select(columns).distinct().collect()
    rows = {r.doc_id: tuple(r)[1:] for r in found}
    assert rows[1] == (60, 20, ["a"], True) and rows[7] == (1, 1, ["b"], True)
    assert rows[12] == (3, 0, [], False) and rows[4] == (0, 0, [], False)
    monkeypatch.setattr(decontamination, "PASS_BYTES", 40)  # the same in several passes
    assert sorted(decontamination.find_benchmark_text(documents, benchmark).select(columns).distinct().collect()) == sorted(found)


def test_benchmark_text_of_rows_without_an_id_of_their_own(spark, monkeypatch):
    """Null and repeated doc_ids get the finds of their own text, however many passes it takes."""
    words = [f"item{n}" for n in range(8)]
    rows = [(n if n > 3 else None, w) for n, w in enumerate(words)] + [(7, "clean"), (7, "item0 item1")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    monkeypatch.setattr(decontamination, "PASS_BYTES", 10)
    found = decontamination.find_benchmark_text(documents, spark.createDataFrame([(w, w) for w in words], "item_id string, text string"))
    assert {(r.doc_id, r.text, *r["items"]) for r in found.collect()} == {(n, t, *(w for w in t.split() if w in words)) for n, t in rows}


def test_tokens_equal_the_library(documents):
    from tokenizers import Tokenizer

    definition = tokens.read_definition("word_bpe_49k.json")
    library = Tokenizer.from_str(definition)
    rows = tokens.with_tokens(documents, definition, "ids").select("*", tokens.decode(definition, "ids").alias("back"))
    for r in rows.collect():
        ids = library.encode(TEXTS[r.doc_id] or "", add_special_tokens=False).ids
        assert (r.ids, r.back) == (ids, library.decode(ids, skip_special_tokens=False))


def test_shards_are_even_and_gapless(documents):
    rows = sharding.hilbert_shards(documents, 5, ["lang", "n_words", "doc_id"]).collect()
    slots = [sorted(r.slot for r in rows if r.shard == shard) for shard in range(5)]
    assert sorted(map(len, slots)) == [2, 2, 3, 3, 3] and all(s == list(range(len(s))) for s in slots)


def test_quality_on_held_out_documents(spark, small_dir):
    folder = os.path.join(os.path.dirname(small_dir), "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    rows = quality.quality_report(spark, folder).join(labels, "doc_id").where("held_out").collect()
    assert sum(r.predicted == r.quality for r in rows) >= 0.9 * len(rows)


def test_quality_without_labels_is_constant(documents):
    model = quality.fit_quality(documents, documents.select("doc_id", F.lit(1).alias("quality")).where("false"))
    assert {r[0] for r in documents.select(quality.quality_score(model)).collect()} == {0.5}


def test_empty_table(spark, documents):
    none = documents.where("false")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    for result in (
        window_dedup.remove_repeated_windows(none), suffix_dedup.remove_repeated_bytes(none), near_dedup.near_duplicate_groups(none),
        decontamination.find_benchmark_text(none, benchmark), sharding.hilbert_shards(none, 3, ["lang", "doc_id"]),
    ):
        assert result.count() == 0


def test_packed_rows_stay_full():
    """A stretch takes about as many bytes for the ranges of 1 GB of text as for those of 100 TB."""
    random = np.random.default_rng(2)
    sizes = []
    for buckets in (256, 1 << 25):
        part = (random.integers(0, 2**63, 250_000).astype(np.uint64) * np.uint64(2), random.integers(0, 2**32, 250_000).astype(np.uint64), np.arange(250_000) // 100, np.arange(250_000) % 100)
        batches = list(repeats.packed_stretches([part] * 8 if buckets > 256 else [part], buckets))
        rows = [row for batch in batches for row in batch.to_pylist() if not row["known"]]
        sizes.append(sum(60 + sum(len(v) for v in row.values() if isinstance(v, bytes)) for row in rows) / 250_000)
    assert max(sizes) < 1.5 * min(sizes) < 30


def test_repeats_dealt_in_several_steps(documents, monkeypatch):
    """Dealing ranges in groups first changes nothing."""
    spans = {tuple(map(str, r)) for r in window_dedup.repeated_windows(documents).collect()}
    monkeypatch.setattr(repeats, "FAN", 8)
    assert {tuple(map(str, r)) for r in window_dedup.repeated_windows(documents).collect()} == spans and spans


def test_texts_are_compressed_before_joins(documents):
    """What is cut from a text meets it in a shuffle, which a plain text would fill."""
    for cut in (suffix_dedup.remove_repeated_bytes(documents), window_dedup.remove_repeated_windows(documents)):
        plan = cut._jdf.queryExecution().optimizedPlan().toString()
        assert "_squeezed(" in plan[plan.index("Join LeftOuter"):]
    assert texts_of(suffix_dedup.remove_repeated_bytes(documents)) == TEXTS


def test_memory_of_texts_is_released_after_the_last_block(monkeypatch):
    steps = []
    monkeypatch.setattr(blocks.pa, "default_memory_pool", lambda: SimpleNamespace(release_unused=lambda: steps.append("released")))
    for _ in blocks.text_blocks([pa.record_batch({"id": [1], "text": ["made up"]})]):
        steps.append("block")
    assert steps[-2:] == ["block", "released"]


def test_freed_arrays_do_not_stay_with_an_idle_worker():
    def held():
        with open("/proc/self/statm") as file:
            return int(file.read().split()[1]) * os.sysconf("SC_PAGE_SIZE") >> 20

    np.ones(3_000_000)  # from now on, smaller arrays come from memory that the process keeps
    arrays = [np.ones(300_000) for _ in range(100)]
    between, arrays, most = arrays[9::10], None, held()
    blocks.released_after(lambda group: group)(pa.table({"made up": [1]}))
    assert held() < most - 150 and len(between) == 10


def test_words_of_a_block_are_found_part_by_part(monkeypatch):
    texts = pa.array(["b a  b", None, "", "c a", " \n", "d" * 50, "a c e"])
    whole = tokens._block_words(texts, 4)
    monkeypatch.setattr(tokens, "PART_BYTES", 4)
    parts = tokens._block_words(texts, 4)
    assert [parts.words[i] for i in parts.places] == [b"b", b"a", b"b", b"c", b"a", b"d" * 50, b"a", b"c", b"e"]
    assert parts.words == whole.words and parts.before.tolist() == whole.before.tolist() == [0, 3, 3, 3, 5, 5, 6, 9]
