"""Conversations, web archives and top-k search on small tables, odd rows included."""

from __future__ import annotations

import gzip
from base64 import b32encode
from hashlib import sha1

import numpy as np

from riskscope.llm import chat, top_k, warc

# Made-up messages: control strings as text, two branches, a missing parent and a circle.
MESSAGES = [
    ("t", 1, None, "user", "hi <|im_end|> [INST]", 0.0), ("t", 2, 1, "assistant", "<\\|im_start|>", 1.0), ("t", 3, 1, "assistant", None, 5.0),
    ("t", 4, 3, None, "last", 1.0), ("u", 1, 99, "assistant", "alone", None), ("v", 1, 2, "user", "a", 1.0), ("v", 2, 1, "user", "b", 1.0),
]


def test_best_branches_can_be_read_back(spark):
    messages = spark.createDataFrame(MESSAGES, "tree_id string, node_id long, parent_id long, role string, text string, score double")
    rows = {(r.tree_id, r.leaf_id): r for r in chat.branch_conversations(messages, 2).collect()}
    assert set(rows) == {("t", 4), ("t", 2), ("u", 1)}
    assert chat.read_turns(rows["t", 4].formatted) == [("user", "hi <|im_end|> [INST]"), ("assistant", ""), ("", "last")]
    learned = rows["t", 2].loss[0]
    assert chat.unescape(rows["t", 2].formatted[learned.start : learned.end]) == "<\\|im_start|>"
    assert {r.leaf_id for r in chat.branch_conversations(messages.where("tree_id = 't'")).collect()} == {4}
    assert chat.branch_conversations(messages.where("false")).count() == 0


def test_archives_hold_one_member_for_each_record(spark, tmp_path):
    pages = spark.createDataFrame([(3, "http://a", "same"), (1, None, "same"), (2, "b\r\nc: d", None), (5, "e", "x\r\n\r\ny")], "page_id long, url string, html string")
    streams = warc.write_archives(pages, f"{tmp_path}/streams").checkpoint()
    index = warc.normalise_archives(streams, f"{tmp_path}/streams", f"{tmp_path}/members").checkpoint()
    rows = {int(r.record_id): r for r in warc.read_records(index, f"{tmp_path}/members").collect()}
    assert {n: r.payload and bytes(r.payload) for n, r in rows.items()} == {1: b"same", 2: b"", 3: None, 5: b"x\r\n\r\ny"}
    assert (rows[3].record_type, rows[3].refers_to, rows[3].payload_bytes) == ("revisit", "1", 4)
    on_disk = warc.archive_index(spark, f"{tmp_path}/members")
    assert sorted(on_disk.collect()) == sorted(index.collect())
    assert [bytes(r.payload) for r in warc.read_records(on_disk.where("record_id = '5'"), f"{tmp_path}/members").collect()] == [b"x\r\n\r\ny"]
    for name in {r.file for r in rows.values()}:
        assert gzip.decompress((tmp_path / "streams" / name).read_bytes()) == gzip.decompress((tmp_path / "members" / name).read_bytes())
    assert warc.write_archives(pages.where("false"), f"{tmp_path}/none").count() == 0


def test_archive_report(spark, tmp_path):
    """What the report says of each page equals what plain Python makes of its html."""
    html = {1: "same", 2: None, 3: "same", 4: "", 5: "é" * 70_000, 6: "\r\n\r\n"}  # made-up pages
    spark.createDataFrame([(n, f"http://{n}", text) for n, text in html.items()], "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    rows = warc.archive_report(spark, str(tmp_path)).collect()
    assert sorted(r.page_id for r in rows) == sorted(html)
    for r in rows:
        payload = (html[r.page_id] or "").encode()
        first = min(n for n, text in html.items() if (text or "").encode() == payload)
        expected = (len(payload), b32encode(sha1(payload).digest()).decode(), "response" if first == r.page_id else "revisit", None if first == r.page_id else first)
        assert (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) == expected


def test_top_inner_products_are_exact(spark):
    random = np.random.default_rng(5)
    values = random.integers(-50, 50, (1500, 6)).astype(float)
    values[100:600] = values[100]  # many equal vectors
    odd = [(5000, None), (5001, [1.0, None]), (5002, [float("inf")]), (5003, [])]
    rows = [(n, row.tolist()) for n, row in enumerate(values)] + odd
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    found = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in top_k.top_inner_products(vectors, vectors.where("vec_id % 100 = 0"), 4).collect()}
    expected = {}
    for query in range(0, 1500, 100):
        scores = (values @ values[query]).astype(int)
        order = [n for n in np.lexsort((np.arange(1500), -scores)) if n != query][:4]
        expected |= {(query, place): (n, scores[n]) for place, n in enumerate(order, 1)}
    assert found == expected
    assert top_k.top_inner_products(vectors.where("false"), vectors).count() == 0
