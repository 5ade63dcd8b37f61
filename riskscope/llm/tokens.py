"""Subword tokens by way of a table of distinct words.

A tokenizer that drops white space and splits words before merging pieces gives a word the same ids wherever
it stands, so no word needs to be encoded twice:

1. Documents are taken in blocks of about ``BLOCK_BYTES`` of text. Each block asks for its distinct words once.
2. The requests are dealt by word over the cluster, so that all requests for a word meet in one task. That task
   holds its share of the word table and encodes every distinct word a single time.
3. The answers join their blocks, where each position takes the ids of its word.

A frequent word costs one entry for each block, however often it occurs, so no task is hot. Tasks read their
requests as a stream and hold distinct words only. Decoding looks up the piece of every id.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskscope.llm.blocks import pieces, release_memory, released_after, small_batches, text_blocks, text_bytes, word_bounds
from riskscope.llm.repeats import pack, unpack

#: Tokenizers drop at least these: blanks, tabs, line feeds, vertical tabs, form feeds, carriage returns.
IN_WORD = ~np.isin(np.arange(256), list(b" \t\n\v\f\r"))
BLOCK_BYTES = 8 << 20
#: Text bytes of a block whose words are looked for at a time.
PART_BYTES = 1 << 20
#: Text bytes for each share of the word table. There are at most ``SHARES``, so that requests don't become tiny;
#: beyond that, shares grow as slowly as the number of distinct words.
SHARE_BYTES, SHARES = 8 << 20, 1 << 14
CHUNK = 5_000
#: Rows of a block (``share`` -1), or the ids of the words that it has in one share of the table.
ANSWER = "block long, share int, content binary, counts binary"


@lru_cache(maxsize=1)
def _tokenizer(definition: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@dataclass
class BlockWords:
    """The distinct words of some texts, by share of the word table, and where they stand."""

    words: list[bytes]
    shares: np.ndarray
    #: For every position, the place of its word in ``words``.
    places: np.ndarray
    #: How many positions precede each text.
    before: np.ndarray


def _block_words(texts: pa.Array, shares: int) -> BlockWords:
    rows = pa.record_batch([pa.array(np.arange(len(texts))), texts], ["row", "text"])
    parts, before = [], [np.zeros(1, np.int64)]
    for block in text_blocks([rows], PART_BYTES):
        starts, ends, until = word_bounds(block, IN_WORD)
        bounds = np.append(np.column_stack([starts, ends]).ravel(), len(block.data)).astype(np.int32)
        stretches = pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(block.data)])
        parts.append(stretches.take(pa.array(np.arange(0, len(bounds) - 1, 2))).dictionary_encode())  # every other stretch is a gap
        before.append(until[1:] + before[-1][-1])
    parts = pa.chunked_array(parts).unify_dictionaries().chunks
    words = parts[0].dictionary.to_pylist()
    share = np.fromiter(map(crc32, words), np.int64, len(words)) % shares
    order = np.argsort(share, kind="stable")
    places = np.empty(len(order), np.int32)
    places[order] = np.arange(len(order), dtype=np.int32)
    places = np.concatenate([places[part.indices.to_numpy()] for part in parts])
    return BlockWords([words[i] for i in order.tolist()], share[order], places, np.concatenate(before))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Number the rows' blocks. Batches hold (partition, row); the same rows in the same order give the same blocks."""
    held, size, number = [], 0, 0
    for batch in batches:
        if batch.num_rows:
            held.append(batch.column(1))
            size += batch.nbytes
            partition = batch.column(0)[0].as_py()
        if size >= BLOCK_BYTES:
            rows, held, size, batch = pa.concat_arrays(held), [], 0, None
            yield partition << 32 | number, pa.RecordBatch.from_struct_array(rows)
            number += 1
    if held:
        yield partition << 32 | number, pa.RecordBatch.from_struct_array(pa.concat_arrays(held))


def _answers(block: list[int], share: list[int], content: list[bytes], counts: list[bytes | None]) -> pa.RecordBatch:
    types = {"block": pa.int64(), "share": pa.int32(), "content": pa.binary(), "counts": pa.binary()}
    return pa.record_batch([pa.array(c, t) for c, t in zip((block, share, content, counts), types.values())], list(types))


def _stored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each block's rows, compressed together for their way to the answers."""
    for number, rows in _blocks(batches):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, rows.schema) as stream:
            stream.write_batch(rows)
        yield _answers([number], [-1], [zstandard.compress(sink.getvalue(), 3)], [None])
    rows = sink = None
    release_memory()


def _requests(shares: int):
    def requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, rows in _blocks(batches):
            found = _block_words(rows.column("text"), shares)
            cuts = np.flatnonzero(np.diff(found.shares, prepend=-1)).tolist()
            content = [zstandard.compress(b"\n".join(found.words[a:b]), 3) for a, b in zip(cuts, [*cuts[1:], len(found.words)])]
            yield _answers([number] * len(cuts), found.shares[cuts].tolist(), content, [None] * len(cuts))
        rows = found = None
        release_memory()

    return requests


def _encoded_words(definition: str):
    """Answer requests from one share of the word table, which grows by the words not met before."""

    def answers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table: dict[bytes, bytes] = {}
        tokenizer = _tokenizer(definition)
        for batch in batches:
            contents, counts = [], []
            for request in batch.column("content"):
                words = zstandard.decompress(request.as_py()).split(b"\n")
                new = [word for word in words if word not in table]
                for i in range(0, len(new), CHUNK):
                    part = new[i : i + CHUNK]
                    ids = tokenizer.encode_batch_fast([word.decode() for word in part], add_special_tokens=False)
                    table.update(zip(part, (array("i", e.ids).tobytes() for e in ids)))
                found = [table[word] for word in words]
                contents.append(pack(np.frombuffer(b"".join(found), np.int32)))
                counts.append(pack(np.fromiter(map(len, found), np.int64, len(found)) // 4))
            yield _answers(batch.column("block"), batch.column("share"), contents, counts)
        table.clear()
        release_memory()

    return answers


def _joined(shares: int, column: str):
    """Put the ids of its word at every position of a block."""

    def joined(group: pa.Table) -> pa.Table:
        order = np.argsort(group["share"].to_numpy()).tolist()
        content, counted = group["content"], group["counts"]
        rows = pa.ipc.open_stream(zstandard.decompress(content[order[0]].as_buffer())).read_all()
        found = _block_words(rows.column("text").combine_chunks(), shares)
        ids = np.concatenate([np.zeros(0, np.int32), *(unpack(content[i].as_py()).astype(np.int32) for i in order[1:])])
        counts = np.concatenate([np.zeros(0, np.int32), *(unpack(counted[i].as_py()).astype(np.int32) for i in order[1:])])
        if len(counts) != len(found.words):
            raise ValueError("documents came in another order when they were read again; store them first")
        first, count = (np.cumsum(counts, dtype=np.int32) - counts)[found.places], counts[found.places]
        until = np.append(np.int32(0), np.cumsum(count, dtype=np.int32))
        ids = ids[np.repeat(first - until[:-1], count) + np.arange(until[-1], dtype=np.int32)]
        lists = pa.ListArray.from_arrays(pa.array(until[found.before], pa.int32()), ids)
        return rows.drop_columns([column] if column in rows.column_names else []).append_column(column, lists)

    return joined


def with_tokens(documents: DataFrame, definition: str, column: str = "tokens") -> DataFrame:
    """The documents and, as the last column, the token ids of their whole texts.

    Ids are those that the tokenizers library gives without adding special tokens. ``definition`` is the JSON of
    a tokenizer whose pre-tokenizer drops white space; its truncation and padding aren't used. A null text counts
    as empty and has no ids; repeated rows stay; a column named like the new one is replaced. The documents are
    read more than once and must come in the same order, as they do from files; store the outcome of a shuffle first.
    """
    small_batches(documents.sparkSession)
    shares = min(pieces(text_bytes(documents), SHARE_BYTES, 8), SHARES)
    rows = documents.select(F.spark_partition_id().alias("partition"), F.struct("*").alias("row"))
    requests = rows.mapInArrow(_requests(shares), ANSWER).repartitionById(shares, "share")
    answers = rows.mapInArrow(_stored, ANSWER).unionByName(requests.mapInArrow(_encoded_words(definition), ANSWER))
    schema = documents.drop(column).withColumn(column, F.lit(None).cast("array<int>")).schema
    return answers.groupBy("block").applyInArrow(released_after(_joined(shares, column)), schema)


@lru_cache(maxsize=1)
def _pieces(definition: str) -> pa.Array:
    tokenizer = _tokenizer(definition)
    names = {number: piece for piece, number in tokenizer.get_vocab(with_added_tokens=True).items()}
    return pa.array([names.get(i, "") + " " for i in range(max(names) + 1)], pa.large_string())


def decode(definition: str, ids: Column | str) -> Column:
    """The pieces of token ids with a blank between them, special tokens included.

    This is what the tokenizers library gives for a definition without a decoder; others are refused.
    """
    if _tokenizer(definition).decoder is not None:
        raise ValueError("this tokenizer has a decoder of its own")
    vocabulary = _pieces(definition)  # tasks get the pieces alone, as a tokenizer takes far more memory

    def texts(lists: pa.Array) -> pa.Array:
        pieces = vocabulary.take(lists.flatten())
        offsets = np.frombuffer(pieces.buffers()[1], np.int64)[pieces.offset : pieces.offset + len(pieces) + 1]
        data = memoryview(pieces.buffers()[2] or b"")
        cuts = np.append(0, np.cumsum(lists.value_lengths().fill_null(0)))
        bounds = offsets[cuts].tolist()
        return pa.array([str(data[a : max(a, b - 1)], "utf-8") for a, b in zip(bounds, bounds[1:])], pa.string())

    return F.arrow_udf(texts, "string")(ids)


def read_definition(name: str, folder: str | None = None) -> str:
    """The JSON of tokenizer ``name`` in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def token_report(spark, data_dir: str, tokenizer: str = "word_bpe_49k.json") -> DataFrame:
    """Per document the number of tokens, a digest of their ids and one of the text decoded from them."""
    definition = read_definition(tokenizer)
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return with_tokens(documents, definition, "ids").select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(decode(definition, "ids"), 256).alias("decoded_sha256"),
    )
