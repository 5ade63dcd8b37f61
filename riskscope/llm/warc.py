"""Web archives of gzip members that readers can enter at any record.

``write_archives`` stores pages as WARC records, one plain gzip stream for each file, as many crawlers and
copying tools leave them. Such a file can only be read from its start. ``normalise_archives`` inflates each
stream once and writes every record as a gzip member of its own, beside an index of the offsets, so that
``read_records`` can fetch single records. All steps stream, and memory holds one record at a time.

Archives are written by Spark tasks through ``pyarrow.fs``, so the folder must be a URI or path that every
executor reaches. A file appears under its name only when it is complete, and a repeated task replaces it
with equal content.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskscope.llm.blocks import small_batches
from riskscope.session import checkpoint_dir

CHUNK = 1 << 20
FILE_BYTES = 64 << 20
GZIP = 16 + zlib.MAX_WBITS
INDEX = "file string, offset long, length long, record_id string, record_type string, refers_to string, payload_bytes long, payload_digest string"
SIDECAR = ".index.parquet"
ID_PREFIX = "urn:page:"


def _header(fields: dict[str, object]) -> bytes:
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return f"WARC/1.1\r\n{lines}\r\n".encode()


def warc_record(page_id: int, url: str | None, payload: bytes, digest: str, size: int, refers_to: int | None) -> bytes:
    """A resource-like response record, or a revisit of an equal payload without repeating it."""
    block = b"" if refers_to is not None else payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{ID_PREFIX}{page_id}>",
        "WARC-Target-URI": " ".join(url.split()) if url else None,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Payload-Length": size,
        "WARC-Profile": None if refers_to is None else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "WARC-Refers-To": None if refers_to is None else f"<{ID_PREFIX}{refers_to}>",
        "Content-Length": len(block),
    }
    return _header(fields) + block + b"\r\n\r\n"


class _Output:
    """A file that takes its name when it is closed, after everything was written."""

    def __init__(self, folder: str, name: str):
        self.files, root = fs.FileSystem.from_uri(folder)
        self.name, self.path, self.part = name, f"{root}/{name}", f"{root}/.{name}.{uuid.uuid4().hex}"
        self.stream = self.files.open_output_stream(self.part, compression=None)

    def close(self) -> None:
        self.stream.close()
        self.files.move(self.part, self.path)


def _make_folder(folder: str) -> str:
    """``folder`` as a URI, after creating it."""
    folder = folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"
    files, path = fs.FileSystem.from_uri(folder)
    files.create_dir(path, recursive=True)
    return folder


def payload_digest(payload: Column) -> Column:
    """Bare upper-case base32 SHA-1, as web archives use it."""

    def digests(payloads: pa.Array) -> pa.Array:
        return pa.array([b32encode(hashlib.sha1(p.as_buffer()).digest()).decode() if p.is_valid else None for p in payloads], pa.string())

    return F.arrow_udf(digests, "string")(payload)


def write_archives(pages: DataFrame, folder: str, revisit_from: int = 0) -> DataFrame:
    """Write a record for each page into gzip streams in ``folder``; returns their names.

    Among pages with equal payloads of at least ``revisit_from`` bytes, the one with the smallest page_id is a
    response and the others revisit it. A null html is an empty payload. Rows without page_id have no record.
    """
    small_batches(pages.sparkSession)
    folder = _make_folder(folder)
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.where("page_id is not null").select("page_id", "url", payload.alias("payload"))
    keys = pages.select("page_id", F.sha1("payload").alias("digest"), F.length("payload").cast("long").alias("size"))
    firsts = keys.where(F.col("size") >= revisit_from).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("copies")).where("copies > 1")
    revisits = keys.where(F.col("size") >= revisit_from).join(firsts, "digest").where("page_id > first").select("page_id", F.col("first").alias("refers_to")).distinct()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        names: list[str] = []
        out = packer = None
        for batch in batches:
            for page_id, url, body, refers_to in zip(*(column for column in batch.columns)):
                if out is None:
                    out = _Output(folder, f"{TaskContext.get().partitionId():06}-{len(names):04}.warc.gz")
                    packer = zlib.compressobj(4, wbits=GZIP)
                    written = 0
                body = body.as_buffer()
                digest = b32encode(hashlib.sha1(body).digest()).decode()
                record = warc_record(page_id.as_py(), url.as_py(), body.to_pybytes(), digest, len(body), refers_to.as_py())
                out.stream.write(packer.compress(record))
                written += len(record)
                if written >= FILE_BYTES:
                    out.stream.write(packer.flush())
                    out.close()
                    names, out = [*names, out.name], None
        if out is not None:
            out.stream.write(packer.flush())
            out.close()
            names.append(out.name)
        yield pa.record_batch({"file": pa.array(names, pa.string())})

    return pages.join(revisits, "page_id", "left").select("page_id", "url", "payload", "refers_to").mapInArrow(write, "file string")


class _Inflated:
    """The decompressed bytes of a gzip file, from which lines and stretches can be taken in turn."""

    def __init__(self, stream):
        self.stream, self.rest, self.at = stream, b"", 0
        self.inflater = zlib.decompressobj(GZIP)

    def more(self) -> bool:
        """Inflate the next piece, going on from one gzip member to the next."""
        data = self.inflater.unused_data or self.stream.read(CHUNK)
        if not data:
            return False
        if self.inflater.eof:
            self.inflater = zlib.decompressobj(GZIP)
        self.rest = self.rest[self.at :] + self.inflater.decompress(data)
        self.at = 0
        return True

    def until(self, mark: bytes) -> bytes:
        """Everything up to and with ``mark``; empty at the end of the file."""
        while (end := self.rest.find(mark, self.at)) < 0:
            if not self.more():
                return b""
        start, self.at = self.at, end + len(mark)
        return self.rest[start : self.at]

    def take(self, size: int) -> bytes:
        parts, left = [], size
        while left:
            if self.at == len(self.rest) and not self.more():
                raise EOFError("the archive ends within a record")
            part = self.rest[self.at : self.at + left]
            self.at += len(part)
            left -= len(part)
            parts.append(part)
        return b"".join(parts)


def _fields(header: bytes) -> dict[str, str]:
    lines = header.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines) if name}


def _page_id(field: str | None) -> str | None:
    return field and field.strip("<>").removeprefix(ID_PREFIX)


def normalise_archives(archives: DataFrame, source: str, target: str) -> DataFrame:
    """Rewrite each file named in ``archives`` with a gzip member for each record; returns the offset index.

    The index of a file is also written beside it, for ``archive_index``.

    Each file is inflated once from start to end by one task, since a gzip stream can't be entered elsewhere;
    ``write_archives`` keeps files small enough for that. Payload sizes and digests of responses are worked
    out anew from the content.
    """
    source, target = _make_folder(source), _make_folder(target)

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name in (name.as_py() for batch in batches for name in batch.column(0)):
            files, root = fs.FileSystem.from_uri(source)
            out, offset, rows = _Output(target, name), 0, []
            with files.open_input_stream(f"{root}/{name}", compression=None) as stream:
                inflated = _Inflated(stream)
                while header := inflated.until(b"\r\n\r\n"):
                    fields = _fields(header)
                    body = inflated.take(int(fields["content-length"]))
                    packer = zlib.compressobj(4, wbits=GZIP)
                    member = packer.compress(header + body + inflated.take(4)) + packer.flush()
                    out.stream.write(member)
                    revisit = fields["warc-type"] == "revisit"
                    digest = fields["warc-payload-digest"].removeprefix("sha1:") if revisit else b32encode(hashlib.sha1(body).digest()).decode()
                    size = int(fields["warc-payload-length"]) if revisit else len(body)
                    rows.append((name, offset, len(member), _page_id(fields["warc-record-id"]), fields["warc-type"], _page_id(fields.get("warc-refers-to")), size, digest))
                    offset += len(member)
            out.close()
            types = [pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.string()]
            names = [c.split()[0] for c in INDEX.split(", ")]
            index = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names) if rows else pa.RecordBatch.from_pylist([], pa.schema(list(zip(names, types))))
            side = _Output(target, name + SIDECAR)
            pq.write_table(pa.Table.from_batches([index]), side.stream)
            side.close()
            yield index

    return archives.mapInArrow(rewrite, INDEX)


def archive_index(spark: SparkSession, folder: str) -> DataFrame:
    """Where each record of the normalised archives in ``folder`` lies, from the files beside them."""
    return spark.read.schema(INDEX).option("pathGlobFilter", f"*{SIDECAR}").parquet(folder)


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Add each indexed record's payload, fetched from its own gzip member; a revisit has none."""
    folder = _make_folder(folder)

    def payloads(names: pa.Array, offsets: pa.Array, lengths: pa.Array) -> pa.Array:
        files, root = fs.FileSystem.from_uri(folder)
        out, opened, stream = [], None, None
        for name, offset, length in zip(names.to_pylist(), offsets.to_pylist(), lengths.to_pylist()):
            if name != opened:
                opened, stream = name, files.open_input_file(f"{root}/{name}")
            record = zlib.decompress(stream.read_at(length, offset), GZIP)
            header, _, rest = record.partition(b"\r\n\r\n")
            out.append(rest[:-4] if _fields(header)["warc-type"] == "response" else None)
        return pa.array(out, pa.binary())

    return index.withColumn("payload", F.arrow_udf(payloads, "binary")("file", "offset", "length"))


def archive_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, normalise the archives, and report each record as its own gzip member gives it."""
    run = f"{checkpoint_dir(spark).rstrip('/')}/archives-{uuid.uuid4().hex}"
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    streams = write_archives(pages, f"{run}/streams").checkpoint()
    normalise_archives(streams.repartition(spark.sparkContext.defaultParallelism), f"{run}/streams", f"{run}/members").count()
    records = read_records(archive_index(spark, f"{run}/members"), f"{run}/members")
    return records.select(
        F.col("record_id").cast("long").alias("page_id"),
        F.coalesce(F.length("payload").cast("long"), "payload_bytes").alias("payload_bytes"),
        F.coalesce(payload_digest(F.col("payload")), "payload_digest").alias("payload_digest"),
        "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
    )
