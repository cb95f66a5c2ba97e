"""Web archives (WARC) written and read as a table of payload chunks.

A record of any size is a run of rows that carry its number, the number of the
chunk and some bytes.  Digests are carried along from chunk to chunk, and records
are written and read a chunk at a time, so that no task holds a whole payload.
Of records with equal payloads one is archived as a response; the others only
refer to it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator
from io import BufferedReader

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorframe.session import cut_lineage, scratch_path

CHUNK_BYTES = 1 << 20
FILE_BYTES = 1 << 30
RESPONSE, REVISIT = "response", "revisit"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HEAD_SCHEMA = ("record_id long, record_type string, refers_to long, payload_bytes long, "
               "payload_digest string")
HEAD_NAMES = ["record_id", "record_type", "refers_to", "payload_bytes", "payload_digest"]
HEAD_KINDS = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]


def payload_chunks(records: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Cut ``payload`` (binary, null is empty) of every ``record_id`` into rows of
    ``chunk`` (from 0) and ``data``, in order; an empty payload is one empty chunk.
    ``version`` tells payloads apart that share a ``record_id``."""
    payload = F.coalesce("payload", F.lit(b""))
    last = F.floor(F.greatest(F.octet_length("payload") - 1, F.lit(0)) / chunk_bytes).cast("int")
    return (records.select("record_id", payload.alias("payload"))
            .select("record_id", F.xxhash64("payload").alias("version"), "payload",
                    F.explode(F.sequence(F.lit(0), last)).alias("chunk"))
            .select("record_id", "version", "chunk", F.substring(
                "payload", F.col("chunk") * chunk_bytes + 1, F.lit(chunk_bytes)).alias("data")))


def _digested(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """For each batch the payloads that end in it: the columns before ``chunk``
    and ``data``, the payload's bytes and its base32 SHA-1."""
    head, size, digest = None, 0, hashlib.sha1()
    for batch in batches:
        done = []
        columns = [column.to_pylist() for column in batch.columns[:-1]]
        for *found, chunk, data in zip(*columns, batch.columns[-1]):
            if chunk == 0:
                if head is not None:
                    done.append((*head, size, base64.b32encode(digest.digest()).decode()))
                head, size, digest = tuple(found), 0, hashlib.sha1()
            buffer = data.as_buffer()
            size += buffer.size
            digest.update(buffer)
        yield done
    if head is not None:
        yield [(*head, size, base64.b32encode(digest.digest()).decode())]


def digest_chunks(chunks: DataFrame) -> DataFrame:
    """Bytes and base32 SHA-1 of every payload whose chunks follow each other."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for done in _digested(batches):
            yield _batch(done, ["record_id", "version", "payload_bytes", "payload_digest"],
                         [pa.int64(), pa.int64(), pa.int64(), pa.string()])

    return chunks.select("record_id", "version", "chunk", "data").mapInArrow(
        run, "record_id long, version long, payload_bytes long, payload_digest string")


def digest_read(chunks: DataFrame) -> DataFrame:
    """One row for each record read, with length and digest of what was read; for
    revisits, which hold no payload, those that their head states."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for done in _digested(batches):
            yield _batch([row[:5] if row[1] == REVISIT else (*row[:3], *row[5:]) for row in done],
                         HEAD_NAMES, HEAD_KINDS)

    return chunks.select(*HEAD_NAMES, "chunk", "data").mapInArrow(run, HEAD_SCHEMA)


def _batch(rows: list[tuple], names: list[str], kinds: list[pa.DataType]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)


def record_heads(digests: DataFrame, revisit_from: int) -> DataFrame:
    """Decide which records are responses.  Of equal payloads of at least
    ``revisit_from`` bytes, the largest ``record_id`` is."""
    responses = (digests.where(F.col("payload_bytes") >= revisit_from).groupBy("payload_digest")
                 .agg(F.max("record_id").alias("response"), F.count(F.lit(1)).alias("times"))
                 .where("times > 1").drop("times"))
    other = F.col("response") != F.col("record_id")
    return digests.join(responses, "payload_digest", "left").select(
        "record_id", "version", F.when(other, REVISIT).otherwise(RESPONSE).alias("record_type"),
        F.when(other, F.col("response")).alias("refers_to"), "payload_bytes", "payload_digest")


def _open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """The file system that holds a path or URI, and the path there."""
    path = re.sub(r"^file:/+", "/", path)
    return (fs.LocalFileSystem(), path) if path.startswith("/") else fs.FileSystem.from_uri(path)


def _warc_head(record_id: int, record_type: str, refers_to: int | None, size: int,
               digest: str) -> bytes:
    """The record's header and that of the response it holds.  The latter keeps
    the payload's length, also where the payload itself is left out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nContent-Length: {size}\r\n\r\n"
    block = len(http) + (size if record_type == RESPONSE else 0)
    lines = ["WARC/1.1", f"WARC-Type: {record_type}", f"WARC-Record-ID: <urn:record:{record_id}>",
             "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Payload-Digest: sha1:{digest}",
             "Content-Type: application/http;msgtype=response", f"Content-Length: {block}"]
    if record_type == REVISIT:
        lines += [f"WARC-Refers-To: <urn:record:{refers_to}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    return ("\r\n".join(lines) + "\r\n\r\n" + http).encode()


def write_archives(heads: DataFrame, chunks: DataFrame, folder: str) -> DataFrame:
    """Write gzipped archives, one gzip member per record, and return their paths.

    Every record's chunks follow its head in one task.  Only files named in the
    result count: a task that is run again writes new ones.  Rows that repeat both
    the number and the payload of a record are archived once.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = _open_folder(folder)
        system.create_dir(base, recursive=True)
        paths, file, member, last, skipping = [], None, None, None, False
        for batch in batches:
            columns = [column.to_pylist() for column in batch.columns[:-1]]
            for record_id, version, chunk, *head, data in zip(*columns, batch.column(len(columns))):
                if (record_id, version, chunk) == last:
                    continue
                last = record_id, version, chunk
                if chunk < 0:
                    if member:
                        member.write(b"\r\n\r\n")
                        member.close()
                    if file and file.tell() > FILE_BYTES:
                        file.close()
                        file = None
                    if not file:
                        paths.append(f"{base}/{uuid.uuid4().hex}.warc.gz")
                        file = system.open_output_stream(paths[-1], compression=None)
                    member = gzip.GzipFile(fileobj=file, mode="wb", compresslevel=1, mtime=0)
                    member.write(_warc_head(record_id, *head))
                    skipping = head[0] == REVISIT
                elif not skipping:
                    member.write(data.as_buffer())
        if member:
            member.write(b"\r\n\r\n")
            member.close()
            file.close()
        yield _batch([(path,) for path in paths], ["path"], [pa.string()])

    head = heads.select("record_id", "version", F.lit(-1).alias("chunk"), "record_type", "refers_to",
                        "payload_bytes", "payload_digest", F.lit(None).cast("binary").alias("data"))
    return cut_lineage(
        head.unionByName(chunks, allowMissingColumns=True).repartition("record_id")
        .sortWithinPartitions("record_id", "version", "chunk").mapInArrow(run, "path string"),
        "archive-list")


def _read_chunks(stream: BufferedReader) -> Iterator[tuple]:
    """The chunks of all records of an archive, each with its record's head."""
    def header() -> dict[str, str]:
        lines = iter(lambda: stream.readline().strip().decode(), "")
        return dict(line.split(": ", 1) for line in lines if ": " in line)

    def number(urn: str | None) -> int | None:
        return int(urn.rsplit(":", 1)[1][:-1]) if urn else None

    while stream.readline():
        warc = header()
        stream.readline()
        size, kind = int(header()["Content-Length"]), warc["WARC-Type"]
        head = (number(warc["WARC-Record-ID"]), kind, number(warc.get("WARC-Refers-To")), size,
                warc["WARC-Payload-Digest"].removeprefix("sha1:"))
        left, chunk = (size if kind == RESPONSE else 0), 0
        while chunk == 0 or left:
            data = stream.read(min(left, CHUNK_BYTES))
            if len(data) < min(left, CHUNK_BYTES):
                raise EOFError(f"record {head[0]} ends early")
            yield (*head, chunk, data)
            left, chunk = left - len(data), chunk + 1
        stream.read(4)


def read_archives(paths: DataFrame, folder: str) -> DataFrame:
    """Records of the archives as chunk rows, each with its record's head."""
    names, kinds = [*HEAD_NAMES, "chunk", "data"], [*HEAD_KINDS, pa.int32(), pa.binary()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, _ = _open_folder(folder)
        for batch in batches:
            for path in batch.column(0).to_pylist():
                rows, size = [], 0
                with system.open_input_file(path) as file, gzip.open(file) as stream:
                    for row in _read_chunks(stream):
                        rows.append(row)
                        size += len(row[-1])
                        if size > 8 * CHUNK_BYTES:
                            yield _batch(rows, names, kinds)
                            rows, size = [], 0
                yield _batch(rows, names, kinds)

    files = max(1, paths.count())
    return paths.repartition(files, "path").mapInArrow(run, HEAD_SCHEMA + ", chunk int, data binary")


def archive_roundtrip(records: DataFrame, *, revisit_from: int = 0) -> DataFrame:
    """Archive ``record_id`` and ``payload`` and read everything back.

    Returns for every record ``payload_bytes`` and ``payload_digest`` of the full
    payload, ``record_type`` and, for revisits, the response that it ``refers_to``.
    Lengths and digests of responses are taken anew from the bytes that were read.
    A null payload is empty.
    """
    chunks = payload_chunks(records)
    folder = scratch_path(records.sparkSession, "archives")
    heads = record_heads(cut_lineage(digest_chunks(chunks), "digests"), revisit_from)
    return digest_read(read_archives(write_archives(heads, chunks, folder), folder))
