"""WARC archives of web pages, with an index to read chosen records back.

Every task writes its pages as separately compressed records and hands back one index
row per record.  Reading starts from the index: its rows are sorted by file and offset,
and neighbouring records are fetched with one byte-range read.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
from base64 import b32encode
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INDEX = ("page_id bigint, url string, file string, offset bigint, length bigint, digest string, "
         "record_type string, refers_to bigint")
RECORDS = ("page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, "
           "payload_digest string, payload binary")
_FILE_BYTES = 256 << 20
_READ_BYTES = 8 << 20
_GAP_BYTES = 64 << 10


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a shared folder, given as Spark addresses it: ``s3a`` and ``s3n`` are
    Spark's names for what the file library calls ``s3``.  Credentials are those of the executors'
    environment."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]://", "s3://", folder))


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None,
            date: str) -> bytes:
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if refers_to is not None else http + payload
    uri = "".join((url or f"urn:page:{page_id}").split())
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Date: {date}", f"WARC-Target-URI: {uri}",
            f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response",
            f"Content-Length: {len(block)}"]
    if refers_to is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: <urn:page:{refers_to}>"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archive(pages: DataFrame, folder: str, date: str, revisit_from: int = 0) -> DataFrame:
    """Write one record per row of ``pages`` (page_id, url, html) below ``folder`` and
    return the index rows.

    Of rows with equal payloads of ``revisit_from`` bytes or more, the one with the largest
    page_id is stored whole and the others point to it.  A NULL html is an empty payload;
    rows without page_id, and repeats of the stored page, are stored whole.  Write the
    result to a table before using it: a file counts only if the index names it, so a
    task that is run again leaves nothing wrong behind.
    """
    rows = pages.select("page_id", "url", F.coalesce(F.encode("html", "UTF-8"), F.lit(b"")).alias("payload"))
    rows = rows.withColumn("sha1", F.sha1("payload"))
    # Only repeated payloads are joined.  Their digests are written first, so that Spark knows their
    # size: while they are few it broadcasts them, and pages stay in place.
    repeated = f"{folder}/repeated-{uuid.uuid4().hex}"
    (rows.where(F.octet_length("payload") >= revisit_from)
     .groupBy(F.col("sha1").alias("same")).agg(F.max("page_id").alias("stored"), F.count("*").alias("pages"))
     .where("pages > 1").drop("pages").write.parquet(repeated))
    stored = pages.sparkSession.read.parquet(repeated)
    rows = rows.join(stored, F.col("sha1") == F.col("same"), "left").select(
        "page_id", "url", "payload", "sha1",
        F.when(F.col("page_id") != F.col("stored"), F.col("stored")).alias("refers_to"))

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _store(folder)
        store.create_dir(root, recursive=True)
        part = TaskContext.get().partitionId()
        out, index, name, offset = None, [], "", 0

        def done() -> pa.RecordBatch:
            out.close()
            return _batch(index, INDEX)

        for batch in batches:
            for row in _rows(batch):
                if out is None:
                    name = f"{part:05d}-{uuid.uuid4().hex}.warc.gz"
                    out, index, offset = store.open_output_stream(f"{root}/{name}", compression=None), [], 0
                digest = b32encode(bytes.fromhex(row["sha1"])).decode()
                record = gzip.compress(_record(row["page_id"], row["url"], row["payload"], digest,
                                               row["refers_to"], date), 4, mtime=0)
                out.write(record)
                index.append((row["page_id"], row["url"], name, offset, len(record), digest,
                              "response" if row["refers_to"] is None else "revisit", row["refers_to"]))
                offset += len(record)
                if offset >= _FILE_BYTES:
                    yield done()
                    out = None
        if out is not None:
            yield done()

    return rows.mapInArrow(written, INDEX)


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Records that the rows of ``index`` select, parsed.

    Digest and length are those of the full payload: computed from a stored one, taken
    from the headers of a revisit, whose payload is NULL.  A stored payload that does not
    match its digest fails the read.
    """
    chosen = (index.select("file", "offset", "length").repartitionByRange("file", "offset")
              .sortWithinPartitions("file", "offset"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _store(folder)
        for group in _coalesced(row for batch in batches for row in _rows(batch)):
            first, last = group[0], group[-1]
            with store.open_input_file(f"{root}/{first['file']}") as archive:
                data = archive.read_at(last["offset"] + last["length"] - first["offset"], first["offset"])
            yield _batch([_parsed(gzip.decompress(data[at:at + r["length"]])) for r in group
                          for at in [r["offset"] - first["offset"]]], RECORDS)

    return chosen.mapInArrow(read, RECORDS)


def _coalesced(rows: Iterable[dict]) -> Iterator[list[dict]]:
    """Sorted byte ranges, grouped where one read can serve them."""
    group: list[dict] = []
    for row in rows:
        if group and (row["file"] != group[0]["file"]
                      or row["offset"] - group[-1]["offset"] - group[-1]["length"] > _GAP_BYTES
                      or row["offset"] + row["length"] - group[0]["offset"] > _READ_BYTES):
            yield group
            group = []
        group.append(row)
    if group:
        yield group


def _parsed(record: bytes) -> tuple:
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    url = fields["WARC-Target-URI"]
    if fields["WARC-Type"] == "revisit":
        size = int(http.decode().rpartition("Content-Length: ")[2])
        return (_page(fields["WARC-Record-ID"]), url, "revisit", _page(fields["WARC-Refers-To"]), size,
                digest, None)
    found = b32encode(hashlib.sha1(payload).digest()).decode()
    if found != digest:
        raise ValueError(f"record of {url} is damaged: digest {found}, expected {digest}")
    return _page(fields["WARC-Record-ID"]), url, "response", None, len(payload), found, payload


def _page(record_id: str) -> int | None:
    number = record_id.strip("<>").removeprefix("urn:page:")
    return None if number == "None" else int(number)


def _rows(batch: pa.RecordBatch) -> Iterator[dict]:
    columns = [c.to_pylist() for c in batch.columns]
    for values in zip(*columns, strict=True):
        yield dict(zip(batch.schema.names, values, strict=True))


_TYPES = {"bigint": pa.int64(), "string": pa.string(), "binary": pa.binary()}


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    names, types = zip(*(field.split() for field in schema.split(", ")), strict=True)
    return pa.RecordBatch.from_arrays(
        [pa.array(list(values), _TYPES[t]) for values, t in zip(zip(*rows, strict=True), types, strict=True)],
        names=list(names))
