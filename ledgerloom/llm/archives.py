"""Web archives: pages written as WARC records, an index first, and reads by byte range.

Each task writes one archive of gzip members, one member a record, and returns an index row for
each: file, offset, length, URL and digest. Reading starts from index rows: those selected are
sorted by place, and neighbouring ranges are read in one request. A payload that occurs more than
once is stored once, as a response; the others are revisit records that name it.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.tables import small_batches, storage, stored, table
from ledgerloom.session import new_workspace

#: Shorter payloads are stored each time: a revisit record would not be smaller.
LEAST_SHARED_BYTES = 100
#: Bytes of an archive that one read task takes, the largest gap read over, and the longest request.
CHUNK, GAP, REQUEST = 32 << 20, 64 << 10, 8 << 20

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "page_id long, url string, digest string, record_type string, file string, offset long, length long"
RECORD = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"


def with_first_copies(pages: DataFrame) -> DataFrame:
    """(page_id, url, payload, digest, first): ``first`` is the smallest page_id with this payload.

    It is null where the payload is alone or short. A null html is an empty payload. Only repeated
    digests are joined back, from a stored table, so that Spark can split a digest with many pages."""
    pages = pages.select(
        F.col("page_id").cast("long"), F.col("url").cast("string"),
        F.encode(F.coalesce(F.col("html"), F.lit("")), "UTF-8").alias("payload"),
    ).withColumn("digest", F.sha2("payload", 256))
    firsts = (
        pages.where(F.octet_length("payload") >= LEAST_SHARED_BYTES)
        .groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
        .where("n > 1").drop("n")
    )
    return pages.join(stored(firsts, "repeated-payloads"), "digest", "left")


def record_bytes(page_id: int | None, url: str | None, payload: bytes, digest: str, first: int | None) -> tuple[str, bytes]:
    """The type and the compressed bytes of a page's record. A revisit keeps the HTTP header alone."""
    kind = "response" if first is None or first == page_id else "revisit"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if kind == "response" else http
    head = [
        "WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date: 1970-01-01T00:00:00Z", "Content-Type: application/http;msgtype=response",
        f"WARC-Payload-Digest: sha256:{digest}", f"Content-Length: {len(block)}",
    ]
    if url is not None:
        head.append(f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=~%' + chr(39))}")
    if kind == "revisit":
        head += [f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: <urn:page:{first}>"]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return kind, packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write the pages as WARC files to ``folder``, in shared storage, and return their stored index.

    A retried task writes a new file, and only the index rows of the task that succeeded count.
    An empty table gives an empty index."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = storage(folder)
        store.create_dir(path)
        name, out, offset = f"{uuid.uuid4().hex}.warc.gz", None, 0
        try:
            for part in small_batches(batches, 200):
                rows = []
                for page in part.to_pylist():
                    kind, data = record_bytes(page["page_id"], page["url"], page["payload"], page["digest"], page["first"])
                    out = out or store.open_output_stream(f"{path}/{name}", compression=None)
                    out.write(data)
                    rows.append((page["page_id"], page["url"], page["digest"], kind, name, offset, len(data)))
                    offset += len(data)
                kinds = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64()]
                columns = list(zip(*rows, strict=True)) or [()] * len(kinds)
                names = [part.split()[0] for part in INDEX.split(", ")]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)
        finally:
            if out:
                out.close()

    return stored(with_first_copies(pages).mapInArrow(write, INDEX), "archive-index")


def parse_record(data: bytes) -> dict:
    """A record's fields from its compressed bytes. A response whose payload is not what its headers say is an error."""
    head, _, block = zlib.decompress(data, 31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = block[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    number = lambda name: int(fields[name][len("<urn:page:"):-1] or -1) if name in fields else None
    kind = fields["WARC-Type"]
    digest, size = fields["WARC-Payload-Digest"].removeprefix("sha256:"), int(http.decode().rpartition("Content-Length: ")[2])
    if kind == "response" and (hashlib.sha256(payload).hexdigest(), len(payload)) != (digest, size):
        raise ValueError(f"damaged payload in record {fields['WARC-Record-ID']}")
    return {
        "page_id": None if fields["WARC-Record-ID"] == "<urn:page:>" else number("WARC-Record-ID"),
        "url": fields.get("WARC-Target-URI"), "record_type": kind, "refers_to": number("WARC-Refers-To"),
        "payload_digest": digest, "payload_bytes": size,
        "payload": payload if kind == "response" else None,
    }


def coalesced(ranges: list[tuple[int, int]]) -> Iterator[tuple[int, int, list[tuple[int, int]]]]:
    """Sorted (offset, length) ranges joined to requests (start, end, ranges in it)."""
    group: list[tuple[int, int]] = []
    for offset, length in ranges:
        if group and (offset - sum(group[-1]) > GAP or offset + length - group[0][0] > REQUEST):
            yield group[0][0], sum(group[-1]), group
            group = []
        group.append((offset, length))
    if group:
        yield group[0][0], sum(group[-1]), group


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records that rows of an index name, in any selection.

    Tasks are dealt by stretches of ``CHUNK`` bytes of a file, so one archive can feed many."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = storage(folder)
        schema = pa.schema([
            ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
            ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary()),
        ])
        for batch in batches:
            places: dict[str, list[tuple[int, int]]] = {}
            for file, offset, length in zip(*(batch.column(c).to_pylist() for c in ("file", "offset", "length")), strict=True):
                places.setdefault(file, []).append((offset, length))
            for file, ranges in places.items():
                with store.open_input_file(f"{path}/{file}") as source:
                    for start, end, group in coalesced(ranges):
                        data = source.read_at(end - start, start)
                        records = [parse_record(data[o - start : o - start + n]) for o, n in group]
                        yield pa.RecordBatch.from_pylist(records, schema)

    chunk = F.floor(F.col("offset") / CHUNK)
    placed = index.select("file", "offset", "length", chunk.alias("chunk")).repartition("file", "chunk")
    return placed.sortWithinPartitions("file", "offset").mapInArrow(read, RECORD)


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to archives, read every record back, and report what each page became."""
    archive = f"{new_workspace(spark, 'archive')}/warc"
    index = write_archives(table(spark, folder, "pages"), archive)
    return read_records(index, archive).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
