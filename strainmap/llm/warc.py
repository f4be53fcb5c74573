"""Web archives: write pages as WARC records, give every record its own gzip member, and read them by offset.

Spark writes each archive as one gzip stream, which is quick to make but can only
be read from its start.  The normaliser inflates such a file once, rewrites every
record as a gzip member of its own, and keeps a sidecar index with the offset and
length of each, so that any record can be fetched alone.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strainmap.session import join_path

#: Payloads of fewer bytes are stored again, as a pointer would take as much room.
LEAST_REVISIT = 100
BREAK = "\r\n"
#: Bytes of an archive that one task reads together.
STRETCH = 8 << 20
INDEX = "file string, offset long, length long, record_id string"


def record_texts(pages: DataFrame, date: str) -> DataFrame:
    """One WARC record for each row of ``page_id, url, html``, without the two line breaks that end it.

    Of pages with equal payloads of at least :data:`LEAST_REVISIT` bytes the smallest
    ``page_id`` is a response and the others are revisits that name it.  A null ``html``
    is an empty payload; control characters of a URL are left out.
    """
    payload = F.coalesce("html", F.lit(""))
    digest = F.sha2(F.encode(payload, "utf-8"), 256)
    first = (pages.where(F.octet_length("html") >= LEAST_REVISIT).select("page_id", digest.alias("digest"))
             .groupBy("digest").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
             .select("digest", "first"))
    rows = pages.select("page_id", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20\x7f]", "").alias("url"),
                        payload.alias("payload"), digest.alias("digest")).join(first, "digest", "left")
    revisit = F.col("first").isNotNull() & ~F.col("first").eqNullSafe(F.col("page_id"))

    def lines(*parts: Column | str) -> Column:
        return F.concat(*[F.lit(p) if isinstance(p, str) else F.coalesce(p.cast("string"), F.lit("")) for p in parts])

    block = lines("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: ", F.octet_length("payload"),
                  BREAK * 2, F.when(revisit, F.lit("")).otherwise(F.col("payload")))
    return rows.withColumn("block", block).select(lines(
        "WARC/1.1\r\nWARC-Type: ", F.when(revisit, "revisit").otherwise("response"),
        "\r\nWARC-Record-ID: <urn:page:", F.col("page_id"), f">\r\nWARC-Date: {date}\r\nWARC-Target-URI: ", F.col("url"),
        "\r\nWARC-Payload-Digest: sha256:", F.col("digest"),
        F.when(revisit, lines("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
                              "\r\nWARC-Refers-To: <urn:page:", F.col("first"), ">")),
        "\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: ", F.octet_length("block"),
        BREAK * 2, F.col("block")).alias("value"))


def write_archives(pages: DataFrame, path: str, date: str) -> None:
    """Write ``page_id, url, html`` to new gzip archives under ``path``, each one stream.  ``date`` is in ISO 8601."""
    record_texts(pages, date).write.option("compression", "gzip").option("lineSep", BREAK * 2).text(path)


def opened(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path within it."""
    return fs.FileSystem.from_uri(re.sub("^file:/+", "/", uri))


def inflated(stream: pa.NativeFile) -> Iterator[bytes]:
    """Content of a gzip file of one or more members, piece by piece."""
    engine = zlib.decompressobj(31)
    while data := stream.read(1 << 16):
        while data:
            yield engine.decompress(data)
            data = engine.unused_data
            if engine.eof:
                engine = zlib.decompressobj(31)


def records(pieces: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and the bytes of each record, in order."""
    held = bytearray()
    for piece in pieces:
        held += piece
        start = 0
        while (end := held.find(b"\r\n\r\n", start)) >= 0:
            headers = headers_of(bytes(held[start:end]))
            stop = end + 8 + int(headers["content-length"])
            if len(held) < stop:
                break
            yield headers, bytes(held[start:stop])
            start = stop
        del held[:start]
    if held.strip():
        raise ValueError("the archive ends within a record")


def headers_of(raw: bytes) -> dict[str, str]:
    lines = raw.decode("utf-8", "replace").split(BREAK)[1:]
    return {name.lower(): value.strip() for name, _, value in (x.partition(":") for x in lines)}


def normalise_archives(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Rewrite the gzip archives under ``source`` with a member for each record; returns the offset index.

    Archives go to ``target``/archives, and the index, a Parquet table with ``file, offset,
    length, record_id``, to ``target``/index.  A task that runs again writes a file of a
    new name, and the index names the files of finished tasks only.
    """
    archives = join_path(target, "archives")

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch["path"].to_pylist()):
            name = join_path(archives, f"{uuid.uuid4().hex}.warc.gz")
            system, place = opened(name)
            system.create_dir(place.rpartition("/")[0], recursive=True)
            origin, origin_place = opened(path)
            offset, rows = 0, []
            with origin.open_input_stream(origin_place, compression=None) as stream, system.open_output_stream(
                    place, compression=None) as out:
                for headers, record in records(inflated(stream)):
                    engine = zlib.compressobj(6, zlib.DEFLATED, 31)
                    member = engine.compress(record) + engine.flush()
                    out.write(member)
                    rows.append((name, offset, len(member), headers["warc-record-id"]))
                    offset += len(member)
            for at in range(0, len(rows), 10_000):
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows[at:at + 10_000], strict=True)],
                                                 ["file", "offset", "length", "record_id"])

    index = join_path(target, "index")
    (spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(source).select("path")
     .mapInArrow(rewrite, INDEX).write.parquet(index))
    return spark.read.parquet(index)


def read_records(index: DataFrame) -> DataFrame:
    """Fetch the records that rows of an offset index name, each from its own place.

    Returns ``record_id, record_type, target_uri, refers_to, payload_digest, http_length,
    payload``; a revisit has no payload, but its digest and length.
    """
    kind = ("record_id string, record_type string, target_uri string, refers_to string, payload_digest string, "
            "http_length long, payload binary")

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, file = None, None
        for batch in batches:
            rows, held = [], 0
            for row in batch.to_pylist():
                if row["file"] != name:
                    name = row["file"]
                    system, place = opened(name)
                    file = system.open_input_file(place)
                file.seek(row["offset"])
                headers, record = next(records(iter([zlib.decompress(file.read(row["length"]), 31)])))
                block = record[record.index(b"\r\n\r\n") + 4:-4]
                http, _, payload = block.partition(b"\r\n\r\n")
                rows.append((headers["warc-record-id"], headers["warc-type"], headers["warc-target-uri"],
                             headers.get("warc-refers-to"), headers["warc-payload-digest"].removeprefix("sha256:"),
                             int(headers_of(http)["content-length"]), payload))
                held += len(payload)
                if held > 16 << 20:
                    yield as_batch(rows)
                    rows, held = [], 0
            if rows:
                yield as_batch(rows)

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        types = [pa.string()] * 5 + [pa.int64(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)],
                                          [c.split()[0] for c in kind.split(", ")])

    # rows of the index are small, so the number of tasks follows the bytes that they stand for
    tasks = (index.agg(F.sum("length")).first()[0] or 0) // STRETCH + 1
    return (index.select("file", "offset", "length").repartition(tasks, "file", F.floor(F.col("offset") / STRETCH))
            .sortWithinPartitions("file", "offset").mapInArrow(fetch, kind))
