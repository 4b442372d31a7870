"""Convert legacy ARC web archives to WARC, and read both as tables.

Archives are read whole files at a time and unpacked record by record, so a task holds one
compressed file and one record. They are written by Spark's text writer, whose separator is the
one that ends a WARC record.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Callable, Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.llm.saved import saved

#: Smaller payloads are stored each time: a revisit record would take as much room.
LEAST_REVISIT_BYTES = 1000
#: Fields of a record's header line by the version in the archive's first record.
ARC_FIELDS = {
    "1": ("url", "ip", "archived_at", "content_type", "length"),
    "2": ("url", "ip", "archived_at", "content_type", "result_code", "checksum", "location", "offset", "filename",
          "length"),
}
RECORD_END = "\r\n\r\n"
#: Ends a table's batch of records.
BATCH_BYTES = 16 << 20

BLOCK = [("http_header", pa.binary()), ("payload", pa.binary())]
ARC_RECORDS = pa.schema([
    ("archive", pa.string()), ("place", pa.int32()), ("url", pa.string()), ("ip", pa.string()),
    ("archived_at", pa.string()), ("content_type", pa.string()), ("declared", pa.int64()), *BLOCK])
WARC_RECORDS = pa.schema([("archive", pa.string()), ("fields", pa.map_(pa.string(), pa.string())), *BLOCK])


def _opened(content: bytes) -> BinaryIO:
    stream = io.BytesIO(content)
    return gzip.GzipFile(fileobj=stream) if content[:2] == b"\x1f\x8b" else stream


def _parts(block: bytes) -> tuple[bytes | None, bytes]:
    """The HTTP header of a block, without the empty line after it, and what follows."""
    if not block.startswith(b"HTTP/"):
        return None, block
    header, _, payload = block.partition(b"\r\n\r\n")
    return header, payload


def arc_records(stream: BinaryIO) -> Iterator[tuple]:
    """The records of one ARC file after its first, which tells the version of the header lines."""
    fields, place = ARC_FIELDS["1"], 0
    while line := stream.readline():
        if not line.strip():
            continue
        # Old crawlers left spaces in URLs, so fields count from the right.
        values = line.decode("utf-8", "replace").rstrip("\r\n").rsplit(" ", len(fields) - 1)
        if values[0].startswith("filedesc:"):
            values = line.decode("utf-8", "replace").split()
            version = stream.read(int(values[-1])).split(b" ", 1)[0].decode("ascii", "replace").strip()
            if version not in ARC_FIELDS:
                raise ValueError(f"unknown ARC version {version!r}")
            fields = ARC_FIELDS[version]
            continue
        if len(values) != len(fields) or not values[-1].isdigit():
            raise ValueError(f"not an ARC header line: {line[:200]!r}")
        record = dict(zip(fields, values, strict=True))
        length = int(record["length"])
        yield (place, record["url"], record["ip"], record["archived_at"], record["content_type"], length,
               *_parts(stream.read(length)))
        place += 1


def warc_records(stream: BinaryIO) -> Iterator[tuple]:
    """The named fields, HTTP header and payload of each record of one WARC file."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:200]!r}")
        fields = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.strip()] = value.strip()
        yield (list(fields.items()), *_parts(stream.read(int(fields["Content-Length"]))))


def _read(spark: SparkSession, path: str, records: Callable[[BinaryIO], Iterator[tuple]], schema: pa.Schema,
          ddl: str) -> DataFrame:
    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)

    def unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch["path"].to_pylist(), batch["content"], strict=True):
                rows, held = [], 0
                for record in records(_opened(content.as_py())):
                    rows.append((name, *record))
                    held += len(record[-1])
                    if held >= BATCH_BYTES:
                        yield batch_of(rows)
                        rows, held = [], 0
                if rows:
                    yield batch_of(rows)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(unpack, ddl)


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """The records of the ARC files, plain or gzip, in folder ``path``.

    ``declared`` is the length in the header line; a record cut short by the file's end has a
    shorter body. ``http_header`` is NULL where the body isn't an HTTP response. Lines that are no
    ARC header fail the read. Files must be under 2 GB each.
    """
    return _read(spark, path, arc_records, ARC_RECORDS,
                 "archive string, place int, url string, ip string, archived_at string, content_type string, "
                 "declared long, http_header binary, payload binary")


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records of the WARC files, plain or gzip, in folder ``path``, with their named fields as a map."""
    return _read(spark, path, warc_records, WARC_RECORDS,
                 "archive string, fields map<string,string>, http_header binary, payload binary")


def _record_id(*parts: Column) -> Column:
    """A UUID made from ``parts``: converting an archive again gives the same identifiers."""
    digest = F.md5(F.concat_ws("\n", *parts))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(digest, r"^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"), F.lit(">"))


def convert(records: DataFrame, newest: Column | None = None) -> DataFrame:
    """A WARC record, as column ``value``, for each row of ``read_arc``.

    Identifier, date, type and digests are made from the ARC record. Of records with equal
    payloads of at least 1000 bytes, the one with the greatest ``newest`` (by default the latest
    capture) is a ``response``; the others are ``revisit`` records that refer to it and hold the
    HTTP header only. Smaller payloads are all stored. Bodies without an HTTP header become
    ``resource`` records, and those cut short say so in ``WARC-Truncated``. Unreadable capture times
    become 1970-01-01T00:00:00Z. An empty table gives an empty result.
    """
    newest = F.struct("archived_at") if newest is None else newest
    known = records.select(
        "*", F.sha1("payload").alias("digest"), F.octet_length("payload").alias("size"),
        _record_id(F.col("archive"), F.col("place").cast("string"), F.col("url")).alias("id"),
        F.struct(newest.alias("newest"), F.col("archive"), F.col("place")).alias("rank"),
    )
    copies = saved(
        known.where((F.col("size") >= LEAST_REVISIT_BYTES) & F.col("http_header").isNotNull())
        .groupBy("digest").agg(F.max(F.struct("rank", "id", "url")).alias("kept"), F.count("*").alias("n"))
        .where("n > 1").select("digest", F.col("kept.id").alias("kept_id"), F.col("kept.url").alias("kept_url")),
        "archive-copies")
    matched = known.join(copies, "digest", "left")
    revisits = (F.col("kept_id") != F.col("id")) & F.col("http_header").isNotNull()
    kind = F.when(F.coalesce(revisits, F.lit(False)), "revisit").when(F.col("http_header").isNull(), "resource").otherwise("response")
    # Old capture times may lack seconds or minutes.
    captured = F.try_to_timestamp(F.rpad("archived_at", 14, "0"), F.lit("yyyyMMddHHmmss"))
    date = F.coalesce(F.date_format(captured, "yyyy-MM-dd'T'HH:mm:ss'Z'"), F.lit("1970-01-01T00:00:00Z"))
    header = F.coalesce(F.concat(F.col("http_header").cast("string"), F.lit(RECORD_END)), F.lit(""))
    block = F.when(F.col("type") == "revisit", header).otherwise(F.concat(header, F.col("payload").cast("string")))

    def field(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n"))

    is_revisit = F.col("type") == "revisit"
    whole = F.octet_length(header) + F.col("size")
    return matched.withColumn("type", kind).select(F.concat(
        F.lit("WARC/1.1\r\n"),
        field("WARC-Type", F.col("type")),
        field("WARC-Record-ID", F.col("id")),
        field("WARC-Date", date),
        field("WARC-Target-URI", F.regexp_replace("url", r"[\r\n ]", "%20")),
        field("WARC-IP-Address", F.col("ip")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.when(is_revisit, F.concat(
            field("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
            field("WARC-Refers-To", F.col("kept_id")),
            field("WARC-Refers-To-Target-URI", F.regexp_replace("kept_url", r"[\r\n ]", "%20")),
        )).otherwise(field("WARC-Block-Digest", F.concat(F.lit("sha1:"), F.sha1(block.cast("binary"))))),
        F.when(whole < F.col("declared"), field("WARC-Truncated", F.lit("unspecified"))).otherwise(""),
        field("Content-Type", F.when(F.col("type") == "resource", F.col("content_type"))
              .otherwise("application/http; msgtype=response")),
        field("Content-Length", F.octet_length(block)),
        F.lit("\r\n"), block,
    ).alias("value"))


def write_warc(records: DataFrame, path: str) -> None:
    """Write the ``value`` of each record to gzip WARC files in the new folder ``path``."""
    records.select("value").write.text(path, compression="gzip", lineSep=RECORD_END)
