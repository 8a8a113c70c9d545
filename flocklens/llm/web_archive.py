"""Converts legacy ARC web archives to WARC, and reads both.

An ARC file starts with a version block that says which fields its record
headers have; each record is such a header line, then as many bytes as the line
declares.  The converter makes up what a WARC record has and an ARC record lacks:
an identifier, an ISO time, a type, and a digest of the payload.
"""

import gzip
import hashlib
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flocklens.llm.shared import small_side, stored

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Fields of a record's header line by the version in the file's first block.
ARC_FIELDS = {
    "1": ("url", "ip", "date", "content_type", "length"),
    "2": ("url", "ip", "date", "content_type", "status", "checksum", "location", "offset", "filename", "length"),
}
CRLF = b"\r\n"
# Payloads smaller than this are stored again rather than referred to.
REVISIT_FROM_BYTES = 100
# Records handed on at once.
ROWS = 200


def _http_parts(block: bytes) -> tuple[bytes, bytes]:
    """The HTTP header with its closing blank line, and the payload; all is payload if there is no header."""
    end = block.find(CRLF + CRLF) if block.startswith(b"HTTP/") else -1
    return (block[: end + 4], block[end + 4 :]) if end >= 0 else (b"", block)


def arc_records(data: bytes):
    """``(url, ip, date, content_type, http_header, payload)`` of every record of an ARC file after its version block.

    A header line that doesn't fit its version is skipped up to the next line;
    a record cut off by the end of the file is left out.
    """
    at, fields = 0, ARC_FIELDS["1"]
    while at < len(data):
        stop = data.find(b"\n", at)
        if stop < 0:
            return
        line, at = data[at:stop].rstrip(b"\r"), stop + 1
        first_block = line.startswith(b"filedesc:")
        names = ARC_FIELDS["1"] if first_block else fields
        # A URL may hold blanks; the other fields can't.
        values = line.rsplit(b" ", len(names) - 1)
        if len(values) != len(names) or not values[-1].isdigit():
            continue
        if at + int(values[-1]) > len(data):
            return
        block, at = data[at : at + int(values[-1])], at + int(values[-1])
        if first_block:
            fields = ARC_FIELDS.get(block[:1].decode("ascii", "replace"), fields)
            continue
        record = dict(zip(names, (v.decode("utf-8", "replace") for v in values)))
        yield (record["url"], record["ip"], record["date"], record["content_type"], *_http_parts(block))


def warc_records(data: bytes):
    """``(headers, http_header, payload)`` of every record of a WARC file; header names are in lower case."""
    at = 0
    while (at := data.find(b"WARC/1.", at)) >= 0:
        end = data.find(CRLF + CRLF, at)
        if end < 0:
            return
        lines = data[at:end].decode("utf-8", "replace").split("\r\n")[1:]
        headers = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
        size = int(headers.get("content-length", 0))
        yield (headers, *_http_parts(data[end + 4 : end + 4 + size]))
        at = end + 4 + size


def _read(parse, names: list[str], types: list):
    def run(batches):
        for batch in batches:
            for data in batch.column(0):
                rows = []
                for row in parse(data.as_py()):
                    rows.append(row)
                    if len(rows) == ROWS:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    return run


def _unpacked(data: bytes) -> bytes:
    return gzip.decompress(data) if data[:2] == b"\x1f\x8b" else data


def _arc_rows(data: bytes):
    for url, ip, date, kind, header, payload in arc_records(_unpacked(data)):
        yield url, ip, date, kind, header, payload, hashlib.sha256(payload).hexdigest()


def _warc_rows(data: bytes):
    for headers, header, payload in warc_records(_unpacked(data)):
        yield list(headers.items()), header, payload


def _files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("content")


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """``(url, ip, date, content_type, http_header, payload, digest)`` of every record of the ARC files (plain or gzip) under ``path``."""
    text, raw = pa.string(), pa.binary()
    names = ["url", "ip", "date", "content_type", "http_header", "payload", "digest"]
    schema = "url string, ip string, date string, content_type string, http_header binary, payload binary, digest string"
    return _files(spark, path).mapInArrow(_read(_arc_rows, names, [text, text, text, text, raw, raw, text]), schema)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """``(headers, http_header, payload)`` of every record of the WARC files (plain or gzip) under ``path``."""
    types = [pa.map_(pa.string(), pa.string()), pa.binary(), pa.binary()]
    return _files(spark, path).mapInArrow(_read(_warc_rows, ["headers", "http_header", "payload"], types), "headers map<string,string>, http_header binary, payload binary")


def to_warc(records: DataFrame, order: list[Column]) -> DataFrame:
    """``(record)``: a WARC record for every row of ``read_arc``.

    Of records with equal payloads of at least ``REVISIT_FROM_BYTES``, the first by
    ``order`` (which must be unique) is a response and the others revisit it
    without repeating the payload.  Identifiers follow from the record's content
    and ``order``, so a repeated conversion gives the same archive.  A malformed
    date becomes 1970-01-01; null payloads are empty.
    """
    place = F.struct(*[c.alias(f"o{k}") for k, c in enumerate(order)])
    uid = F.md5(F.concat_ws(" ", F.coalesce("url", F.lit("")), F.coalesce("date", F.lit("")), "digest", F.to_json(place)))
    identifier = F.concat(F.lit("urn:uuid:"), F.regexp_replace(uid, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"))
    time = F.coalesce(F.try_to_timestamp(F.rpad("date", 14, "0"), F.lit("yyyyMMddHHmmss")), F.lit("1970-01-01 00:00:00").cast("timestamp"))
    rows = records.select(
        "*", place.alias("place"), identifier.alias("record_id"), F.date_format(time, "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("iso_date"),
    )
    first = rows.where(F.octet_length("payload") >= REVISIT_FROM_BYTES).groupBy("digest").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("place", "record_id", "url", "iso_date")).alias("first")
    )
    rows = rows.join(small_side(stored(first.where("n > 1"), "archive-originals")), "digest", "left")
    revisit = F.col("first").isNotNull() & (F.col("place") != F.col("first.place"))
    http = F.octet_length("http_header") > 0
    block = F.when(revisit, F.col("http_header")).otherwise(F.concat("http_header", "payload"))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    refers = F.concat(
        line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")), line("WARC-Refers-To", F.format_string("<%s>", "first.record_id")),
        line("WARC-Refers-To-Target-URI", F.coalesce("first.url", F.lit(""))), line("WARC-Refers-To-Date", F.col("first.iso_date")),
    )
    kind = F.when(revisit, "revisit").when(http, "response").otherwise("resource")
    header = F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", kind), line("WARC-Record-ID", F.format_string("<%s>", "record_id")), line("WARC-Date", F.col("iso_date")),
        line("WARC-Target-URI", F.coalesce("url", F.lit(""))), line("WARC-IP-Address", F.coalesce("ip", F.lit("0.0.0.0"))), line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        F.when(revisit, refers).otherwise(""), line("Content-Type", F.when(http, "application/http; msgtype=response").otherwise(F.coalesce("content_type", F.lit("application/octet-stream")))),
        line("Content-Length", F.octet_length(block).cast("string")), F.lit("\r\n"),
    )
    return rows.select(F.concat(header.cast("binary"), block).alias("record"))


def write_archive(records: DataFrame, path: str, separator: str = "\r\n\r\n") -> None:
    """Writes binary records as gzip files, one per partition, each record followed by ``separator``."""
    records.select(F.col("record").cast("string")).write.option("lineSep", separator).option("compression", "gzip").text(path)
