"""Build, read and write WARC 1.1 records and files (ISO 28500).

A record is a row with two binary columns. ``header`` holds all bytes before the payload: the WARC fields and, for a
web capture, the HTTP headers. ``payload`` is the body. In a file, each record is terminated by two CRLFs.
"""

import gzip
import io
import re
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    concat,
    concat_ws,
    conv,
    length,
    lit,
    lpad,
    md5,
    nullif,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha1,
    substr,
    substring_index,
    transform,
    translate,
)

from tabmill.functions.columns import ColumnLike, col
from tabmill.sources import filesystem

_CRLF = "\r\n"
_DOUBLE_CRLF = _CRLF * 2
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# The base32 alphabets used by Spark and by RFC 4648.
_SPARK_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_EMPTY_GZIP_MEMBER = gzip.compress(b"", mtime=0)
_BATCH_BYTES = 4 << 20
_READ_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "header": pa.binary(),
        "payload": pa.binary(),
    }
)


def payload_digest(payload: ColumnLike) -> Column:
    """Return the payload's SHA-1 digest in uppercase base32, the conventional WARC encoding."""
    hex_chunks = regexp_extract_all(sha1(col(payload)), lit(".{10}"), 0)
    digits = array_join(
        transform(hex_chunks, lambda chunk: lpad(conv(chunk, 16, 32), 8, "0")), ""
    )
    return translate(digits, _SPARK_DIGITS, _BASE32_DIGITS)


def field(name: str, header: ColumnLike = "header") -> Column:
    """Extract the value of a WARC header field, or null if it is missing."""
    fields = substring_index(col(header).cast("string"), _DOUBLE_CRLF, 1)
    return nullif(
        regexp_extract(fields, rf"\n(?i:{re.escape(name)}):[ \t]*([^\r\n]*)", 1),
        lit(""),
    )


def build_response_records(
    pages: DataFrame,
    captured_at: str,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Build one response record per page, dated ``captured_at``, with its integer id as ``serial`` and Page-ID.

    The payload is the UTF-8 encoded HTML, or empty for null. Spaces, tabs and line breaks in URLs are percent-encoded,
    and a null URL becomes ``about:blank``. Page-ID is omitted for a null id. Record ids depend only on the id, URL and
    payload, so duplicate rows produce identical records. Other columns are ignored.
    """
    url = coalesce(nullif(col(url_col).cast("string"), lit("")), lit("about:blank"))
    for character in " \t\r\n":
        url = replace(url, lit(character), lit(f"%{ord(character):02X}"))
    payload = coalesce(col(html_col).cast("binary"), lit(b""))
    captures = pages.select(
        col(id_col).cast("long").alias("serial"),
        url.alias("url"),
        payload.alias("payload"),
    )
    captures = captures.withColumn("digest", payload_digest("payload"))

    record_hash = md5(concat_ws(" ", "serial", "url", "digest"))
    record_id = regexp_replace(
        record_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
    http_header = _format_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": "text/html; charset=utf-8",
            "Content-Length": length("payload"),
        },
    )
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": captured_at,
        "WARC-Target-URI": F.col("url"),
        "WARC-Payload-Digest": concat(lit("sha1:"), "digest"),
        "Page-ID": F.col("serial"),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": length(http_header) + length("payload"),
    }
    header = concat(_format_header("WARC/1.1", fields), http_header).cast("binary")
    return captures.select("serial", header.alias("header"), "payload")


def build_revisit_header(header: ColumnLike, original_header: ColumnLike) -> Column:
    """Convert a response header to a revisit header that keeps the HTTP headers and refers to ``original_header``."""
    fields = substring_index(col(header).cast("string"), _DOUBLE_CRLF, 1)
    http_header = substr(col(header), octet_length(fields) + len(_DOUBLE_CRLF) + 1)
    retained_fields = regexp_replace(
        fields, r"\r\n(?i:WARC-Type|WARC-Block-Digest|Content-Length):[^\r]*", ""
    )
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": field("WARC-Record-ID", original_header),
        "WARC-Refers-To-Target-URI": field("WARC-Target-URI", original_header),
        "WARC-Refers-To-Date": field("WARC-Date", original_header),
        "Content-Length": length(http_header),
    }
    return concat(
        _format_header(retained_fields, revisit_fields).cast("binary"), http_header
    )


def write_warc(
    records: DataFrame,
    folder: str,
    seekable: bool = False,
    records_per_file: int = 20_000,
) -> None:
    """Write gzipped WARC files of up to ``records_per_file`` records each to a new folder.

    Spark commits the files, so task retries leave no duplicates. A ``seekable`` file has one gzip member per record,
    as required by replay and indexing tools, and is about 20% larger.
    """
    raw = concat("header", "payload")
    lines = records.select(
        (arrow_udf(_to_gzip_members, "binary")(raw) if seekable else raw).cast("string")
    )
    writer = lines.write.option("zlib.compress.level", "BEST_SPEED").option(
        "maxRecordsPerFile", records_per_file
    )
    writer.text(
        folder,
        compression="none" if seekable else "gzip",
        lineSep="\0" if seekable else _DOUBLE_CRLF,
    )
    for name in filesystem.glob_paths(records.sparkSession, folder, "part-*.txt*"):
        filesystem.rename(
            records.sparkSession,
            f"{folder}/{name}",
            f"{folder}/{name.rpartition('.txt')[0]}.warc.gz",
        )


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read records from a folder of plain or gzipped WARC files, with their ``path`` and uncompressed ``offset``.

    A task loads one raw file into memory, which must be under 2 GB, and decompresses it record by record. Corrupt
    records raise an error.
    """

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(
                batch["path"].to_pylist(), batch["content"], strict=True
            ):
                yield from _read_file_batches(path, content.as_buffer())

    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(folder)
    )
    return files.select("path", "content").mapInArrow(
        parse_files, "path string, offset long, header binary, payload binary"
    )


def _format_header(first_line: Column | str, fields: dict[str, Column | str]) -> Column:
    lines = [
        concat(lit(f"{name}: "), lit(value).cast("string"))
        for name, value in fields.items()
    ]
    return concat(concat_ws(_CRLF, lit(first_line), *lines), lit(_DOUBLE_CRLF))


def _to_gzip_members(records: pa.Array) -> pa.Array:
    """Compress each record to a gzip member, omitting the final zero byte that the writer adds as the line separator.

    That byte is the most significant byte of the uncompressed length. It is nonzero for records of 16 MB or more, so
    an empty member is appended to those.
    """
    members = (
        gzip.compress((record or b"") + _DOUBLE_CRLF.encode(), 6, mtime=0)
        for record in records.to_pylist()
    )
    return pa.array(
        [
            (member + _EMPTY_GZIP_MEMBER if member[-1] else member)[:-1]
            for member in members
        ],
        pa.binary(),
    )


def _read_file_batches(path: str, content: pa.Buffer) -> Iterator[pa.RecordBatch]:
    raw_stream = io.BufferedReader(pa.BufferReader(content))
    stream = gzip.GzipFile(fileobj=raw_stream) if path.endswith(".gz") else raw_stream
    rows, offset = [], 0
    while header := _read_header(stream):
        length_match = re.search(rb"\n(?i:Content-Length):[ \t]*(\d+)", header)
        block = stream.read(int(length_match[1])) if length_match else b""
        if not (
            header.startswith(b"WARC/")
            and length_match
            and stream.read(len(_DOUBLE_CRLF)) == _DOUBLE_CRLF.encode()
        ):
            raise ValueError(f"{path} has a damaged record at offset {offset}.")
        http_header = (
            _read_header(io.BytesIO(block))
            if re.search(rb"\n(?i:Content-Type):\s*application/http", header)
            else b""
        )
        rows.append((path, offset, header + http_header, block[len(http_header) :]))
        offset += len(header) + len(block) + len(_DOUBLE_CRLF)
        if offset - rows[0][1] >= _BATCH_BYTES:
            yield pa.record_batch(list(zip(*rows, strict=True)), schema=_READ_SCHEMA)
            rows = []
    if rows:
        yield pa.record_batch(list(zip(*rows, strict=True)), schema=_READ_SCHEMA)


def _read_header(stream: BinaryIO) -> bytes:
    """Read up to and including the first blank line."""
    lines = [stream.readline()]
    while lines[-1].strip():
        lines.append(stream.readline())
    return b"".join(lines)
