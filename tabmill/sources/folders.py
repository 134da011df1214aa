"""Line-based readers for directories of raw files.

Every reader returns ``file_name`` and ``line``, with the LF or CRLF line ending stripped. Text is UTF-8.
"""

import gzip
import io
import itertools
import lzma
import re
import urllib.parse
import uuid
import zipfile
import zlib
from collections.abc import Callable, Iterator
from typing import IO

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    try_url_decode,
    when,
)

from tabmill.operators.joins import anti_join_keys, lookup_join
from tabmill.scratch import checkpoint
from tabmill.sources import filesystem

ArchiveMembers = Iterator[tuple[str | None, IO[bytes]]]

_ARCHIVE_COLUMNS = ("file_name", "member_name", "line", "problem")
_CORRUPT_ARCHIVE_ERRORS = (
    EOFError,
    OSError,
    RuntimeError,
    ValueError,
    lzma.LZMAError,
    zipfile.BadZipFile,
    zlib.error,
)
_LINES_PER_BATCH = 5_000


def write_files(files: DataFrame, folder: str, plain_text: bool = False) -> None:
    """Write ``(file_name, file_bytes)`` rows as files in a directory, directly from the executors.

    Characters that Spark or the filesystem would misinterpret in a name are percent-encoded; this module's readers
    decode them. With ``plain_text``, the dot of a suffix like ``.gz`` is also encoded so that Spark does not try to
    decompress the file. Each file is written to a temporary path and then renamed, so a retried task cannot leave a
    partial file under the final name.
    """
    dir_uri = filesystem.ensure_dir(files.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = pyarrow.fs.FileSystem.from_uri(
            urllib.parse.quote(dir_uri, safe="%:/@")
        )
        for batch in batches:
            for name, content in zip(
                batch["file_name"].to_pylist(), batch["file_bytes"]
            ):
                temp_path = f"{root}/.{uuid.uuid4().hex}"
                with fs.open_output_stream(temp_path, compression=None) as stream:
                    stream.write(content.as_buffer())
                fs.move(temp_path, f"{root}/{_encode_file_name(name, plain_text)}")
            yield batch.select(["file_name"])

    files.select("file_name", "file_bytes").mapInArrow(
        write_partition, "file_name string"
    ).count()


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``file_name`` of every file in a directory without opening it. Spark skips zero-byte files."""
    return spark.read.format("binaryFile").load(folder).select(_file_name_column())


def read_lines(spark: SparkSession, folder: str, header: bool) -> DataFrame:
    """Read non-empty lines from text files, skipping each file's first line if ``header`` is set. Large files are split."""
    if header:
        lines = (
            read_lines_with_first_flag(spark, folder)
            .filter("not is_first")
            .drop("is_first")
        )
    else:
        lines = spark.read.text(folder, lineSep="\n").select(
            _file_name_column(), _line_column()
        )
    return lines.filter(col("line") != "")


def read_lines_with_first_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Read all lines from text files and flag each file's first line with ``is_first``, without a shuffle."""

    def flag_first_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        previous_marker = pa.array([""])
        for batch in filter(len, batches):
            markers = batch["opened"]
            is_boundary = pc.not_equal(
                markers,
                pa.concat_arrays([previous_marker.cast(markers.type), markers[:-1]]),
            )
            yield batch.drop_columns("opened").append_column(
                "is_first", pc.and_(is_boundary, pc.not_equal(markers, ""))
            )
            previous_marker = markers[-1:]

    first_split_marker = when(
        col("_metadata.file_block_start") == 0, col("_metadata.file_name")
    ).otherwise("")
    lines = spark.read.text(folder, lineSep="\n").select(
        _file_name_column(), _line_column(), first_split_marker.alias("opened")
    )
    return lines.mapInArrow(
        flag_first_lines, "file_name string, line string, is_first boolean"
    )


def read_lines_with_mirror(
    spark: SparkSession, primary_dir: str, mirror_dir: str, header: bool
) -> DataFrame:
    """Read lines from the primary directory, falling back to the mirror for missing files."""
    mirror_only_lines = anti_join_keys(
        read_lines(spark, mirror_dir, header), list_files(spark, primary_dir)
    )
    return read_lines(spark, primary_dir, header).unionByName(mirror_only_lines)


def read_numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read all lines from text files with a 1-based ``line_no`` per file.

    Each split's offset comes from the line counts of the preceding splits, which avoids sorting the lines. The lines
    are checkpointed first, because a second scan could use different split boundaries if the cluster has been resized.
    """
    split_keys = ["file_name", "_split"]
    position_columns = col("_metadata.file_block_start").alias(
        "_split"
    ), monotonically_increasing_id().alias("_serial")
    lines = checkpoint(
        spark.read.text(folder, lineSep="\n").select(
            _file_name_column(), _line_column(), *position_columns
        )
    )
    preceding_window = (
        Window.partitionBy("file_name")
        .orderBy("_split")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_line_count = coalesce(F.sum("lines").over(preceding_window), lit(0))
    split_stats = lines.groupBy(*split_keys).agg(
        count("*").alias("lines"), F.min("_serial").alias("first")
    )
    offsets = split_stats.select(
        *split_keys, (preceding_line_count + 1 - col("first")).alias("_shift")
    )
    joined_df = lookup_join(lines, offsets, split_keys)
    return joined_df.select(
        "file_name", (col("_serial") + col("_shift")).alias("line_no"), "line"
    )


def read_gzip_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read data lines from gzip files, skipping each file's header; see ``read_zip_lines``."""
    return _read_archives(spark, folder, _iter_gzip_members).drop("member_name")


def read_zip_lines(spark: SparkSession, folder: str, suffix: str = ".csv") -> DataFrame:
    """Read non-empty lines from zip members whose ``member_name`` ends with ``suffix``, skipping each member's header.

    An archive that cannot be fully decompressed produces a single row with a ``problem`` instead of its lines. Archives
    are not splittable, so each is read by one task and must stay under Spark's 2 GB limit for binary files.
    """

    def iter_zip_members(content: bytes) -> ArchiveMembers:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            for member in archive.infolist():
                if member.filename.endswith(suffix):
                    with archive.open(member) as stream:
                        yield member.filename, stream

    return _read_archives(spark, folder, iter_zip_members)


def _encode_file_name(name: str, plain_text: bool) -> str:
    encoded_name = urllib.parse.quote(name, safe="")
    if plain_text:
        encoded_name = re.sub(
            r"\.(?=(gz|gzip|bz2|deflate|lz4|snappy|zst|zstd)$)", "%2E", encoded_name
        )
    is_hidden = encoded_name.startswith(("_", "."))
    return (
        f"%{ord(encoded_name[0]):02X}{encoded_name[1:]}" if is_hidden else encoded_name
    )


def _file_name_column() -> Column:
    """Return the decoded file name. Spark reports it as part of a URL, which adds a second layer of percent-encoding."""
    name = col("_metadata.file_name")
    for _ in range(2):
        name = coalesce(try_url_decode(replace(name, lit("+"), lit("%2B"))), name)
    return name.alias("file_name")


def _line_column() -> Column:
    return regexp_replace("value", r"\r\z", "").alias("line")


def _iter_gzip_members(content: bytes) -> ArchiveMembers:
    with gzip.open(io.BytesIO(content)) as stream:
        yield None, stream


def _read_archives(
    spark: SparkSession, folder: str, iter_members: Callable[[bytes], ArchiveMembers]
) -> DataFrame:
    def iter_archive_rows(name: str, content: bytes) -> Iterator[tuple]:
        # Validate in a separate decompression pass so that memory use does not grow with the uncompressed size.
        try:
            for _, stream in iter_members(content):
                while stream.read(1 << 20):
                    pass
        except _CORRUPT_ARCHIVE_ERRORS as error:
            yield name, None, None, f"broken archive: {error}"
            return
        for member_name, stream in iter_members(content):
            for raw_line in itertools.islice(stream, 1, None):
                if line := raw_line.removesuffix(b"\n").removesuffix(b"\r"):
                    yield name, member_name, line.decode(errors="replace"), None

    def decompress_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        archives = (pair for batch in batches for pair in zip(*batch.columns))
        rows = (
            row
            for name, content in archives
            for row in iter_archive_rows(name.as_py(), content.as_py())
        )
        while chunk := list(itertools.islice(rows, _LINES_PER_BATCH)):
            yield pa.record_batch(
                [pa.array(values, pa.string()) for values in zip(*chunk)],
                names=_ARCHIVE_COLUMNS,
            )

    archives = (
        spark.read.format("binaryFile")
        .load(folder)
        .select(_file_name_column(), "content")
    )
    return archives.mapInArrow(
        decompress_partition, ", ".join(f"{name} string" for name in _ARCHIVE_COLUMNS)
    )
