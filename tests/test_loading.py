"""Tests for loading raw files and database tables. All input files, including malformed ones, are synthetic."""

import contextlib
import csv
import gzip
import io
import json
import zipfile
from collections import Counter
from datetime import datetime

import pytest
from tabmill.sources import folders
from tabmill.sources.stores import Outputs
from tests.compare import given, rows
from tests.odd_rows import write_table


@pytest.fixture
def load(spark, data_dir, tmp_path):
    """Run a loader on files given as ``{name: bytes}`` and return its result rows and output store."""

    def run(job, dataset, primary, mirror=None):
        sites = {"primary": primary, "mirror": mirror or {}}
        records = [
            (site, *file) for site, files in sites.items() for file in files.items()
        ]
        write_table(
            tmp_path,
            "landing_files",
            data_dir,
            [(i, dataset, *record) for i, record in enumerate(records)],
        )
        return rows(job(spark, str(tmp_path), str(tmp_path / "out put"))), Outputs(
            spark, str(tmp_path / "out put")
        )

    return run


def make_zip(members):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def read_quarantined_lines(store):
    return rows(store.read("quarantine").select("file_name", "line"))


def test_headers_and_line_numbers_are_per_file_not_per_split(spark, setting, tmp_path):
    (tmp_path / "long.txt").write_text(
        "".join(f"{number}\n" for number in range(1, 3001))
    )
    setting("spark.sql.files.maxPartitionBytes", "1000")
    assert rows(
        folders.read_lines(spark, str(tmp_path), header=True).selectExpr("int(line)")
    ) == [*zip(range(2, 3001))]
    lines_df = folders.read_numbered_lines(spark, str(tmp_path))
    assert lines_df.rdd.getNumPartitions() > 5
    assert rows(lines_df) == [
        ("long.txt", number, str(number)) for number in range(1, 3001)
    ]


def try_parse_fields(fields, parsers):
    """Parse each field, returning None on a parse error, a field count mismatch or an empty first field."""
    try:
        values = [
            parse(field) if field != "" else None
            for parse, field in zip(parsers, fields, strict=True)
        ]
    except ValueError:
        return None
    return values if values[0] is not None else None


def read_archive_fields(data_dir, dataset, extract_members):
    """Yield ``(file_name, member_name, fields)`` for each data line, skipping truncated or corrupt archives."""
    for file in (
        given(data_dir, "landing_files")
        .query(f"dataset == '{dataset}'")
        .dropna()
        .itertuples()
    ):
        with contextlib.suppress(EOFError, zipfile.BadZipFile):
            for member, content in extract_members(file.file_bytes).items():
                yield from [
                    (file.file_name, member, line.split(","))
                    for line in content.decode().splitlines()[1:]
                ]


def read_csv_members(content):
    archive = zipfile.ZipFile(io.BytesIO(content))
    return {
        name: archive.read(name) for name in archive.namelist() if name.endswith(".csv")
    }
