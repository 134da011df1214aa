"""Lossless round-trip tests for the content-addressed archive and WARC files."""

import gzip
import pathlib
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tabmill.llm import warc
from tabmill.llm.archive import Archive
from tests.compare import rows

RECORDS_SCHEMA = "serial long, header binary, payload binary"


@pytest.fixture
def records(table):
    # Synthetic test pages; one URL attempts WARC header injection.
    pages = [(key, f"https://example.org/{key}", "<p>hot é</p>") for key in range(30)]
    pages += [(None, None, "<p>hot é</p>"), (31, "x\r\nWARC-Type: fake", None)]
    pages += [(32, "", ""), (33, "y", "z" * 6_000_000)]
    schema = "page_id long, url string, html string, payload int"
    return warc.build_response_records(
        table([(*page, 0) for page in [*pages, pages[29]]], schema),
        "2024-05-01T00:00:00Z",
    )


def test_archive_deduplicates_payloads_and_round_trips_records(
    table, records, tmp_path, salted_keys
):
    records = records.union(
        table(
            [(40, b"WARC/1.0\r\nodd:  \xff\r\n\r\n", bytes(range(256)))], RECORDS_SCHEMA
        )
    )
    archive = Archive.create(records, str(tmp_path / "archive"))
    assert archive.payloads().count() == 4 and rows(archive.records()) == rows(records)
    assert salted_keys == {"address"}


def test_non_response_records_keep_duplicate_payloads(
    table, records, tmp_path, salted_keys
):
    header = "WARC/1.1\r\nWARC-Type: resource\r\nPage-ID: {}\r\n\r\n"
    resources = table(
        [
            (key, header.format(key).encode(), "<p>hot é</p>".encode())
            for key in range(50, 70)
        ],
        RECORDS_SCHEMA,
    )
    archive = Archive.create(
        records.filter("serial < 30").union(resources), str(tmp_path / "archive")
    )
    exported = rows(archive.deduplicated_records())
    assert [bool(payload) for _, _, payload in exported[:30]] == [False] * 29 + [True]
    assert exported[30:] == rows(resources)


def test_export_writes_one_response_per_payload_and_revisits_for_duplicates(
    spark, records, tmp_path
):
    exported = Archive.create(records, str(tmp_path / "archive")).deduplicated_records()
    warc.write_warc(exported, str(tmp_path / "warc"))
    reloaded = warc.read_warc(spark, str(tmp_path / "warc"))
    assert rows(reloaded.select("header", "payload")) == rows(
        exported.select("header", "payload")
    )
    files = {
        path.name: gzip.decompress(path.read_bytes())
        for path in (tmp_path / "warc").glob("*.warc.gz")
    }
    for path, offset, header, payload in reloaded.collect():
        assert files[pathlib.Path(path).name].startswith(
            header + payload + b"\r\n\r\n", offset
        )

    fields = rows(
        reloaded.select(
            *map(
                warc.field, ["WARC-Type", "Page-ID", "WARC-Record-ID", "WARC-Refers-To"]
            )
        )
    )
    responses = {
        record_id: page_id
        for warc_type, page_id, record_id, _ in fields
        if warc_type == "response"
    }
    revisits = {
        page_id: responses[refers_to]
        for warc_type, page_id, _, refers_to in fields
        if warc_type == "revisit"
    }
    assert sorted(responses.values()) == ["29", "32", "33"] and len(fields) == 34
    assert revisits == dict.fromkeys([*map(str, range(29)), None], "29") | {"31": "32"}


def iter_gzip_members(compressed):
    while compressed:
        decompressor = zlib.decompressobj(wbits=31)
        yield decompressor.decompress(compressed)
        compressed = decompressor.unused_data


@pytest.mark.parametrize(
    "seekable, members_per_file", [(False, [1, 1, 1]), (True, [1, 2, 2])]
)
def test_write_warc_respects_records_per_file_and_seekable(
    spark, table, tmp_path, seekable, members_per_file
):
    pages = [
        (key, None, html)
        for key, html in enumerate([None, "é\0", "z" * 17_000_000, "\r\n\r\n", "last"])
    ]
    records = warc.build_response_records(
        table(pages, "page_id long, url string, html string"), "2024-05-01T00:00:00Z"
    )
    warc.write_warc(
        records.coalesce(1), str(tmp_path / "warc"), seekable, records_per_file=2
    )
    files = [
        list(filter(None, iter_gzip_members(path.read_bytes())))
        for path in (tmp_path / "warc").glob("*.warc.gz")
    ]
    assert sorted(map(len, files)) == members_per_file
    assert all(
        member.startswith(b"WARC/1.1") for members in files for member in members
    )
    reloaded = warc.read_warc(spark, str(tmp_path / "warc"))
    assert rows(reloaded.select("header", "payload")) == rows(
        records.select("header", "payload")
    )


def test_corrupt_payload_and_truncated_warc_raise(spark, table, tmp_path):
    archive = Archive.create(
        table([(1, None, b"true")], RECORDS_SCHEMA), str(tmp_path / "archive")
    )
    # The second payload and the truncated file are deliberately corrupted for the test.
    corrupt_data = {
        "address": [archive.payloads().first().address],
        "payload": [b"false"],
    }
    pq.write_table(
        pa.table(corrupt_data), tmp_path / "archive" / "payloads" / "forged.parquet"
    )
    with pytest.raises(Exception, match="missing or damaged"):
        archive.records().collect()
    (tmp_path / "cut.warc").write_bytes(b"WARC/1.1\r\nContent-Length: 99\r\n\r\nshort")
    with pytest.raises(Exception, match="damaged record at offset 0"):
        warc.read_warc(spark, str(tmp_path)).collect()
