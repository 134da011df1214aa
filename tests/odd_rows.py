"""Edge-case rows for every input table. All names, texts and numbers are synthetic test data."""

import math
import pathlib
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq

NAN, INF = math.nan, math.inf
LATE_ARRIVAL_TS = datetime(2024, 4, 20)


def _make_bar(
    bar_id,
    timestamp,
    prices=(10.0, 12.0, 9.0, 11.0),
    volume=100,
    wap=10.5,
    symbol="odd ",
):
    return (
        bar_id,
        symbol,
        1,
        datetime.fromisoformat(timestamp),
        *prices,
        volume,
        wap,
        2,
        LATE_ARRIVAL_TS,
    )


def _make_reading(reading_id, timestamp, value=1.0, station=900):
    return reading_id, station, timestamp, *[value] * 14


EDGE_CASE_ROWS = {
    "passengers": [
        (-7, None, None, None, None, None, None, None, None, None, None, None),
        (0, 1, 1, "", "", NAN, 0, 0, "", NAN, "", ""),
        (9001, 0, 2, "No comma Mr. Here", "Male", 0.0, 1, None, "T", 0.0, " ", "n"),
        (9002, 1, 4, ",the Countess ,x. y", "female", 90.0, 9, 0, "T", 2.5, "𝔇12", "Z"),
        (9003, 2, 1, "Émile, Dr", "male", 90.5, 3, 5, "T", 1234567.125, "é1", None),
        (9004, 1, 1, "Émile,  Miss . A, B", "female", 18.0, 1, 7, "T", 3.5, None, "K"),
        (9005, 0, 3, "Ａ, Mr. Wide", "male", 19.0, 0, 2, "T", 20.5, None, "N"),
        (9006, 0, 3, "𝒜, Mrs. Astral", "female", -1.0, None, 1, "T", -0.5, None, "V"),
    ],
    "passenger_profiles": [
        (9001, None, None, None, None),
        (9002, None, "", "", []),
        (9003, 777_777, "𝒜", "High", [None, NAN]),
        (9004, 1, "Ａ", "refused", [0.0, 0.0, 5.0, None, -5.0, 5.0, NAN]),
        (9005, 1, "a", "refused", [0.1, 0.1, 0.1]),
        (9006, 2, "a", "low", [60.0] * 1200),
        (9007, 777_778, "a", "high", [1.0, -2.0]),
    ],
    "passenger_edits": [
        (9001, 1, "age", "12,5", datetime(2024, 3, 10, 2, 30)),
        (9002, 1, "age", "7", datetime(2024, 5, 1)),
        (9003, 1, "age", "8.25", datetime(2024, 5, 1)),
        (9003, 1, "age", "8.25", datetime(2024, 5, 1)),
        (9004, 2, "fare", None, datetime(2024, 5, 1)),
        (9005, 3, "fare", "5\n", datetime(2024, 5, 1)),
        (9006, 3, "Cabin", "x", datetime(2024, 5, 1)),
        (9007, 888_888, "cabin", None, datetime(2024, 5, 1)),
        (9008, 888_889, "age", "٣", datetime(2024, 5, 1)),
    ],
    "prepared_passengers": [
        (1, 2, *[1.0] * 8),
        (2, 1, NAN, *[1.0] * 7),
        (3, 0, *[1.0] * 7, INF),
        (4, 1, *[1.0] * 8),
        (5, 0, *[1.0] * 8),
    ],
    "logged_scores": [
        (9001, "solo", 0, "valid", 4, 0.0),
        (9001, "solo", 0, "valid", 4, 0.0),
        (9002, "solo", 0, "valid", 4, 0.5),
        (9003, "unranked", 1, "trial", 5, 0.3),
        (9004, "amber", 2, "valid", 1, 0.8),
        (9005, "amber", 2, "valid", 5, 1.0),
        (9006, "amber", 2, "test", 5, NAN),
        (9007, "amber", 2, "test", 666, 0.1),
        (9008, "amber", 2, "test", 4, None),
    ],
    "search_points": [
        (9001, 900, 0.0, 0.0, 0.7),
        (9002, 900, 0.0, 0.0, 0.7),
        (9003, 900, 0.0, 0.0, None),
        (9004, 900, 1.0, 1.0, NAN),
        (9005, 900, NAN, 1.0, 0.9),
        (9006, 901, 1.0, 1.0, None),
        (9007, 902, 1.0, 1.0, 0.6),
        (9008, 902, 1.0, 1.0, 0.8),
        (9009, 902, 2.0, 1.0, INF),
    ],
    "sample_points": [
        *[(9000 + i, "xor", 0.5, 0.5, float(i % 2)) for i in range(12)],
        (9020, "xor", 0.5, 0.5, None),
        (9021, "circles", 1e6, -1e6, NAN),
        (9022, "petals", INF, 1.0, None),
        (9023, "linear", -1e9, None, None),
        (9024, "linear", 50.0, None, INF),
        (9025, "spiral", 1.0, 1.0, None),
    ],
    "intraday_bars": [
        _make_bar(9001, "2024-03-10 02:30:00"),
        _make_bar(9001, "2024-03-10 02:30:00"),
        _make_bar(9002, "2024-03-10 02:30:00", (NAN, NAN, NAN, 7.0), None),
        _make_bar(9003, "2023-11-05 01:30:59.999999", volume=0),
        _make_bar(9004, "2023-12-31 23:59:00", (5.0, None, None, None), wap=NAN),
        _make_bar(9005, "2024-01-01 08:59:00", (None, 2.0, 1.0, 0.0)),
        _make_bar(9006, "2024-03-30 17:00:00"),
        _make_bar(9007, "2024-03-29 16:59:00", (-1.0, 2.0, -2.0, 1.0)),
        _make_bar(9008, "1969-12-31 09:10:11.5", symbol=""),
        _make_bar(9009, "2024-02-29 00:00:00", symbol=""),
    ],
    "weather_readings": [
        _make_reading(9001, "10.03.2024 02:30:00", NAN),
        _make_reading(9002, "10.03.2024 02:30:00", 0.1),
        _make_reading(9003, "10.03.2024 02:30:00", 0.2),
        _make_reading(9004, "10.03.2024 02:40:00", 0.1),
        _make_reading(9005, "10.03.2024 02:50:00", 0.3),
        _make_reading(9006, "31.02.2024 10:00:00"),
        _make_reading(9007, "1.3.2024 10:00:00"),
        _make_reading(9008, "01.03.2024 24:00:00"),
        _make_reading(9009, "01.03.2024 10:00:00 "),
        _make_reading(9010, None, None),
        _make_reading(9011, "01.03.2024 10:00:00", -9999.0),
        _make_reading(9012, "01.03.2024 10:00:00", station=901),
    ],
    "digit_images": [
        (9001, 10, [0] * 784, [0.0] * 32),
        (9002, None, [7] * 783 + [None], []),
        (9003, 3, [], [NAN] * 32),
        (9004, -1, [255] * 785, [3.0, None]),
        (9005, None, [255] * 784, [3.0, 4.0]),
    ],
    "digit_model": [],
    "backbone_model": [
        (9001, 9, 0, 1.0, [1.0]),
        (9002, 0, 8, 1.0, []),
        (9003, -1, -1, 1.0, [None]),
    ],
    "landing_files": [],
}


def write_table(
    output_dir: pathlib.Path,
    name: str,
    source_dir: str,
    rows: list[tuple],
    keep: bool = False,
) -> None:
    """Write rows to Parquet using the source table's schema, preceded by the source rows if ``keep`` is set."""
    source = pq.read_table(f"{source_dir}/{name}.parquet")
    new_rows = pa.Table.from_pylist(
        [dict(zip(source.column_names, row, strict=True)) for row in rows],
        source.schema,
    )
    pq.write_table(
        pa.concat_tables([source, new_rows]) if keep else new_rows,
        output_dir / f"{name}.parquet",
    )


def copy_tables_with_edge_cases(source_dir: str, output_dir: pathlib.Path) -> None:
    """Copy all tables to ``output_dir`` with the edge-case rows appended."""
    for name, rows in EDGE_CASE_ROWS.items():
        write_table(output_dir, name, source_dir, rows, keep=True)
