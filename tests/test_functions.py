"""Tests for column expressions, using Python, NumPy and pandas as references."""

import datetime
import itertools
import math
import operator

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import (
    avg,
    col,
    corr,
    element_at,
    lit,
    sequence,
    size,
    var_pop,
)

from tabmill.functions import (
    arithmetic,
    arrays,
    logic,
    maps,
    matrices,
    missing,
    periods,
    text,
)
from tabmill.functions.bands import band
from tabmill.functions.draws import uniform


@pytest.fixture
def evaluate(table):
    """Return a function that evaluates an expression with the given values as column ``x``."""

    def run(expression, values, data_type):
        return [
            row[0]
            for row in table([(value,) for value in values], f"x {data_type}")
            .select(expression)
            .collect()
        ]

    return run


def test_floor_division_and_modulo_match_python(table):
    pairs = [*itertools.product([-17, -8, -1, 0, 7, 2**62 + 1], [-3, 8]), (5, 0)]
    result = table(pairs, "a long, b long").select(
        arithmetic.floor_divide("a", col("b")), arithmetic.floor_mod("a", col("b"))
    )
    assert result.collect() == [divmod(a, b) if b else (None, None) for a, b in pairs]


def test_rounds_half_to_even(evaluate):
    assert evaluate(arithmetic.round_half_even("x"), [0.5, 1.5, -2.5], "double") == [
        0,
        2,
        -2,
    ]
    assert evaluate(text.format_thousands("x"), [1204.5, 0.125, 0.375], "double") == [
        "1,204.50",
        "0.12",
        "0.38",
    ]
    assert evaluate(text.format_percent("x", 8), [1, 3, None], "int") == [
        "12%",
        "38%",
        None,
    ]


def test_present_value_decays_to_zero_without_overflow(evaluate):
    assert evaluate(
        arithmetic.present_value(lit(8.0), "x", 1.0), [0, 3, 5000], "int"
    ) == [8.0, 1.0, 0.0]


def test_missing_values(evaluate, table):
    values = [1.0, math.nan, math.inf, None]
    assert evaluate(missing.nan_to_null("x"), values, "double") == [
        1.0,
        None,
        math.inf,
        None,
    ]
    assert evaluate(missing.finite_or_null("x"), values, "double") == [
        1.0,
        None,
        None,
        None,
    ]
    df = table([(1, 4), (None, 4), (None, None)], "`a.b` int, `c (d)` int")
    columns = ["a.b", "c (d)"]
    assert df.select(missing.row_sum(columns), missing.row_mean(columns)).collect() == [
        (5, 2.5),
        (4, 4),
        (0, None),
    ]


def test_logic_is_two_valued(evaluate):
    values = ["a", "b", None]
    assert evaluate(logic.not_in("x", ["a"]), values, "string") == [False, True, True]
    assert evaluate(logic.xor(col("x") == "a", lit(True)), values, "string") == [
        False,
        True,
        True,
    ]
    assert evaluate(logic.recode("x", {"a": 1}), values, "string") == [1, None, None]
    assert evaluate(logic.replace_values("x", ["a"], "rare"), values, "string") == [
        "rare",
        "b",
        None,
    ]


def test_splitting_text(evaluate):
    assert evaluate(text.split_at("x", "."), ["a..b ", ""], "string") == [
        ["a", "", "b "],
        [""],
    ]
    assert evaluate(text.char_at("x", 1), ["a𝒜", "a", None], "string") == [
        "𝒜",
        None,
        None,
    ]


def test_parsing_is_strict(evaluate):
    int_strings = ["-3", "3.0", " 3", "3\n", "9999999999"]
    assert evaluate(text.parse_whole("x", "int"), int_strings, "string") == [
        -3,
        None,
        None,
        None,
        None,
    ]
    assert evaluate(
        text.parse_decimal("x"), ["+.5e1", "5.", "NaN", "1d", "."], "string"
    ) == [5, 5, None, None, None]
    timestamps = [
        "10.03.2024 02:30:00",
        "29.02.2023 00:00:00",
        "01.01.2024 23:59:60",
        "2024-01-01 00:00:00",
    ]
    expected = [datetime.datetime(2024, 3, 10, 2, 30), None, None, None]
    assert (
        evaluate(text.parse_day_first_timestamp("x"), timestamps, "string") == expected
    )


LISTS = [[], [4.0], [1.0, 2.0, 3.0, 4.0], [2.0, 0.0, 2.0, 0.0]]


@pytest.mark.parametrize(
    ("expression", "expected"),
    [
        (lambda: arrays.between("x", 1, 3), lambda values: values[1:3]),
        (lambda: arrays.between("x", -3), lambda values: values[-3:]),
        (lambda: arrays.between("x", 0, -1), lambda values: values[:-1]),
        (
            lambda: arrays.element("x", -1),
            lambda values: values[-1] if values else None,
        ),
        (
            lambda: arrays.set_at("x", -1, 9.0),
            lambda values: [*values[:-1], 9.0] if values else [],
        ),
        (
            lambda: arrays.insert_at("x", 2, 9.0),
            lambda values: [*values[:2], 9.0, *values[2:]],
        ),
        (
            lambda: arrays.remove_first("x", 0.0),
            lambda values: [2.0, 2.0, 0.0] if 0 in values else values,
        ),
        (lambda: arrays.repeat("x", 3), lambda values: values * 3),
        (
            lambda: arrays.variance("x"),
            lambda values: pytest.approx(np.var(values)) if values else None,
        ),
        (
            lambda: arrays.argmax("x"),
            lambda values: np.argmax(values) if values else None,
        ),
        (
            lambda: arrays.argmin("x"),
            lambda values: np.argmin(values) if values else None,
        ),
        (
            lambda: arrays.cumulative_reduce("x", np.multiply),
            lambda values: np.cumprod(values).tolist(),
        ),
        (
            lambda: arrays.zip_shortest("x", arrays.full(2, 1.0), operator.add),
            lambda values: [v + 1 for v in values[:2]],
        ),
        (
            lambda: arrays.from_function(size("x"), lambda i: i * i),
            lambda values: [0, 1, 4, 9][: len(values)],
        ),
    ],
)
def test_array_functions_match_python_list_semantics(evaluate, expression, expected):
    assert evaluate(expression(), LISTS, "array<double>") == [
        expected(values) for values in LISTS
    ]


def test_cumulative_sum_handles_large_arrays_and_nulls(spark, evaluate):
    totals = arrays.cumulative_reduce(sequence(lit(1), lit(1_000_000)), np.add)
    assert spark.range(1).select(element_at(totals, -1)).first()[0] == 500_000_500_000
    assert evaluate(
        arrays.cumulative_reduce("x", np.add), [None, [1.0, None, 2.0]], "array<double>"
    ) == [None, [1.0, None, None]]


def test_matrices(table):
    matrix_df = table([(list(range(1, 10)),)], "x array<int>").select(
        matrices.reshape("x", 3, 3).alias("m")
    )
    assert matrix_df.select(
        matrices.column("m", 1),
        matrices.trace("m"),
        matrices.block("m", range(2), range(1, 3)),
        matrices.fill_block("m", range(1, 3), range(1), 0),
        matrices.identity(2),
    ).first() == (
        [2, 5, 8],
        15,
        [[2, 3], [5, 6]],
        [[1, 2, 3], [0, 5, 6], [0, 8, 9]],
        [[1, 0], [0, 1]],
    )


def test_map_overrides_take_precedence_even_when_null(evaluate):
    by_position = maps.keyed_by_position("x", lambda position: position + 1)
    merged = maps.merged(by_position, maps.literal({1: None, 9: 5}))
    assert evaluate(merged, [[7, 8], None], "array<int>") == [
        {1: None, 2: 8, 9: 5},
        {1: None, 9: 5},
    ]
    assert evaluate(maps.lookup(by_position, 2), [[7, 8], [7]], "array<int>") == [
        8,
        None,
    ]


@pytest.mark.parametrize("include_lowest", [False, True])
def test_binning_matches_pandas_cut(evaluate, include_lowest):
    values = [-1.0, 0.0, 0.5, 10.0, 10.5, 20.0, 21.0, math.nan]
    edges = [0, 10, 20]
    codes = [
        code if code >= 0 else None
        for code in pd.cut(values, edges, include_lowest=include_lowest).codes
    ]
    assert evaluate(band("x", edges, include_lowest)["band"], values, "double") == codes


def test_random_values_are_uniform_and_independent(spark):
    random_df = spark.range(20_000).select(
        uniform(1, "id").alias("a"), uniform(2, "id", low=-1, high=1).alias("b")
    )
    summary = random_df.agg(avg("a"), avg("b"), var_pop("a"), corr("a", "b")).first()
    assert list(summary) == pytest.approx([0.5, 0, 1 / 12, 0], abs=0.02)


@pytest.mark.parametrize(
    ("freq", "rule"),
    {
        "W": "W",
        "M": "ME",
        "Q": "QE",
        "YS": "YS",
        "SM": "SME",
        "SMS": "SMS",
        "B": "B",
        "BM": "BME",
        "BY": "BYE",
    }.items(),
)
def test_date_buckets_match_pandas(evaluate, freq, rule):
    days = pd.date_range("2022-12-20", "2024-04-10")
    sizes = pd.Series(1, days).resample(rule).count()
    assert evaluate(periods.date_bucket("x", freq), days.date, "date") == list(
        sizes.index.repeat(sizes).date
    )


@pytest.mark.parametrize(
    ("freq", "rule"), {"H": "h", "min": "min", "S": "s", "L": "ms", "U": "us"}.items()
)
def test_clock_buckets_ignore_session_time_zone(evaluate, freq, rule):
    timestamps = pd.to_datetime(
        ["2024-03-10 02:30:45.123456", "1969-12-31 23:59:59.999999"]
    )
    assert evaluate(
        periods.clock_bucket("x", freq), timestamps, "timestamp_ntz"
    ) == list(timestamps.floor(rule))


def test_unknown_frequency_raises(spark):
    for bucket_fn in (periods.date_bucket, periods.clock_bucket):
        with pytest.raises(ValueError, match="Unknown"):
            bucket_fn("x", "N")
