"""Tests for feature stages: output values, behaviour on unseen rows, and persistence."""

import math

import numpy as np
import pytest
from pyspark.errors import PySparkException

from tabmill.features import iterative
from tabmill.features.encoders import (
    ExplicitOrdinalEncoder,
    OneHotEncoder,
    build_one_hot_columns,
)
from tabmill.features.iterative import IterativeImputer
from tabmill.features.polynomials import PolynomialTerms
from tabmill.features.scalers import ColumnScaler
from tabmill.plans import preparation, weather
from tabmill.plans.inputs import MEASURES
from tabmill.sources.stores import Outputs
from tests.compare import to_indexed_pandas, given, rows


@pytest.fixture
def holes(table):
    data = [
        (1.0, 2.0, 3.0, None),
        (None, math.nan, None, None),
        (-5.0, 0.0, 25.0, None),
        (1.0, -1.0, None, None),
    ]
    return table(data, "a double, b double, c double, d double")


@pytest.fixture
def people(table):
    data = [(0, "M", "medium"), (1, "M", "high"), (2, "F", "high"), (3, None, "low")]
    return table(data, "id int, sex string, income string")


@pytest.mark.parametrize(
    ("settings", "varying", "constant"),
    [
        ({"method": "standard"}, [-0.980581, -0.392232, 1.372813], 0),
        ({"method": "minmax"}, [0, 0.25, 1], 0),
        ({"method": "minmax", "outputRange": [-1.0, 1.0]}, [-1, -0.5, 1], -1),
        ({"method": "maxabs"}, [0.2, 0.4, 1], 1),
    ],
)
def test_scalers(table, settings, varying, constant):
    df = table([(1, 0.1), (2, 0.1), (5, 0.1)], "x int, same double")
    scaled = to_indexed_pandas(
        ColumnScaler(inputCols=["x", "same"], **settings).fit(df).transform(df)
    )
    assert scaled["x"].tolist() == pytest.approx(varying, abs=1e-6)
    assert scaled["same"].tolist() == [constant] * 3


def test_one_hot_encoder_adds_dense_columns(people):
    encoded_df = (
        OneHotEncoder(inputCols=["sex"])
        .fit(people)
        .with_flag_columns(people)
        .drop("sex", "income")
    )
    assert encoded_df.columns == ["id", "sex_F", "sex_M", "sex_<null>"]
    assert rows(encoded_df) == [(0, 0, 1, 0), (1, 0, 1, 0), (2, 1, 0, 0), (3, 0, 0, 1)]


def test_ordinal_encoder_optionally_raises_on_unknown_category(people):
    encoder = ExplicitOrdinalEncoder(inputCols=["income"], categories=["low", "high"])
    assert [row.income for row in encoder.transform(people).collect()] == [
        None,
        1,
        1,
        0,
    ]
    with pytest.raises(PySparkException, match="Unknown category in income: medium"):
        encoder.transform(people, {encoder.failOnUnknown: True}).collect()


def test_polynomial_term_names_and_values(table):
    expansion = PolynomialTerms(inputCols=["a", "b"])
    assert expansion.term_names() == ["1", "a", "b", "a*a", "a*b", "b*b"]
    assert expansion.transform(table([(2, 10)], "a int, b int")).first()["terms"] == [
        1,
        2,
        10,
        4,
        20,
        100,
    ]


def test_iterative_imputer_recovers_linear_relation_by_pattern_or_scan(table):
    rng = np.random.default_rng(1)
    expected = rng.normal(size=(300, 2)) @ [[1, 0, 2], [0, 1, -1]] + [0, 0, 50]
    missing_mask = rng.random(expected.shape) < 0.1
    data = [
        (*values, None) for values in np.where(missing_mask, np.nan, expected).tolist()
    ]
    df = table(data, "a double, b double, c double, never double")
    by_pattern, by_scan = (
        to_indexed_pandas(
            IterativeImputer(inputCols=df.columns, sweeps=4, maxSums=limit)
            .fit(df)
            .transform(df)
        )
        for limit in (10_000, 0)
    )
    np.testing.assert_allclose(by_pattern, by_scan, atol=1e-6)
    imputed = by_pattern.to_numpy()[:, :3]
    has_one_missing = missing_mask.sum(axis=1) == 1
    np.testing.assert_array_equal(imputed[~missing_mask], expected[~missing_mask])
    np.testing.assert_allclose(
        imputed[has_one_missing], expected[has_one_missing], atol=0.05
    )
    assert by_pattern["never"].isna().all()


def test_iterative_imputer_rescans_only_rare_missingness_patterns(table, monkeypatch):
    row_counts = set()
    scan = iterative._scanned_products
    monkeypatch.setattr(
        iterative,
        "_scanned_products",
        lambda df, *args: row_counts.add(df.count()) or scan(df, *args),
    )
    data = (
        [(x, 2.0 * x) for x in map(float, range(50))]
        + [(1.0, None)] * 20
        + [(None, 8.0)] * 3
    )
    input_df = table(data, "a double, b double")
    imputed_df = (
        IterativeImputer(inputCols=input_df.columns, sweeps=1, maxSums=2 * 3**2)
        .fit(input_df)
        .transform(input_df)
    )
    expected_df = (
        IterativeImputer(inputCols=input_df.columns, sweeps=1)
        .fit(input_df)
        .transform(input_df)
    )
    assert row_counts == {3}
    np.testing.assert_allclose(
        to_indexed_pandas(imputed_df), to_indexed_pandas(expected_df)
    )


def test_imputed_weather_matches_potential_temperature_formula(
    spark, data_dir, tmp_path
):
    result = to_indexed_pandas(
        weather.iterative_imputation(spark, data_dir, str(tmp_path)),
        "measure",
        "reading_id",
    )
    readings = given(data_dir, "weather_readings")[list(MEASURES)].replace(
        -9999.0, np.nan
    )
    assert (
        len(result) == readings.isna().sum().sum()
        and np.isfinite(result["imputed"]).all()
    )
    np.testing.assert_allclose(
        result["column_mean"], readings.mean()[result.index.get_level_values("measure")]
    )
    only_tpot_missing = readings[
        readings["tpot_k"].isna() & (readings.isna().sum(axis=1) == 1)
    ]
    expected = (only_tpot_missing["t_degc"] + 273.15) * (
        1000 / only_tpot_missing["p_mbar"]
    ) ** 0.286
    assert len(only_tpot_missing) > 0
    np.testing.assert_allclose(
        result.loc["tpot_k"].loc[only_tpot_missing.index, "imputed"], expected, atol=0.5
    )
    assert Outputs(spark, str(tmp_path)).read("completed").dropna(
        subset=list(MEASURES)
    ).count() == len(readings)


def test_approximate_weather_profile_is_within_error_bounds(spark, data_dir):
    profile = to_indexed_pandas(
        weather.approx_weather_profile(spark, data_dir), "measure"
    )
    for name, column in (
        given(data_dir, "weather_readings")[list(MEASURES)]
        .replace(-9999.0, np.nan)
        .items()
    ):
        values, stats = np.sort(column.dropna()), profile.loc[name]
        assert stats[["n_filled", "minimum", "maximum"]].tolist() == [
            len(values),
            values[0],
            values[-1],
        ]
        assert stats["n_distinct"] == pytest.approx(column.nunique(), rel=0.05)
        for quantile in (0.25, 0.5, 0.75):
            low, high = (
                values[int((quantile + rank_error) * len(values))]
                for rank_error in (-0.001, 0.001)
            )
            assert low <= stats[f"q{100 * quantile:.0f}"] <= high


def test_holdout_and_sample_have_exact_sizes_and_are_independent(
    spark, data_dir, tmp_path
):
    result = to_indexed_pandas(
        preparation.holdout_split(spark, data_dir, str(tmp_path)), "passenger_id"
    )
    is_test = result["split"] == "test"
    assert {is_test.sum(), *result["n_test"]} == {math.ceil(len(result) / 5)}
    assert {result["in_sample"].sum(), *result["n_sample"]} == {len(result) // 10}
    assert is_test[: len(result) // 2].mean() == pytest.approx(0.2, abs=0.04)
    assert result["in_sample"][: len(result) // 2].mean() == pytest.approx(
        0.1, abs=0.03
    )
    assert is_test[result["in_sample"]].mean() == pytest.approx(0.2, abs=0.08)
    latest_path = Outputs(spark, str(tmp_path)).versions("passengers").latest()
    assert spark.read.parquet(f"{latest_path}/split=test").count() == is_test.sum()


def test_fold_assignment(spark, data_dir):
    def expected_folds(n_rows, n_folds):
        return [
            fold
            for fold, indices in enumerate(np.array_split(range(n_rows), n_folds))
            for _ in indices
        ]

    folds = to_indexed_pandas(
        preparation.fold_assignment(spark, data_dir), "passenger_id"
    )
    assert (
        folds["plain_fold"].tolist()
        == sorted(folds["shuffled_fold"])
        == expected_folds(len(folds), 5)
    )
    assert 0.15 < (folds["plain_fold"] == folds["shuffled_fold"]).mean() < 0.25
    for _, stratum in folds.groupby(given(data_dir, "prepared_passengers")["survived"]):
        assert stratum["stratified_fold"].tolist() == expected_folds(len(stratum), 3)


def test_inferred_one_hot_categories_are_sorted_and_case_sensitive(table):
    df = table([("male",), ("Male",), (None,), ("female",)], "sex string")
    encoded_df = df.select(*build_one_hot_columns(df, {"sex": None}))
    assert encoded_df.columns == ["sex_male", "sex_female", "sex_male_2"]
    assert list(map(tuple, encoded_df.collect())) == [
        (0, 0, 1),
        (1, 0, 0),
        (0, 0, 0),
        (0, 1, 0),
    ]
