"""Test crash recovery and idempotent reruns for stored tables and streams."""

import contextlib
import math
from datetime import datetime

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, floor

from tabmill.plans import pictures, prices, scores
from tabmill.plans.definitions import load_sql_definition
from tabmill.scratch import job_scope, materialize
from tabmill.session import run_concurrently
from tabmill.sources import filesystem
from tabmill.sources.stores import Outputs, UpsertTable
from tabmill.sources.tables import read_table
from tabmill.streaming.hourly_bars import HourlyBarsSink
from tabmill.streaming.runner import create_streaming_session
from tests.compare import assert_same_rows, to_indexed_pandas, given, rows, run_sql


class Stop(Exception):
    """A simulated crash."""


@contextlib.contextmanager
def stopped_before_finishing(folder_part):
    """Simulate a crash after a matching version's files are written but before it is marked complete."""
    original_touch = filesystem.touch

    def touch_or_crash(spark, path):
        if folder_part in path:
            raise Stop("stopped on purpose")
        original_touch(spark, path)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        (Stop, StreamingQueryException), match="on purpose"
    ):
        patch.setattr(filesystem, "touch", touch_or_crash)
        yield


def test_interrupted_write_preserves_previous_version(spark, tmp_path):
    store = Outputs(spark, str(tmp_path))
    store.write("numbers", spark.range(3))
    with stopped_before_finishing("numbers"):
        store.write("numbers", spark.range(5))
    assert store.read("numbers").count() == 3
    assert (
        store.write("numbers", spark.range(4)).count()
        == store.read("numbers").count()
        == 4
    )


def test_weights_round_trip_exactly(spark, tmp_path):
    store = Outputs(spark, str(tmp_path))
    weights = [np.float32([[0.1, 2], [3, 4]]), np.float32([math.pi])]
    store.save_weights("model", weights)
    for loaded, saved in zip(store.load_weights("model"), weights, strict=True):
        np.testing.assert_array_equal(loaded, saved, strict=True)


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path):
    target_table = UpsertTable(
        spark, str(tmp_path), spark.range(1).schema, floor(col("id") / 10)
    )
    target_table.replace(spark.range(0, 30, 5))
    for _ in range(2):
        target_table.merge(
            spark.range(11, 12),
            lambda existing_df, updates_df: existing_df.union(updates_df),
            "load",
        )
    assert [path.name for path in tmp_path.glob("*-load/part=*")] == ["part=1"]
    assert [row_id for (row_id,) in rows(target_table.read())] == [
        0,
        5,
        10,
        11,
        15,
        20,
        25,
    ]


@pytest.mark.parametrize(
    ("job", "crash_at"),
    [
        (prices.daily_bars_incremental_merge, "load2"),
        (prices.stream_hourly_bars, "hourly_bars/v00000002"),
    ],
)
def test_rerun_recovers_from_crash_and_is_idempotent(
    spark, odd_dir, tmp_path, job, crash_at
):
    with stopped_before_finishing(crash_at):
        job(spark, odd_dir, str(tmp_path))
    for _ in range(2):
        assert_same_rows(
            job(spark, odd_dir, str(tmp_path)).toArrow(),
            run_sql(load_sql_definition(job.__name__), odd_dir),
        )


def test_scores_are_counted_or_quarantined_exactly_once_after_crash(
    spark, odd_dir, tmp_path
):
    with stopped_before_finishing("model_metrics/v00000002"):
        scores.stream_model_metrics(spark, odd_dir, str(tmp_path))
    result = to_indexed_pandas(
        scores.stream_model_metrics(spark, odd_dir, str(tmp_path))
    )
    valid_count = result[["true_pos", "false_pos", "true_neg", "false_neg"]].sum().sum()
    quarantined_count = Outputs(spark, str(tmp_path)).read_log("quarantine").count()
    assert (
        valid_count + quarantined_count
        == given(odd_dir, "logged_scores").index.nunique()
    )


def test_streaming_predictions_match_batch_without_duplicates_after_crash(
    spark, odd_dir, tmp_path
):
    with stopped_before_finishing("confusion/v00000002"):
        pictures.stream_digit_confusion(spark, odd_dir, str(tmp_path))
    confusion = to_indexed_pandas(
        pictures.stream_digit_confusion(spark, odd_dir, str(tmp_path)),
        "digit",
        "predicted",
    )
    predicted = to_indexed_pandas(
        pictures.digit_batch_predict(spark, odd_dir), "image_id"
    )["predicted"]
    labels = given(odd_dir, "digit_images")["digit"].fillna(-1)
    store = Outputs(spark, str(tmp_path))
    assert (
        confusion["n_images"].to_dict()
        == predicted.groupby([labels, predicted]).size().to_dict()
    )
    assert (
        to_indexed_pandas(store.read_log("predictions"), "image_id")[
            "predicted"
        ].tolist()
        == predicted.dropna().tolist()
    )
    assert store.read_log("quarantine").count() == predicted.isna().sum()
    assert not (tmp_path / "progress" / "state").exists()


def test_late_bar_is_included_and_late_duplicate_is_dropped(
    spark, table, data_dir, tmp_path
):
    def make_bar(bar_id, timestamp, price):
        return (
            bar_id,
            "S",
            1,
            timestamp,
            price,
            price,
            price,
            price,
            10,
            price,
            1,
            timestamp,
        )

    schema = read_table(spark, data_dir, "intraday_bars").schema
    input_dir = str(tmp_path / "inbox")
    first_bar = make_bar(1, datetime(2020, 1, 1, 9, 30), 5.0)
    much_later_bar = make_bar(2, datetime(2024, 1, 1, 9, 30), 6.0)
    for batch in (
        [first_bar, much_later_bar],
        [first_bar, make_bar(3, datetime(2020, 1, 1, 9, 0), 3.0)],
    ):
        table(batch, schema).write.parquet(input_dir, mode="append")
        sink = HourlyBarsSink(Outputs(spark, str(tmp_path / "out")))
        sink.consume(spark.readStream.schema(schema).parquet(input_dir))
    assert rows(sink.read())[0] == (
        "S",
        datetime(2020, 1, 1, 9),
        3.0,
        5.0,
        3.0,
        5.0,
        20,
        4.0,
        2,
    )


def test_job_scope_cleans_up_only_its_own_scratch_tables(spark):
    outer_df = materialize(spark.range(3))
    with job_scope(spark):
        files = [
            df.inputFiles()[0]
            for df in run_concurrently(
                spark, materialize, [spark.range(1), spark.range(2)]
            )
        ]
        assert all(filesystem.exists(spark, file) for file in files)
    assert (
        not any(filesystem.exists(spark, file) for file in files)
        and outer_df.count() == 3
    )


def test_streaming_session_does_not_modify_parent_config(spark):
    original_conf = spark.conf.getAll
    streaming_session = create_streaming_session(spark)
    assert (
        "RocksDB"
        in streaming_session.conf.get("spark.sql.streaming.stateStore.providerClass")
        and spark.conf.getAll == original_conf
    )
    assert (
        streaming_session.conf.get("spark.sql.shuffle.partitions")
        == original_conf["spark.sql.shuffle.partitions"]
    )
