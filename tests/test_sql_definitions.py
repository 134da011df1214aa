"""Check that jobs return the same rows as their SQL definitions."""

import pytest

from tabmill.plans.catalogue import discover_jobs
from tabmill.plans.definitions import load_sql_definition
from tests.compare import assert_same_rows, run_sql

JOBS = discover_jobs()


def assert_job_matches_sql(spark, job_name, data_dir):
    result = JOBS[job_name](spark, data_dir).toArrow()
    assert result.num_rows > 0
    assert_same_rows(result, run_sql(load_sql_definition(job_name), data_dir))


@pytest.mark.parametrize(
    "job",
    [
        "category_codes",
        "class_port_natural_join",
        "compounded_bar_growth",
        "knn_classify",
        "knn_regress",
        "profile_outer_joins",
    ],
)
def test_job_matches_sql_with_broadcast_joins_disabled(
    spark, data_dir, no_broadcasts, job
):
    assert_job_matches_sql(spark, job, data_dir)
