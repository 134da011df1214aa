"""Tests for the command-line interface."""

import pytest

from tabmill.__main__ import main
from tabmill.plans.catalogue import discover_jobs
from tabmill.sources.stores import Outputs


def test_list_prints_all_jobs_with_descriptions(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(discover_jobs())
    assert all(line.endswith(".") for line in lines)


def test_run_applies_options_and_writes_result(spark, odd_dir, tmp_path):
    main(
        [
            "run",
            "polynomial_terms",
            "--tables",
            odd_dir,
            "--out",
            str(tmp_path),
            "--set",
            "degree=1",
        ]
    )
    store = Outputs(spark, str(tmp_path))
    assert (
        len(store.read("result").first()["terms"])
        == store.read("term_names").count()
        == 9
    )


def test_run_rejects_unknown_option(capsys):
    with pytest.raises(SystemExit):
        main(["run", "daily_bars", "--tables", "anywhere", "--set", "speed=2"])
    assert "no option speed" in capsys.readouterr().err
