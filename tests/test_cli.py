"""Tests for the command-line interface."""

import pytest

from stepfree import cli
from stepfree.catalog import JOBS
from tests.builders import small_network, write_tables


@pytest.fixture
def main(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)
    return cli.main


def test_help_lists_every_job_with_summary():
    usage = cli.build_parser().format_help()
    assert all(
        name in usage and job.__doc__.splitlines()[0].endswith(".")
        for name, job in JOBS.items()
    )


def test_parses_job_options_as_typed_flags():
    arguments = [
        "build_gold",
        "in",
        "--year",
        "2023",
        "--kept-types",
        "tram",
        "bus",
        "--reuse-silver",
    ]
    options = cli.build_parser().parse_args(arguments)
    assert (options.year, options.kept_types, options.reuse_silver) == (
        2023,
        ["tram", "bus"],
        True,
    )


def test_job_prints_and_writes_result(spark, main, data_dir, tmp_path, capsys):
    input_dir = write_tables(data_dir, **small_network())
    output_dir = str(tmp_path / "found")
    assert (
        main(["stop_area_lookup", input_dir, "--name", "Delta", "--output", output_dir])
        == 0
    )
    assert "metroStation" in capsys.readouterr().out
    assert spark.read.parquet(output_dir).count() == 2


def test_bad_input_prints_error_and_returns_nonzero_exit_code(main, lake, capsys):
    assert (
        main(["build_gold", "unused", "--lake-dir", lake.root, "--reuse-silver"]) == 1
    )
    assert "Nothing is stored" in capsys.readouterr().err
