"""Tests for CLI options and exit codes."""

import pytest

from coilwatch import catalog, cli
from tests.markets import RUN_DATE, write_simple_market
from tests.support import to_sorted_tuples


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)


def test_every_job_prints_help(capsys):
    parser = cli.build_parser(catalog.discover_jobs())
    for name in catalog.discover_jobs():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert "data_dir" in capsys.readouterr().out


def test_passes_threshold_and_grid_options_to_job(spark, tmp_path):
    def run_and_read_output(job, *options):
        path = f"{tmp_path}/{job}"
        assert (
            cli.main(
                [job, data_dir, "--run-date", str(RUN_DATE), "--save", path, *options]
            )
            == 0
        )
        return spark.read.parquet(path)

    data_dir = write_simple_market(tmp_path / "data")
    near_misses_df = run_and_read_output("near_misses", "--chase-limit", "1.02")
    assert to_sorted_tuples(near_misses_df, "ticker", "failed_gate") == [
        ("STRONG.NS", "chase")
    ]
    sweep_df = run_and_read_output(
        "threshold_sweep", "--grid", "1.5,1.02,0,3", "1.5,1.08,0,3"
    )
    assert to_sorted_tuples(sweep_df, "signals", "chase_limit") == [
        (1, 1.02),
        (2, 1.08),
    ]


def test_failed_run_returns_nonzero_exit_code(tmp_path):
    command = [
        "history_load",
        write_simple_market(tmp_path),
        "--benchmark",
        "^NONE",
        "--show",
        "0",
    ]
    assert cli.main(command) == 1
    assert cli.main([*command, "--no-strict"]) == 0
