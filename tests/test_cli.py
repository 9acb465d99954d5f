"""The command line runs a job and rejects unknown ones."""

from skyledger.__main__ import main


def test_cli_runs_a_job(spark, small_dir, capsys):
    assert main(["run", "busiest_quarter", small_dir, "--show", "2"]) == 0
    assert "year_trips" in capsys.readouterr().out


def test_cli_rejects_unknown_job(spark, small_dir, capsys):
    assert main(["run", "no_such_job", small_dir]) == 2
    assert "unknown job" in capsys.readouterr().err
