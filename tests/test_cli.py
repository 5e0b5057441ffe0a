"""Tests for the command-line interface."""

import pyarrow.parquet as pq
import pytest

from staymart import cli
from staymart.catalog import JOBS


def test_job_parameters_are_exposed_as_cli_options(
    spark, awkward, tmp_path, capsys, monkeypatch
):
    monkeypatch.setattr(cli, "get_session", lambda: spark)
    cli.main(
        ["top_cities", str(awkward.folder), "--cities", "2", "--save-in", str(tmp_path)]
    )
    assert "Orrowmere" in capsys.readouterr().out
    assert pq.read_table(tmp_path / "top_cities" / "v000001")[
        "city_rank"
    ].to_pylist() == [1, 2]


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())
