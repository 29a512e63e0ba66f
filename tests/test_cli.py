"""Tests for the command-line interface."""

import pytest

from tests.support import make_catalog_row, price, write_inputs
from tianguis import cli


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    return lambda *arguments: cli.main(list(map(str, arguments)))


@pytest.mark.parametrize("arguments", [[], *([name] for name in cli.COMMANDS)], ids=str)
def test_help(run, arguments):
    with pytest.raises(SystemExit, match="0"):
        run(*arguments, "--help")


def test_ingest_single_partition_requires_month(run, capsys):
    with pytest.raises(SystemExit, match="2"):
        run(
            "ingest_single_partition",
            "--data-dir",
            "in",
            "--out-dir",
            "out",
            "--year",
            2024,
        )
    assert "required: --month" in capsys.readouterr().err


def test_options_are_passed_to_job(run, spark, small_dir, tmp_path):
    options = ["--first-year", 2024, "--last-year", 2030, "--today", "2024-03-31"]
    assert (
        run(
            "backfill_plan",
            "--data-dir",
            small_dir,
            *options,
            "--save",
            tmp_path / "plan"
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "plan")).count() == 6


def test_quality_gate_sets_exit_code_and_publishes_queryable_release(
    run, tmp_path, capsys
):
    prices = [price("Cima", "2024-01-01", 17.25)]
    out_dir = tmp_path / "out"
    duplicates_dir = write_inputs(tmp_path / "repeated", raw_prices=prices * 2)
    clean_dir = write_inputs(
        tmp_path / "clean", raw_prices=prices, city_catalog=[make_catalog_row("Cima")]
    )
    assert run("quality_gate", "--data-dir", duplicates_dir, "--out-dir", out_dir) == 1
    assert run("quality_gate", "--data-dir", clean_dir, "--out-dir", out_dir) == 0

    query = "SELECT precio_kg FROM fact_prices_daily JOIN dim_city USING (city_id)"
    assert run("sql", "--data-dir", out_dir, "--query", query) == 0
    assert "17.25" in capsys.readouterr().out
