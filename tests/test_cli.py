"""Tests for CLI commands not already covered by the model job tests."""

import pandas as pd
import pytest

from spatewatch.cli import analysis, core, main, tables
from spatewatch.jobs.upkeep import RainSeries
from spatewatch.sources.tables import read_table, table_path
from spatewatch.streaming.risk import MonthlyRiskStream
from tests.support import assert_same_rows, run_plan_sql, collect_sorted_tuples

COMMANDS = core.COMMANDS + tables.COMMANDS + analysis.COMMANDS


@pytest.mark.parametrize("name", [command.name for command in COMMANDS])
def test_every_command_prints_help(name, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main([name, "--help"])
    assert exc_info.value.code == 0
    assert f"spatewatch {name}" in capsys.readouterr().out


def test_query_writes_its_result(spark, odd_dir, tmp_path):
    assert (
        main(["query", "series_preview", "--data", odd_dir, "--output", str(tmp_path)])
        == 0
    )
    output_df = spark.read.parquet(str(tmp_path / "series_preview"))
    assert_same_rows(output_df, run_plan_sql(odd_dir, "series_preview"))


def test_delivered_files_are_ingested_and_merged(spark, odd_dir, tmp_path):
    input_dir = tmp_path / "in"
    table_dir = str(tmp_path / "table")
    input_dir.mkdir()
    (input_dir / "a.csv").write_text("Date,Rainfall_mm\n2024-01-02,77\n")
    assert (
        main(
            [
                "ingest-rain",
                "--files",
                str(input_dir),
                "--output",
                str(tmp_path),
                "--strict",
            ]
        )
        == 0
    )
    assert pd.read_parquet(tmp_path / "findings").status.tolist() == ["ok"]

    source_path = table_path(odd_dir, "daily_rain")
    assert (
        main(["merge-rain-files", "--files", str(input_dir), "--table", table_dir]) == 0
    )
    assert (
        main(["merge", "daily_rain", "--rows", source_path, "--table", table_dir]) == 0
    )
    day_df = (
        RainSeries(spark, table_dir)
        .days.read()
        .where("region_id = 1 AND obs_date = '2024-01-02'")
    )
    assert collect_sorted_tuples(day_df, "rainfall_mm") == [(77.0,)]


def test_stream_processes_all_available_input(spark, odd_dir, tmp_path):
    read_table(spark, odd_dir, "risk_scores").write.parquet(
        table_path(tmp_path, "risk_scores")
    )
    state_dir = str(tmp_path / "state")
    assert (
        main(["stream", "monthly-risk", "--data", str(tmp_path), "--state", state_dir])
        == 0
    )
    result_df = MonthlyRiskStream(spark, state_dir).result()
    assert_same_rows(result_df, run_plan_sql(odd_dir, "stream_monthly_risk"))


def test_deliver_requires_explicit_endpoint(spark, tmp_path, capsys):
    assert (
        main(["deliver", "--predictions", str(tmp_path), "--log", str(tmp_path)]) == 1
    )
    assert "no default address" in capsys.readouterr().err
