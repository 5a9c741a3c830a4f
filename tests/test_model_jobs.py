"""End-to-end CLI tests, from CSV input to alerts, using synthetic data for one region."""

from datetime import date
from uuid import uuid4

import numpy as np
import pandas as pd
import pytest

from spatewatch.cli import main
from spatewatch.jobs import prediction, training
from spatewatch.sources.tables import read_regions
from tests.netcdf_writer import netcdf_bytes, build_rain_grid
from tests.support import collect_sorted_tuples

SMALL_MODEL_ARGS = ["--trees", "20", "--depth", "6"]


def read_csv(directory):
    return pd.concat(map(pd.read_csv, directory.glob("*.csv")))


def run(*args):
    return main([str(arg) for arg in args])


@pytest.fixture(scope="module")
def home(spark, tmp_path_factory):
    """Write yearly rainfall files with a wet July and a track file, then train both models."""
    base_dir = tmp_path_factory.mktemp("home")
    (base_dir / "rain").mkdir()
    days = pd.date_range("2021-01-01", "2024-12-31")
    amounts = np.random.default_rng(4).gamma(2, np.where(days.month == 7, 9, 1))
    series = pd.DataFrame({"Date": days, "Rainfall_mm": amounts})
    for year in (2021, 2022, 2023):
        series[days.year == year].to_csv(base_dir / "rain" / f"{year}.csv", index=False)
    (base_dir / "rain" / "extra.csv").write_text("Rainfall_mm,Date\n3,someday\n")
    rain_2024 = amounts[days.year == 2024]
    (base_dir / "2024.nc").write_bytes(
        netcdf_bytes(build_rain_grid(rain_2024[:, None, None], range(366)))
    )

    storm_dates = [
        date(year, 10, day) for year in range(2021, 2025) for day in range(1, 16)
    ]
    lines = [f"A,{day} 06:00:00,15,72,60,980,NI" for day in storm_dates]
    out_of_region_line = "B,2024-02-01 00:00:00,5,90,60,980,NI"
    header = ["SID, ISO_TIME ,LAT,LON,WMO_WIND,WMO_PRES,BASIN", " , ,deg,deg,kts,mb, "]
    (base_dir / "tracks.csv").write_text(
        "\n".join([*header, *lines, out_of_region_line])
    )

    rain_args = ["--rain", base_dir / "rain"]
    track_args = ["--tracks", base_dir / "tracks.csv"]
    assert (
        run("train-flood", *rain_args, "--model", base_dir / "flood", *SMALL_MODEL_ARGS)
        == 0
    )
    cyclone_args = ["--model", base_dir / "cyclone", "--lowest-pressure"]
    assert (
        run("train-cyclone", *rain_args, *track_args, *cyclone_args, *SMALL_MODEL_ARGS)
        == 0
    )
    assert run("extract", "--grids", base_dir / "2024.nc", "--output", base_dir) == 0
    return base_dir


def test_training_reports_thresholds_bad_dates_and_holdout_metrics(home):
    (threshold,) = pd.read_parquet(home / "flood/reports/thresholds").itertuples()
    assert (threshold.n_rows, threshold.flood_days) == (1095, 110)
    assert pd.read_parquet(home / "flood/reports/bad_dates").obs_date.tolist() == [
        "someday"
    ]
    for hazard, positives in (("flood", 22), ("cyclone", 9)):
        report = pd.read_parquet(home / hazard / "reports/class_report").set_index(
            "entry"
        )
        assert (report.support["1"], report.support["accuracy"]) == (positives, 219)
        assert pd.read_parquet(home / hazard / "reports/auc").auc.item() > 0.99


def test_strict_training_fails_on_bad_date(home, tmp_path, capsys):
    assert (
        run("train-flood", "--rain", home / "rain", "--model", tmp_path, "--strict")
        == 1
    )
    message = capsys.readouterr().err
    assert "'someday'" in message and "extra.csv" in message


def test_training_rejects_single_class_data(spark, tmp_path):
    (tmp_path / "dry.csv").write_text("Date,Rainfall_mm\n" + "2020-01-01,0\n" * 20)
    with pytest.raises(ValueError, match="needs both labels"):
        training.train_flood(spark, str(tmp_path / "dry.csv"), str(tmp_path / "model"))


def test_predictions_and_dashboard_match_extracted_year(home, tmp_path):
    input_args = ["--rain", home / "series", "--tracks", home / "tracks.csv"]
    model_args = ["--flood-model", home / "flood", "--cyclone-model", home / "cyclone"]
    assert run("predict", *input_args, *model_args, "--output", tmp_path) == 0
    daily = read_csv(tmp_path / "daily_predictions_2024").set_index("Date")
    monthly = read_csv(tmp_path / "monthly_predictions_2024").set_index("Date")
    assert (len(daily), len(monthly), monthly.cyclone_flag.sum()) == (366, 12, 16)
    assert daily.rain10d["2024-01-01"] == daily.Rainfall_mm["2024-01-01"]
    assert daily.min_pressure["2024-10-01"] == 980
    assert monthly.Rainfall_mm.sum() == pytest.approx(daily.Rainfall_mm.sum())
    assert monthly.Flood_Prob.idxmax() == "2024-07-01"
    accuracy = pd.read_parquet(tmp_path / "accuracy_2024").set_index("hazard").accuracy
    assert accuracy["cyclone"] > 0.99 and pd.isna(accuracy["flood"])

    today_args = ["--today", "2024-09-28"]
    assert (
        run(
            "dashboard",
            "--predictions",
            tmp_path,
            *today_args,
            "--output",
            tmp_path / "panels",
        )
        == 0
    )
    outlook = pd.read_parquet(tmp_path / "panels/outlook").set_index("hazard").status
    assert outlook.to_dict() == {"flood": "clear", "cyclone": "this_week"}
    assert len(pd.read_parquet(tmp_path / "panels/calendar")) == 366


def test_prediction_clips_storms_uses_labels_and_tolerates_sender_failure(
    spark, home, tmp_path
):
    def failing_sender(topic, message, alert_id):
        raise ConnectionError("no route")

    csv_rows = (
        "2024-02-01 03:00:00,1,0\n2024-10-01 03:00:00,1,1\n2023-10-01 03:00:00,1,1\n"
    )
    (tmp_path / "rain.csv").write_text("Date,Rainfall_mm,flooded\n" + csv_rows)
    daily = prediction.predict(
        spark,
        *map(
            str,
            [
                tmp_path / "rain.csv",
                home / "tracks.csv",
                home / "flood",
                home / "cyclone",
            ],
        ),
        2024,
        str(tmp_path),
        regions=read_regions(spark, None),
        sender=failing_sender,
        clip_storms=True,
    )
    assert collect_sorted_tuples(daily, "month", "cyclone_flag") == [(2, 0), (10, 1)]
    alerts = pd.read_parquet(tmp_path / "alerts_2024")
    assert alerts[["hazard", "status"]].values.tolist() == [["cyclone", "failed"]]
    assert (
        pd.read_parquet(tmp_path / "accuracy_2024")
        .set_index("hazard")
        .accuracy["flood"]
        == 0.5
    )


def test_prediction_rerun_skips_sent_alerts_and_reports_bad_dates(
    spark, home, tmp_path
):
    def sender(topic, message, alert_id):
        (tmp_path / f"{uuid4().hex}.sent").touch()

    (tmp_path / "rain.txt").write_text("Date,Rainfall_mm\n2024-10-01,1\n1 Oct,2\n")
    inputs = [
        tmp_path / "rain.txt",
        home / "tracks.csv",
        home / "flood",
        home / "cyclone",
    ]
    for _ in range(2):
        prediction.predict(spark, *map(str, inputs), 2024, str(tmp_path), sender=sender)
        assert len(list(tmp_path.glob("*.sent"))) == 1
        assert pd.read_parquet(tmp_path / "alerts_2024").status.tolist() == ["sent"]
    assert pd.read_parquet(tmp_path / "bad_dates").obs_date.tolist() == ["1 Oct"]
