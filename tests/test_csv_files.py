"""Tests for CSV reading, ingestion and export. The malformed lines are synthetic."""

import gzip
from datetime import date

import pytest

from spatewatch.jobs import ingestion
from spatewatch.sources import csv_tables
from spatewatch.sources.delivered_csv import read_delivered_files
from spatewatch.sources.tables import read_table
from spatewatch.storage.outputs import OutputFolder
from tests.support import make_df, settings, collect_sorted_tuples

RAIN_SCHEMA = "region_id bigint, obs_date date, rainfall_mm double"
DELIVERY_COLUMNS = ("region_id", "obs_date", "rainfall_mm")


def write_files(directory, contents):
    for name, text in contents.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(text.encode())
    return str(directory)


def test_unions_files_with_different_schemas_by_column_name(spark, tmp_path):
    contents = {
        "plain.csv": "Date,Rainfall_mm\n2019-01-01,1.5\n\n2019-01-02\n",
        "swapped one.csv": "\ufeffRainfall_mm,Date\r\n2.5E-3,2020-01-01\r\n",
        "wide.csv": '\nregion,Note,Date,Rainfall_mm\n7,"a, ""b""",2021-01-01,trace\n',
        "unnamed.csv": "day,amount\n2022-01-01,4\n",
        "header_only.csv": "Date,Rainfall_mm\n",
        "empty.csv": "",
        "ignored.txt": "Date,Rainfall_mm\n2023-01-01,9\n",
    }
    (tmp_path / "packed.csv.gz").write_bytes(
        gzip.compress(b"Rainfall_mm,Date\n3,2018-01-01\n")
    )
    rain_df = csv_tables.read_rain_deliveries(spark, write_files(tmp_path, contents))
    assert collect_sorted_tuples(rain_df, *DELIVERY_COLUMNS) == [
        (1, None, None),
        (1, "2018-01-01", 3.0),
        (1, "2019-01-01", 1.5),
        (1, "2019-01-02", None),
        (1, "2020-01-01", 0.0025),
        (7, "2021-01-01", None),
    ]


def test_reads_region_from_column_or_partition_path_without_defaulting_invalid_values(
    spark, tmp_path
):
    contents = {"region_id=7/a.csv": "Date,Rainfall_mm\n2020-01-01,1\n"}
    rain_df = csv_tables.read_rain_deliveries(spark, write_files(tmp_path, contents))
    assert collect_sorted_tuples(rain_df, *DELIVERY_COLUMNS) == [(7, "2020-01-01", 1.0)]

    write_files(tmp_path, {"b.csv": "region,Date\n8,2020-01-01\nregion,Date\n"})
    rain_df = csv_tables.read_rain_deliveries(spark, str(tmp_path))
    assert collect_sorted_tuples(rain_df, "region_id") == [(None,), (7,), (8,)]

    write_files(tmp_path, {"c.csv": "region,Date\n,2020-01-01\n"})
    with pytest.raises(Exception, match="c.csv is not a whole number"):
        csv_tables.read_rain_deliveries(spark, str(tmp_path)).collect()


def test_header_applies_to_every_input_split(spark, tmp_path):
    contents = {
        "a.csv": "Rainfall_mm,Date\n" + "1,2020-01-01\n" * 900,
        "b.csv": "Date\n",
    }
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 2000}):
        rain_df = csv_tables.read_rain_deliveries(
            spark, write_files(tmp_path, contents)
        )
        assert (
            collect_sorted_tuples(rain_df, *DELIVERY_COLUMNS)
            == [(1, "2020-01-01", 1.0)] * 900
        )


def test_raises_when_directory_is_missing_or_has_no_rows(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        csv_tables.read_rain_deliveries(spark, str(tmp_path / "absent"))
    with pytest.raises(ValueError, match="No CSV file at"):
        csv_tables.read_rain_deliveries(spark, str(tmp_path))
    write_files(tmp_path, {"a.csv": "Date,Rainfall_mm\n"})
    with pytest.raises(ValueError, match="No rainfall file with any rows"):
        csv_tables.read_rain_deliveries(spark, str(tmp_path))
    with pytest.raises(ValueError, match="No rainfall file has any rows"):
        ingestion.ingest_rain_files(
            read_delivered_files(spark, str(tmp_path)), str(tmp_path)
        )


def test_read_tracks_trims_headers_and_reports_missing_columns(spark, tmp_path):
    valid_csv = " SID , LAT ,LON,ISO_TIME,WMO_WIND,WMO_PRES,BASIN\nA,15,75,2024-01-01 00:00:00, ,990,NA"
    write_files(
        tmp_path,
        {"good.csv": valid_csv, "bad.csv": "SID,ISO_TIME,lat,LON,WMO_WIND,WMO_PRES\n"},
    )
    tracks_df = csv_tables.read_tracks(spark, str(tmp_path / "good.csv"))
    assert collect_sorted_tuples(tracks_df, "sid", "lat", "wmo_wind", "basin") == [
        ("A", "15", " ", "NA")
    ]
    with pytest.raises(ValueError, match="bad.csv lacks the columns LAT,BASIN"):
        csv_tables.read_tracks(spark, str(tmp_path))


@pytest.mark.parametrize("name", ["T.CSV", "t.txt", "_t [1]+.csv"])
def test_read_tracks_accepts_explicit_path_with_any_file_name(spark, tmp_path, name):
    write_files(tmp_path, {name: "SID,LAT\nA,15\n", "other.csv": "SID,LAT\nB,16\n"})
    assert collect_sorted_tuples(
        csv_tables.read_tracks(spark, str(tmp_path / name), ["LAT"]), "sid"
    ) == [("A",)]


def test_read_tracks_raises_on_empty_input_and_logs_skipped_files(
    spark, tmp_path, caplog
):
    with pytest.raises(ValueError, match="No CSV file at"):
        csv_tables.read_tracks(spark, str(tmp_path))
    with pytest.raises(ValueError, match="No CSV file with any content"):
        csv_tables.read_tracks(
            spark, write_files(tmp_path, {"a.csv": "", "b.txt": "SID\nA\n"})
        )
    assert "b.txt" in caplog.text


def test_both_directory_readers_discover_all_input_files(spark, tmp_path):
    names = [
        "home.csv",
        "_2020.csv",
        "UPPER.CSV",
        "region_id=7/home.csv",
        "region_id=7/.r.csv",
    ]
    contents = {
        name: f"Date,Rainfall_mm\n2020-01-01,{n}\n" for n, name in enumerate(names)
    }
    input_dir = write_files(
        tmp_path / "a b+c", {**contents, "empty.csv": "", "_drafts/x.csv": "Date"}
    )
    expected = [(1, 0.0), (1, 1.0), (1, 2.0), (7, 3.0), (7, 4.0)]
    rain_df = csv_tables.read_rain_deliveries(spark, input_dir)
    assert collect_sorted_tuples(rain_df, "region_id", "rainfall_mm") == expected

    files_df = read_delivered_files(spark, input_dir)
    assert len(set(collect_sorted_tuples(files_df, "file_id"))) == 6
    assert collect_sorted_tuples(
        ingestion.validate_rain_files(files_df), "region_id", "file_name", "status"
    ) == [
        (1, "UPPER.CSV", "ok"),
        (1, "_2020.csv", "ok"),
        (1, "empty.csv", "empty"),
        (1, "home.csv", "ok"),
        (7, ".r.csv", "ok"),
        (7, "home.csv", "ok"),
    ]


def test_export_is_lossless_and_overwrites_only_affected_year_partitions(
    spark, tmp_path
):
    output = OutputFolder(spark, str(tmp_path))
    retained_rows = [
        (1, date(2023, 1, 1), 0.1 + 0.2),
        (1, date(2023, 1, 2), None),
        (2, date(2023, 1, 1), 5e-324),
    ]
    initial_df = make_df(
        spark, [(1, date(2024, 1, 1), 1.0), *reversed(retained_rows)], RAIN_SCHEMA
    )
    path = csv_tables.write_yearly_rain(output, "rain", initial_df)
    csv_tables.write_yearly_rain(
        output, "rain", make_df(spark, [(3, date(2024, 5, 5), 2.0)], RAIN_SCHEMA)
    )

    reloaded_df = csv_tables.read_yearly_rain(spark, path)
    assert collect_sorted_tuples(reloaded_df, *DELIVERY_COLUMNS) == [
        *retained_rows,
        (3, date(2024, 5, 5), 2.0),
    ]
    (csv_file,) = tmp_path.glob("rain/year=2023/*.csv")
    assert csv_file.read_text().splitlines()[:3] == [
        "region,Date,Rainfall_mm",
        "1,2023-01-01,0.30000000000000004",
        "1,2023-01-02,",
    ]


def test_ingestion_quarantines_invalid_lines_with_source_file_name(spark, tmp_path):
    (tmp_path / "in").mkdir()
    contents = {"region_id=7/a.csv": "Date,Rainfall_mm\n2024-01-01,1\n31/01/2024,2\n"}
    files_df = read_delivered_files(spark, write_files(tmp_path / "in", contents))
    parsed_df = ingestion.ingest_rain_files(files_df, str(tmp_path))
    assert collect_sorted_tuples(parsed_df, *DELIVERY_COLUMNS) == [
        (7, date(2024, 1, 1), 1.0)
    ]
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine"))
    assert collect_sorted_tuples(quarantine_df, "file_name", "line") == [
        ("a.csv", "31/01/2024,2")
    ]
    with pytest.raises(ValueError, match=r"a.csv .* has 1 bad dates"):
        ingestion.validate_rain_files(files_df, strict=True)


def test_rejected_track_files_are_listed_with_missing_columns(spark, odd_dir, tmp_path):
    ingestion.ingest_track_files(
        read_table(spark, odd_dir, "track_files"), str(tmp_path)
    )
    assert collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "rejected_files"))
    ) == [
        (2, "2.csv", "SID,WMO_WIND,WMO_PRES"),
        (4, "4.csv", "SID,ISO_TIME,LAT,LON,WMO_WIND,WMO_PRES,BASIN"),
    ]
