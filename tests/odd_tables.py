"""Small input tables with data quality issues. All data, including corrupted text, is synthetic.

The tables are skewed: one region, cell and storm each account for over a third of their table,
largely as exact duplicates.
Rainfall values are multiples of 1/4, so their sums are exact in any order.
"""

import random
from datetime import date, datetime, timedelta
from math import inf, nan

import pyarrow.parquet as pq

from spatewatch.sources.tables import table_path
from tests.support import make_arrow_table

REGIONS = [
    (1, "Large, Coast ", 11.5, 18.5, 73.0, 78.6, 70.5, " coast "),
    (2, "North half", 15.0, 18.5, 73.0, 78.6, 70.5, None),
    (3, "A point", 15.0, 15.0, 75.0, 75.0, 75.0, " "),
    (4, None, -1.0, 0.0, -180.0, -179.5, -182.0, "dateline"),
    (5, "Boundless", -1e300, 1e300, -1e300, 1e300, -1e300, "all"),
    (6, "Nothing here", 50.0, 51.0, 10.0, 11.0, 8.0, "quiet"),
]
COORDINATES = [(15.0, 75.0)] * 4 + [
    (11.5, 73.0),
    (18.5, 78.6),
    (18.51, 75.0),
    (15.0, 71.0),
    (15.125, 75.0),
    (-0.5, -179.9),
    (-0.5, 179.9),
    (89.9, 10.0),
    (89.9, -170.0),
]
START_DATES = [
    date(2018, 12, 26),
    date(2023, 12, 24),
    date(2023, 12, 30),
    date(2024, 7, 12),
]
RAINFALL_AMOUNTS = [
    0.0,
    0.0,
    0.25,
    1.5,
    7.75,
    29.75,
    30.0,
    64.5,
    -2.0,
    None,
    nan,
    inf,
    -inf,
]
PROBABILITIES = [
    0.0,
    0.05,
    0.3,
    0.5,
    0.7,
    0.715,
    0.725,
    0.875,
    0.9,
    1.0,
    None,
    nan,
    inf,
]
BAD_DATES = [
    None,
    "",
    "2021-02-30",
    "2024-1-5",
    " 2024-01-05",
    "2024-01-05\n",
    "0000-01-01",
]
BAD_TIMES = [None, " ", "2024-01-05", "2024-01-05T03:00:00", "2024-01-05 24:00:00"]
READINGS = [
    "45",
    " 1.5e2 ",
    "+.5",
    "990.",
    "1020",
    "-3",
    None,
    " ",
    "NaN",
    "1d",
    "1e999",
    "4\t",
]

RAIN_FILES = [
    "Date,Rainfall_mm\n2024-01-01,1.5\n2024-01-01,1.5\n\n2024-01-02\n2024-02-30,2\n \n",
    "\ufeffRainfall_mm,Date\r\n 2.5E-1 ,2024-01-02\r\n\r\ntrace,2023-12-31\r\nNaN,2024-01-03",
    '\n"Date",Note,Rainfall_mm,Date\n"2024-01-04","a, ""b"", c","4",2020-01-01\n"",,""\n',
    "Date,Rain\n2024-01-05,3\n",
    " Date,Rainfall_mm\n2024-01-05,3\n",
    "Date,Rainfall_mm\n2017-06-01,Infinity\n",
    "Date,Rainfall_mm",
    "\ufeff\r\n",
    "",
]
TRACK_FILES = [
    "SID,ISO_TIME,LAT,LON,WMO_WIND,WMO_PRES,BASIN\n , ,deg,deg,kts,mb, \n"
    "A,2024-01-01 03:00:00,15,75, , ,NA\nA,2024-01-01 06:00:00,15.5",
    '\ufeff BASIN ,NOTE,"SID",ISO_TIME,LON,LAT,WMO_PRES,WMO_WIND,LAT\r\n'
    'NI,"said ""calm"", then not"," B ",2024-01-02 00:00:00,75,n/a,990,1e2,99\r\n',
    "sid,ISO_TIME,LAT,LON,BASIN\nC,2024-01-01 03:00:00,15,75,NI\n",
    "SID,ISO_TIME,LAT,LON,WMO_WIND,WMO_PRES,BASIN",
    "",
]


def generate_edge_case_tables() -> dict[str, list]:
    """Generate rows for every input table except the grid files."""
    rng = random.Random(7)
    choice = rng.choice

    def random_region_id() -> int:
        return choice([1, 1, 1, 2, 3, 4, 5, 99])

    def random_date() -> date:
        return choice(START_DATES) + timedelta(days=rng.randrange(12))

    def random_timestamp(hours: list[int]) -> datetime:
        return datetime.combine(random_date(), datetime.min.time()) + timedelta(
            hours=choice(hours)
        )

    def random_received_at() -> datetime:
        return datetime(
            *choice([(2018, 12, 31), (2019, 1, 1), (2024, 1, 3), (2024, 8, 1)])
        )

    def make_rain_row() -> tuple:
        raw_date = (
            choice(BAD_DATES) if rng.random() < 0.1 else random_date().isoformat()
        )
        return (
            random_region_id(),
            raw_date,
            choice(RAINFALL_AMOUNTS),
            random_received_at(),
        )

    def make_cell_row() -> tuple:
        return (
            choice([1, 1, 2]),
            random_timestamp([0, 0, 3]),
            *choice(COORDINATES),
            choice(RAINFALL_AMOUNTS),
            random_received_at(),
        )

    def make_track_row() -> dict:
        lat, lon = map(str, choice(COORDINATES))
        return {
            "sid": choice(["A", "A", " A ", "a", "B", " ", None]),
            "basin": choice(["NA", " NI", " ", None]),
            "iso_time": (
                choice(BAD_TIMES)
                if rng.random() < 0.1
                else str(random_timestamp([0, 3, 21]))
            ),
            "lat": choice(READINGS) if rng.random() < 0.1 else lat,
            "lon": choice(READINGS) if rng.random() < 0.1 else lon,
            "wmo_wind": choice(READINGS),
            "wmo_pres": choice(READINGS),
            "track_type": choice(["main", "PROVISIONAL", "Main", None]),
            "received_at": random_received_at(),
        }

    def make_prediction_row() -> tuple:
        labels = choice([0, 1, 1, None]), choice([0, 0, 0, 1])
        probabilities = choice(PROBABILITIES), choice(PROBABILITIES)
        return (
            random_region_id(),
            random_date(),
            choice(RAINFALL_AMOUNTS),
            *labels,
            *probabilities,
            random_received_at(),
        )

    def generate_with_duplicates(make_row, count: int) -> list:
        rows = [make_row() for _ in range(count)]
        return rows + rows[:3] * 30

    latest_received_at = datetime(2024, 8, 1)
    hot_key_row = (1, "2024-01-02", 1.5, datetime(2024, 1, 3))
    sparse_region_rows = [
        (7, "n/a", 1.0, random_received_at()),
        (8, "2024-03-01", None, random_received_at()),
    ]
    similar_storm_rows = [
        {
            "sid": sid,
            "iso_time": f"{day} 00:00:00",
            "lat": "-5",
            "lon": lon,
            "received_at": latest_received_at,
        }
        for sid, day, lon in [
            ("C", "2024-02-01", "179.5"),
            ("D", "2018-02-01", "-179.5"),
        ]
    ]
    return {
        "watch_regions": REGIONS,
        "daily_rain": generate_with_duplicates(make_rain_row, 400)
        + [hot_key_row] * 250
        + sparse_region_rows,
        "rain_cells": generate_with_duplicates(make_cell_row, 600),
        "storm_tracks": generate_with_duplicates(make_track_row, 200)
        + similar_storm_rows,
        "risk_scores": generate_with_duplicates(make_prediction_row, 400),
        "rain_files": [
            (n, 1, f"{n}.csv", text, random_received_at())
            for n, text in enumerate(RAIN_FILES)
        ],
        "track_files": [
            (n, f"{n}.csv", text, random_received_at())
            for n, text in enumerate(TRACK_FILES)
        ],
    }


def write_tables(data_dir, tables: dict[str, list]) -> str:
    """Write each table as Parquet under ``data_dir`` and return the directory path."""
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(rows, name), table_path(data_dir, name))
    return str(data_dir)
