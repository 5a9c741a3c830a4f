"""Test bounding box joins and connected components against brute-force results."""

import math
import random
from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from spatewatch.limits import MAX_GROUP_ROWS
from spatewatch.operators import analogs
from spatewatch.operators.boxes import (
    BoxIndex,
    latitude_bands,
    rain_boxes,
    build_adjacency_edges,
    track_boxes,
)
from spatewatch.operators.components import with_connected_components
from spatewatch.plans.grid import heavy_rain_systems
from spatewatch.plans.reports import flood_alert_clusters
from spatewatch.plans.storms import storm_analogs
from spatewatch.sources.tables import read_regions
from tests.odd_tables import write_tables
from tests.support import (
    assert_same_rows,
    find_connected_components,
    make_df,
    run_sql,
    settings,
    run_plan_sql,
    collect_sorted_tuples,
)

BOX_SCHEMA = "region_id bigint, south double, north double, west double, east double"
POINT_SCHEMA = "lat double, lon double"


def random_boxes(count, sizes):
    rng = random.Random(1)
    corners = [
        (rng.randrange(-24, 24) / 8, rng.randrange(-24, 24) / 8) for _ in range(count)
    ]
    return [
        (region_id, south, south + rng.choice(sizes), west, west + rng.choice(sizes))
        for region_id, (south, west) in enumerate(corners)
    ]


def touch(a, b):
    return a[1] <= b[2] and b[1] <= a[2] and a[3] <= b[4] and b[3] <= a[4]


def find_components_from_edges(nodes, edges):
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    return sorted(map(sorted, find_connected_components(nodes, neighbours.__getitem__)))


def query_tuples(data_dir, sql):
    return [tuple(row.values()) for row in run_sql(data_dir, sql).to_pylist()]


def test_box_bounds_are_inclusive_and_track_box_extends_further_west(spark):
    regions = read_regions(spark, None)
    points = make_df(
        spark, [(11.5, 73.0), (18.5, 78.6), (15.0, 71.0), (18.51, 75.0)], POINT_SCHEMA
    )
    assert collect_sorted_tuples(
        BoxIndex.of(rain_boxes(regions)).match(points), "lat"
    ) == [(11.5,), (18.5,)]
    assert collect_sorted_tuples(
        BoxIndex.of(track_boxes(regions)).match(points), "lat"
    ) == [(11.5,), (15,), (18.5,)]


@pytest.mark.parametrize("sizes", [[0, 0.125, 0.3], [0, 0.125, 5, 1e6]])
def test_box_join_matches_brute_force(spark, sizes):
    boxes = random_boxes(80, sizes)
    points = [(y / 8, x / 8) for y in range(-26, 26) for x in range(-26, 26)] + [
        (9e5, 9e5)
    ]
    expected = [
        (region, lat, lon)
        for region, south, north, west, east in boxes
        for lat, lon in points
        if south <= lat <= north and west <= lon <= east
    ]
    index = BoxIndex.of(make_df(spark, boxes, BOX_SCHEMA))
    matched = index.match(make_df(spark, [*points, (None, 0.0)], POINT_SCHEMA))
    assert collect_sorted_tuples(matched, "region_id", "lat", "lon") == sorted(expected)
    assert index.entries.count() == index.n_entries <= 64 * len(boxes)


def collect_touching_links(spark, boxes):
    nodes = spark.range(len(boxes)).selectExpr("id AS node", "id AS region_id")
    return collect_sorted_tuples(
        build_adjacency_edges(nodes, make_df(spark, boxes, BOX_SCHEMA), [])
    )


@pytest.mark.parametrize("rows_per_task", [3, 10_000])
def test_adjacency_edges_yield_same_components_as_brute_force(spark, rows_per_task):
    boxes = random_boxes(250, [0, 0.125, 0.125, 0.25, 1])
    pairs = [(a[0], b[0]) for a in boxes for b in boxes if touch(a, b)]
    with settings(spark, {MAX_GROUP_ROWS: rows_per_task}):
        assert find_components_from_edges(
            range(250), collect_touching_links(spark, boxes)
        ) == find_components_from_edges(range(250), pairs)


def test_edge_count_is_linear_for_nested_boxes(spark, tight_limits):
    nested = [
        (n, -1 - n / 999, 1 + n / 777, -1 - n / 555, 1 + n / 888) for n in range(400)
    ]
    edges = collect_touching_links(spark, nested)
    assert len(find_components_from_edges(range(400), edges)) == 1
    assert len({frozenset(edge) for edge in edges}) <= 8 * len(nested)


def tall_and_short_boxes(n, short_width):
    tall = [
        (i, 0.1, 0.9, 0.1 + 0.4 * i / n, 0.1 + 0.4 * (i + 0.5) / n) for i in range(n)
    ]
    lat_bounds = [(0.1 + 0.8 * i / n, 0.1 + 0.8 * (i + 0.5) / n) for i in range(n)]
    return tall + [
        (n + i, *bounds, 0.9 - short_width, 0.9) for i, bounds in enumerate(lat_bounds)
    ]


def test_latitude_band_rows_scale_as_n_log_n_for_mixed_height_boxes(spark):
    normalized_counts = []
    for n in (250, 1000, 4000):
        bands = latitude_bands(make_df(spark, tall_and_short_boxes(n, 0.3), BOX_SCHEMA))
        normalized_counts.append(bands.count() / (2 * n * math.log2(n)))
    assert max(normalized_counts) < 1.5 * min(normalized_counts) < 12


def test_short_boxes_connect_the_tall_boxes_they_intersect(spark):
    rng = random.Random(3)
    boxes = tall_and_short_boxes(150, 0)
    wests = [rng.uniform(0.1, 0.5) for _ in range(150)]
    boxes[150:] = [
        (*box[:3], x, x + rng.uniform(0, 0.008)) for box, x in zip(boxes[150:], wests)
    ]
    pairs = [(a[0], b[0]) for a in boxes for b in boxes if touch(a, b)]
    assert find_components_from_edges(
        range(300), collect_touching_links(spark, boxes)
    ) == find_components_from_edges(range(300), pairs)


def test_connected_components_on_graph_too_large_for_one_task(spark):
    rng = random.Random(2)
    nodes = list(range(900))
    rng.shuffle(nodes)
    chain = list(zip(nodes[:399], nodes[1:400]))
    star = [(nodes[400], leaf) for leaf in nodes[401:700]]
    random_edges = [
        (rng.choice(nodes[700:]), rng.choice(nodes[700:])) for _ in range(90)
    ]
    edges = chain + star + star + random_edges
    with settings(spark, {MAX_GROUP_ROWS: 120}):
        labelled = with_connected_components(
            spark.range(900).toDF("node"),
            make_df(spark, edges, "src bigint, dst bigint"),
        )
    members = labelled.groupBy("component").agg(F.sort_array(F.collect_list("node")))
    assert sorted(row[1] for row in members.collect()) == find_components_from_edges(
        nodes, edges
    )


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir", "empty_dir"])
def test_heavy_rain_systems_match_flood_fill(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    peaks = defaultdict(float)
    heavy_sql = "SELECT obs_time::DATE, lat, lon, rainfall_mm FROM rain_cells WHERE rainfall_mm >= 30"
    for day, lat, lon, amount in query_tuples(
        data_dir, f"{heavy_sql} AND isfinite(rainfall_mm)"
    ):
        patch = day, math.floor(8 * lat), math.floor(8 * lon)
        peaks[patch] = max(peaks[patch], amount)

    def get_neighbours(patch):
        day, y, x = patch
        for step in (-1, 1):
            yield from [
                (day + timedelta(step), y, x),
                (day, y + step, x),
                (day, y, x + step),
            ]

    expected = [
        (
            *min(s),
            max(s)[0],
            len(s),
            len({patch[1:] for patch in s}),
            max(map(peaks.get, s)),
        )
        for s in find_connected_components(peaks, get_neighbours)
    ]
    assert collect_sorted_tuples(heavy_rain_systems(spark, data_dir)) == sorted(
        expected
    )


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir", "empty_dir"])
def test_flood_alert_clusters_match_flood_fill(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    bounds_sql = (
        "SELECT region_id, lat_min, lat_max, lon_min, lon_max FROM watch_regions"
    )
    boxes = query_tuples(data_dir, bounds_sql)
    adjacency = {a[0]: [b[0] for b in boxes if touch(a, b)] for a in boxes}
    alerts_sql = "SELECT obs_date, region_id FROM risk_scores WHERE flood_prob > 0.7"
    alert_days = query_tuples(data_dir, f"{alerts_sql} AND isfinite(flood_prob)")

    def get_neighbours(alert):
        day, region = alert
        yield from [(day + timedelta(step), region) for step in (-1, 1)]
        yield from [(day, neighbour) for neighbour in adjacency.get(region, [])]

    expected = [
        (region, day, *min(event), len(event))
        for event in find_connected_components(alert_days, get_neighbours)
        for day, region in event
    ]
    assert collect_sorted_tuples(flood_alert_clusters(spark, data_dir)) == sorted(
        expected
    )


def test_expanding_analog_search_matches_reference_sql(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(analogs, "POINTS_PER_BLOCK", 2)
    rng, points = random.Random(4), []
    for storm in range(400):
        lat, lon = rng.gauss(15, 1.5), rng.gauss(70, 1.5)
        points += [
            {
                "sid": str(storm),
                "iso_time": f"{2020 + storm % 5}-07-01 0{step}:00:00",
                "lat": str(lat + step + rng.gauss(0, 0.1)),
                "lon": str(lon),
            }
            for step in range(4)
        ]
    data_dir = write_tables(tmp_path, {"storm_tracks": points})
    assert_same_rows(
        storm_analogs(spark, data_dir), run_plan_sql(data_dir, "storm_analogs")
    )
