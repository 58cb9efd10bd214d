"""Polygon containment rules, argument checks and the request report."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests import brute
from tripgrid.functions.polygon import cell_position_planar, edges_literal, parse_polygon
from tripgrid.operators import filters, groups, requests, spatial
from tripgrid.schema import TRIP_SCHEMA
from tripgrid.sources import tripdata
from tripgrid.sources.tables import scan_trips, write_weekly_partitions

SQUARE = "(0 0,10 0,10 10,0 10,0 0)"
SQUARE_WITH_HOLE = "(0 0,10 0,10 10,0 10,0 0),(2 2,4 2,4 4,2 4,2 2)"


def trip(o, d, region="R", when=dt.datetime(2018, 5, 28, 9, 0)):
    def cell(p):
        return (round_half_even(p[0]), round_half_even(p[1]))

    return (
        region,
        (float(o[0]), float(o[1])),
        (float(d[0]), float(d[1])),
        when,
        "src",
        cell(o),
        cell(d),
        when.hour,
        "22_2018",
    )


def round_half_even(x):
    return int(round(x))


def kept(spark, box, pairs):
    df = spark.createDataFrame([trip(o, d) for o, d in pairs], TRIP_SCHEMA)
    rows = filters.filter_polygon(df, box).collect()
    return Counter((tuple(r.origin_coord), tuple(r.destination_coord)) for r in rows)


def test_boundary_rule(spark):
    pairs = [((5, 5), (6, 6)), ((5, 5), (10, 5)), ((0, 5), (10, 5)), ((5, 5), (11, 5))]
    got = kept(spark, SQUARE, pairs)
    assert got == Counter({((5.0, 5.0), (6.0, 6.0)): 1, ((5.0, 5.0), (10.0, 5.0)): 1})


def test_cells_not_points(spark):
    got = kept(spark, SQUARE, [((5, 5), (10.4, 5)), ((9.6, 5), (9.7, 5))])
    assert got == Counter({((5.0, 5.0), (10.4, 5.0)): 1})


def test_hole(spark):
    got = kept(spark, SQUARE_WITH_HOLE, [((3, 3), (5, 5)), ((2, 3), (5, 5))])
    assert got == Counter({((2.0, 3.0), (5.0, 5.0)): 1})


def test_ring_direction_and_start_do_not_matter(spark):
    pairs = [((x, y), (x2, y2)) for x in range(-1, 12, 3) for y in range(-1, 12, 4) for x2, y2 in [(5, 5), (10, 3)]]
    reversed_square = "(0 0,0 10,10 10,10 0,0 0)"
    rotated = "(10 10,0 10,0 0,10 0,10 10)"
    base = kept(spark, SQUARE, pairs)
    assert kept(spark, reversed_square, pairs) == base
    assert kept(spark, rotated, pairs) == base


@pytest.mark.parametrize(
    "text",
    ["(0 0,10 0,10 10,0 10)", "(0 0,10 0,0 0)", "(a b,c d,e f,a b)", "POLYGON((0 0,1 0,1 1,0 0))", ""],
)
def test_bad_polygons_raise(text):
    with pytest.raises(ValueError):
        parse_polygon(text)


def test_concave_polygon_matches_brute_force(spark):
    box = "(0 0,8 0,8 8,4 3,0 8,0 0)"
    rings = brute.parse_rings(box)
    cells = [(x, y) for x in range(-1, 10) for y in range(-1, 10)]
    df = spark.createDataFrame([trip(c, c) for c in cells], TRIP_SCHEMA)
    got = {(r.lon, r.lat): r.position for r in spatial.classify_cells_in_polygon(df, box).collect()}
    names = {0: "outside", 1: "boundary", 2: "inside"}
    assert got == {c: names[brute.position(c[0], c[1], rings)] for c in cells}


def test_cells_on_fractional_slanted_edges_are_on_the_boundary(spark):
    box = "(0.7 0.9,1.3 1.1,1.9 4.3,-0.1 3.1,0.7 0.9)"
    rings = brute.parse_rings(box)
    cells = [(x, y) for x in range(-2, 4) for y in range(-1, 6)]
    df = spark.createDataFrame([trip(c, c) for c in cells], TRIP_SCHEMA)
    got = {(r.lon, r.lat): r.position for r in spatial.classify_cells_in_polygon(df, box).collect()}
    assert got[(1, 1)] == "boundary"
    assert got == {c: ("outside", "boundary", "inside")[brute.position(*c, rings)] for c in cells}


@pytest.mark.parametrize(
    "box, on_edge",
    [
        ("(999999.7 999998.9,1000000.3 1000001.1,1000004.9 1000002.3,999999.7 999998.9)", (1000000, 1000000)),
        ("(0.6666666666666667 0.3333333333333333,1.3333333333333333 1.6666666666666667,5 0.1,0.6666666666666667 0.3333333333333333)", (1, 1)),
        ("(-2000000000.5 -3,2000000000.5 3,0 9,-2000000000.5 -3)", (0, 0)),
        ("(0.9999999999999999 0,1 2,4 1,0.9999999999999999 0)", None),
    ],
)
def test_slanted_edges_are_exact_for_far_and_fine_vertices(spark, box, on_edge):
    rings = brute.parse_rings(box)
    x, y = on_edge or (1, 1)
    cells = [(x + i, y + j) for i in range(-3, 4) for j in range(-3, 4)]
    df = spark.createDataFrame([trip(c, c) for c in cells], TRIP_SCHEMA)
    got = {(r.lon, r.lat): r.position for r in spatial.classify_cells_in_polygon(df, box).collect()}
    assert got == {c: ("outside", "boundary", "inside")[brute.position(*c, rings)] for c in cells}
    assert on_edge is None or got[on_edge] == "boundary"


@pytest.mark.parametrize(
    "box",
    [
        "(0 0,10 0,10 10,0 10,0 0),(2 2,6 2,6 6,2 6,2 2),(4 4,8 4,8 8,4 8,4 4)",  # holes overlap
        "(0 0,6 0,6 6,0 6,0 0),(3 3,9 3,9 9,3 9,3 3)",  # a hole reaches out of the shell
        "(0 0,8 8,8 0,0 8,0 0),(1 3,7 3,7 5,1 5,1 3)",  # the shell crosses itself
    ],
)
def test_planar_positions_match_brute_force(spark, box):
    rings = brute.parse_rings(box)
    cells = [(x, y) for x in range(-1, 11) for y in range(-1, 11)]
    df = spark.createDataFrame(cells, "lon int, lat int")
    edges = edges_literal(parse_polygon(box))
    got = df.select("lon", "lat", cell_position_planar(F.col("lon"), F.col("lat"), edges)).collect()
    assert {(lon, lat): position for lon, lat, position in got} == {c: brute.planar_position(*c, rings) for c in cells}


def test_box_average_counts_contained_groups(spark):
    pairs = [((5, 5), (6, 6))] * 3 + [((5, 5), (10, 5)), ((0, 5), (10, 5)), ((5, 5), (11, 5))]
    df = spark.createDataFrame([trip(o, d) for o, d in pairs], TRIP_SCHEMA)
    assert [tuple(r) for r in groups.weekly_avg_by_box(df, "2018-05-28", SQUARE).collect()] == [(2.0, 4)]
    assert [tuple(r) for r in groups.weekly_avg_by_box_all_weeks(df, SQUARE).collect()] == [("22_2018", 2, 4, 2.0)]
    assert groups.weekly_avg_by_box_all_weeks(df, "(20 20,30 20,30 30,20 20)").collect() == []


def _request(spark, *boxes):
    rows = [(i, dt.datetime(2026, 1, 1), "2018-05-28", None, box) for i, box in enumerate(boxes)]
    return spark.createDataFrame(rows, "request_id long, requested_at timestamp, date string, region string, box string")


def test_report_answers_boxes_of_any_size(spark):
    far = "(-3e9 -1e19,3e9 -1e19,3e9 1e19,-3e9 1e19,-3e9 -1e19)"
    flat = "(-5 0.2,5 0.2,5 0.4,-5 0.4,-5 0.2)"
    df = spark.createDataFrame([trip((5, 5), (6, 6)), trip((-2e9, 2e9), (6, 6)), trip((0, 0), (1, 0))], TRIP_SCHEMA)
    rows = requests.weekly_area_report(_request(spark, far, flat, far, SQUARE), df).collect()
    assert {r.request_id: r.total_trips_area for r in rows} == {0: 3, 1: 0, 2: 3, 3: 1}


def test_report_reads_only_requested_weeks(spark, tmp_path):
    other = trip((5, 5), (6, 6))[:-1] + ("23_2018",)
    write_weekly_partitions(spark.createDataFrame([trip((5, 5), (6, 6)), other], TRIP_SCHEMA), str(tmp_path / "t"))
    asked = requests.valid_requests(_request(spark, SQUARE))
    read = requests.trips_of_weeks(scan_trips(spark, str(tmp_path / "t")), asked)
    plan = read._jdf.queryExecution().executedPlan().toString()
    assert "= 22_2018)" in plan.split("PartitionFilters: [", 1)[1].split("]", 1)[0]


def test_empty_week_gives_nulls(spark):
    df = spark.createDataFrame([trip((5, 5), (6, 6))], TRIP_SCHEMA)
    row = groups.weekly_avg_by_box(df, "2018-05-14", SQUARE).collect()
    assert [tuple(r) for r in row] == [(None, None)]


def _brute_report(spark, tables_dir):
    trips = tripdata.valid_trips(spark, tables_dir).select(
        "region", "week_year", "trip_hour",
        F.col("trunc_origin_coord.lon").alias("ox"), F.col("trunc_origin_coord.lat").alias("oy"),
        F.col("trunc_destination_coord.lon").alias("dx"), F.col("trunc_destination_coord.lat").alias("dy"),
    ).collect()
    checked = {r.request_id: r for r in requests.validate_area_requests(tripdata.area_requests(spark, tables_dir)).collect()}
    by_week = defaultdict(list)
    for t in trips:
        by_week[t.week_year].append(t)
    out = Counter()
    for r in tripdata.area_requests(spark, tables_dir).collect():
        c = checked[r.request_id]
        if c.reason is not None:
            continue
        week = by_week.get(c.week_year, [])
        parts = []
        if r.region:
            parts.append(("region", r.region, [t for t in week if t.region == r.region]))
        if r.box:
            rings = brute.parse_rings(r.box)
            pos = {}

            def p(x, y):
                if (x, y) not in pos:
                    pos[(x, y)] = brute.position(x, y, rings)
                return pos[(x, y)]

            parts.append(("box", r.box, [t for t in week if p(t.ox, t.oy) > 0 and p(t.ox, t.oy) + p(t.dx, t.dy) >= 3]))
        for kind, area, chosen in parts:
            g = len({(t.trip_hour, t.ox, t.oy, t.dx, t.dy) for t in chosen})
            n = len(chosen)
            avg = brute.rounded_mean(n, g) or 0.0
            out[(r.request_id, kind, area, c.week_year, avg, int(avg), n)] += 1
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_weekly_area_report_matches_brute_force(spark, data_dir, scale):
    tables_dir = f"{data_dir}/{scale}"
    got = Counter(
        tuple(r)
        for r in requests.weekly_area_report(
            tripdata.area_requests(spark, tables_dir), tripdata.valid_trips(spark, tables_dir)
        ).collect()
    )
    want = _brute_report(spark, tables_dir)
    assert got == want


def test_overlapping_holes_follow_planar_rules(spark):
    box = "(0 0,10 0,10 10,0 10,0 0),(2 2,6 2,6 6,2 6,2 2),(4 4,8 4,8 8,4 8,4 4)"
    when = dt.datetime(2026, 1, 14, 8, 0)
    rows = [
        ("r", (5.0, 5.0), (5.0, 5.0), when, "s", (5, 5), (5, 5), 8, "02_2026"),
        ("r", (1.0, 1.0), (9.0, 1.0), when, "s", (1, 1), (9, 1), 8, "02_2026"),
        ("r", (3.0, 3.0), (3.0, 3.0), when, "s", (3, 3), (3, 3), 8, "02_2026"),
    ]
    trips_df = spark.createDataFrame(rows, TRIP_SCHEMA)
    req = spark.createDataFrame(
        [(1, dt.datetime(2026, 1, 1), "2026-01-14", None, box)],
        "request_id long, requested_at timestamp, date string, region string, box string",
    )
    even_odd = requests.weekly_area_report(req, trips_df).collect()
    planar = requests.contain_invalid_polygons(req, trips_df).collect()
    # Even-odd: (5,5) lies in three rings, so it counts as inside; planar rules keep it out.
    assert [(r.total_trips_area, r.weekly_avg) for r in even_odd] == [(2, 1.0)]
    assert [(r.total_trips_area, r.weekly_avg) for r in planar] == [(1, 1.0)]
