"""Region questions, tie rules, request checks and approximate reports."""

from __future__ import annotations

import datetime as dt
import re
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests import brute
from tests.conftest import duck_rows
from tripgrid.operators import approx, groups, regions, requests
from tripgrid.plans import reports
from tripgrid.plans.oracle import TRIP_LENGTH_BY_REGION_SQL
from tripgrid.schema import TRIP_SCHEMA
from tripgrid.sources import tripdata

T0 = dt.datetime(2026, 1, 14, 8, 0)


def trips(spark, rows):
    full = []
    for region, source, when in rows:
        full.append((region, (1.0, 2.0), (3.0, 4.0), when, source, (1, 2), (3, 4), when.hour, "02_2026"))
    return spark.createDataFrame(full, TRIP_SCHEMA)


def test_top_regions_ties_by_name_and_null_last(spark):
    df = trips(spark, [("b", "x", T0), ("a", "x", T0), (None, "x", T0), ("c", "x", T0), ("c", "x", T0)])
    got = [tuple(r) for r in regions.top_regions(df, 3).collect()]
    assert [(r[0], r[1], r[2]) for r in got] == [(1, "c", 2), (2, "a", 1), (3, "b", 1)]


def test_latest_source_greatest_wins_and_null_region_keeps_its_place(spark):
    later = T0 + dt.timedelta(hours=1)
    df = trips(
        spark,
        [(None, "x", T0)] * 5 + [("r", "a", later), ("r", "b", later), ("r", None, later), ("r", "z", T0)],
    )
    assert [tuple(r) for r in regions.latest_datasource_of_top_regions(df, 2).collect()] == [("r", "b")]
    assert [tuple(r) for r in regions.latest_datasource_of_top_regions(df, 1).collect()] == []
    per_region = regions.latest_datasource_per_region(df).collect()
    assert [tuple(r) for r in per_region] == [("r", later, "b")]


def test_latest_trips_keep_ties(spark):
    df = trips(spark, [("r", "a", T0), ("r", "b", T0), ("r", "c", T0 - dt.timedelta(days=1))])
    rows = regions.latest_trips_of_top_regions(df, 1).collect()
    assert sorted(r.datasource for r in rows) == ["a", "b"]
    assert {r.trips_count for r in rows} == {3}


def test_rounding_is_exact(spark):
    # 41 trips in 40 groups, 201 in 200, 399 in 200.
    cases = [(41, 40, 1.03, 1), (201, 200, 1.01, 1), (399, 200, 2.0, 2)]
    for n, g, avg, whole in cases:
        rows = []
        for i in range(n):
            k = i % g
            rows.append(("r", (0.0, 0.0), (float(k), 0.0), T0, "s", (0, 0), (k, 0), 8, "02_2026"))
        df = spark.createDataFrame(rows, TRIP_SCHEMA)
        got = groups.weekly_avg_by_region(df, "2026-01-14", "r").collect()[0]
        assert (got.weekly_avg, got.count_trips) == (avg, n)
        assert int(got.weekly_avg) == whole


def test_same_hour_on_two_days_is_one_group_and_direction_matters(spark):
    rows = [
        ("r", (0.0, 0.0), (1.0, 0.0), T0, "s", (0, 0), (1, 0), 8, "02_2026"),
        ("r", (0.0, 0.0), (1.0, 0.0), T0 + dt.timedelta(days=2), "s", (0, 0), (1, 0), 8, "02_2026"),
        ("r", (1.0, 0.0), (0.0, 0.0), T0, "s", (1, 0), (0, 0), 8, "02_2026"),
    ]
    df = spark.createDataFrame(rows, TRIP_SCHEMA)
    got = groups.weekly_avg_by_region(df, "2026-01-14", "r").collect()[0]
    assert (got.weekly_avg, got.count_trips) == (1.5, 3)


def test_bad_report_dates_raise(spark):
    df = trips(spark, [("r", "a", T0)])
    for bad in ["", "2026/01/14", "14-01-2026", "2026-13-01", "2026-02-30", " 2026-01-14"]:
        with pytest.raises(ValueError):
            groups.weekly_avg_by_region(df, bad, "r")


def _brute_reason(r):
    date, region, box = r.date, r.region, r.box
    if not date:
        return "missing_date", None
    if not region and not box:
        reason = "missing_area"
    else:
        reason = None
    m = re.fullmatch(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})", date)
    day = None
    if m:
        try:
            day = dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
        except ValueError:
            day = None
    week = day.strftime("%W_%Y") if day else None
    if reason:
        return reason, week
    if day is None:
        return "bad_date", None
    if box and brute.parse_rings(box) is None:
        return "bad_box", week
    return None, week


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_validate_area_requests_matches_brute_force(spark, data_dir, scale):
    req = tripdata.area_requests(spark, f"{data_dir}/{scale}")
    got = {r.request_id: (r.reason, r.week_year) for r in requests.validate_area_requests(req).collect()}
    want = {r.request_id: _brute_reason(r) for r in req.collect()}
    assert got == want


def test_approximate_reports_are_within_bounds(spark, data_dir):
    trips_df = tripdata.valid_trips(spark, f"{data_dir}/sf0.01")
    exact = {(r.region, r.week_year): (r.groups, r.count_trips)
             for r in groups.weekly_avg_all_region_weeks(trips_df).collect()}
    est = {(r.region, r.week_year): r for r in approx.approx_weekly_avg_all_region_weeks(trips_df).collect()}
    assert set(est) == set(exact)
    close = sum(1 for k, (g, n) in exact.items() if abs(est[k].groups_estimate - g) <= 0.05 * g)
    assert close >= 0.95 * len(exact)
    assert all(1 <= est[k].groups_estimate <= n for k, (g, n) in exact.items())

    weeks = {r.week_year: r.groups for r in groups.group_size_summary(groups.similar_trip_groups(trips_df)).collect()}
    west = {r.week_year: r.groups_estimate for r in approx.approx_distinct_groups_per_week(trips_df).collect()}
    assert set(west) == set(weeks)
    assert sum(1 for w, g in weeks.items() if abs(west[w] - g) <= 0.05 * g) >= 0.95 * len(weeks)

    counts = Counter(r.region for r in trips_df.where(F.col("region").isNotNull()).select("region").collect())
    n = sum(counts.values())
    heavy = {r.region: r.est_trips for r in approx.approx_top_regions(trips_df, phi=0.05).collect()}
    for region, c in counts.items():
        if c > 0.05 * n:
            assert region in heavy
        if c < 0.04 * n:
            assert region not in heavy
    for region, e in heavy.items():
        assert abs(e - counts[region]) <= 0.01 * n


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_trip_lengths_match_sql(spark, data_dir, scale):
    got = {r.region: tuple(r)[1:] for r in reports.trip_length_by_region(spark, f"{data_dir}/{scale}").collect()}
    want = {r[0]: r[1:] for r in duck_rows(f"{data_dir}/{scale}", TRIP_LENGTH_BY_REGION_SQL)}
    assert got.keys() == want.keys()
    for region, row in want.items():
        assert got[region] == pytest.approx(row, abs=1e-4)


def test_median_among_trips_of_one_kilometre(spark):
    lengths = {"even": [0.1001, 0.1002, 0.1009, 0.5], "odd": [0.2, 0.2, 0.2003, 0.2004, 7.0], "apart": [0.3, 41.0], None: [0.4]}
    degree = 111.195  # km of latitude
    rows = [(region, (5.0, 0.0), (5.0, km / degree), T0, "x", (5, 0), (5, 0), 8, "02_2026") for region, all_km in lengths.items() for km in all_km]
    got = {r.region: (r.trips, r.median_km) for r in regions.trip_length_by_region(spark.createDataFrame(rows, TRIP_SCHEMA)).collect()}
    assert got.keys() == lengths.keys()
    for region, all_km in lengths.items():
        assert got[region] == (len(all_km), pytest.approx(statistics.median(all_km), rel=1e-5))


def test_trip_lengths_read_the_trips_once(spark, data_dir):
    plan = reports.trip_length_by_region(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan()
    assert "trip_rows" not in plan.toString()  # only the counted lengths are left to read


def test_heavy_regions_read_the_trips_once(spark, data_dir):
    plan = approx.approx_top_regions(tripdata.valid_trips(spark, f"{data_dir}/sf0.001"))._jdf.queryExecution().executedPlan()
    assert "trip_rows" not in plan.toString()  # only the merged summary is left to read
