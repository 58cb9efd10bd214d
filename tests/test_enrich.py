"""Trip line parsing: times, points, cells, week keys and rejection reasons."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tripgrid.functions import points, time
from tripgrid.operators import enrich
from tripgrid.operators.filters import filter_datasource
from tripgrid.operators.spatial import export_geojson
from tripgrid.schema import TRIP_COLUMNS, TRIP_SCHEMA, conform_trips


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v")).alias("out")).collect()]


def test_week_keys_across_new_year(spark):
    days = ["2018-05-27", "2018-05-28", "2018-12-31", "2019-01-01", "2019-01-07", "2023-01-01", "2024-12-30",
            "2025-12-31", "2026-01-01", "2026-01-05"]
    got = one_col(spark, days, lambda c: time.week_year(c.cast("date")))
    assert got == ["21_2018", "22_2018", "53_2018", "00_2019", "01_2019", "00_2023", "53_2024",
                   "52_2025", "00_2026", "01_2026"]


def test_week_key_matches_python_strftime_over_many_days(spark):
    start = dt.date(1995, 1, 1)
    days = [start + dt.timedelta(days=i) for i in range(0, 365 * 12)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = [r[0] for r in df.select(time.week_year(F.col("d"))).collect()]
    assert got == [d.strftime("%W_%Y") for d in days]


def test_trip_time_shapes(spark):
    texts = ["2026-03-29 02:30:00", "2026-02-30 00:00:00", "2026-01-01 25:00:00", "2025-11-04T08:15:00",
             "2025-11-04", " 2025-11-04 08:15:00", "2025-11-04 08:15:00.250", "2025-11-04 08:15:00 +01:00",
             "NA", None, "04/11/2025 08:15"]
    got = one_col(spark, texts, time.parse_trip_time)
    assert got[0] == dt.datetime(2026, 3, 29, 2, 30)
    assert got[1:] == [None] * (len(texts) - 1)


def test_time_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Europe/Vienna")
    try:
        got = one_col(spark, ["2018-03-25 02:30:00"], lambda c: time.trip_hour(time.parse_trip_time(c)))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [2]


def test_cells_round_half_to_even(spark):
    xs = [7.67, 0.5, 1.5, 14.5, -0.4, -78.5, 2.5, -2.5]
    got = one_col(spark, xs, lambda c: points.rounded_axis(c).cast("int"), "double")
    assert got == [8, 0, 2, 14, 0, -78, 2, -2]


@pytest.mark.parametrize(
    "text,expected",
    [
        ("POINT (1.5 2.5)", (1.5, 2.5)),
        ("point (1 2)", (1.0, 2.0)),
        ("POINT(1 2)", (1.0, 2.0)),
        ("POINT (-1e2 +2.5E-1)", (-100.0, 0.25)),
        ("POINT (12,5 48,1)", None),
        ("POINT (1)", None),
        ("POINT (1 2 3)", None),
        ("POINT (NaN 1)", None),
        ("POINT (inf 3)", None),
        ("POINT EMPTY", None),
        ("LINESTRING (1 2, 3 4)", None),
        ("POINT (1e400 1)", None),
        (" POINT (1 2)", None),
        (None, None),
    ],
)
def test_point_text(spark, text, expected):
    got = one_col(spark, [text], points.parse_point)[0]
    assert (tuple(got) if got is not None else None) == expected


def test_reasons_in_order(spark):
    # Made-up lines, each broken in a different way.
    rows = [
        (1, "A", "POINT (1 2)", "POINT (3 4)", "2026-01-01 10:00:00", "s"),
        (2, "A", "POINT (1 2)", "POINT (3 4)", "2026-02-30 10:00:00", "s"),
        (3, "A", "POINT (1e12 2)", "POINT EMPTY", "2026-01-01 10:00:00", "s"),
        (4, "A", "POINT (1 2)", "POINT (3)", "2026-01-01 10:00:00", "s"),
        (5, None, "POINT (1 2)", "POINT (3 4)", "2026-01-01 10:00:00", None),
        (6, "A", None, None, None, "s"),
    ]
    df = spark.createDataFrame(rows, "line_no long, region string, origin_coord string, destination_coord string, "
                                     "datetime string, datasource string")
    got = dict(enrich.line_reasons(df, ["line_no"]).collect())
    assert got == {1: None, 2: "bad_time", 3: "bad_origin", 4: "bad_destination", 5: None, 6: "bad_time"}
    trips = enrich.enrich_trips(df)
    assert trips.columns == TRIP_COLUMNS
    assert trips.count() == 2


def test_repeats_are_kept(spark):
    row = ("A", "POINT (1 2)", "POINT (3 4)", "2026-01-01 10:00:00", "s")
    df = spark.createDataFrame([row, row, row], "region string, origin_coord string, destination_coord string, "
                                                "datetime string, datasource string")
    assert enrich.enrich_trips(df).count() == 3


def test_conform_renames_fills_and_drops(spark):
    line = spark.createDataFrame([("x", "2026-01-14 10:00:00", "A", 5)], "vehicle_ref string, datetime string, region string, trip_hour int")
    conformed = conform_trips(line.withColumn("datetime", F.col("datetime").cast("timestamp_ntz")))
    assert [(f.name, f.dataType) for f in conformed.schema] == [(f.name, f.dataType) for f in TRIP_SCHEMA]
    row = conformed.first()
    assert (row.region, row.trip_datetime, row.trip_hour) == ("A", dt.datetime(2026, 1, 14, 10), 5)
    assert all(row[c] is None for c in TRIP_COLUMNS if c not in ("region", "trip_datetime", "trip_hour"))


def test_datasource_filter_is_exact_and_points_become_geojson(spark):
    rows = [("cheap_mobile", (1.5, -2.0)), ("Cheap_Mobile", (0.0, 0.0)), ("cheap_mobile ", (0.0, 0.0)), (None, (0.0, 0.0))]
    kept = filter_datasource(spark.createDataFrame(rows, "datasource string, origin_coord struct<lon: double, lat: double>"), "cheap_mobile")
    (text,) = [r[0] for r in export_geojson(kept, "origin_coord").collect()]
    assert json.loads(text) == {"type": "Point", "coordinates": [1.5, -2.0]}
