"""Answers as of an earlier time, against counting the trips of each request anew."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import types as T

from tests import brute
from tripgrid.operators import requests as area_requests
from tripgrid.operators.requests import weekly_area_report
from tripgrid.operators.revisions import outdated_answers
from tripgrid.schema import TRIP_SCHEMA

START = dt.datetime(2026, 1, 5)
BOXES = ["(0 0,3 0,3 3,0 3,0 0)", "(0 0,6 0,0 6,0 0)", "(90 80,91 80,91 81,90 80)"]


def made_up_trips(rng, n=600):
    """Trips of three regions (and none) in two weeks, in files dropped up to ten days later, some never logged."""
    drops = [START + dt.timedelta(hours=rng.randint(0, 500)) for _ in range(12)] + [None]
    for _ in range(n):
        at = START + dt.timedelta(days=rng.randint(0, 13), hours=rng.randint(0, 2))
        cells = [(rng.randint(0, 4), rng.randint(0, 4)) for _ in range(2)]
        points = [(float(x), float(y)) for x, y in cells]
        yield (rng.choice(["A", "B", "C", None]), *points, at, "s", *cells, at.hour, at.strftime("%W_%Y"), rng.choice(drops))


def test_answers_then_and_now(spark):
    rng = random.Random(4)
    rows = list(made_up_trips(rng))
    trips = spark.createDataFrame(rows, T.StructType([*TRIP_SCHEMA.fields, T.StructField("dropped_at", T.TimestampType())]))
    drops = sorted({r[-1] for r in rows if r[-1]})
    asked = []
    for i in range(60):
        when = rng.choice(drops) + dt.timedelta(seconds=rng.choice([-1, 0, 1]))
        date = (START + dt.timedelta(days=rng.randint(0, 20))).strftime("%Y-%m-%d")
        asked.append((i, when, rng.choice([date, "soon"]), rng.choice(["A", "B", "Z", "", None]), rng.choice([*BOXES, None])))
    requests = spark.createDataFrame(asked, "request_id long, requested_at timestamp, date string, region string, box string")

    def answer(kept):
        groups = {(r[7], r[5], r[6]) for r in kept}
        return (brute.rounded_mean(len(kept), len(groups)) or 0.0, len(kept))

    wanted = {}
    for i, when, date, region, box in asked:
        if date == "soon" or not (region or box):
            continue
        week = dt.datetime.strptime(date, "%Y-%m-%d").strftime("%W_%Y")
        parts = {"region": (region, lambda r, region=region: r[0] == region)} if region else {}
        if box:
            rings = brute.parse_rings(box)
            parts["box"] = (box, lambda r, rings=rings: brute.position(*r[5], rings) + brute.position(*r[6], rings) >= 3)
        for kind, (area, keeps) in parts.items():
            now = [r for r in rows if r[8] == week and keeps(r)]
            then = [r for r in now if r[-1] and r[-1] <= when]
            if len(now) != len(then):
                wanted[i, kind] = (area, week, *answer(then), *answer(now))
    found = {(r.request_id, r.area_kind): tuple(r)[2:] for r in outdated_answers(requests, trips).collect()}
    assert found == wanted and len({kind for _, kind in found}) == 2
    report = {(r.request_id, r.area_kind): (r.area, r.week_year, r.weekly_avg, r.total_trips_area) for r in weekly_area_report(requests, trips).collect()}
    assert all(report[key] == (*row[:2], *row[4:]) for key, row in found.items())
    assert outdated_answers(requests, trips.limit(0)).collect() == outdated_answers(requests.limit(0), trips).collect() == []


def test_polygons_meet_each_flow_once(spark, monkeypatch):
    """However many files a flow's trips came in, polygons are matched to it once."""
    met, match = [], area_requests.flows_in_areas

    def watched(asked, flows, *args):
        met.append(flows.count())
        return match(asked, flows, *args)

    monkeypatch.setattr(area_requests, "flows_in_areas", watched)
    day = dt.timedelta(days=1)
    rows = [("A", (1.0, 1.0), (2.0, 2.0), START, "s", (1, 1), (2, 2), 0, "01_2026", START + i * day) for i in range(20)]
    trips = spark.createDataFrame(rows, T.StructType([*TRIP_SCHEMA.fields, T.StructField("dropped_at", T.TimestampType())]))
    asked = [(i, START + i * day, "2026-01-05", None, BOXES[0]) for i in (4, 9, 19)]
    requests = spark.createDataFrame(asked, "request_id long, requested_at timestamp, date string, region string, box string")
    found = {r.request_id: (r.total_trips_then, r.total_trips_now) for r in outdated_answers(requests, trips).collect()}
    assert (found, met) == ({4: (5, 20), 9: (10, 20)}, [1])
