"""Odd but possible input: quoted and wide CSV files, line breaks after values, far-off boxes, trips without a region."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from tripgrid.functions.points import point_numbers
from tripgrid.functions.time import parse_request_date, parse_trip_time
from tripgrid.operators.enrich import enrich_trips
from tripgrid.operators.requests import weekly_area_report
from tripgrid.plans import reports
from tripgrid.sources import tripdata


def test_no_line_break_after_values(spark):
    rows = spark.createDataFrame([("2026-01-14 10:00:00", "POINT (1 2)", "2026-1-5")], "t string, p string, d string")
    broken = rows.select(*[F.concat(c, F.lit("\n")).alias(c) for c in rows.columns])
    for frame, valid in ((rows, True), (broken, False)):
        row = frame.select(parse_trip_time(F.col("t")), F.get(point_numbers(F.col("p")), F.lit(0)), parse_request_date(F.col("d"))).first()
        assert [v is not None for v in row] == [valid] * 3


def test_boxes_far_outside_all_cells_get_answers(spark):
    lines = spark.createDataFrame([("A", "2026-01-14 10:00:00", "POINT (1 2)", "POINT (1 2)", "s")], "region string, datetime string, origin_coord string, destination_coord string, datasource string")
    boxes = [f"({x} 0,{y} 0,{y} 5,{x} 5,{x} 0)" for x, y in (("0", "5"), ("3000000000", "3000000009"), ("-1e19", "1e19"))]
    boxes = [b.replace("1e19", "10000000000000000000") for b in boxes]
    requests = spark.createDataFrame([(i, "2026-01-14", None, b) for i, b in enumerate(boxes)], "request_id long, date string, region string, box string")
    requests = requests.withColumn("requested_at", F.current_timestamp())
    rows = {r.request_id: r for r in weekly_area_report(requests, enrich_trips(lines)).collect()}
    assert len(rows) == 3 and [rows[i].total_trips_area for i in range(3)] == [1, 0, 1]


def test_flow_balance_of_cells(spark, data_dir):
    folder = f"{data_dir}/odd"
    wanted = defaultdict(lambda: [0, 0])
    for t in reports.enrich_trips(spark, folder).select("week_year", "trip_hour", "trunc_origin_coord", "trunc_destination_coord").collect():
        wanted[(t[0], t[1], *t[2])][0] += 1
        wanted[(t[0], t[1], *t[3])][1] += 1
    found = {tuple(r[:4]): list(r[4:]) for r in reports.cell_flow_balance(spark, folder).collect()}
    assert found == {key: [out, back, back - out] for key, (out, back) in wanted.items()}


def test_every_request_is_answered_or_rejected(spark, data_dir):
    folder = f"{data_dir}/odd"
    rejects = {r.request_id: r for r in reports.weekly_area_report_rejects(spark, folder).collect()}
    answered = {r.request_id for r in reports.weekly_area_report(spark, folder).collect()}
    asked = {r.request_id: r for r in tripdata.area_requests(spark, folder).collect()}
    assert not answered & set(rejects) and answered | set(rejects) == set(asked)
    assert all((r.date, r.region, r.box) == (asked[i].date, asked[i].region, asked[i].box) and r.reason for i, r in rejects.items())
