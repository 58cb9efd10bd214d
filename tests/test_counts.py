"""Stored counts of similar-trip groups, and the streams that keep weekly averages and rejects up to date."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import as_multiset
from tripgrid.operators import groups
from tripgrid.operators.enrich import enrich_trips
from tripgrid.operators.requests import weekly_area_report
from tripgrid.plans import storage
from tripgrid.sources import tables
from tripgrid.sources.counts import append_and_count, count_trips, group_counts, recount
from tripgrid.sources.tripdata import area_requests, trip_lines, valid_trips
from tripgrid.streaming import views

LINE = "region string, datetime string, origin_coord string, destination_coord string, datasource string"
BOX = "(0 0,10 0,10 10,0 10,0 0)"


def lines(spark, *rows):
    """Made-up lines of (region, day, longitude), all starting at ten o'clock."""
    full = [(region, f"{day} 10:00:00", f"POINT ({lon} 5)", "POINT (6 6)", "s") for region, day, lon in rows]
    return spark.createDataFrame(full, LINE)


DROPS = [
    [("A", "2026-01-14", 5), ("A", "2026-01-15", 5), (None, "2026-01-14", 5)],
    [("A", "2026-01-21", 5), ("B", "2026-01-21", 50)],
    [("A", "2026-01-13", 5), ("A", "2026-01-13", 7), (None, "2026-01-28", 5)],  # the first week once more, and a new one
]


def test_counts_of_several_loads_answer_as_the_trips_do(spark, data_dir):
    folder = f"{data_dir}/odd"
    counted = as_multiset(storage.maintain_group_counts(spark, folder).collect())
    cells = [F.col(f"{c}.{axis}") for c in ("trunc_origin_coord", "trunc_destination_coord") for axis in ("lon", "lat")]
    assert counted == as_multiset(
        valid_trips(spark, folder).groupBy("week_year", "region", "trip_hour", *cells).count().collect()
    )


def test_reports_take_counts_in_place_of_trips(spark, data_dir, tmp_path):
    folder = f"{data_dir}/sf0.001"
    trips, counts = valid_trips(spark, folder), group_counts(spark, str(tmp_path / "counts"))
    assert counts.read().count() == 0 and counts.weeks() == []
    count_trips(counts, trips)
    assert counts.weeks()[0].endswith("_2025") and counts.weeks()[-1].endswith("_2026")
    reports = [
        lambda rows: groups.weekly_avg_by_region(rows, "2026-01-14", "Varnholm"),
        lambda rows: groups.weekly_avg_by_box(rows, "2026-01-14", "(8 52,11 52,11 55,8 55,8 52)"),
        groups.weekly_avg_all_region_weeks,
        lambda rows: weekly_area_report(area_requests(spark, folder), rows),
    ]
    for report in reports:
        found = as_multiset(report(counts.read()).collect())
        assert found and found == as_multiset(report(trips).collect())


def test_a_load_rewrites_only_its_weeks(spark, tmp_path):
    counts = group_counts(spark, str(tmp_path / "counts"))
    changed = [count_trips(counts, enrich_trips(lines(spark, *drop))) for drop in DROPS]
    assert [sorted(weeks) for weeks in changed] == [["02_2026"], ["03_2026"], ["02_2026", "04_2026"]]
    stored = sorted(p.relative_to(tmp_path / "counts").parts for p in (tmp_path / "counts").glob("*/week_year=*"))
    assert [(int(change[7:19]), week[10:]) for change, week in stored] == [(1, "02_2026"), (2, "03_2026"), (3, "02_2026"), (3, "04_2026")]
    assert len(counts.superseded()) == 1
    count_trips(counts, enrich_trips(lines(spark, *DROPS[0])))
    assert len(list((tmp_path / "counts").glob("*/week_year=02_2026"))) == 2  # the oldest is gone
    assert counts.read(["02_2026"]).agg(F.sum("trips_count")).scalar() is not None
    assert {r[0]: r[1] for r in counts.read().groupBy("week_year").agg(F.sum("trips_count")).collect()} == {"02_2026": 8, "03_2026": 2, "04_2026": 1}


def test_a_change_counts_once_and_only_when_complete(spark, tmp_path):
    counts = group_counts(spark, str(tmp_path / "counts"))
    first, second = (enrich_trips(lines(spark, *drop)) for drop in DROPS[:2])
    count_trips(counts, first, 1)
    count_trips(counts, second, 2)
    count_trips(counts, second, 2)  # as after a restart
    assert counts.read().agg(F.sum("trips_count")).first()[0] == 5
    count_trips(counts, first, 3)
    (newest,) = (tmp_path / "counts").glob("change=000000000003.*")
    os.remove(newest / "_SUCCESS")  # as if the job had stopped before its end
    assert counts.read().agg(F.sum("trips_count")).first()[0] == 5
    with pytest.raises(ValueError, match="another stream"):
        count_trips(counts, first, 1)


def test_recount_mends_weeks_that_a_stopped_load_left_uncounted(spark, tmp_path):
    counts, path = group_counts(spark, str(tmp_path / "counts")), str(tmp_path / "trips")
    for drop in DROPS[:2]:
        append_and_count(enrich_trips(lines(spark, *drop)), path, counts)
    tables.append_trips(enrich_trips(lines(spark, *DROPS[2])), path)  # the job stopped here
    trips = tables.scan_trips(spark, path)
    assert sorted(recount(counts, trips)) == ["02_2026", "04_2026"] and recount(counts, trips) == []
    wanted = groups.similar_trip_groups(trips, by=["region"]).select(*counts.schema.names)
    assert as_multiset(counts.read().collect()) == as_multiset(wanted.collect())


def _drop(spark, folder, i):
    lines(spark, *DROPS[i]).coalesce(1).write.parquet(f"{folder}/{i}")


def test_streamed_averages_equal_those_of_all_trips_after_a_restart(spark, tmp_path):
    inbox, checkpoint = str(tmp_path / "inbox"), str(tmp_path / "checkpoint")
    for waiting, current in (([0], {"A"}), ([1], {"A", "B"}), ([2], set())):
        for i in waiting:
            _drop(spark, inbox, i)
        counts, averages = group_counts(spark, str(tmp_path / "counts")), views.averages_table(spark, str(tmp_path / "averages"))
        stream = views.read_line_stream(spark, f"{inbox}/*", lines(spark, *DROPS[0]).schema)
        views.run_weekly_averages(stream, counts, averages, checkpoint).awaitTermination()
        assert {r.region for r in views.current_week_averages(counts, averages).collect()} == current
    every = enrich_trips(lines(spark, *[row for drop in DROPS for row in drop]))
    found = as_multiset(averages.read().collect())
    assert found == as_multiset(groups.weekly_avg_all_region_weeks(every).collect())
    assert found == as_multiset([("A", "02_2026", 2, 4, 2.0), ("A", "03_2026", 1, 1, 1.0), ("B", "03_2026", 1, 1, 1.0)])
    assert len(list((tmp_path / "averages").glob("*/week_year=03_2026"))) == 1


def test_streamed_totals_per_week(spark, tmp_path):
    for i in range(len(DROPS)):
        _drop(spark, str(tmp_path / "inbox"), i)
    stream = views.read_line_stream(spark, f"{tmp_path}/inbox/*", lines(spark, *DROPS[0]).schema)
    views.run_to_snapshots(views.stream_weekly_totals(stream), str(tmp_path / "out"), str(tmp_path / "ckpt")).awaitTermination()
    assert as_multiset(views.latest_snapshot(spark, str(tmp_path / "out")).collect()) == as_multiset([("02_2026", 5), ("03_2026", 2), ("04_2026", 1)])
