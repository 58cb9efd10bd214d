"""CSV binding, the week-partitioned table, appends, quarantine and streaming ingest."""

from __future__ import annotations

import os
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tripgrid.plans.storage import ingest_trip_files
from tripgrid.schema import POINT_COLUMNS, RAW_SCHEMA, TRIP_COLUMNS, crs_of
from tripgrid.sources import tables
from tripgrid.streaming import views

# Made-up trip files with differing header layouts and odd values.
FILES = {
    "a.csv": (
        "region,origin_coord,destination_coord,datetime,datasource",
        [
            "Varnholm,POINT (9.5 53.2),POINT (10.5 53.7),2026-01-14 08:10:00,cheap_mobile",
            " Varnholm,POINT (9.5 53.2),POINT (10.5 53.7),2026-01-14 08:10:00,NA",
            "Varnholm,POINT (9.5 53.2),POINT (10.5 53.7),2026-01-14 08:10:00,cheap_mobile",
            "Varnholm,POINT (9.5 53.2),POINT EMPTY,2026-01-14 08:10:00,cheap_mobile",
        ],
    ),
    "b.csv": (
        "datetime,destination_coord,vehicle_ref,origin_coord,region",
        [
            "2025-12-31 23:59:59,POINT (1 2),v1,POINT (3 4),Ostbrück",
            "2026-02-30 10:00:00,POINT (1 2),v2,POINT (3 4),Ostbrück",
            "2026-01-01 00:00:00,POINT (1 2),v3,POINT (3 4),",
        ],
    ),
    "c c é.csv": (
        "origin_coord,destination_coord,datetime,datasource",
        ["POINT (0.5 -0.5),point (1.5 2.5),2026-03-29 02:30:00,Cheap_Mobile"],
    ),
}


def write_files(root, files=FILES):
    paths = []
    for i, (name, (header, lines)) in enumerate(files.items()):
        folder = os.path.join(root, str(i))
        os.makedirs(folder, exist_ok=True)
        path = os.path.join(folder, name)
        with open(path, "w", encoding="utf-8") as f:
            f.write("\n".join([header, *lines]) + "\n")
        paths.append(path)
    return paths


def test_ingest_appends_and_quarantines(spark, tmp_path):
    write_files(str(tmp_path / "in"))
    table = str(tmp_path / "trips")
    first = ingest_trip_files(spark, f"{tmp_path}/in/*/*", table)
    assert first.columns == TRIP_COLUMNS
    assert first.count() == 6
    weeks = Counter(r.week_year for r in first.collect())
    assert weeks == Counter({"02_2026": 3, "52_2025": 1, "00_2026": 1, "12_2026": 1})
    ingest_trip_files(spark, f"{tmp_path}/in/*/*", table)
    assert tables.scan_trips(spark, table).count() == 12
    q = tables.read_quarantine(spark, table).collect()
    assert Counter(r.reason for r in q) == Counter({"bad_destination": 2, "bad_time": 2})


def test_named_table_shows_valid_trips_only(spark, tmp_path):
    write_files(str(tmp_path / "in"))
    table, name = str(tmp_path / "trips"), "named_trips.trips"
    for loads in (1, 2):
        ingest_trip_files(spark, f"{tmp_path}/in/*/*", table, name)
        assert spark.table(name).columns == TRIP_COLUMNS
        assert spark.table(name).count() == 6 * loads
    assert {r.partition for r in spark.sql(f"SHOW PARTITIONS {name}").collect()} == {
        "week_year=02_2026", "week_year=52_2025", "week_year=00_2026", "week_year=12_2026"
    }
    described = {r.column_name: (r.position, r.srid, r.filled_rows) for r in tables.describe_trips(spark, name).collect()}
    assert described["region"] == (1, None, 8) and described["trunc_origin_coord"] == (6, 4326, 12)
    assert dict(crs_of(tables.scan_trips(spark, table))) == dict.fromkeys(POINT_COLUMNS, 4326)
    spark.sql(f"DROP TABLE {name}")  # the files stay
    tables.create_trips_table(spark, table, name)
    assert spark.table(name).count() == 12


# Made-up contents of whole files: quoted line ends, CRLF, byte order mark, short and long records, odd headers.
ORIGINALS = {
    "quoted.csv": '\ufeffdatetime,"region",destination_coord,x y,origin_coord\r\n'
    '2026-01-14 08:10:00,"Nord\nStadt, ""Alt""",POINT (1 2),,POINT (3 4)\r\n\r\n'
    '2026-01-14 08:10:00,"a\x01,\\",POINT (1 2),"",POINT (3 4),more,"and\r\nmore"\r\n'
    '2026-01-14 08:10:00,"",POINT (1 2)',
    "no point.csv": "region,datetime,destination_coord\nA,2026-01-01 00:00:00,POINT (1 2)\nB,2026-01-01 00:00:00,POINT (1 2)",
    "header only.csv": "origin_coord,destination_coord,datetime,datasource",
    "empty.csv": "",
    "last.csv": 'origin_coord,destination_coord,datetime,datasource\n"POINT (1 2)","POINT (3 4)","2026-01-14 08:10:00","NA"\n'
    'POINT (1 2),POINT (3 4),"2026-01-14 08:10:00\n",s\n',
}
OUTCOMES = {
    "quoted.csv": ("loaded", None, 3, 2, 1),
    "no point.csv": ("missing_columns", "origin_coord", 2, 0, 2),
    "header only.csv": ("loaded", None, 0, 0, 0),
    "empty.csv": ("missing_columns", "origin_coord,destination_coord,datetime", 0, 0, 0),
    "last.csv": ("loaded", None, 2, 1, 1),
}
LOADED = Counter([("Nord\nStadt, \"Alt\"", None), ("a\x01,\\", None), (None, "NA")])


def write_originals(folder, names, start=1_700_000_000):
    for i, name in enumerate(names):
        path = folder / str(start + i) / name
        path.parent.mkdir(parents=True)
        path.write_bytes(ORIGINALS[name].encode())
        os.utime(path, (start + i, start + i))


def test_scan_prunes_to_one_week(spark, tmp_path):
    write_files(str(tmp_path / "in"))
    table = str(tmp_path / "trips")
    ingest_trip_files(spark, f"{tmp_path}/in/*/*", table)
    one_week = tables.scan_trips(spark, table).where(F.col("week_year") == "02_2026")
    plan = one_week._jdf.queryExecution().executedPlan().toString()
    filters = plan.split("PartitionFilters: [", 1)[1].split("]", 1)[0]
    assert "(week_year#" in filters and "= 02_2026)" in filters
    assert one_week.count() == 3


def test_batch_writer_refuses_stream_folder(spark, tmp_path):
    table = tmp_path / "trips"
    (table / "_spark_metadata").mkdir(parents=True)
    df = spark.createDataFrame([], "region string")
    with pytest.raises(ValueError, match="streaming writer"):
        tables.write_weekly_partitions(tables.to_stored(df), str(table))


def _stage(root, names, start=1_700_000_000_000):
    paths = write_files(root)
    for i, p in enumerate(paths):
        os.utime(p, ns=((start + i * 1000) * 1_000_000, (start + i * 1000) * 1_000_000))
    return paths


def test_running_region_totals(spark, tmp_path):
    inbox = tmp_path / "lines"
    inbox.mkdir()
    schema = "region string, origin_coord string, destination_coord string, datetime string, datasource string"
    batches = [
        [("A", "POINT (1 2)", "POINT (3 4)", "2026-01-01 10:00:00", "s")] * 2,
        [("A", "POINT (1 2)", "POINT (3 4)", "2026-01-02 10:00:00", "s"), (None, "POINT (1 2)", "POINT (3 4)", "2026-01-02 10:00:00", "s")],
    ]
    ckpt, out = str(tmp_path / "ckpt"), str(tmp_path / "out")
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(inbox / f"d{i}"))
        lines = views.read_line_stream(spark, f"{inbox}/*", spark.createDataFrame([], schema).schema)
        q = views.run_to_snapshots(views.stream_region_activity(lines), out, ckpt)
        q.awaitTermination()
        time.sleep(0.1)
    got = {r.region: (r.trips_count, str(r.latest_trip_date)) for r in views.latest_snapshot(spark, out).collect()}
    assert got == {"A": (3, "2026-01-02 10:00:00"), None: (1, "2026-01-02 10:00:00")}


def triggers(checkpoint) -> int:
    return len([name for name in os.listdir(f"{checkpoint}/commits") if name.isdigit()])


@pytest.mark.parametrize("view", ["stream_region_activity", "stream_weekly_totals"])
def test_waiting_line_files_share_a_trigger(spark, tmp_path, view):
    row = ("A", "POINT (1 2)", "POINT (3 4)", "2026-01-01 10:00:00", "s")
    lines = spark.createDataFrame([row] * 4, RAW_SCHEMA)
    lines.repartition(4).write.parquet(str(tmp_path / "lines"))
    stream = views.read_line_stream(spark, str(tmp_path / "lines"), RAW_SCHEMA)
    views.run_to_snapshots(getattr(views, view)(stream), str(tmp_path / "out"), str(tmp_path / "ckpt")).awaitTermination()
    assert triggers(tmp_path / "ckpt") == 1
    assert [r[1] for r in views.latest_snapshot(spark, str(tmp_path / "out")).collect()] == [4]
