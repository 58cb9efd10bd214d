"""Storage jobs: batch ingest, partitioned writes, appends and read-back.

Jobs that write take a fresh folder under the session's shared checkpoint
directory (``spark.checkpoint.dir``), so a re-run never touches an earlier
run's files, and return the stored result read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripgrid.operators.enrich import enrich_trips
from tripgrid.schema import crs_of
from tripgrid.sources import tables
from tripgrid.sources.counts import append_and_count, group_counts
from tripgrid.sources.csv import bind_columns_by_name, file_lines
from tripgrid.sources.tripdata import read_table, trip_lines, valid_trips


def ingest_trip_files(
    spark: SparkSession, paths: str | list[str], table_path: str, table_name: str | None = None
) -> DataFrame:
    """Load dropped trip CSV files into the week-partitioned table.

    Creates the table if absent, reads every file with columns bound by its
    own header, enriches valid lines, quarantines invalid ones with their raw
    text and reason, and appends both in one pass (new week partitions are
    created on demand). Returns the stored trips read back.
    """
    tables.create_trips_table(spark, table_path, table_name)
    lines = bind_columns_by_name(spark, paths)
    stored = tables.stored_rows(lines, source=F.col("file_name"))
    tables.append_trips(stored, table_path, table_name)
    return tables.scan_trips(spark, table_path)


def latest_deliveries(files: DataFrame) -> DataFrame:
    """Of each file name only the latest delivery, by time and then id. Contents of files take no part in the comparison."""
    latest = files.groupBy("file_name").agg(F.max(F.struct("delivered_at", "delivery_id"))["delivery_id"].alias("delivery_id"))
    return files.join(latest.select("delivery_id"), "delivery_id", "leftsemi")


def rebuild_trips(files: DataFrame, table_path: str) -> DataFrame:
    """Store the trips of whole files (``delivery_id``, ``file_name``, ``content``) in a new table and read them back.

    Invalid lines go to the table's quarantine. ``file_outcomes`` tells what became of each file, and which columns a
    skipped one lacks.
    """
    lines = file_lines(files.select(F.col("delivery_id").alias("file_id"), "file_name", "content"))
    tables.write_weekly_partitions(tables.stored_rows(lines, source=F.col("file_name")), table_path)
    return tables.scan_trips(files.sparkSession, table_path)


def rebuild_trips_from_originals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole trip table anew, from the files as feeds sent them; a file sent again replaces that of its name."""
    files = latest_deliveries(read_table(spark, tables_dir, "raw_files"))
    return rebuild_trips(files, tables.shared_work_dir(spark) + "/trips")


def write_weekly_partitions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write valid trips to an empty week-partitioned folder; rows per stored partition."""
    path = tables.shared_work_dir(spark) + "/trips"
    tables.write_weekly_partitions(valid_trips(spark, tables_dir), path)
    return tables.partition_sizes(spark, path)


def append_trips_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create a table, append the valid trips twice; rows per week (doubled)."""
    path = tables.shared_work_dir(spark) + "/trips"
    tables.create_trips_table(spark, path)
    trips = valid_trips(spark, tables_dir)
    tables.append_trips(trips, path)
    tables.append_trips(trips, path)
    return tables.partition_sizes(spark, path)


def maintain_group_counts(spark: SparkSession, tables_dir: str, loads: int = 3) -> DataFrame:
    """Append the valid trips in several loads of whole files, counting each; the similar-trip groups counted by the end."""
    path = tables.shared_work_dir(spark)
    counts = group_counts(spark, f"{path}/counts")
    lines = trip_lines(spark, tables_dir)
    for load in range(loads):
        append_and_count(enrich_trips(lines.where(F.pmod("file_id", F.lit(loads)) == load)), f"{path}/trips", counts)
    cells = {"origin": "trunc_origin_coord", "destination": "trunc_destination_coord"}
    flat = [F.col(f"{cell}.{axis}").alias(f"{end}_{axis}") for end, cell in cells.items() for axis in ("lon", "lat")]
    return counts.read().select("week_year", "region", "trip_hour", *flat, F.col("trips_count").alias("trips"))


def scan_trips_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store every line (trips and quarantine) and read the trip table back."""
    path = tables.shared_work_dir(spark) + "/trips"
    tables.write_weekly_partitions(tables.stored_rows(trip_lines(spark, tables_dir)), path)
    return tables.scan_trips(spark, path)


def quarantine_rejected_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store every line and read back the quarantine beside the trip table."""
    path = tables.shared_work_dir(spark) + "/trips"
    tables.write_weekly_partitions(tables.stored_rows(trip_lines(spark, tables_dir)), path)
    return tables.read_quarantine(spark, path).select(
        "file_id", "line_no", "region", "origin_coord", "destination_coord", "datetime", "datasource", "reason"
    )


def tag_crs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write trips to a stored table and report the reference system found on its point columns."""
    path = tables.shared_work_dir(spark) + "/trips"
    tables.write_weekly_partitions(valid_trips(spark, tables_dir), path)
    return spark.createDataFrame(crs_of(spark.read.parquet(path)), "column_name string, srid int")


def load_named_table(spark: SparkSession, lines: DataFrame, path: str, name: str) -> DataFrame:
    """Create the named trip table if absent, append the lines to it and describe its columns as SQL users see them."""
    tables.create_trips_table(spark, path, name)
    tables.append_trips(tables.stored_rows(lines), path, name)
    return tables.describe_trips(spark, name)
