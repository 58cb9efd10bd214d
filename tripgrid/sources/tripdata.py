"""Readers of the raw trip tables kept as Parquet in one folder.

``trip_rows`` holds one row per data line of a dropped trip file (already
bound to the five header names), ``trip_files`` one row per drop,
``area_requests`` the weekly-average requests and ``known_weeks`` the week
partitions that existed before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripgrid.operators.enrich import enrich_trips, enriched_with_keys

LINE_KEYS = ["file_id", "line_no"]


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def trip_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "trip_rows")


def trip_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "trip_files")


def area_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "area_requests")


def known_weeks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "known_weeks")


def valid_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid trip lines enriched to the nine table columns, repeats kept."""
    return enrich_trips(trip_lines(spark, tables_dir))


def valid_trips_with_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid enriched trips with their ``file_id`` and ``line_no``."""
    return enriched_with_keys(trip_lines(spark, tables_dir), LINE_KEYS)
