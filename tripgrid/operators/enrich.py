"""The raw-to-table transform of trip lines, and the split of bad lines.

A few narrow projections parse the time and both points, derive hour, week
key and grid cells, and tag each line with the first reason it is invalid.
Each step is its own projection over named columns, so every regular
expression and cast runs once per row and the whole chain stays in one
whole-stage-codegen span. Batch and streaming ingest share it, so both load
exactly the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripgrid.functions import points, time
from tripgrid.schema import RAW_COLUMNS, TRIP_COLUMNS, conform_trips

# Reasons a trip line is rejected, in the order they are checked.
BAD_TIME = "bad_time"
BAD_ORIGIN = "bad_origin"
BAD_DESTINATION = "bad_destination"
REASON = "reason"

def _with_parts(raw: DataFrame) -> DataFrame:
    """Add the parsed time, the four parsed coordinates and the reason.

    The matches come out of a generator of one row. Catalyst moves filters below a projection, and with them a copy
    of each expression, but not below a generator; so each text is matched once per line.
    """
    matches = F.struct(
        time.parse_trip_time(F.col("datetime")).alias("_t"),
        points.point_numbers(F.col("origin_coord")).alias("_o"),
        points.point_numbers(F.col("destination_coord")).alias("_d"),
    )
    parts = raw.select("*", F.inline(F.array(matches))).select(
        "*",
        F.element_at("_o", 1).alias("_o_lon"),
        F.element_at("_o", -1).alias("_o_lat"),
        F.element_at("_d", 1).alias("_d_lon"),
        F.element_at("_d", -1).alias("_d_lat"),
    )
    reason = (
        F.when(F.col("_t").isNull(), F.lit(BAD_TIME))
        .when(~(points.fits_cell(F.col("_o_lon")) & points.fits_cell(F.col("_o_lat"))), F.lit(BAD_ORIGIN))
        .when(~(points.fits_cell(F.col("_d_lon")) & points.fits_cell(F.col("_d_lat"))), F.lit(BAD_DESTINATION))
    )
    return parts.select("*", reason.alias(REASON))


def _with_points(df: DataFrame) -> DataFrame:
    """Add the typed points (``_o_pt``, ``_d_pt``) and their rounded axes."""
    df = df.select(
        "*",
        points.point_of(F.col("_o_lon"), F.col("_o_lat")).alias("_o_pt"),
        points.point_of(F.col("_d_lon"), F.col("_d_lat")).alias("_d_pt"),
    )
    return df.select(
        "*",
        points.rounded_axis(F.col("_o_pt.lon")).alias("_o_rlon"),
        points.rounded_axis(F.col("_o_pt.lat")).alias("_o_rlat"),
        points.rounded_axis(F.col("_d_pt.lon")).alias("_d_rlon"),
        points.rounded_axis(F.col("_d_pt.lat")).alias("_d_rlat"),
    )


def _with_cells(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        points.cell_of(F.col("_o_rlon"), F.col("_o_rlat")).alias("_o_cell"),
        points.cell_of(F.col("_d_rlon"), F.col("_d_rlat")).alias("_d_cell"),
    )


def _checked(raw: DataFrame) -> DataFrame:
    return _with_cells(_with_points(_with_parts(raw)))


def parse_trip_time(df: DataFrame, source: str = "datetime") -> DataFrame:
    """Add ``trip_datetime``: the zoneless time of ``source`` text, else null."""
    return df.withColumn("trip_datetime", time.parse_trip_time(F.col(source)))


def with_trip_hour(df: DataFrame) -> DataFrame:
    """Add ``trip_hour``, the hour (0-23) of ``trip_datetime``."""
    return df.withColumn("trip_hour", time.trip_hour(F.col("trip_datetime")))


def with_week_year(df: DataFrame) -> DataFrame:
    """Add ``week_year``, the Monday-start ``WW_YYYY`` key of ``trip_datetime``."""
    return df.withColumn("week_year", time.week_year(F.col("trip_datetime")))


def parse_trip_points(df: DataFrame) -> DataFrame:
    """Replace both point text columns with typed ``struct<lon, lat>`` values."""
    parsed = _with_points(_with_parts(df))
    added = [c for c in parsed.columns if c not in df.columns]
    return parsed.withColumn("origin_coord", F.col("_o_pt")).withColumn("destination_coord", F.col("_d_pt")).drop(
        *added
    )


def snap_to_grid(df: DataFrame) -> DataFrame:
    """Add the whole-degree cells of both typed points (rounded, halves to even)."""
    staged = df.select(
        "*",
        points.rounded_axis(F.col("origin_coord.lon")).alias("_o_rlon"),
        points.rounded_axis(F.col("origin_coord.lat")).alias("_o_rlat"),
        points.rounded_axis(F.col("destination_coord.lon")).alias("_d_rlon"),
        points.rounded_axis(F.col("destination_coord.lat")).alias("_d_rlat"),
    )
    return staged.select(
        *df.columns,
        points.cell_of(F.col("_o_rlon"), F.col("_o_rlat")).alias("trunc_origin_coord"),
        points.cell_of(F.col("_d_rlon"), F.col("_d_rlat")).alias("trunc_destination_coord"),
    )


def rejection_reason(raw: DataFrame) -> DataFrame:
    """Raw lines, text unchanged, with ``reason``: null when valid, else the first failing check.

    Checks in order: bad_time (not an exact real ``yyyy-MM-dd HH:mm:ss``),
    bad_origin, bad_destination (not a finite two-number POINT, or a cell
    outside int range). A null region or source is not a reason.
    """
    return _with_parts(raw).select(*raw.columns, REASON)


def parse_lines(raw: DataFrame) -> DataFrame:
    """Every table column plus ``reason`` for each line; other input columns kept."""
    checked = _checked(raw)
    keep = [c for c in raw.columns if c not in RAW_COLUMNS]
    staged = checked.select(
        *keep,
        "region",
        F.col("_o_pt").alias("origin_coord"),
        F.col("_d_pt").alias("destination_coord"),
        F.col("_t").alias("trip_datetime"),
        "datasource",
        F.col("_o_cell").alias("trunc_origin_coord"),
        F.col("_d_cell").alias("trunc_destination_coord"),
        REASON,
    )
    return staged.select(
        *keep,
        "region",
        "origin_coord",
        "destination_coord",
        "trip_datetime",
        "datasource",
        "trunc_origin_coord",
        "trunc_destination_coord",
        time.trip_hour(F.col("trip_datetime")).alias("trip_hour"),
        time.week_year(F.col("trip_datetime")).alias("week_year"),
        REASON,
    )


def enrich_trips(raw: DataFrame) -> DataFrame:
    """Valid lines of a raw trip frame as rows of the nine table columns.

    Invalid lines give no row; repeats are kept. Absent ``region`` or
    ``datasource`` columns become typed nulls.
    """
    parsed = parse_lines(_with_raw_columns(raw))
    return conform_trips(parsed.where(F.col(REASON).isNull()))


def _with_raw_columns(raw: DataFrame) -> DataFrame:
    missing = [c for c in RAW_COLUMNS if c not in raw.columns]
    for c in missing:
        raw = raw.withColumn(c, F.lit(None).cast("string"))
    return raw


def split_invalid_trips(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw lines into (valid enriched trips, rejected lines with a reason).

    Rejected lines keep their raw text and every other input column (such as
    the file and line they came from), so they can be quarantined and chased.
    """
    raw = _with_raw_columns(raw)
    rejected = rejection_reason(raw).where(F.col(REASON).isNotNull())
    return enrich_trips(raw), rejected


def line_reasons(raw: DataFrame, keys: list[str]) -> DataFrame:
    """One row per line: its key columns and reason (null when valid)."""
    return rejection_reason(raw).select(*keys, REASON)


def enriched_with_keys(raw: DataFrame, keys: list[str]) -> DataFrame:
    """Valid enriched lines keeping ``keys`` columns beside the nine table columns."""
    parsed = parse_lines(_with_raw_columns(raw)).where(F.col(REASON).isNull())
    return parsed.select(*keys, *TRIP_COLUMNS)
