"""Audits of file drops, repeated lines and week partitions.

The trip table keeps every copy of every line, so these reports show where
counts are inflated (repeated drops and lines), which feeds send broken lines,
which drops carry late trips and which week partitions each drop creates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripgrid.functions.stats import rounded_mean
from tripgrid.functions.time import micros_since_epoch_ntz
from tripgrid.operators.enrich import REASON, rejection_reason
from tripgrid.operators.groups import GROUP_KEY
from tripgrid.schema import RAW_COLUMNS

# A trip is late when it started more than this long before its drop.
LATE_AFTER_MICROS = 168 * 3600 * 1_000_000


def repeated_file_drops(files: DataFrame) -> DataFrame:
    """Drops whose exact file name was dropped before, with the first drop and rank.

    Drops are ordered by ``dropped_at``, ties by ``file_id``. The window runs
    over the drop list (one row per file), not over trip lines.
    """
    w = Window.partitionBy("file_name").orderBy("dropped_at", "file_id")
    ranked = files.select(
        "file_id",
        "file_name",
        F.first("file_id").over(w).alias("first_file_id"),
        F.row_number().over(w).cast("int").alias("drop_number"),
    )
    return ranked.where(F.col("drop_number") >= 2)


def reject_summary(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Rejected lines per (drop, reason) with the drop's name and line total.

    Lines are aggregated per drop before the join, so the join carries one row
    per (drop, reason) whatever the size of a drop.
    """
    checked = rejection_reason(lines)
    per_reason = (
        checked.groupBy("file_id")
        .agg(
            F.count(F.lit(1)).alias("total_lines"),
            F.count_if(F.col(REASON) == "bad_time").alias("bad_time"),
            F.count_if(F.col(REASON) == "bad_origin").alias("bad_origin"),
            F.count_if(F.col(REASON) == "bad_destination").alias("bad_destination"),
        )
    )
    unpivoted = per_reason.select(
        "file_id",
        "total_lines",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(r).alias(REASON), F.col(r).alias("rejected"))
                    for r in ("bad_time", "bad_origin", "bad_destination")
                ]
            )
        ).alias("r"),
    ).select("file_id", "total_lines", "r.reason", "r.rejected")
    return (
        unpivoted.where(F.col("rejected") > 0)
        .join(files.select("file_id", "file_name"), "file_id", "left")
        .select("file_id", REASON, "file_name", "rejected", "total_lines")
    )


def weeks_created_per_file(trips_with_file: DataFrame, files: DataFrame, known_weeks: DataFrame) -> DataFrame:
    """For each week not yet known, the first drop holding a valid trip of it.

    ``trips_with_file`` has ``file_id`` and ``week_year`` per valid trip. It is
    reduced to distinct (week, drop) pairs before joining the drop list.
    """
    pairs = trips_with_file.select("week_year", "file_id").distinct()
    with_drop = pairs.join(files.select("file_id", "file_name", "dropped_at"), "file_id", "inner")
    first = with_drop.groupBy("week_year").agg(
        F.min(F.struct("dropped_at", "file_id", "file_name")).alias("_first")
    )
    new = first.join(known_weeks.select("week_year"), "week_year", "left_anti")
    return new.select(
        "week_year",
        F.col("_first.file_id").alias("file_id"),
        F.col("_first.file_name").alias("file_name"),
        F.col("_first.dropped_at").alias("dropped_at"),
    )


def late_trip_rows(trips_with_file: DataFrame, files: DataFrame) -> DataFrame:
    """Drops carrying trips that started over 7 days before the drop.

    Trip times are zoneless and read as UTC; the drop time is a UTC instant.
    Both become microseconds since the epoch, so the session zone plays no
    part. The join is on drop id; AQE broadcasts the drop list when it is
    small and splits a heavy drop when it is not.
    """
    joined = trips_with_file.select("file_id", "trip_datetime", "week_year").join(
        files.select("file_id", "file_name", F.unix_micros("dropped_at").alias("_drop_us")),
        "file_id",
        "inner",
    )
    late = joined.where(F.col("_drop_us") - micros_since_epoch_ntz(F.col("trip_datetime")) > F.lit(LATE_AFTER_MICROS))
    return late.groupBy("file_id", "file_name").agg(
        F.count(F.lit(1)).alias("late_trips"),
        F.min("trip_datetime").alias("earliest_trip"),
        F.countDistinct("week_year").alias("weeks"),
    )


def repeated_trip_rows(lines: DataFrame) -> DataFrame:
    """Five-field line contents that occur on two or more lines, with drop counts."""
    return (
        lines.groupBy(*RAW_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"), F.countDistinct("file_id").alias("drops"))
        .where(F.col("copies") >= 2)
    )


def week_partition_sizes(trips: DataFrame) -> DataFrame:
    """Per week: trips, distinct non-null regions and share of all trips.

    The total is summed over the weeks' counts, one row per calendar week.
    """
    per_week = trips.groupBy("week_year").agg(
        F.count(F.lit(1)).alias("trips"),
        F.countDistinct("region").alias("regions"),
    )
    total = F.sum("trips").over(Window.partitionBy(F.lit(0)))
    return per_week.select("week_year", "trips", "regions", (F.col("trips") / total).alias("share"))


def new_weeks(trips: DataFrame, known_weeks: DataFrame) -> DataFrame:
    """Distinct week keys of a batch that the table does not have yet."""
    return trips.select("week_year").distinct().join(known_weeks.select("week_year"), "week_year", "left_anti")


def copied_drops(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Listed drops with lines, and whether an earlier drop has the same ones: ``file_id``, ``copied``.

    Drops are compared by the number of their lines and two sums of 64-bit hashes, which don't depend on order.
    """
    line = F.to_json(F.struct("line_no", *RAW_COLUMNS))
    prints = lines.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.xxhash64(line).cast("decimal(20,0)")).alias("print1"),
        F.sum(F.xxhash64(F.lit(1), line).cast("decimal(20,0)")).alias("print2"),
    )
    same = Window.partitionBy("lines", "print1", "print2").orderBy("dropped_at", "file_id")
    listed = prints.join(files.select("file_id", "dropped_at"), "file_id")
    return listed.select("file_id", (F.row_number().over(same) > 1).alias("copied"))


def weekly_avg_without_copied_drops(trips_with_file: DataFrame, copies: DataFrame) -> DataFrame:
    """Weekly average and trips of each region and week that copied drops inflate, with and without the copies."""
    marked = trips_with_file.where(F.col("region").isNotNull()).join(copies, "file_id")
    groups = marked.groupBy("region", "week_year", *GROUP_KEY).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(~F.col("copied")).alias("once")
    )
    totals = groups.groupBy("region", "week_year").agg(
        F.sum("n").alias("total_trips"),
        F.count(F.lit(1)).alias("g"),
        F.sum("once").alias("total_trips_once"),
        F.count_if(F.col("once") > 0).alias("g_once"),
    )
    return totals.where("total_trips > total_trips_once").select(
        "region",
        "week_year",
        "total_trips",
        rounded_mean(F.col("total_trips"), F.col("g")).alias("weekly_avg"),
        "total_trips_once",
        rounded_mean(F.col("total_trips_once"), F.col("g_once")).alias("weekly_avg_once"),
    )
