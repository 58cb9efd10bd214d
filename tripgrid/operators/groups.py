"""Similar-trip groups and the weekly average built on them.

A similar-trip group is the set of trips of one week that share hour of day,
origin cell and destination cell; the day is not in the key and direction
matters. The weekly average of an area is the mean group size: n trips in g
non-empty groups give floor((200 n + g) / (2 g)) / 100.

Every report is two aggregations: count trips per group key (partial
aggregation on the map side, so a hot group never travels as rows), then
count groups and sum their sizes per report key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripgrid.functions.polygon import Polygon, as_polygon
from tripgrid.functions.stats import rounded_mean
from tripgrid.operators.filters import filter_region, filter_week, near_polygon, polygon_keeps

GROUP_KEY = ["trip_hour", "trunc_origin_coord", "trunc_destination_coord"]


def similar_trip_groups(trips: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Trip count per (``by`` columns, week_year, hour, origin cell, destination cell).

    Rows with a ``trips_count`` stand for so many trips, so finer groups, such as stored ones, do instead of trips.
    """
    keys = [*(by or []), "week_year", *GROUP_KEY]
    size = F.sum("trips_count") if "trips_count" in trips.columns else F.count(F.lit(1))
    return trips.groupBy(*keys).agg(size.alias("trips_count"))


def group_size_summary(groups: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Per ``by`` key: groups (g), count_trips (n) and weekly_avg, rounded half up.

    Groups whose ``trips_count`` is null don't count.
    """
    by = by if by is not None else ["week_year"]
    agg = groups.groupBy(*by).agg(
        F.count("trips_count").alias("groups"),
        F.sum("trips_count").cast("long").alias("count_trips"),
    )
    return agg.select(*by, "groups", "count_trips", rounded_mean(F.col("count_trips"), F.col("groups")).alias("weekly_avg"))


def _groups_in_box(trips: DataFrame, box: str | Polygon) -> DataFrame:
    """Similar-trip groups near a polygon, ``trips_count`` null for those that it does not contain.

    Only the envelope is checked per trip. The edges are tested once per group; a filter there would be moved
    below the grouping, back to every trip.
    """
    polygon = as_polygon(box)
    groups = similar_trip_groups(trips.where(near_polygon(polygon)))
    return groups.withColumn("trips_count", F.when(polygon_keeps(polygon), F.col("trips_count")))


def weekly_avg_by_region(trips: DataFrame, date: str, region: str) -> DataFrame:
    """Mean similar-group size and total trips of one region in the week of ``date``; nulls without trips."""
    groups = similar_trip_groups(filter_region(filter_week(trips, date), region))
    return group_size_summary(groups, by=[]).select("weekly_avg", "count_trips")


def weekly_avg_by_box(trips: DataFrame, date: str, box: str | Polygon) -> DataFrame:
    """Mean similar-group size and total trips inside a polygon in the week of ``date``; nulls without trips."""
    return group_size_summary(_groups_in_box(filter_week(trips, date), box), by=[]).select("weekly_avg", "count_trips")


def weekly_avg_all_region_weeks(trips: DataFrame) -> DataFrame:
    """The weekly average and total for every (non-null region, week) at once."""
    groups = similar_trip_groups(trips.where(F.col("region").isNotNull()), by=["region"])
    return group_size_summary(groups, by=["region", "week_year"])


def weekly_avg_by_box_all_weeks(trips: DataFrame, box: str | Polygon) -> DataFrame:
    """The polygon weekly average and total for every week with a kept trip."""
    return group_size_summary(_groups_in_box(trips, box)).where(F.col("groups") > 0)


def od_matrix_by_week(trips: DataFrame) -> DataFrame:
    """Trips from each cell to each cell per week, all hours together."""
    return trips.groupBy(
        "week_year",
        F.col("trunc_origin_coord.lon").alias("origin_lon"),
        F.col("trunc_origin_coord.lat").alias("origin_lat"),
        F.col("trunc_destination_coord.lon").alias("destination_lon"),
        F.col("trunc_destination_coord.lat").alias("destination_lat"),
    ).agg(F.count(F.lit(1)).alias("trips"))


def cell_flow_balance(trips: DataFrame) -> DataFrame:
    """Trips that start and end in each cell per week and hour of the start, and arrivals minus departures."""
    ends = F.array(
        F.struct(F.col("trunc_origin_coord").alias("cell"), F.lit(1).alias("departs")),
        F.struct(F.col("trunc_destination_coord").alias("cell"), F.lit(0).alias("departs")),
    )
    sides = trips.select("week_year", "trip_hour", F.inline(ends))
    departures = F.sum("departs")
    return sides.groupBy("week_year", "trip_hour", F.col("cell.lon").alias("cell_lon"), F.col("cell.lat").alias("cell_lat")).agg(
        departures.alias("departures"),
        (F.count(F.lit(1)) - departures).alias("arrivals"),
        (F.count(F.lit(1)) - 2 * departures).alias("balance"),
    )


def busiest_similar_groups(groups: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` largest similar-trip groups of each week, ranked from 1.

    Ties go to the smaller hour, then origin and destination cell. The window
    runs over aggregated groups, never over trip rows.
    """
    flat = groups.select(
        "week_year",
        "trip_hour",
        F.col("trunc_origin_coord.lon").alias("origin_lon"),
        F.col("trunc_origin_coord.lat").alias("origin_lat"),
        F.col("trunc_destination_coord.lon").alias("destination_lon"),
        F.col("trunc_destination_coord.lat").alias("destination_lat"),
        "trips_count",
    )
    order = [
        F.col("trips_count").desc(),
        F.col("trip_hour").asc(),
        F.col("origin_lon").asc(),
        F.col("origin_lat").asc(),
        F.col("destination_lon").asc(),
        F.col("destination_lat").asc(),
    ]
    w = Window.partitionBy("week_year").orderBy(*order)
    ranked = flat.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(
        "week_year",
        F.col("rank").cast("int").alias("rank"),
        "trip_hour",
        "origin_lon",
        "origin_lat",
        "destination_lon",
        "destination_lat",
        "trips_count",
    )
