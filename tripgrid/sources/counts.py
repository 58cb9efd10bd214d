"""Counts of similar-trip groups kept beside the trip table, so that weekly averages need not read trips.

A row holds the trips of one region, week, hour, origin cell and destination cell. Every report of
``tripgrid.operators.groups`` and the request report take these rows in place of trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripgrid.operators.groups import GROUP_KEY, similar_trip_groups
from tripgrid.schema import TRIP_SCHEMA
from tripgrid.sources.tables import append_trips, checkpoint_base
from tripgrid.sources.weeks import WeekTable

_KEY = ["region", *GROUP_KEY]
COUNTS_SCHEMA = T.StructType([*[TRIP_SCHEMA[c] for c in _KEY], T.StructField("trips_count", T.LongType()), TRIP_SCHEMA["week_year"]])


def group_counts(spark: SparkSession, path: str) -> WeekTable:
    """The stored counts under ``path``, empty at first."""
    return WeekTable(spark, path, COUNTS_SCHEMA)


def count_trips(counts: WeekTable, trips: DataFrame, change: int | None = None) -> list[str]:
    """Add a batch of trips to the stored counts and return the weeks that have changed.

    Trips are reduced to counts before they meet the stored ones. ``change`` numbers the batch, for callers that may
    repeat one; by default it is a new one.
    """
    checkpoint_base(trips.sparkSession)
    change = counts.last_change() + 1 if change is None else change
    added = similar_trip_groups(trips, by=["region"]).checkpoint()
    weeks = [r.week_year for r in added.select("week_year").distinct().collect()]
    counts.replace(similar_trip_groups(counts.read(weeks, before=change).unionByName(added), by=["region"]), change)
    return weeks


def append_and_count(trips: DataFrame, table_path: str, counts: WeekTable, name: str | None = None) -> None:
    """Append a batch to the trip table and add it to the counts.

    If the job stops between the two, the counts lack the batch until ``recount`` is run.
    """
    append_trips(trips, table_path, name)
    count_trips(counts, trips)


def recount(counts: WeekTable, trips: DataFrame) -> list[str]:
    """Count those weeks of the trip table anew whose number of trips differs from the stored counts, and return them."""
    stored = counts.read().groupBy("week_year").agg(F.sum("trips_count").alias("counted"))
    sizes = trips.groupBy("week_year").agg(F.count(F.lit(1)).alias("trips"))
    differing = sizes.join(stored, "week_year", "left").where(~F.col("trips").eqNullSafe(F.col("counted")))
    weeks = [r.week_year for r in differing.collect()]
    if weeks:
        counts.replace(similar_trip_groups(trips.where(F.col("week_year").isin(weeks)), by=["region"]), counts.last_change() + 1)
    return weeks
