"""Region and data-source reports over enriched trips.

Region and source texts are compared exactly (binary order): case, spacing
and Unicode variants are separate values, and a null region is one value of
its own unless a report says otherwise.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripgrid.functions.points import great_circle_km
from tripgrid.schema import TRIP_COLUMNS
from tripgrid.sources.tables import checkpoint_base


def region_activity(trips: DataFrame) -> DataFrame:
    """Per region text: trips_count and latest_trip_date over all weeks."""
    return trips.groupBy("region").agg(
        F.count(F.lit(1)).alias("trips_count"),
        F.max("trip_datetime").alias("latest_trip_date"),
    )


def top_regions(trips: DataFrame, k: int = 2) -> DataFrame:
    """The ``k`` regions with most trips; ties by region (binary), null last.

    The sort is a bounded top-k over the per-region aggregate.
    """
    activity = region_activity(trips)
    top = activity.orderBy(F.col("trips_count").desc(), F.col("region").asc_nulls_last()).limit(k)
    w = Window.orderBy(F.col("trips_count").desc(), F.col("region").asc_nulls_last())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "region",
        "trips_count",
        "latest_trip_date",
    )


def latest_trips_of_top_regions(trips: DataFrame, k: int = 2) -> DataFrame:
    """Every trip of a top region at exactly that region's latest time, ties kept."""
    top = top_regions(trips, k).select(
        F.col("region").alias("_top_region"),
        F.col("latest_trip_date").alias("_latest"),
        "trips_count",
    )
    joined = trips.join(
        top,
        (F.col("region") == F.col("_top_region")) & (F.col("trip_datetime") == F.col("_latest")),
        "inner",
    )
    return joined.select(*TRIP_COLUMNS, "trips_count")


def latest_datasource_per_region(trips: DataFrame) -> DataFrame:
    """Per non-null region: latest trip time and the greatest source at that time.

    ``max(struct(time, source))`` finds both in one aggregation: the latest
    time wins, then the greatest non-null source (null sorts lowest).
    """
    agg = trips.where(F.col("region").isNotNull()).groupBy("region").agg(
        F.max(F.struct("trip_datetime", "datasource")).alias("_latest")
    )
    return agg.select(
        "region",
        F.col("_latest.trip_datetime").alias("latest_trip_date"),
        F.col("_latest.datasource").alias("datasource"),
    )


def latest_datasource_of_top_regions(trips: DataFrame, k: int = 2) -> DataFrame:
    """For the ``k`` busiest regions, the source of each one's latest trip.

    One scan: count and ``max(struct(time, source))`` per region, then the
    top-k. A null region may take a place; it then gives no row.
    """
    agg = trips.groupBy("region").agg(
        F.count(F.lit(1)).alias("trips_count"),
        F.max(F.struct("trip_datetime", "datasource")).alias("_latest"),
    )
    top = agg.orderBy(F.col("trips_count").desc(), F.col("region").asc_nulls_last()).limit(k)
    return top.where(F.col("region").isNotNull()).select("region", F.col("_latest.datasource").alias("datasource"))


def regions_for_datasource(trips: DataFrame, datasource: str = "cheap_mobile") -> DataFrame:
    """Distinct region texts among trips of exactly ``datasource``."""
    return trips.where(F.col("datasource") == F.lit(datasource)).select("region").distinct()


def regions_per_datasource(trips: DataFrame) -> DataFrame:
    """Per non-null source: distinct non-null regions and trip count."""
    return (
        trips.where(F.col("datasource").isNotNull())
        .groupBy("datasource")
        .agg(
            F.countDistinct("region").alias("regions"),
            F.count(F.lit(1)).alias("trips"),
        )
    )


def datasource_mix_by_region(trips: DataFrame) -> DataFrame:
    """Trips per (region, source) and their share of the region's trips."""
    pairs = trips.groupBy("region", "datasource").agg(F.count(F.lit(1)).alias("trips"))
    region_total = F.sum("trips").over(Window.partitionBy("region"))
    return pairs.select("region", "datasource", "trips", (F.col("trips") / region_total).alias("share"))


def region_week_totals(trips: DataFrame) -> DataFrame:
    """Trips per (region, week_year)."""
    return trips.groupBy("region", "week_year").agg(F.count(F.lit(1)).alias("trips"))


def hourly_profile_by_region(trips: DataFrame) -> DataFrame:
    """Trips per (region, hour of day) over all weeks."""
    return trips.groupBy("region", "trip_hour").agg(F.count(F.lit(1)).alias("trips"))


@F.pandas_udf(T.StringType())
def _plain_name(names: pd.Series) -> pd.Series:
    return names.map(lambda n: unicodedata.normalize("NFC", n.strip(" ")).lower())


def region_name_variants(trips: DataFrame) -> DataFrame:
    """Region texts that differ from another one only in case, outer spaces or Unicode form, with the commonest one.

    Reports match region names exactly, so they miss the trips of such variants. Python sees each text once.
    """
    texts = trips.where(F.col("region").isNotNull()).groupBy("region").agg(F.count(F.lit(1)).alias("trips"))
    same = Window.partitionBy(_plain_name(F.col("region")))
    return texts.select(
        "region",
        "trips",
        F.min(F.struct(-F.col("trips"), "region")).over(same)["region"].alias("main_region"),
        F.sum("trips").over(same).alias("name_trips"),
        F.count(F.lit(1)).over(same).alias("_texts"),
    ).where("_texts > 1").drop("_texts")


def silent_feed_days(trips: DataFrame) -> DataFrame:
    """Runs of days without a trip between the first and last day on which a source reported from a region."""
    pair = ["region", "datasource"]
    days = trips.dropna(subset=pair).select(*pair, F.to_date("trip_datetime").alias("day")).distinct()
    before = F.lag("day").over(Window.partitionBy(*pair).orderBy("day"))
    gaps = days.withColumn("before", before).withColumn("days", F.date_diff("day", "before") - 1).where("days > 0")
    return gaps.select(*pair, F.date_add("before", 1).alias("first_day"), F.date_sub("day", 1).alias("last_day"), "days")


def trip_length_by_region(trips: DataFrame) -> DataFrame:
    """Trips, mean and exact median great-circle length in km of each region, of trips with both ends on the globe.

    The median is found without gathering a region in one task: lengths are counted per whole kilometre first, and
    only the kilometres, and then the metres, that hold the middle are looked at closely. Trips are read once; their
    counted lengths are kept in the session's shared checkpoint folder.
    """
    ends = [F.col("origin_coord"), F.col("destination_coord")]
    on_globe = F.lit(True)
    for end in ends:
        on_globe = on_globe & (F.abs(end["lon"]) <= 180) & (F.abs(end["lat"]) <= 90)
    lengths = trips.where(on_globe).select("region", great_circle_km(*ends).alias("km"))
    checkpoint_base(trips.sparkSession)
    counted = lengths.groupBy("region", "km").agg(F.count(F.lit(1)).alias("n")).withColumn("whole", F.floor("km")).checkpoint()
    per_km = counted.groupBy("region", "whole").agg(F.sum("n").alias("n"), F.sum(F.col("km") * F.col("n")).alias("sum_km"))
    region = Window.partitionBy("region")
    placed = per_km.select(
        F.col("region").alias("_region"),
        F.col("whole").alias("_whole"),
        F.col("n").alias("_n"),
        (F.sum("n").over(region.orderBy("whole")) - F.col("n")).alias("shorter"),
        F.sum("n").over(region).alias("trips"),
        (F.sum("sum_km").over(region) / F.sum("n").over(region)).alias("mean_km"),
    ).withColumns({"low": F.expr("(trips + 1) div 2"), "high": F.expr("trips div 2 + 1")})
    middle = placed.where("shorter < high and shorter + _n >= low")
    same_region = F.col("region").eqNullSafe(F.col("_region"))
    close = counted.join(middle, same_region & (F.col("whole") == F.col("_whole"))).withColumn("metre", F.floor(F.col("km") * 1000))
    # One kilometre may hold most trips of a city, so its metres are counted in the same way.
    found = ["trips", "mean_km", "low", "high"]
    metres = close.groupBy("region", "whole", "metre", "shorter", *found).agg(F.sum("n").alias("_n"))
    upto = F.col("shorter") + F.sum("_n").over(Window.partitionBy("region", "whole").orderBy("metre"))
    placed = metres.select(F.col("region").alias("_region"), F.col("metre").alias("_metre"), (upto - F.col("_n")).alias("shorter"), "_n", *found)
    middle = placed.where("shorter < high and shorter + _n >= low")
    closest = close.select("region", "km", "n", "metre").join(middle, same_region & (F.col("metre") == F.col("_metre")))
    upto = F.col("shorter") + F.sum("n").over(Window.partitionBy("region", "metre").orderBy("km"))
    ranked = closest.withColumn("upto", upto)

    def at(rank: str) -> Column:
        return F.min(F.when(F.col("upto") >= F.col(rank), F.col("km")))

    return ranked.groupBy("region", "trips", "mean_km").agg(((at("low") + at("high")) / 2).alias("median_km"))
