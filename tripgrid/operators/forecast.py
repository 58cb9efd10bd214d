"""Forecasts of trips per region and day from the same weekdays of recent weeks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Weeks that a forecast looks back. Few enough to follow a new pattern, enough to even out single days.
WEEKS = 6


def forecast_region_days(trips: DataFrame, weeks: int = WEEKS) -> DataFrame:
    """Per region, its trips and their forecast for the last seven known days and the seven days after.

    A forecast is the mean of the same weekdays in the last ``weeks`` weeks, days without trips included. Forecasts for
    known days learn only from earlier weeks, so they show how far those for the coming days can be trusted. A region's
    history begins with its first trip; a weekday that has not come since then gets the mean of all days. Regions
    without a history get 0, and null regions are left out.

    The table is reduced to one row a region and day before it is shuffled, and to one row a region after that.
    """
    daily = (
        trips.where(F.col("region").isNotNull())
        .groupBy("region", F.to_date("trip_datetime").alias("day"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    last = daily.agg(F.max("day")).scalar()
    ago = daily.withColumns({"last": last, "ago": F.date_diff(last, "day")})

    def sums(first: int, days: int) -> Column:
        """Trips by weekday, counted back from the last day, within some days up to ``first`` days before it."""
        recent = (F.col("ago") >= first) & (F.col("ago") < first + days)
        return F.array(*[F.coalesce(F.sum(F.when(recent & (F.col("ago") % 7 == d), F.col("trips"))), F.lit(0)) for d in range(7)])

    regions = ago.groupBy("region", "last").agg(
        sums(0, 7).alias("known"),
        *[
            F.struct(
                sums(first, 7 * weeks).alias("sums"),
                F.least(F.lit(7 * weeks), F.max(F.when(F.col("ago") >= first, F.col("ago"))) - first + 1).alias("days"),
            ).alias(name)
            for name, first in (("until_last_week", 7), ("until_today", 0))
        ],
    )
    ahead = regions.select("*", F.explode(F.sequence(F.lit(-6), F.lit(7))).alias("ahead"))
    weekday = F.pmod(-F.col("ahead"), F.lit(7))
    is_known = F.col("ahead") <= 0
    ahead = ahead.select("*", weekday.alias("weekday"), F.when(is_known, F.col("until_last_week")).otherwise(F.col("until_today")).alias("past"))
    # least() skips nulls, so a region without earlier trips has days, but no trips to share among them.
    same_days = F.floor((F.col("past.days") + 6 - F.col("weekday")) / 7)
    total = F.aggregate("past.sums", F.lit(0).cast("long"), lambda a, b: a + b)
    mean = F.when(same_days > 0, F.get("past.sums", F.col("weekday")) / same_days).otherwise(total / F.col("past.days"))
    return ahead.select(
        "region",
        F.date_add("last", F.col("ahead")).alias("day"),
        F.when(is_known, F.get("known", F.col("weekday"))).alias("trips"),
        mean.cast("double").alias("forecast"),
    )
