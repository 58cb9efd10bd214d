"""Weekly averages as they were known at an earlier time, when fewer files had been dropped.

The trips of an area only ever grow. Its answer at any time follows from two running sums over the times of its drops:
trips, and groups that were seen for the first time. Both are summed once for each area and drop time; requests are then
read off that timeline at the time each was made, so nothing is counted anew for a request.

A polygon has no timeline of its own, as the drops of all its cells would be copied for each polygon. Its requests are read
off the timelines of the flows between its cells instead, and then summed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripgrid.functions.stats import rounded_mean
from tripgrid.operators import requests as area_requests
from tripgrid.operators.groups import GROUP_KEY

# Drop time of trips whose file is unknown: they count only now.
UNKNOWN = "9999-12-31 00:00:00"


def _growth(counted: DataFrame, keys: list[str]) -> DataFrame:
    """New trips (n) and first-seen groups (g) for each key and drop time, from trips per key, group and drop time."""
    trips = counted.groupBy(*keys, "at").agg(F.sum("n").alias("n"))
    first = counted.groupBy(*keys, "_group").agg(F.min("at").alias("at")).groupBy(*keys, "at").agg(F.count(F.lit(1)).alias("g"))
    both = trips.withColumn("g", F.lit(0)).unionByName(first.withColumn("n", F.lit(0)))
    return both.groupBy(*keys, "at").agg(F.sum("n").alias("n"), F.sum("g").alias("g"))


def _then_and_now(asked: DataFrame, growth: DataFrame, keys: list[str]) -> DataFrame:
    """Running sums of the growth of each key at the times (``requested_at``) at which it is asked for, and those of all its drops.

    ``asked_by`` tells asks of one key and time apart and is never null.
    """
    asks = asked.select(*keys, F.col("requested_at").alias("at"), F.lit(0).alias("n"), F.lit(0).alias("g"), "asked_by")
    timeline = growth.withColumn("asked_by", F.lit(None).cast("long")).unionByName(asks)
    whole = Window.partitionBy(*keys)
    so_far = whole.orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)  # drops of that very moment count
    sums = [F.sum(c).over(w).alias(f"{c}_{name}") for w, name in ((so_far, "then"), (whole, "now")) for c in ("n", "g")]
    return timeline.select(*keys, "asked_by", F.col("at").alias("requested_at"), *sums).where("asked_by is not null")


def outdated_answers(requests: DataFrame, trips: DataFrame) -> DataFrame:
    """Parts of valid requests whose trip total has grown since the request was made, with both answers.

    ``trips`` are the table's trips with ``dropped_at``, the time their file arrived, null if that is unknown.
    Parts and averages are those of ``weekly_area_report``.
    """
    valid = area_requests.valid_requests(requests)
    times = requests.select("request_id", "requested_at")
    counted = (
        area_requests.trips_of_weeks(trips, valid)
        .groupBy("region", "week_year", F.struct(*GROUP_KEY).alias("_group"), F.coalesce("dropped_at", F.lit(UNKNOWN).cast("timestamp")).alias("at"))
        .agg(F.count(F.lit(1)).alias("n"))
        .checkpoint()
    )
    asked = valid.join(times, "request_id")

    keys = ["region", "week_year"]
    by_region = asked.where("region <> ''")
    wanted = counted.join(by_region.select(*keys).distinct(), keys, "leftsemi")
    regions = _then_and_now(by_region.withColumn("asked_by", F.col("request_id")), _growth(wanted, keys), keys)

    flow = ["week_year", "o_lon", "o_lat", "d_lon", "d_lat"]
    ends = {"o": "trunc_origin_coord", "d": "trunc_destination_coord"}
    cells = [F.col(f"_group.{c}.{axis}").alias(f"{end}_{axis}") for end, c in ends.items() for axis in ("lon", "lat")]
    flows = _growth(counted.select("week_year", *cells, "_group", "at", "n"), flow).checkpoint()
    by_box = asked.where("box <> ''")
    named = by_box.join(area_requests.named_areas(by_box), ["week_year", "box"])
    kept = area_requests.flows_in_areas(by_box, flows.select(*flow).distinct()).select("area_id", *flow)
    asks = kept.join(named.select("area_id", "requested_at").distinct(), "area_id").withColumnRenamed("area_id", "asked_by")
    sums = [F.sum(c).alias(c) for c in ("n_then", "g_then", "n_now", "g_now")]
    answered = _then_and_now(asks, flows, flow).groupBy(F.col("asked_by").alias("area_id"), "requested_at").agg(*sums)
    boxes = named.join(answered, ["area_id", "requested_at"])

    def answers(parts: DataFrame, kind: str) -> DataFrame:
        columns = ["request_id", F.lit(kind).alias("area_kind"), F.col(kind).alias("area"), "week_year"]
        for name in ("then", "now"):
            n, g = F.col(f"n_{name}"), F.col(f"g_{name}")
            columns += [F.coalesce(rounded_mean(n, g), F.lit(0.0)).alias(f"weekly_avg_{name}"), n.cast("long").alias(f"total_trips_{name}")]
        return parts.where("n_then < n_now").select(*columns)

    return answers(regions.withColumnRenamed("asked_by", "request_id"), "region").unionByName(answers(boxes, "box"))
