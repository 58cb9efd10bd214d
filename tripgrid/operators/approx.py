"""Approximate reports with bounded memory for very large weeks and regions.

* Distinct similar-trip groups are counted with HyperLogLog++
  (``approx_count_distinct``): each partition keeps a fixed-size sketch per
  key and sketches merge in the shuffle, so no group list is ever built.
* Heavy regions are found with mergeable Misra-Gries summaries: every
  partition reduces its regions to at most ``k`` counters in pandas, the
  summaries are summed per region across partitions (a normal distributed
  aggregation) and reduced again. Each estimate undercounts by at most
  N / (k + 1), with N the number of trips.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripgrid.operators.groups import GROUP_KEY
from tripgrid.sources.tables import checkpoint_base

# Relative standard deviation of the HyperLogLog++ sketches.
DISTINCT_RSD = 0.01


def approx_distinct_groups_per_week(trips: DataFrame) -> DataFrame:
    """Per week: an estimate of its distinct (hour, origin cell, destination cell)."""
    agg = trips.groupBy("week_year").agg(
        F.approx_count_distinct(F.struct(*GROUP_KEY), rsd=DISTINCT_RSD).alias("_est"),
    )
    return agg.select("week_year", F.greatest(F.col("_est"), F.lit(1)).cast("long").alias("groups_estimate"))


def approx_weekly_avg_all_region_weeks(trips: DataFrame) -> DataFrame:
    """Per (non-null region, week): exact trips, estimated groups and their ratio."""
    agg = (
        trips.where(F.col("region").isNotNull())
        .groupBy("region", "week_year")
        .agg(
            F.count(F.lit(1)).alias("count_trips"),
            F.approx_count_distinct(F.struct(*GROUP_KEY), rsd=DISTINCT_RSD).alias("_est"),
        )
    )
    est = F.least(F.greatest(F.col("_est"), F.lit(1)), F.col("count_trips")).cast("long")
    return agg.select(
        "region",
        "week_year",
        "count_trips",
        est.alias("groups_estimate"),
        (F.col("count_trips") / est).alias("weekly_avg"),
    )


def _misra_gries(counts: pd.Series, k: int) -> pd.Series:
    """Reduce counters to at most ``k`` by subtracting the (k+1)-th largest."""
    if len(counts) <= k:
        return counts
    cut = counts.nlargest(k + 1).iloc[-1]
    reduced = counts - cut
    return reduced[reduced > 0]


def _partition_summary(k: int):
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary, total = pd.Series(dtype="int64"), 0
        for batch in batches:
            counts = batch["region"].value_counts()
            total += len(batch)
            summary = _misra_gries(summary.add(counts, fill_value=0).astype("int64"), k)
        yield pd.DataFrame({"region": [None, *summary.index], "c": [total, *summary]})

    return summarise


def approx_top_regions(trips: DataFrame, phi: float = 0.05, epsilon: float = 0.01) -> DataFrame:
    """Regions with more than ``phi`` of all trips, with estimated counts.

    Every region above ``phi * N`` is reported, none below ``(phi - epsilon) * N``,
    and each estimate is within ``epsilon * N / 2`` of the true count.
    """
    k = int(math.ceil(2.0 / epsilon))
    regions = trips.where(F.col("region").isNotNull()).select("region")
    summaries = regions.mapInPandas(_partition_summary(k), "region string, c long")
    # One pass over the trips; what follows reads the merged summary, whose row without a region holds N.
    checkpoint_base(trips.sparkSession)
    merged = summaries.groupBy("region").agg(F.sum("c").alias("c")).checkpoint()
    total = merged.where(F.col("region").isNull()).select("c").scalar()
    counters = merged.where(F.col("region").isNotNull())
    # Merging the partition summaries: subtract the (k+1)-th largest counter, if there are so many.
    cut = counters.orderBy(F.col("c").desc()).offset(k).limit(1).select("c").scalar()
    estimated = counters.select("region", (F.col("c") - F.coalesce(cut, F.lit(0))).alias("est_trips"))
    return estimated.where(F.col("est_trips") >= (F.lit(phi) - F.lit(epsilon) / 2) * total)
