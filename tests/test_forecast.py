"""Daily forecasts per region: against a plain version, on steady patterns and without a look ahead."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from pyspark.sql import functions as F

from tripgrid.operators.forecast import WEEKS, forecast_region_days
from tripgrid.plans import reports

LAST = dt.date(2026, 3, 4)


def days_ago(n):
    return LAST - dt.timedelta(days=n)


def table(spark, counts):
    """Trips from a dict of (region, day) to their number."""
    rows = spark.createDataFrame([(r, d, n) for (r, d), n in counts.items()], "region string, day date, n int")
    return rows.select("region", F.explode(F.sequence(F.lit(1), "n")), F.col("day").cast("timestamp_ntz").alias("trip_datetime"))


def forecasts(trips):
    return {(r.region, r.day): (r.trips, r.forecast) for r in forecast_region_days(trips).collect()}


def plain(counts):
    """The same forecasts with loops over days."""
    last = max(day for region, day in counts if region is not None)
    wanted = {}
    for region in {region for region, _ in counts} - {None}:
        for ahead in range(-6, 8):
            day = last + dt.timedelta(days=ahead)
            learned_to = last - dt.timedelta(days=7 if ahead <= 0 else 0)
            first = min((d for r, d in counts if r == region and d <= learned_to), default=None)
            past = [learned_to - dt.timedelta(days=i) for i in range(7 * WEEKS)] if first else []
            past = [d for d in past if d >= first]
            same = [d for d in past if d.weekday() == day.weekday()] or past
            mean = sum(counts.get((region, d), 0) for d in same) / len(same) if same else 0.0
            wanted[region, day] = (counts.get((region, day), 0) if ahead <= 0 else None, mean)
    return wanted


def test_forecasts_equal_plain_version(spark):
    rng = random.Random(5)
    counts = Counter({(r, days_ago(rng.randrange(span))): rng.randrange(1, 9) for r, span in (("a", 90), ("b", 30), ("c", 12), (None, 9)) for _ in range(40)})
    counts |= {("a", LAST): 3, ("new", days_ago(2)): 4, ("gone", days_ago(80)): 5, ("", days_ago(9)): 2, (None, days_ago(-3)): 1}
    got, wanted = forecasts(table(spark, counts)), plain(counts)
    assert got.keys() == wanted.keys()
    for key, (trips, forecast) in wanted.items():
        assert got[key][0] == trips and abs(got[key][1] - forecast) < 1e-9, key


def test_steady_weeks_go_on(spark):
    week = [5, 0, 12, 7, 0, 1, 30]
    counts = {("r", days_ago(i)): week[i % 7] for i in range(56) if week[i % 7]}
    for (_, day), (_, forecast) in forecasts(table(spark, counts)).items():
        assert forecast == week[(LAST - day).days % 7]


def test_later_trips_do_not_change_forecasts_of_known_days(spark):
    counts = {("r", days_ago(i)): 1 + i % 5 for i in range(40)}
    other = {key: n if key[1] <= days_ago(7) else n + 20 for key, n in counts.items()}
    one, two = forecasts(table(spark, counts)), forecasts(table(spark, other))
    assert all(one[key][1] == two[key][1] for key in one if key[1] <= LAST)
    assert any(one[key][1] != two[key][1] for key in one if key[1] > LAST)


def test_no_trips(spark, data_dir):
    assert forecasts(table(spark, {("r", LAST): 1}).where("false")) == {}
    assert forecast_region_days(reports.enrich_trips(spark, f"{data_dir}/odd")).where("forecast is null or forecast < 0").count() == 0
