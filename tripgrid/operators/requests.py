"""Batch answers to weekly-average requests for a region, a polygon or both.

Each request names a date and a region, a polygon or both. Requests are
checked first, without reading any trip, and each bad one gets the first
reason it fails. Valid requests are answered together as joins, not one job
per request:

* region part: trips of requested (region, week) pairs are grouped once and
  joined to the requests on (region, week);
* box part: equal polygons of a week are answered once. The distinct cells of
  each requested week are matched to the polygons by latitude and tested against
  the edges that reach it; then the trips between cells that pass are summed.

Only the weeks some valid request asks for are read, so on the stored table
the scan is pruned to those partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripgrid.functions import polygon as poly
from tripgrid.functions.stats import rounded_mean
from tripgrid.functions.time import parse_request_date, week_year
from tripgrid.operators.groups import similar_trip_groups
from tripgrid.sources.tables import checkpoint_base

MISSING_DATE = "missing_date"
MISSING_AREA = "missing_area"
BAD_DATE = "bad_date"
BAD_BOX = "bad_box"

# Most degrees of longitude whose cells are tested together.
STRIP = 1024


def _empty(c: Column) -> Column:
    return c.isNull() | (c == F.lit(""))


def _checked(requests: DataFrame) -> DataFrame:
    """Requests with ``reason``, null when valid, and the ``week_year`` of their date."""
    parsed = parse_request_date(F.col("date"))
    reason = (
        F.when(_empty(F.col("date")), F.lit(MISSING_DATE))
        .when(_empty(F.col("region")) & _empty(F.col("box")), F.lit(MISSING_AREA))
        .when(parsed.isNull(), F.lit(BAD_DATE))
        .when(~_empty(F.col("box")) & ~poly.polygon_is_valid(F.col("box")), F.lit(BAD_BOX))
    )
    return requests.select(
        "request_id",
        "date",
        "region",
        "box",
        reason.alias("reason"),
        F.when(parsed.isNotNull(), week_year(parsed)).alias("week_year"),
    )


def validate_area_requests(requests: DataFrame) -> DataFrame:
    """Per request: ``reason`` (null when valid) and the date's ``week_year``.

    Reasons, first failing wins: missing_date, missing_area, bad_date, bad_box.
    An unknown region is valid.
    """
    return _checked(requests).select("request_id", "reason", "week_year")


def rejected_requests(requests: DataFrame) -> DataFrame:
    """Invalid requests as they came, with the first reason each one fails."""
    return _checked(requests).where(F.col("reason").isNotNull()).drop("week_year")


def valid_requests(requests: DataFrame) -> DataFrame:
    """Valid requests with their week, checked once and kept in the session's shared checkpoint folder."""
    checkpoint_base(requests.sparkSession)
    return _checked(requests).where(F.col("reason").isNull()).drop("date", "reason").checkpoint()


def trips_of_weeks(trips: DataFrame, valid: DataFrame) -> DataFrame:
    """Trips of the requested weeks. Their keys, at most one per calendar week, prune the stored partitions."""
    return trips.where(F.col("week_year").isin([r.week_year for r in valid.select("week_year").distinct().collect()]))


def _summary_columns(n: Column, g: Column) -> list[Column]:
    avg = F.coalesce(rounded_mean(n, g), F.lit(0.0))
    return [
        avg.alias("weekly_avg"),
        F.floor(avg).cast("long").alias("avg_trips_area"),
        F.coalesce(n, F.lit(0)).cast("long").alias("total_trips_area"),
    ]


def _region_part(valid: DataFrame, trips: DataFrame) -> DataFrame:
    asked = valid.where(~_empty(F.col("region"))).select("request_id", "region", "week_year")
    pairs = asked.select("region", "week_year").distinct()
    wanted = trips.join(pairs, ["region", "week_year"], "left_semi")
    groups = similar_trip_groups(wanted, by=["region"])
    per_pair = groups.groupBy("region", "week_year").agg(
        F.count(F.lit(1)).alias("g"), F.sum("trips_count").alias("n")
    )
    answered = asked.join(per_pair, ["region", "week_year"], "left")
    return answered.select(
        "request_id",
        F.lit("region").alias("area_kind"),
        F.col("region").alias("area"),
        "week_year",
        *_summary_columns(F.col("n"), F.col("g")),
    )


def _in_cell_range(degrees: Column) -> Column:
    """Cut a coordinate to the range of cell numbers, which no cast to a whole number can overflow."""
    return F.greatest(F.least(degrees, F.lit(2.0**31 - 1)), F.lit(-(2.0**31)))


def named_areas(asked: DataFrame) -> DataFrame:
    """Each distinct (week, box) once, with ``area_id``, the smallest request for it."""
    return asked.groupBy("week_year", "box").agg(F.min("request_id").alias("area_id"))


def _areas(asked: DataFrame) -> DataFrame:
    """The distinct areas with the tiles of latitudes that each covers.

    A tile spans 2^level degrees, the level being the least at which the polygon's height fits in one tile, so any
    polygon touches one or two tiles, however tall it is.
    """
    parsed = named_areas(asked).withColumn("edges", poly.edges_from_text(F.col("box")))
    spanned = parsed.withColumn("env", poly.envelope_from_edges(F.col("edges"))).select(
        "week_year",
        "area_id",
        "edges",
        "env",
        F.ceil(_in_cell_range(F.col("env.ymin"))).cast("long").alias("south"),
        F.floor(_in_cell_range(F.col("env.ymax"))).cast("long").alias("north"),
    )
    levelled = spanned.where("south <= north").withColumn("level", F.ceil(F.log2(F.col("north") - F.col("south") + 1)).cast("int"))
    tiles = F.array_distinct(F.array(_tile(F.col("south"), F.col("level")), _tile(F.col("north"), F.col("level"))))
    return levelled.withColumn("tile", F.explode(tiles))


def _tile(lat: Column, level: Column) -> Column:
    return F.floor(lat / F.pow(F.lit(2.0), level)).cast("long")


def _strips(flows: DataFrame) -> DataFrame:
    """Distinct cells of each week as strips: one latitude with its longitudes, at most ``STRIP`` degrees of them."""
    ends = F.array(F.struct(F.col("o_lon").alias("lon"), F.col("o_lat").alias("lat")), F.struct(F.col("d_lon").alias("lon"), F.col("d_lat").alias("lat")))
    cells = flows.select("week_year", F.inline(ends)).distinct()
    return cells.groupBy("week_year", "lat", F.floor(F.col("lon") / STRIP).alias("part")).agg(F.collect_list("lon").alias("lons"))


def _cells_in_areas(areas: DataFrame, strips: DataFrame, planar: bool) -> DataFrame:
    """(area, lon, lat, pos) of every cell of the area's week that is inside its polygon or on the boundary."""
    levels = areas.select("week_year", "level").distinct()
    tiled = strips.join(levels, "week_year").withColumn("tile", _tile(F.col("lat"), F.col("level")))
    met = areas.join(tiled, ["week_year", "level", "tile"]).where(F.col("lat").between(F.col("south"), F.col("north")))
    position = poly.cell_position_planar if planar else poly.cell_position
    near = F.filter("lons", lambda lon: (lon >= F.col("env.xmin")) & (lon <= F.col("env.xmax")))
    reaching = F.filter("edges", lambda e: F.col("lat").between(F.least(e["y1"], e["y2"]), F.greatest(e["y1"], e["y2"])))
    rows = met.select("week_year", "area_id", "lat", near.alias("lons"), reaching.alias("edges"))
    placed = F.transform("lons", lambda lon: F.struct(lon.alias("lon"), position(lon, F.col("lat"), F.col("edges")).alias("pos")))
    return rows.select("week_year", "area_id", "lat", F.inline(placed)).where("pos > 0")


def flows_in_areas(asked: DataFrame, flows: DataFrame, planar: bool = False) -> DataFrame:
    """Flows between two cells (week_year, o_lon, o_lat, d_lon, d_lat) for each requested polygon that keeps them."""
    cells = _cells_in_areas(_areas(asked), _strips(flows), planar).checkpoint()
    o = cells.select("week_year", "area_id", F.col("lon").alias("o_lon"), F.col("lat").alias("o_lat"), F.col("pos").alias("o_pos"))
    d = cells.select("area_id", F.col("lon").alias("d_lon"), F.col("lat").alias("d_lat"), F.col("pos").alias("d_pos"))
    return flows.join(o, ["week_year", "o_lon", "o_lat"]).join(d, ["area_id", "d_lon", "d_lat"]).where("o_pos + d_pos >= 3")


def _box_part(valid: DataFrame, trips: DataFrame, planar: bool = False) -> DataFrame:
    asked = valid.where(~_empty(F.col("box"))).select("request_id", "box", "week_year")
    # The hour plays no part in containment, so trips are reduced to flows between cells first.
    flows = (
        similar_trip_groups(trips)
        .groupBy(
            "week_year",
            F.col("trunc_origin_coord.lon").alias("o_lon"),
            F.col("trunc_origin_coord.lat").alias("o_lat"),
            F.col("trunc_destination_coord.lon").alias("d_lon"),
            F.col("trunc_destination_coord.lat").alias("d_lat"),
        )
        .agg(F.count(F.lit(1)).alias("g"), F.sum("trips_count").alias("n"))
        .checkpoint()
    )
    per_area = flows_in_areas(asked, flows, planar).groupBy("area_id").agg(F.sum("g").alias("g"), F.sum("n").alias("n"))
    named = named_areas(asked).join(per_area, "area_id")
    answered = asked.join(named, ["week_year", "box"], "left")
    return answered.select(
        "request_id",
        F.lit("box").alias("area_kind"),
        F.col("box").alias("area"),
        "week_year",
        *_summary_columns(F.col("n"), F.col("g")),
    )


def weekly_area_report(requests: DataFrame, trips: DataFrame) -> DataFrame:
    """One row per valid request and requested area kind, never their intersection.

    ``weekly_avg`` has two decimals, ``avg_trips_area`` is its integer part
    and ``total_trips_area`` the trips counted; an area without trips gives
    zeros. Invalid requests give no row; see ``validate_area_requests``. Stored
    group counts may take the place of trips.
    """
    valid = valid_requests(requests)
    trips = trips_of_weeks(trips, valid)
    return _region_part(valid, trips).unionByName(_box_part(valid, trips))


def contain_invalid_polygons(requests: DataFrame, trips: DataFrame) -> DataFrame:
    """The polygon part of every valid request under planar-geometry containment.

    The first ring is the shell and later rings are holes: a cell is inside
    when it is inside the shell and in no hole, so overlapping holes and
    self-crossing rings give what a planar geometry engine gives rather than
    the even-odd count over all rings. Same columns as ``weekly_area_report``.
    """
    valid = valid_requests(requests)
    return _box_part(valid, trips_of_weeks(trips, valid), planar=True)
