"""Cell classification against a polygon, and GeoJSON export of cells."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripgrid.functions import polygon as poly
from tripgrid.functions.points import cell_geojson


def distinct_cells(trips: DataFrame) -> DataFrame:
    """Distinct (lon, lat) cells that are the origin or destination of a trip."""
    o = trips.select(F.col("trunc_origin_coord.lon").alias("lon"), F.col("trunc_origin_coord.lat").alias("lat"))
    d = trips.select(
        F.col("trunc_destination_coord.lon").alias("lon"), F.col("trunc_destination_coord.lat").alias("lat")
    )
    return o.union(d).distinct()


def classify_cells_in_polygon(trips: DataFrame, box: str | poly.Polygon) -> DataFrame:
    """Every trip cell with its position against a polygon: inside, boundary or outside.

    Cells are deduplicated first, so the edge loop runs once per distinct
    cell rather than once per trip.
    """
    edges = poly.edges_literal(poly.as_polygon(box))
    cells = distinct_cells(trips)
    return cells.select(
        "lon",
        "lat",
        poly.position_name(poly.cell_position(F.col("lon"), F.col("lat"), edges)).alias("position"),
    )


def export_geojson(trips: DataFrame, column: str = "trunc_origin_coord") -> DataFrame:
    """GeoJSON ``Point`` text of one point column, one row per trip."""
    return trips.select(cell_geojson(F.col(column)).alias("geojson"))
