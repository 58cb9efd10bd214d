"""Row filters on enriched trips: week, region, data source and polygon.

Equality filters are plain predicates, so on the stored table the week filter
prunes partitions and the region and source filters reach the Parquet reader.
The polygon filter first keeps trips whose two cells lie in the polygon's
envelope (cheap, pushable bounds) and only then tests containment.
"""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripgrid.functions import polygon as poly

_DATE = re.compile(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})")

CELLS = ["trunc_origin_coord", "trunc_destination_coord"]


def week_key_of_date(date: str) -> str:
    """Week key ``WW_YYYY`` of a ``YYYY-MM-DD`` date; ``ValueError`` if malformed.

    Monday-start weeks of the calendar year, days before the first Monday in
    week 00, as in the stored ``week_year``.
    """
    if not isinstance(date, str) or date == "":
        raise ValueError("date is missing")
    m = _DATE.fullmatch(date)
    if m is None:
        raise ValueError(f"date must be YYYY-MM-DD: {date!r}")
    try:
        day = _dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
    except ValueError as exc:
        raise ValueError(f"not a calendar date: {date!r}") from exc
    return f"{day.strftime('%W')}_{day.year:04d}"


def filter_week(df: DataFrame, date: str) -> DataFrame:
    """Trips of the week that contains ``date``."""
    return df.where(F.col("week_year") == F.lit(week_key_of_date(date)))


def filter_region(df: DataFrame, region: str) -> DataFrame:
    """Trips whose region equals ``region`` exactly (case, spaces, Unicode form)."""
    return df.where(F.col("region") == F.lit(region))


def filter_datasource(df: DataFrame, datasource: str) -> DataFrame:
    """Trips reported by exactly ``datasource``."""
    return df.where(F.col("datasource") == F.lit(datasource))


def _in_envelope(cell: Column, env: tuple[float, float, float, float]) -> Column:
    xmin, xmax, ymin, ymax = env
    return (
        (cell["lon"] >= F.lit(xmin))
        & (cell["lon"] <= F.lit(xmax))
        & (cell["lat"] >= F.lit(ymin))
        & (cell["lat"] <= F.lit(ymax))
    )


def polygon_keeps(polygon: poly.Polygon) -> Column:
    """True when the polygon contains the row's two cells: both inside, or one inside and one on the boundary."""
    edges = poly.edges_literal(polygon)
    positions = [poly.cell_position(F.col(c)["lon"], F.col(c)["lat"], edges) for c in CELLS]
    return near_polygon(polygon) & (positions[0] + positions[1] >= 3)


def near_polygon(polygon: poly.Polygon) -> Column:
    """True when both cells of the row lie in the polygon's envelope."""
    return _in_envelope(F.col(CELLS[0]), polygon.envelope) & _in_envelope(F.col(CELLS[1]), polygon.envelope)


def filter_polygon(df: DataFrame, box: str | poly.Polygon) -> DataFrame:
    """Trips whose origin and destination cells the polygon contains.

    Kept: both cells inside, or one inside and one on the boundary. The test
    uses the whole-degree cells, not the exact points.
    """
    return df.where(polygon_keeps(poly.as_polygon(box)))
