"""Schemas of raw trip lines and of the stored trip table.

A stored trip has nine columns. Points are ``struct<lon, lat>`` of doubles;
grid cells are the same struct with whole-degree integers. ``week_year`` is
the only partition key of the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The five text fields of a trip CSV line, in the canonical header order.
RAW_COLUMNS = ["region", "origin_coord", "destination_coord", "datetime", "datasource"]

# Columns a trip file must carry; region and datasource may be absent.
REQUIRED_RAW_COLUMNS = ["origin_coord", "destination_coord", "datetime"]

RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS])

POINT_TYPE = T.StructType(
    [T.StructField("lon", T.DoubleType(), True), T.StructField("lat", T.DoubleType(), True)]
)
CELL_TYPE = T.StructType(
    [T.StructField("lon", T.IntegerType(), True), T.StructField("lat", T.IntegerType(), True)]
)

TRIP_SCHEMA = T.StructType(
    [
        T.StructField("region", T.StringType(), True),
        T.StructField("origin_coord", POINT_TYPE, True),
        T.StructField("destination_coord", POINT_TYPE, True),
        T.StructField("trip_datetime", T.TimestampNTZType(), True),
        T.StructField("datasource", T.StringType(), True),
        T.StructField("trunc_origin_coord", CELL_TYPE, True),
        T.StructField("trunc_destination_coord", CELL_TYPE, True),
        T.StructField("trip_hour", T.IntegerType(), True),
        T.StructField("week_year", T.StringType(), True),
    ]
)
TRIP_COLUMNS = [f.name for f in TRIP_SCHEMA.fields]

# The columns that hold a geographic point and carry a reference-system tag.
POINT_COLUMNS = ["origin_coord", "destination_coord", "trunc_origin_coord", "trunc_destination_coord"]

# WGS 84 longitude/latitude, the reference system of every stored point.
WGS84_SRID = 4326


def conform_trips(df: DataFrame) -> DataFrame:
    """Force a parsed trip frame into the nine table columns, by name.

    ``datetime`` is renamed to ``trip_datetime``; the columns are put in table
    order and cast to the table types; extra columns are dropped and absent
    ones become typed nulls. Values are never matched by position.
    """
    if "datetime" in df.columns and "trip_datetime" not in df.columns:
        df = df.withColumnRenamed("datetime", "trip_datetime")
    present = set(df.columns)
    cols: list[Column] = []
    for field in TRIP_SCHEMA.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def tag_crs(df: DataFrame, srid: int = WGS84_SRID) -> DataFrame:
    """Declare the point columns to be in reference system ``srid``.

    The tag is column metadata, so it travels with the schema through a
    Parquet write and read. No value changes and nothing is reprojected.
    """
    for name in POINT_COLUMNS:
        if name in df.columns:
            df = df.withMetadata(name, {"srid": srid, "crs": f"EPSG:{srid}"})
    return df


def crs_of(df: DataFrame) -> list[tuple[str, int | None]]:
    """The reference-system tag found on each point column of a schema."""
    out = []
    for field in df.schema.fields:
        if field.name in POINT_COLUMNS:
            out.append((field.name, field.metadata.get("srid")))
    return out
