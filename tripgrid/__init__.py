"""tripgrid: origin-destination trip analytics on Apache Spark.

Trip CSV files are parsed and enriched with hour, week and whole-degree grid
cells, stored as Parquet partitioned by week, and queried with plain
DataFrame expressions: weekly averages of similar trips for a region or any
polygon, region and data-source reports, ingest audits and streaming views.
"""

from tripgrid.schema import RAW_COLUMNS, TRIP_COLUMNS, TRIP_SCHEMA

__all__ = ["RAW_COLUMNS", "TRIP_COLUMNS", "TRIP_SCHEMA"]
