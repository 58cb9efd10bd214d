"""Report jobs over the raw trip tables in a folder.

Each job takes ``(spark, tables_dir)``, reads the tables it needs, enriches
the trip lines and returns one lazy DataFrame. Parameters default to the
standard report arguments and can be overridden by keyword.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripgrid.operators import approx, drops, enrich, filters, forecast, groups, regions, requests, revisions, spatial
from tripgrid.sources import tripdata
from tripgrid.sources.tables import shared_work_dir
from tripgrid.sources.tripdata import LINE_KEYS

# Standard report arguments.
REPORT_DATE = "2026-01-14"
REPORT_REGION = "Varnholm"
REPORT_BOX = "(8 52,11 52,11 55,8 55,8 52)"
WEEK_DATE = "2026-01-01"
DATASOURCE = "cheap_mobile"
TOP_K = 2


def enrich_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid trip lines as rows of the nine table columns."""
    return tripdata.valid_trips(spark, tables_dir)


def split_invalid_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line's (file_id, line_no) and first failing check, null when valid."""
    return enrich.line_reasons(tripdata.trip_lines(spark, tables_dir), LINE_KEYS)


def parse_trip_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = tripdata.trip_lines(spark, tables_dir)
    return enrich.parse_trip_time(lines).select(*LINE_KEYS, "trip_datetime")


def with_trip_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = enrich.parse_trip_time(tripdata.trip_lines(spark, tables_dir))
    return enrich.with_trip_hour(lines.where(F.col("trip_datetime").isNotNull())).select(*LINE_KEYS, "trip_hour")


def with_week_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = enrich.parse_trip_time(tripdata.trip_lines(spark, tables_dir))
    return enrich.with_week_year(lines.where(F.col("trip_datetime").isNotNull())).select(*LINE_KEYS, "week_year")


def parse_trip_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = tripdata.trip_lines(spark, tables_dir)
    return enrich.parse_trip_points(lines).select(*LINE_KEYS, "origin_coord", "destination_coord")


def snap_to_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    pts = enrich.parse_trip_points(tripdata.trip_lines(spark, tables_dir))
    cells = enrich.snap_to_grid(pts)
    return cells.where(
        F.col("trunc_origin_coord").isNotNull() & F.col("trunc_destination_coord").isNotNull()
    ).select(*LINE_KEYS, "trunc_origin_coord", "trunc_destination_coord")


def export_geojson(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spatial.export_geojson(enrich_trips(spark, tables_dir), "trunc_origin_coord")


def filter_week(spark: SparkSession, tables_dir: str, date: str = WEEK_DATE) -> DataFrame:
    return filters.filter_week(enrich_trips(spark, tables_dir), date)


def filter_region(spark: SparkSession, tables_dir: str, region: str = REPORT_REGION) -> DataFrame:
    return filters.filter_region(enrich_trips(spark, tables_dir), region)


def filter_datasource(spark: SparkSession, tables_dir: str, datasource: str = DATASOURCE) -> DataFrame:
    return filters.filter_datasource(enrich_trips(spark, tables_dir), datasource)


def filter_polygon(spark: SparkSession, tables_dir: str, box: str = REPORT_BOX) -> DataFrame:
    return filters.filter_polygon(enrich_trips(spark, tables_dir), box)


def weekly_avg_by_region(
    spark: SparkSession, tables_dir: str, date: str = REPORT_DATE, region: str = REPORT_REGION
) -> DataFrame:
    return groups.weekly_avg_by_region(enrich_trips(spark, tables_dir), date, region)


def weekly_avg_by_box(spark: SparkSession, tables_dir: str, date: str = REPORT_DATE, box: str = REPORT_BOX) -> DataFrame:
    return groups.weekly_avg_by_box(enrich_trips(spark, tables_dir), date, box)


def weekly_avg_by_box_all_weeks(spark: SparkSession, tables_dir: str, box: str = REPORT_BOX) -> DataFrame:
    return groups.weekly_avg_by_box_all_weeks(enrich_trips(spark, tables_dir), box)


def weekly_avg_all_region_weeks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return groups.weekly_avg_all_region_weeks(enrich_trips(spark, tables_dir))


def similar_trip_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return groups.similar_trip_groups(enrich_trips(spark, tables_dir))


def group_size_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return groups.group_size_summary(similar_trip_groups(spark, tables_dir))


def od_matrix_by_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    return groups.od_matrix_by_week(enrich_trips(spark, tables_dir))


def cell_flow_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where vehicles gather or run out, by week and hour."""
    return groups.cell_flow_balance(enrich_trips(spark, tables_dir))


def weekly_area_report_rejects(spark: SparkSession, tables_dir: str, answers_path: str | None = None) -> DataFrame:
    """Write the answers to all valid requests to ``answers_path``, by default a new folder of the shared one, and
    return the invalid requests with their reason."""
    weekly_area_report(spark, tables_dir).write.parquet(answers_path or f"{shared_work_dir(spark)}/report")
    return requests.rejected_requests(tripdata.area_requests(spark, tables_dir))


def busiest_similar_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return groups.busiest_similar_groups(similar_trip_groups(spark, tables_dir), k=3)


def classify_cells_in_polygon(spark: SparkSession, tables_dir: str, box: str = REPORT_BOX) -> DataFrame:
    return spatial.classify_cells_in_polygon(enrich_trips(spark, tables_dir), box)


def region_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return regions.region_activity(enrich_trips(spark, tables_dir))


def top_regions(spark: SparkSession, tables_dir: str, k: int = TOP_K) -> DataFrame:
    return regions.top_regions(enrich_trips(spark, tables_dir), k)


def latest_trips_of_top_regions(spark: SparkSession, tables_dir: str, k: int = TOP_K) -> DataFrame:
    return regions.latest_trips_of_top_regions(enrich_trips(spark, tables_dir), k)


def latest_datasource_of_top_regions(spark: SparkSession, tables_dir: str, k: int = TOP_K) -> DataFrame:
    return regions.latest_datasource_of_top_regions(enrich_trips(spark, tables_dir), k)


def latest_datasource_per_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return regions.latest_datasource_per_region(enrich_trips(spark, tables_dir))


def regions_for_datasource(spark: SparkSession, tables_dir: str, datasource: str = DATASOURCE) -> DataFrame:
    return regions.regions_for_datasource(enrich_trips(spark, tables_dir), datasource)


def regions_per_datasource(spark: SparkSession, tables_dir: str) -> DataFrame:
    return regions.regions_per_datasource(enrich_trips(spark, tables_dir))


def datasource_mix_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return regions.datasource_mix_by_region(enrich_trips(spark, tables_dir))


def region_week_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return regions.region_week_totals(enrich_trips(spark, tables_dir))


def hourly_profile_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return regions.hourly_profile_by_region(enrich_trips(spark, tables_dir))


def validate_area_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return requests.validate_area_requests(tripdata.area_requests(spark, tables_dir))


def weekly_area_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return requests.weekly_area_report(tripdata.area_requests(spark, tables_dir), enrich_trips(spark, tables_dir))


def outdated_area_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answers that later file drops have changed, as they were when asked and as they are now."""
    times = tripdata.trip_files(spark, tables_dir).select("file_id", "dropped_at")
    trips = tripdata.valid_trips_with_keys(spark, tables_dir).join(times, "file_id", "left")
    return revisions.outdated_answers(tripdata.area_requests(spark, tables_dir), trips)


def contain_invalid_polygons(spark: SparkSession, tables_dir: str) -> DataFrame:
    return requests.contain_invalid_polygons(tripdata.area_requests(spark, tables_dir), enrich_trips(spark, tables_dir))


def region_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return regions.region_name_variants(enrich_trips(spark, tables_dir))


def silent_feed_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return regions.silent_feed_days(enrich_trips(spark, tables_dir))


def trip_length_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return regions.trip_length_by_region(enrich_trips(spark, tables_dir))


def weekly_avg_without_copied_drops(spark: SparkSession, tables_dir: str) -> DataFrame:
    copies = drops.copied_drops(tripdata.trip_lines(spark, tables_dir), tripdata.trip_files(spark, tables_dir))
    return drops.weekly_avg_without_copied_drops(tripdata.valid_trips_with_keys(spark, tables_dir), copies)


def repeated_file_drops(spark: SparkSession, tables_dir: str) -> DataFrame:
    return drops.repeated_file_drops(tripdata.trip_files(spark, tables_dir))


def reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return drops.reject_summary(tripdata.trip_lines(spark, tables_dir), tripdata.trip_files(spark, tables_dir))


def weeks_created_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return drops.weeks_created_per_file(
        tripdata.valid_trips_with_keys(spark, tables_dir),
        tripdata.trip_files(spark, tables_dir),
        tripdata.known_weeks(spark, tables_dir),
    )


def late_trip_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return drops.late_trip_rows(tripdata.valid_trips_with_keys(spark, tables_dir), tripdata.trip_files(spark, tables_dir))


def repeated_trip_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return drops.repeated_trip_rows(tripdata.trip_lines(spark, tables_dir))


def week_partition_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return drops.week_partition_sizes(enrich_trips(spark, tables_dir))


def new_weeks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return drops.new_weeks(enrich_trips(spark, tables_dir), tripdata.known_weeks(spark, tables_dir))


def quarantine_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invalid lines with their raw text and reason (the quarantine's content)."""
    _, rejected = enrich.split_invalid_trips(tripdata.trip_lines(spark, tables_dir))
    return rejected.select(
        *LINE_KEYS, "region", "origin_coord", "destination_coord", "datetime", "datasource", enrich.REASON
    )


def approx_distinct_groups_per_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_distinct_groups_per_week(enrich_trips(spark, tables_dir))


def approx_weekly_avg_all_region_weeks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_weekly_avg_all_region_weeks(enrich_trips(spark, tables_dir))


def approx_top_regions(spark: SparkSession, tables_dir: str, phi: float = 0.05) -> DataFrame:
    return approx.approx_top_regions(enrich_trips(spark, tables_dir), phi=phi)


def forecast_region_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast.forecast_region_days(enrich_trips(spark, tables_dir))
