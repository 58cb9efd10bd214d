"""DuckDB SQL stating what the report jobs return, for testing them.

Each constant runs over DuckDB views named after the tables (``trip_rows``,
``trip_files``, ``area_requests``, ``known_weeks``) and must give the same
rows as the job of the same name. The SQL is written independently of the
Spark code: it uses DuckDB's own ``strftime('%W')`` week, ``round_even``
and ``try_cast``, so a shared mistake is unlikely.
"""

from __future__ import annotations

# A decimal number with optional sign, fraction and exponent (RE2 syntax).
_NUM = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_POINT = rf"^(?i:POINT) *\(({_NUM}) +({_NUM})\)$"
_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"

# Every line with its parse, cells and first failing check (NULL when valid).
CHECKED_LINES = f"""
parsed AS (
  SELECT file_id, line_no, region, datasource, origin_coord AS o_text, destination_coord AS d_text,
         datetime AS t_text,
         CASE WHEN regexp_matches(datetime, '{_TIME}') THEN TRY_CAST(datetime AS TIMESTAMP) END AS t,
         TRY_CAST(regexp_extract(origin_coord, '{_POINT}', 1) AS DOUBLE) AS olon,
         TRY_CAST(regexp_extract(origin_coord, '{_POINT}', 2) AS DOUBLE) AS olat,
         TRY_CAST(regexp_extract(destination_coord, '{_POINT}', 1) AS DOUBLE) AS dlon,
         TRY_CAST(regexp_extract(destination_coord, '{_POINT}', 2) AS DOUBLE) AS dlat
  FROM trip_rows
),
checked AS (
  SELECT *,
    CASE
      WHEN t IS NULL THEN 'bad_time'
      WHEN NOT coalesce(isfinite(olon) AND isfinite(olat)
               AND round_even(olon, 0) BETWEEN -2147483648 AND 2147483647
               AND round_even(olat, 0) BETWEEN -2147483648 AND 2147483647, false) THEN 'bad_origin'
      WHEN NOT coalesce(isfinite(dlon) AND isfinite(dlat)
               AND round_even(dlon, 0) BETWEEN -2147483648 AND 2147483647
               AND round_even(dlat, 0) BETWEEN -2147483648 AND 2147483647, false) THEN 'bad_destination'
    END AS reason
  FROM parsed
),
trips AS (
  SELECT file_id, line_no, region, datasource, t AS trip_datetime,
         olon, olat, dlon, dlat,
         CAST(round_even(olon, 0) AS INTEGER) AS o_lon, CAST(round_even(olat, 0) AS INTEGER) AS o_lat,
         CAST(round_even(dlon, 0) AS INTEGER) AS d_lon, CAST(round_even(dlat, 0) AS INTEGER) AS d_lat,
         CAST(hour(t) AS INTEGER) AS trip_hour, strftime(t, '%W_%Y') AS week_year
  FROM checked WHERE reason IS NULL
)"""


def _with(body: str) -> str:
    return f"WITH {CHECKED_LINES}\n{body}"


def _avg(n: str, g: str) -> str:
    return f"CAST(((200 * {n} + {g}) // (2 * {g})) AS DOUBLE) / 100"


WEEKLY_AVG_BY_REGION_SQL = _with(
    f"""
, groups AS (
  SELECT count(*) AS c FROM trips
  WHERE week_year = '02_2026' AND region = 'Varnholm'
  GROUP BY trip_hour, o_lon, o_lat, d_lon, d_lat
)
SELECT CASE WHEN count(*) > 0 THEN {_avg('sum(c)', 'count(*)')} END AS weekly_avg,
       CAST(sum(c) AS BIGINT) AS count_trips
FROM groups"""
)

SPLIT_INVALID_TRIPS_SQL = _with("SELECT file_id, line_no, reason FROM checked")

PARSE_TRIP_TIME_SQL = _with("SELECT file_id, line_no, t AS trip_datetime FROM checked")

WITH_TRIP_HOUR_SQL = _with(
    "SELECT file_id, line_no, CAST(hour(t) AS INTEGER) AS trip_hour FROM checked WHERE t IS NOT NULL"
)

WITH_WEEK_YEAR_SQL = _with(
    "SELECT file_id, line_no, strftime(t, '%W_%Y') AS week_year FROM checked WHERE t IS NOT NULL"
)

GROUP_SIZE_SUMMARY_SQL = _with(
    f"""
, groups AS (
  SELECT week_year, count(*) AS c FROM trips GROUP BY week_year, trip_hour, o_lon, o_lat, d_lon, d_lat
)
SELECT week_year, count(*) AS groups, CAST(sum(c) AS BIGINT) AS count_trips,
       {_avg('sum(c)', 'count(*)')} AS weekly_avg
FROM groups GROUP BY week_year"""
)

WEEKLY_AVG_ALL_REGION_WEEKS_SQL = _with(
    f"""
, groups AS (
  SELECT region, week_year, count(*) AS c FROM trips WHERE region IS NOT NULL
  GROUP BY region, week_year, trip_hour, o_lon, o_lat, d_lon, d_lat
)
SELECT region, week_year, count(*) AS groups, CAST(sum(c) AS BIGINT) AS count_trips,
       {_avg('sum(c)', 'count(*)')} AS weekly_avg
FROM groups GROUP BY region, week_year"""
)

OD_MATRIX_BY_WEEK_SQL = _with(
    """
SELECT week_year, o_lon AS origin_lon, o_lat AS origin_lat, d_lon AS destination_lon, d_lat AS destination_lat,
       count(*) AS trips
FROM trips GROUP BY ALL"""
)

BUSIEST_SIMILAR_GROUPS_SQL = _with(
    """
, groups AS (
  SELECT week_year, trip_hour, o_lon, o_lat, d_lon, d_lat, count(*) AS trips_count
  FROM trips GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY week_year
            ORDER BY trips_count DESC, trip_hour, o_lon, o_lat, d_lon, d_lat) AS rank
  FROM groups
)
SELECT week_year, CAST(rank AS INTEGER) AS rank, trip_hour, o_lon AS origin_lon, o_lat AS origin_lat,
       d_lon AS destination_lon, d_lat AS destination_lat, trips_count
FROM ranked WHERE rank <= 3"""
)

REGION_ACTIVITY_SQL = _with(
    "SELECT region, count(*) AS trips_count, max(trip_datetime) AS latest_trip_date FROM trips GROUP BY region"
)

TOP_REGIONS_SQL = _with(
    """
, activity AS (
  SELECT region, count(*) AS trips_count, max(trip_datetime) AS latest_trip_date FROM trips GROUP BY region
)
SELECT CAST(row_number() OVER (ORDER BY trips_count DESC, region ASC NULLS LAST) AS INTEGER) AS rank,
       region, trips_count, latest_trip_date
FROM activity ORDER BY trips_count DESC, region ASC NULLS LAST LIMIT 2"""
)

LATEST_DATASOURCE_OF_TOP_REGIONS_SQL = _with(
    """
SELECT region, sources[1] AS datasource
FROM (
  SELECT region, row_number() OVER (ORDER BY count(*) DESC, region NULLS LAST) AS place,
    list(datasource ORDER BY trip_datetime DESC, datasource DESC NULLS LAST) AS sources
  FROM trips GROUP BY region
)
WHERE place <= 2 AND region IS NOT NULL"""
)

LATEST_DATASOURCE_PER_REGION_SQL = _with(
    """
, latest AS (SELECT region, max(trip_datetime) AS latest FROM trips WHERE region IS NOT NULL GROUP BY region)
SELECT latest.region, latest.latest AS latest_trip_date, max(trips.datasource) AS datasource
FROM latest JOIN trips ON trips.region = latest.region AND trips.trip_datetime = latest.latest
GROUP BY latest.region, latest.latest"""
)

REGIONS_FOR_DATASOURCE_SQL = _with("SELECT DISTINCT region FROM trips WHERE datasource = 'cheap_mobile'")

REGIONS_PER_DATASOURCE_SQL = _with(
    """
SELECT datasource, count(DISTINCT region) AS regions, count(*) AS trips
FROM trips WHERE datasource IS NOT NULL GROUP BY datasource"""
)

DATASOURCE_MIX_BY_REGION_SQL = _with(
    """
, pairs AS (SELECT region, datasource, count(*) AS trips FROM trips GROUP BY region, datasource)
SELECT region, datasource, trips, trips / sum(trips) OVER (PARTITION BY region) AS share FROM pairs"""
)

REGION_WEEK_TOTALS_SQL = _with("SELECT region, week_year, count(*) AS trips FROM trips GROUP BY region, week_year")

HOURLY_PROFILE_BY_REGION_SQL = _with(
    "SELECT region, trip_hour, count(*) AS trips FROM trips GROUP BY region, trip_hour"
)

WEEK_PARTITION_SIZES_SQL = _with(
    """
SELECT week_year, count(*) AS trips, count(DISTINCT region) AS regions,
       count(*) / (SELECT count(*) FROM trips) AS share
FROM trips GROUP BY week_year"""
)

NEW_WEEKS_SQL = _with(
    "SELECT DISTINCT week_year FROM trips WHERE week_year NOT IN (SELECT week_year FROM known_weeks)"
)

REPEATED_FILE_DROPS_SQL = """
WITH ranked AS (
  SELECT file_id, file_name,
         first_value(file_id) OVER w AS first_file_id,
         CAST(row_number() OVER w AS INTEGER) AS drop_number
  FROM trip_files
  WINDOW w AS (PARTITION BY file_name ORDER BY dropped_at, file_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT * FROM ranked WHERE drop_number >= 2"""

REJECT_SUMMARY_SQL = _with(
    """
, totals AS (SELECT file_id, count(*) AS total_lines FROM checked GROUP BY file_id)
SELECT c.file_id, c.reason, f.file_name, count(*) AS rejected, any_value(t.total_lines) AS total_lines
FROM checked c JOIN totals t USING (file_id) LEFT JOIN trip_files f USING (file_id)
WHERE c.reason IS NOT NULL
GROUP BY c.file_id, c.reason, f.file_name"""
)

WEEKS_CREATED_PER_FILE_SQL = _with(
    """
, firsts AS (
  SELECT t.week_year, f.file_id, f.file_name, f.dropped_at,
         row_number() OVER (PARTITION BY t.week_year ORDER BY f.dropped_at, f.file_id) AS rn
  FROM (SELECT DISTINCT week_year, file_id FROM trips) t JOIN trip_files f USING (file_id)
)
SELECT week_year, file_id, file_name, dropped_at FROM firsts
WHERE rn = 1 AND week_year NOT IN (SELECT week_year FROM known_weeks)"""
)

LATE_TRIP_ROWS_SQL = _with(
    """
, late AS (
  SELECT t.file_id, f.file_name, t.trip_datetime, t.week_year
  FROM trips t JOIN trip_files f USING (file_id)
  WHERE epoch_us(f.dropped_at) - epoch_us(t.trip_datetime) > 168 * 3600 * 1000000::BIGINT
)
SELECT file_id, file_name, count(*) AS late_trips, min(trip_datetime) AS earliest_trip,
       count(DISTINCT week_year) AS weeks
FROM late GROUP BY file_id, file_name"""
)

REPEATED_TRIP_ROWS_SQL = """
SELECT region, origin_coord, destination_coord, datetime, datasource,
       count(*) AS copies, count(DISTINCT file_id) AS drops
FROM trip_rows
GROUP BY region, origin_coord, destination_coord, datetime, datasource
HAVING count(*) >= 2"""

# Every query with an oracle, by name.
REGION_NAME_VARIANTS_SQL = _with("""
, texts AS (
  SELECT region, lower(nfc_normalize(trim(region, ' '))) AS name, count(*) AS trips
  FROM trips WHERE region IS NOT NULL GROUP BY ALL
),
names AS (
  SELECT name, first(region ORDER BY trips DESC, region) AS main_region, sum(trips) AS name_trips
  FROM texts GROUP BY name HAVING count(*) > 1
)
SELECT region, trips, main_region, name_trips FROM texts JOIN names USING (name)""")

SILENT_FEED_DAYS_SQL = _with("""
, days AS (
  SELECT DISTINCT region, datasource, CAST(trip_datetime AS DATE) AS day
  FROM trips WHERE region IS NOT NULL AND datasource IS NOT NULL
),
span AS (SELECT region, datasource, min(day) AS a, max(day) AS b FROM days GROUP BY ALL),
silent AS (
  SELECT region, datasource, CAST(unnest(generate_series(a, b, INTERVAL 1 DAY)) AS DATE) AS day FROM span
  EXCEPT SELECT * FROM days
),
runs AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY region, datasource ORDER BY day) AS INTEGER) AS run FROM silent)
SELECT region, datasource, min(day), max(day), count(*) FROM runs GROUP BY region, datasource, run""")

TRIP_LENGTH_BY_REGION_SQL = _with("""
, lengths AS (
  SELECT region, 2 * 6371.0088 * asin(least(1, sqrt(
    pow(sin(radians(dlat - olat) / 2), 2) + cos(radians(olat)) * cos(radians(dlat)) * pow(sin(radians(dlon - olon) / 2), 2)))) AS km
  FROM trips WHERE greatest(abs(olon), abs(dlon)) <= 180 AND greatest(abs(olat), abs(dlat)) <= 90
)
SELECT region, count(*), avg(km), median(km) FROM lengths GROUP BY region""")

WEEKLY_AVG_WITHOUT_COPIED_DROPS_SQL = _with(f"""
, contents AS (
  SELECT file_id, list((line_no, region, origin_coord, destination_coord, datetime, datasource) ORDER BY line_no) AS content
  FROM trip_rows GROUP BY file_id
),
copies AS (
  SELECT file_id, row_number() OVER (PARTITION BY content ORDER BY dropped_at, file_id) > 1 AS copied
  FROM contents JOIN trip_files USING (file_id)
),
sizes AS (
  SELECT region, week_year, count(*) AS n, count(*) FILTER (NOT copied) AS once
  FROM trips JOIN copies USING (file_id) WHERE region IS NOT NULL
  GROUP BY region, week_year, trip_hour, o_lon, o_lat, d_lon, d_lat
)
SELECT region, week_year, sum(n), {_avg('sum(n)', 'count(*)')}, sum(once), {_avg('sum(once)', 'count(*) FILTER (once > 0)')}
FROM sizes GROUP BY region, week_year HAVING sum(n) > sum(once)""")

ORACLE_SQL = {
    "weekly_avg_by_region": WEEKLY_AVG_BY_REGION_SQL,
    "split_invalid_trips": SPLIT_INVALID_TRIPS_SQL,
    "parse_trip_time": PARSE_TRIP_TIME_SQL,
    "with_trip_hour": WITH_TRIP_HOUR_SQL,
    "with_week_year": WITH_WEEK_YEAR_SQL,
    "group_size_summary": GROUP_SIZE_SUMMARY_SQL,
    "weekly_avg_all_region_weeks": WEEKLY_AVG_ALL_REGION_WEEKS_SQL,
    "od_matrix_by_week": OD_MATRIX_BY_WEEK_SQL,
    "busiest_similar_groups": BUSIEST_SIMILAR_GROUPS_SQL,
    "region_activity": REGION_ACTIVITY_SQL,
    "top_regions": TOP_REGIONS_SQL,
    "latest_datasource_of_top_regions": LATEST_DATASOURCE_OF_TOP_REGIONS_SQL,
    "latest_datasource_per_region": LATEST_DATASOURCE_PER_REGION_SQL,
    "regions_for_datasource": REGIONS_FOR_DATASOURCE_SQL,
    "regions_per_datasource": REGIONS_PER_DATASOURCE_SQL,
    "datasource_mix_by_region": DATASOURCE_MIX_BY_REGION_SQL,
    "region_week_totals": REGION_WEEK_TOTALS_SQL,
    "hourly_profile_by_region": HOURLY_PROFILE_BY_REGION_SQL,
    "week_partition_sizes": WEEK_PARTITION_SIZES_SQL,
    "new_weeks": NEW_WEEKS_SQL,
    "repeated_file_drops": REPEATED_FILE_DROPS_SQL,
    "reject_summary": REJECT_SUMMARY_SQL,
    "weeks_created_per_file": WEEKS_CREATED_PER_FILE_SQL,
    "late_trip_rows": LATE_TRIP_ROWS_SQL,
    "repeated_trip_rows": REPEATED_TRIP_ROWS_SQL,
    "region_name_variants": REGION_NAME_VARIANTS_SQL,
    "silent_feed_days": SILENT_FEED_DAYS_SQL,
    "weekly_avg_without_copied_drops": WEEKLY_AVG_WITHOUT_COPIED_DROPS_SQL,
}
