"""Shared DuckDB SQL pieces for the reference SQL of the jobs.

``TRIPS_CTE`` states the validation rules of raw trip rows in DuckDB terms;
the reference SQL of each job starts from it. Casts pin DuckDB's result
types to the Spark ones (integer weeks, bigint counts).
"""

# Validated trips of trip_rows: the same rules as tripstar.operators.conform.
TRIPS_CTE = r"""
parsed AS (
  SELECT file_id, region, origin_coord, destination_coord, datetime, datasource,
    CASE WHEN regexp_full_match(datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(datetime, '%Y-%m-%d %H:%M:%S') END AS trip_ts,
    CASE WHEN length(origin_coord) <= 50
          AND regexp_full_match(origin_coord, 'POINT \(-?[0-9]+(\.[0-9]+)? -?[0-9]+(\.[0-9]+)?\)')
         THEN try_cast(regexp_extract(origin_coord, '^POINT \((\S+) (\S+)\)$', 1) AS DECIMAL(18,15)) END AS o_lon,
    CASE WHEN length(origin_coord) <= 50
          AND regexp_full_match(origin_coord, 'POINT \(-?[0-9]+(\.[0-9]+)? -?[0-9]+(\.[0-9]+)?\)')
         THEN try_cast(regexp_extract(origin_coord, '^POINT \((\S+) (\S+)\)$', 2) AS DECIMAL(18,15)) END AS o_lat,
    CASE WHEN length(destination_coord) <= 50
          AND regexp_full_match(destination_coord, 'POINT \(-?[0-9]+(\.[0-9]+)? -?[0-9]+(\.[0-9]+)?\)')
         THEN try_cast(regexp_extract(destination_coord, '^POINT \((\S+) (\S+)\)$', 1) AS DECIMAL(18,15)) END AS d_lon,
    CASE WHEN length(destination_coord) <= 50
          AND regexp_full_match(destination_coord, 'POINT \(-?[0-9]+(\.[0-9]+)? -?[0-9]+(\.[0-9]+)?\)')
         THEN try_cast(regexp_extract(destination_coord, '^POINT \((\S+) (\S+)\)$', 2) AS DECIMAL(18,15)) END AS d_lat
  FROM trip_rows
),
checked AS (
  SELECT *,
    coalesce(region <> '' AND length(region) <= 50
      AND datasource <> '' AND length(datasource) <= 50
      AND trip_ts IS NOT NULL
      AND o_lon IS NOT NULL AND o_lat IS NOT NULL AND d_lon IS NOT NULL AND d_lat IS NOT NULL
      AND o_lon BETWEEN -180 AND 180 AND o_lat BETWEEN -90 AND 90
      AND d_lon BETWEEN -180 AND 180 AND d_lat BETWEEN -90 AND 90, false) AS is_valid
  FROM parsed
),
trips AS (
  SELECT file_id, region, datasource, trip_ts,
         o_lon AS origin_lon, o_lat AS origin_lat, d_lon AS dest_lon, d_lat AS dest_lat
  FROM checked WHERE is_valid
),
grouped_trips AS (
  SELECT *,
    CAST(origin_lon AS DECIMAL(4,1)) AS origin_cell_lon, CAST(origin_lat AS DECIMAL(4,1)) AS origin_cell_lat,
    CAST(dest_lon AS DECIMAL(4,1)) AS dest_cell_lon, CAST(dest_lat AS DECIMAL(4,1)) AS dest_cell_lat,
    CASE WHEN hour(trip_ts) BETWEEN 0 AND 6 THEN 'DAWN' WHEN hour(trip_ts) BETWEEN 7 AND 12 THEN 'MORNING'
         WHEN hour(trip_ts) BETWEEN 13 AND 18 THEN 'AFTERNOON' WHEN hour(trip_ts) BETWEEN 19 AND 23 THEN 'NIGHT' END
      AS time_of_day,
    CAST(weekofyear(trip_ts) AS INTEGER) AS trip_week,
    CAST(CAST(trip_ts AS DATE) - CAST(isodow(trip_ts) - 1 AS INTEGER) AS DATE) AS week_start,
    CAST(CAST(trip_ts AS DATE) - CAST(isodow(trip_ts) - 1 AS INTEGER) + 6 AS DATE) AS week_end
  FROM trips
)
"""


def with_trips(select_sql: str) -> str:
    """A full query: the trip CTEs followed by ``select_sql``, which may add
    more CTEs by starting with ', name AS (...)'."""
    body = select_sql.strip()
    if body.startswith(","):
        return "WITH " + TRIPS_CTE + body
    return "WITH " + TRIPS_CTE + "\n" + body
