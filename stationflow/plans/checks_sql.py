"""DuckDB SQL stating what the check jobs return (used by the test suite)."""

from stationflow.plans.bike_sql import (
    CHECK_RAW_BIKE_SQL, DIM_BIKE_STATIONS_SQL, FACT_BIKE_STATUS_LOAD_SQL, STG_BIKE_STATUS_SQL,
)
from stationflow.plans.weather_sql import (
    CHECK_RAW_WEATHER_SQL, DIM_WEATHER_STATIONS_SQL, FACT_WEATHER_LOAD_SQL, STG_WEATHER_SQL,
)

# Not-null checks on both staging models.
CHECK_STAGING_SQL = f"""
WITH b AS ({STG_BIKE_STATUS_SQL}), w AS ({STG_WEATHER_SQL})
SELECT 'stg_bike_status:not_null:station_id' AS "check", (SELECT count(*) FROM b WHERE station_id IS NULL) AS failures
UNION ALL SELECT 'stg_bike_status:not_null:available_bikes', (SELECT count(*) FROM b WHERE available_bikes IS NULL)
UNION ALL SELECT 'stg_weather:not_null:station_id', (SELECT count(*) FROM w WHERE station_id IS NULL)
"""

_DIM_W_COLS = ["station_id", "station_name", "county_name", "town_name", "station_altitude", "latitude", "longitude"]

# Uniqueness and not-null checks on both dimensions.
CHECK_DIMENSIONS_SQL = f"""
WITH b AS ({DIM_BIKE_STATIONS_SQL}), w AS ({DIM_WEATHER_STATIONS_SQL})
SELECT 'dim_bike_stations:unique:station_id' AS "check",
       (SELECT count(*) FROM (SELECT station_id FROM b WHERE station_id IS NOT NULL
                              GROUP BY 1 HAVING count(*) > 1)) AS failures
UNION ALL SELECT 'dim_bike_stations:not_null:station_id', (SELECT count(*) FROM b WHERE station_id IS NULL)
UNION ALL SELECT 'dim_weather_stations:unique:station_id',
       (SELECT count(*) FROM (SELECT station_id FROM w WHERE station_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
""" + "".join(
    f"UNION ALL SELECT 'dim_weather_stations:not_null:{c}', (SELECT count(*) FROM w WHERE {c} IS NULL)\n"
    for c in _DIM_W_COLS)

# Checks on both fact tables after the incremental loads.
CHECK_FACTS_SQL = f"""
WITH bt AS (
  SELECT Surrogate_Key, station_id_key, api_request_at FROM bike_status_history
  UNION ALL SELECT Surrogate_Key, station_id_key, api_request_at FROM ({FACT_BIKE_STATUS_LOAD_SQL})
),
wt AS (
  SELECT surrogate_key, weather_station_id_key, observation_timestamp FROM weather_obs_history
  UNION ALL SELECT surrogate_key, weather_station_id_key, observation_timestamp FROM ({FACT_WEATHER_LOAD_SQL})
),
d AS ({DIM_WEATHER_STATIONS_SQL})
SELECT 'fact_bike_status:unique:Surrogate_Key' AS "check",
       (SELECT count(*) FROM (SELECT Surrogate_Key FROM bt WHERE Surrogate_Key IS NOT NULL
                              GROUP BY 1 HAVING count(*) > 1)) AS failures
UNION ALL SELECT 'fact_bike_status:not_null:Surrogate_Key', (SELECT count(*) FROM bt WHERE Surrogate_Key IS NULL)
UNION ALL SELECT 'fact_bike_status:not_null:station_id_key', (SELECT count(*) FROM bt WHERE station_id_key IS NULL)
UNION ALL SELECT 'fact_bike_status:not_null:api_request_at', (SELECT count(*) FROM bt WHERE api_request_at IS NULL)
UNION ALL SELECT 'fact_weather:unique:surrogate_key',
       (SELECT count(*) FROM (SELECT surrogate_key FROM wt WHERE surrogate_key IS NOT NULL
                              GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'fact_weather:not_null:surrogate_key', (SELECT count(*) FROM wt WHERE surrogate_key IS NULL)
UNION ALL SELECT 'fact_weather:not_null:weather_station_id_key',
       (SELECT count(*) FROM wt WHERE weather_station_id_key IS NULL)
UNION ALL SELECT 'fact_weather:not_null:observation_timestamp',
       (SELECT count(*) FROM wt WHERE observation_timestamp IS NULL)
UNION ALL SELECT 'fact_weather:relationships:weather_station_id_key',
       (SELECT count(*) FROM wt WHERE weather_station_id_key IS NOT NULL
          AND weather_station_id_key NOT IN (SELECT station_id FROM d WHERE station_id IS NOT NULL))
"""

# Station ids found in more than one row of their dimension.
DUPLICATE_STATION_KEYS_SQL = f"""
WITH b AS ({DIM_BIKE_STATIONS_SQL}), w AS ({DIM_WEATHER_STATIONS_SQL})
SELECT 'dim_bike_stations' AS dimension, CAST(station_id AS VARCHAR) AS station_id, count(*) AS n_records
FROM b WHERE station_id IS NOT NULL GROUP BY station_id HAVING count(*) > 1
UNION ALL
SELECT 'dim_weather_stations', station_id, count(*) FROM w WHERE station_id IS NOT NULL
GROUP BY station_id HAVING count(*) > 1
"""


def _with_passed(sql: str) -> str:
    return f'SELECT "check", failures, failures = 0 AS passed FROM ({sql})'


# All 34 checks with pass or fail.
QUALITY_REPORT_SQL = _with_passed(" UNION ALL ".join(
    f"SELECT * FROM ({q})" for q in [CHECK_RAW_BIKE_SQL, CHECK_RAW_WEATHER_SQL, CHECK_STAGING_SQL,
                                     CHECK_DIMENSIONS_SQL, CHECK_FACTS_SQL]))
