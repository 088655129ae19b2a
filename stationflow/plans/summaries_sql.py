"""DuckDB SQL stating what the summaries and the daily version gate return (used by the test suite)."""

from stationflow.plans.bike_sql import STG_BIKE_STATUS_SQL
from stationflow.plans.weather_sql import FACT_WEATHER_LOAD_SQL, WEATHER_VERSION_GATE_SQL

# Weather per station and local day, over loaded and newly loaded observations.
WEATHER_DAILY_SUMMARY_SQL = f"""
WITH n AS ({FACT_WEATHER_LOAD_SQL}),
o AS (
  SELECT weather_station_id_key, observation_timestamp, air_temperature, air_pressure, relative_humidity, wind_speed,
         precipitation, sunshine_duration, wind_direction, daily_low_temp, daily_high_temp, uv_index,
         weather_description, visibility_description
  FROM weather_obs_history
  UNION
  SELECT weather_station_id_key, observation_timestamp, air_temperature, air_pressure, relative_humidity, wind_speed,
         precipitation, sunshine_duration, wind_direction, daily_low_temp, daily_high_temp, uv_index,
         weather_description, visibility_description
  FROM n
)
SELECT weather_station_id_key AS station_id,
       CAST((observation_timestamp AT TIME ZONE 'UTC') + INTERVAL 8 HOUR AS DATE) AS day,
       count(DISTINCT observation_timestamp) AS observations, min(daily_low_temp) AS low_temp,
       max(daily_high_temp) AS high_temp, avg(air_temperature) AS mean_temp, max(precipitation) AS rainfall,
       max(wind_speed) AS max_wind_speed
FROM o GROUP BY 1, 2
"""

# Falls and rises of available bikes between consecutive readings, per station and hour.
BIKE_FLOW_HOURLY_SQL = f"""
WITH stg AS ({STG_BIKE_STATUS_SQL}),
r AS (
  SELECT DISTINCT ON (station_id, api_request_at) station_id, api_request_at, available_bikes AS bikes
  FROM stg WHERE station_id IS NOT NULL AND api_request_at IS NOT NULL AND available_bikes IS NOT NULL
  ORDER BY station_id, api_request_at, snapshot_id DESC, available_bikes DESC
),
c AS (
  SELECT station_id, api_request_at,
         bikes - lag(bikes) OVER (PARTITION BY station_id ORDER BY api_request_at) AS change
  FROM r
)
SELECT station_id, date_trunc('hour', api_request_at) AS hour, count(*) AS readings,
       CAST(sum(greatest(-change, 0)) AS BIGINT) AS bikes_taken, CAST(sum(greatest(change, 0)) AS BIGINT) AS bikes_returned
FROM c WHERE change IS NOT NULL GROUP BY 1, 2
"""

# Versions before and after each local day's polls, per feed.
WEATHER_GATE_BY_DAY_SQL = f"""
WITH g AS ({WEATHER_VERSION_GATE_SQL}),
d AS (
  SELECT feed, CAST((polled_at AT TIME ZONE 'UTC') + INTERVAL 8 HOUR AS DATE) AS day, max(version) AS newest,
         count(*) FILTER (outcome = 'accepted') AS accepted_polls
  FROM g GROUP BY 1, 2
)
SELECT feed, day,
       max(newest) OVER (PARTITION BY feed ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS starting_version,
       max(newest) OVER (PARTITION BY feed ORDER BY day) AS last_version, accepted_polls
FROM d
"""
