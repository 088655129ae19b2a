"""DuckDB SQL stating what the jobs on bikes and weather return (used by the test suite)."""

from stationflow.plans.bike_sql import STG_BIKE_STATUS_SQL
from stationflow.plans.weather_sql import STG_WEATHER_SQL

# Every bike row against every weather station: fit for small tables only.
BIKE_STATUS_WITH_WEATHER_SQL = f"""
WITH b AS ({STG_BIKE_STATUS_SQL}), w AS ({STG_WEATHER_SQL}),
place AS (SELECT DISTINCT station_id, latitude, longitude FROM w
          WHERE station_id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL),
point AS (SELECT DISTINCT latitude, longitude FROM b WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
near AS (
  SELECT point.latitude, point.longitude, station_id AS weather_station_id,
         2 * 6371.0 * asin(sqrt(least(1.0, pow(sin(radians(place.latitude - point.latitude) / 2), 2)
           + cos(radians(point.latitude)) * cos(radians(place.latitude)) * pow(sin(radians(place.longitude - point.longitude) / 2), 2)))) AS distance_km
  FROM point, place
  QUALIFY row_number() OVER (PARTITION BY point.latitude, point.longitude ORDER BY distance_km, station_id) = 1
),
seen AS (
  SELECT station_id, observation_timestamp, air_temperature, wind_speed, precipitation, weather_description FROM w
  WHERE observation_timestamp IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY station_id, observation_timestamp ORDER BY poll_id DESC) = 1
),
placed AS (SELECT b.*, weather_station_id, distance_km FROM b LEFT JOIN near USING (latitude, longitude))
SELECT snapshot_id, placed.station_id, api_request_at, available_bikes, weather_station_id, distance_km,
       observation_timestamp, air_temperature, wind_speed, precipitation, weather_description
FROM placed ASOF LEFT JOIN seen ON weather_station_id = seen.station_id AND api_request_at >= observation_timestamp
"""

# Changes between a station's readings, each with the weather of the reading's own row.
BIKE_USE_BY_WEATHER_SQL = f"""
WITH b AS ({BIKE_STATUS_WITH_WEATHER_SQL}),
r AS (
  SELECT * FROM b WHERE station_id IS NOT NULL AND api_request_at IS NOT NULL AND available_bikes IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY station_id, api_request_at ORDER BY snapshot_id DESC, available_bikes DESC) = 1
),
c AS (
  SELECT *, available_bikes - lag(available_bikes) OVER s AS change,
         epoch_us(api_request_at) - epoch_us(lag(api_request_at) OVER s) AS micros
  FROM r WINDOW s AS (PARTITION BY station_id ORDER BY api_request_at)
)
SELECT weather_description, CAST(floor(air_temperature / 5) * 5 AS INTEGER) AS temperature_band,
       sum(micros) / 3.6e9 AS station_hours, CAST(sum(greatest(-change, 0)) AS BIGINT) AS bikes_taken,
       CAST(sum(greatest(change, 0)) AS BIGINT) AS bikes_returned,
       sum(greatest(-change, 0)) / (sum(micros) / 3.6e9) AS taken_per_station_hour
FROM c WHERE change IS NOT NULL GROUP BY 1, 2
"""
