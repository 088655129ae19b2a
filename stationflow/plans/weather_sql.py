"""DuckDB SQL stating what the weather jobs return, over views named like the raw tables.

Used by the test suite.  JSON is read with DuckDB's own JSON functions, so the
Spark jobs are checked against an independent parser.
"""

# Every distinct poll with its version (when valid) and outcome.
WEATHER_VERSION_GATE_SQL = """
WITH p AS (
  SELECT * FROM weather_polls QUALIFY row_number() OVER (PARTITION BY poll_id ORDER BY polled_at) = 1
),
j AS (
  SELECT poll_id, feed, polled_at, status, payload,
         (payload IS NOT NULL AND json_valid(payload)) AS ok_json FROM p
),
v AS (
  SELECT poll_id, feed, polled_at, status,
         CASE WHEN ok_json AND status = 200 AND json_type(CASE WHEN ok_json THEN payload END, '$.cwaopendata.sent') = 'VARCHAR'
              THEN json_extract_string(CASE WHEN ok_json THEN payload END, '$.cwaopendata.sent') END AS version
  FROM j
),
s AS (
  SELECT *, max(version) OVER (PARTITION BY feed ORDER BY polled_at, poll_id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
  FROM v
)
SELECT poll_id, feed, polled_at, version,
       CASE WHEN status IS NULL OR status <> 200 THEN 'failed'
            WHEN version IS NULL THEN 'invalid'
            WHEN prior IS NULL OR version > prior THEN 'accepted'
            WHEN version = prior THEN 'repeat'
            ELSE 'regression' END AS outcome
FROM s
"""

_ACCEPTED = f"""
accepted AS (
  SELECT g.poll_id, g.feed, g.polled_at, w.payload
  FROM ({WEATHER_VERSION_GATE_SQL}) g
  JOIN (SELECT DISTINCT ON (poll_id) poll_id,
               CASE WHEN payload IS NOT NULL AND json_valid(payload) THEN payload END AS payload
        FROM weather_polls) w USING (poll_id)
  WHERE g.outcome = 'accepted'
),
stations AS (
  SELECT poll_id, feed, polled_at,
         CAST(json_extract(payload, '$.cwaopendata.dataset.Station') AS JSON[]) AS arr
  FROM accepted
  WHERE json_type(payload, '$.cwaopendata.dataset.Station') = 'ARRAY'
),
records AS (
  SELECT poll_id, feed, polled_at, unnest(arr) AS rec, generate_subscripts(arr, 1) - 1 AS position
  FROM stations
)"""

# Successful polls with an unusable body and the first reason that applies.
RAW_RECORD_QUARANTINE_SQL = """
WITH p AS (
  SELECT * FROM weather_polls WHERE status = 200
  QUALIFY row_number() OVER (PARTITION BY poll_id ORDER BY polled_at) = 1
),
r AS (
  SELECT poll_id, feed, polled_at,
         CASE WHEN payload IS NULL THEN 'null_payload'
              WHEN NOT json_valid(payload) THEN 'not_json'
              WHEN json_type(CASE WHEN json_valid(payload) THEN payload END, '$.cwaopendata.sent')
                   IS DISTINCT FROM 'VARCHAR' THEN 'no_version' END AS reason
  FROM p
)
SELECT * FROM r WHERE reason IS NOT NULL
"""

# Archive location of every accepted poll.
WEATHER_CAPTURE_ARCHIVE_SQL = f"""
WITH {_ACCEPTED.strip()}
SELECT poll_id, feed, CAST((polled_at AT TIME ZONE 'UTC') + INTERVAL 8 HOUR AS DATE) AS capture_date,
       feed || '_raw/' || strftime((polled_at AT TIME ZONE 'UTC') + INTERVAL 8 HOUR, '%Y/%m/%d/%Y%m%d_%H%M%S') || '.json'
         AS archive_path
FROM accepted
"""

# One record per station of each accepted payload (record compared as parsed JSON).
WEATHER_UNWRAP_RECORDS_SQL = f"""
WITH {_ACCEPTED.strip()}
SELECT poll_id, CAST(position AS INTEGER) AS position, json_extract_string(rec, '$.StationId') AS station_id,
       feed || '_cleaned/' || strftime((polled_at AT TIME ZONE 'UTC') + INTERVAL 8 HOUR, '%Y/%m/%d/%Y%m%d_%H%M%S') || '.json'
         AS cleaned_path,
       CAST(rec AS VARCHAR) AS record
FROM records
"""

_NUM = "NULLIF(CAST(json_extract_string(rec, '{p}') AS DOUBLE), -99)"
_INT = "CAST(NULLIF(CAST(json_extract_string(rec, '{p}') AS DOUBLE), -99) AS BIGINT)"
_TS = ("strptime(NULLIF(json_extract_string(rec, '{p}'), '-99'), "
       "['%Y-%m-%dT%H:%M:%S%z', '%Y-%m-%dT%H:%M:%S.%g%z', '%Y-%m-%dT%H:%M:%S.%f%z'])")
_OBS_TS = ("strptime(json_extract_string(rec, '$.ObsTime.DateTime'), "
           "['%Y-%m-%dT%H:%M:%S%z', '%Y-%m-%dT%H:%M:%S.%g%z', '%Y-%m-%dT%H:%M:%S.%f%z'])")
_WE = "$.WeatherElement"

# Typed staging rows per record and WGS84 coordinate.
STG_WEATHER_SQL = f"""
WITH {_ACCEPTED.strip()},
coords AS (
  SELECT poll_id, rec, unnest(CAST(json_extract(rec, '$.GeoInfo.Coordinates') AS JSON[])) AS c
  FROM records WHERE json_type(rec, '$.GeoInfo.Coordinates') = 'ARRAY'
)
SELECT poll_id,
  json_extract_string(rec, '$.StationId') AS station_id,
  json_extract_string(rec, '$.StationName') AS station_name,
  json_extract_string(rec, '$.GeoInfo.TownName') AS town_name,
  json_extract_string(rec, '$.GeoInfo.CountyName') AS county_name,
  {_INT.format(p='$.GeoInfo.TownCode')} AS town_code,
  {_INT.format(p='$.GeoInfo.CountyCode')} AS county_code,
  {_NUM.format(p='$.GeoInfo.StationAltitude')} AS station_altitude,
  json_extract_string(c, '$.CoordinateName') AS coordinate_name,
  NULLIF(CAST(json_extract_string(c, '$.StationLatitude') AS DOUBLE), -99) AS latitude,
  NULLIF(CAST(json_extract_string(c, '$.StationLongitude') AS DOUBLE), -99) AS longitude,
  {_OBS_TS} AS observation_timestamp,
  NULLIF(json_extract_string(rec, '{_WE}.VisibilityDescription'), '-99') AS visibility_description,
  {_NUM.format(p=_WE + '.AirTemperature')} AS air_temperature,
  {_NUM.format(p=_WE + '.AirPressure')} AS air_pressure,
  {_NUM.format(p=_WE + '.RelativeHumidity')} AS relative_humidity,
  {_NUM.format(p=_WE + '.WindSpeed')} AS wind_speed,
  {_NUM.format(p=_WE + '.WindDirection')} AS wind_direction,
  {_INT.format(p=_WE + '.UVIndex')} AS uv_index,
  {_NUM.format(p=_WE + '.SunshineDuration')} AS sunshine_duration,
  {_NUM.format(p=_WE + '.Now.Precipitation')} AS precipitation,
  NULLIF(json_extract_string(rec, '{_WE}.Weather'), '-99') AS weather_description,
  {_NUM.format(p=_WE + '.DailyExtreme.DailyLow.TemperatureInfo.AirTemperature')} AS daily_low_temp,
  {_TS.format(p=_WE + '.DailyExtreme.DailyLow.TemperatureInfo.Occurred_at.DateTime')} AS daily_low_temp_at,
  {_NUM.format(p=_WE + '.DailyExtreme.DailyHigh.TemperatureInfo.AirTemperature')} AS daily_high_temp,
  {_TS.format(p=_WE + '.DailyExtreme.DailyHigh.TemperatureInfo.Occurred_at.DateTime')} AS daily_high_temp_at,
  {_NUM.format(p=_WE + '.GustInfo.PeakGustSpeed')} AS peak_gust_speed,
  {_NUM.format(p=_WE + '.GustInfo.Occurred_at.WindDirection')} AS gust_direction,
  {_TS.format(p=_WE + '.GustInfo.Occurred_at.DateTime')} AS gust_occurred_at,
  {_NUM.format(p=_WE + '.Max10MinAverage.WindSpeed')} AS max_10min_avg_wind_speed,
  {_NUM.format(p=_WE + '.Max10MinAverage.Occurred_at.WindDirection')} AS max_10min_avg_wind_direction,
  {_TS.format(p=_WE + '.Max10MinAverage.Occurred_at.DateTime')} AS max_10min_avg_wind_at
FROM coords
WHERE json_extract_string(c, '$.CoordinateName') = 'WGS84'
"""

# Every coordinate entry of every record.
WEATHER_COORDINATES_SQL = f"""
WITH {_ACCEPTED.strip()},
arrs AS (
  SELECT poll_id, position AS record_position, json_extract_string(rec, '$.StationId') AS station_id,
         CAST(json_extract(rec, '$.GeoInfo.Coordinates') AS JSON[]) AS arr
  FROM records WHERE json_type(rec, '$.GeoInfo.Coordinates') = 'ARRAY'
),
c AS (
  SELECT poll_id, record_position, station_id, unnest(arr) AS c, generate_subscripts(arr, 1) - 1 AS position
  FROM arrs
)
SELECT poll_id, CAST(record_position AS INTEGER) AS record_position, CAST(position AS INTEGER) AS position,
       station_id, json_extract_string(c, '$.CoordinateName') AS coordinate_name,
       json_extract_string(c, '$.CoordinateFormat') AS coordinate_format,
       NULLIF(CAST(json_extract_string(c, '$.StationLatitude') AS DOUBLE), -99) AS latitude,
       NULLIF(CAST(json_extract_string(c, '$.StationLongitude') AS DOUBLE), -99) AS longitude
FROM c
"""

# Records whose number of WGS84 coordinates is not one.
WGS84_COORDINATE_ANOMALIES_SQL = f"""
WITH {_ACCEPTED.strip()},
n AS (
  SELECT poll_id, position AS record_position, json_extract_string(rec, '$.StationId') AS station_id,
         CASE WHEN json_type(rec, '$.GeoInfo.Coordinates') = 'ARRAY'
              THEN len(list_filter(CAST(json_extract(rec, '$.GeoInfo.Coordinates') AS JSON[]),
                                   lambda x: json_extract_string(x, '$.CoordinateName') = 'WGS84'))
              ELSE 0 END AS wgs84_count
  FROM records
)
SELECT poll_id, CAST(record_position AS INTEGER) AS record_position, station_id,
       CAST(wgs84_count AS INTEGER) AS wgs84_count
FROM n WHERE wgs84_count <> 1
"""

# Distinct weather station attribute combinations.
DIM_WEATHER_STATIONS_SQL = f"""
WITH stg AS ({STG_WEATHER_SQL})
SELECT DISTINCT station_id, station_name, county_name, town_name, station_altitude, latitude, longitude FROM stg
"""

# Staging rows skipped by the incremental load.
LATE_WEATHER_ROWS_REPORT_SQL = f"""
WITH stg AS ({STG_WEATHER_SQL}),
m AS (SELECT max(observation_timestamp) AS mark FROM weather_obs_history)
SELECT poll_id, station_id, observation_timestamp,
       CASE WHEN observation_timestamp IS NULL THEN 'null_time' ELSE 'not_after_mark' END AS reason
FROM stg, m
WHERE observation_timestamp IS NULL OR (m.mark IS NOT NULL AND observation_timestamp <= m.mark)
"""

# Loaded observations whose station is missing from the current dimension.
ORPHAN_WEATHER_FACTS_SQL = f"""
WITH d AS ({DIM_WEATHER_STATIONS_SQL})
SELECT surrogate_key, weather_station_id_key, observation_timestamp FROM weather_obs_history h
WHERE weather_station_id_key IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM d WHERE d.station_id = h.weather_station_id_key)
"""

# Loaded observations with the attributes of each matching dimension row.
WEATHER_OBS_ENRICHED_SQL = f"""
WITH d AS ({DIM_WEATHER_STATIONS_SQL})
SELECT h.surrogate_key, h.weather_station_id_key, h.observation_timestamp, h.air_temperature,
       d.station_name, d.county_name, d.town_name, d.station_altitude, d.latitude, d.longitude
FROM weather_obs_history h LEFT JOIN d ON h.weather_station_id_key = d.station_id
"""

# First bike snapshot at or after each accepted poll, within ten minutes.
PAIR_WEATHER_BIKE_SNAPSHOTS_SQL = f"""
WITH {_ACCEPTED.strip()},
m AS (
  SELECT a.poll_id, a.feed, a.polled_at, s.snapshot_id, s.captured_at
  FROM accepted a LEFT JOIN bike_snapshots s
    ON s.captured_at >= a.polled_at AND s.captured_at <= a.polled_at + INTERVAL 10 MINUTE
  QUALIFY row_number() OVER (PARTITION BY a.poll_id ORDER BY s.captured_at NULLS LAST, s.snapshot_id) = 1
)
SELECT * FROM m
"""

# Violations of the raw weather checks.
CHECK_RAW_WEATHER_SQL = f"""
WITH {_ACCEPTED.strip()},
co AS (
  SELECT unnest(CAST(json_extract(rec, '$.GeoInfo.Coordinates') AS JSON[])) AS c
  FROM records WHERE json_type(rec, '$.GeoInfo.Coordinates') = 'ARRAY'
)
SELECT 'weather_raw:not_null:StationName' AS "check",
       (SELECT count(*) FROM records WHERE json_extract_string(rec, '$.StationName') IS NULL) AS failures
UNION ALL SELECT 'weather_raw:not_null:StationId',
       (SELECT count(*) FROM records WHERE json_extract_string(rec, '$.StationId') IS NULL)
UNION ALL SELECT 'weather_raw:not_null:WeatherElement.RelativeHumidity',
       (SELECT count(*) FROM records WHERE json_extract_string(rec, '$.WeatherElement.RelativeHumidity') IS NULL)
UNION ALL SELECT 'weather_raw:not_null:ObsTime.DateTime',
       (SELECT count(*) FROM records WHERE json_extract_string(rec, '$.ObsTime.DateTime') IS NULL)
UNION ALL SELECT 'weather_raw:not_null:GeoInfo.Coordinates.StationLatitude',
       (SELECT count(*) FROM co WHERE json_extract_string(c, '$.StationLatitude') IS NULL)
UNION ALL SELECT 'weather_raw:not_null:GeoInfo.Coordinates.StationLongitude',
       (SELECT count(*) FROM co WHERE json_extract_string(c, '$.StationLongitude') IS NULL)
UNION ALL SELECT 'weather_raw:between:RelativeHumidity:0:100',
       (SELECT count(*) FROM records
        WHERE TRY_CAST(json_extract_string(rec, '$.WeatherElement.RelativeHumidity') AS DOUBLE) < 0
           OR TRY_CAST(json_extract_string(rec, '$.WeatherElement.RelativeHumidity') AS DOUBLE) > 100)
"""

_WEATHER_MEASURES = """observation_timestamp, air_temperature, air_pressure, relative_humidity, wind_speed,
       precipitation, uv_index, sunshine_duration, weather_description, wind_direction, visibility_description,
       daily_low_temp, daily_high_temp"""

# Weather fact rows from all staging rows (random keys; compared without the key column).
FACT_WEATHER_FULL_REFRESH_SQL = f"""
WITH stg AS ({STG_WEATHER_SQL})
SELECT CAST(uuid() AS VARCHAR) AS surrogate_key, station_id AS weather_station_id_key, {_WEATHER_MEASURES}
FROM stg
"""

# Weather observations strictly newer than the history's latest.
FACT_WEATHER_LOAD_SQL = f"""
WITH f AS ({FACT_WEATHER_FULL_REFRESH_SQL}),
m AS (SELECT max(observation_timestamp) AS mark FROM weather_obs_history)
SELECT f.* FROM f, m
WHERE f.observation_timestamp IS NOT NULL AND (m.mark IS NULL OR f.observation_timestamp > m.mark)
"""

# Day-replacing weather load.
FACT_WEATHER_INSERT_OVERWRITE_SQL = f"""
WITH new AS ({FACT_WEATHER_LOAD_SQL}),
new_days AS (SELECT DISTINCT CAST(observation_timestamp AT TIME ZONE 'UTC' AS DATE) AS d FROM new)
SELECT surrogate_key, weather_station_id_key, {_WEATHER_MEASURES}
FROM weather_obs_history
WHERE observation_timestamp IS NULL
   OR CAST(observation_timestamp AT TIME ZONE 'UTC' AS DATE) NOT IN (SELECT d FROM new_days)
UNION ALL SELECT * FROM new
"""

_WEATHER_KEY = """CAST(
  CASE WHEN ('0x' || substr(md5(station_id || ':' || CAST(epoch_us(observation_timestamp) AS VARCHAR)), 1, 16))::UBIGINT::HUGEINT
            >= 9223372036854775808
       THEN ('0x' || substr(md5(station_id || ':' || CAST(epoch_us(observation_timestamp) AS VARCHAR)), 1, 16))::UBIGINT::HUGEINT
            - 18446744073709551616
       ELSE ('0x' || substr(md5(station_id || ':' || CAST(epoch_us(observation_timestamp) AS VARCHAR)), 1, 16))::UBIGINT::HUGEINT
  END AS BIGINT)"""

# Weather fact rows keyed deterministically by (station, observation time).
FACT_WEATHER_HASH_KEYED_SQL = f"""
WITH stg AS ({STG_WEATHER_SQL})
SELECT CASE WHEN station_id IS NULL OR observation_timestamp IS NULL THEN NULL ELSE {_WEATHER_KEY} END
         AS surrogate_key,
       station_id AS weather_station_id_key, {_WEATHER_MEASURES}
FROM stg
"""

# The weather dimension as stored by county (empty county names come back NULL).
DIM_WEATHER_STATIONS_BY_COUNTY_SQL = f"""
WITH d AS ({DIM_WEATHER_STATIONS_SQL})
SELECT station_id, station_name, NULLIF(county_name, '') AS county_name, town_name, station_altitude,
       latitude, longitude
FROM d
"""
