"""DuckDB SQL stating what the bike jobs return, over views named like the raw tables.

Used by the test suite to check the Spark jobs on real tables.  Instants are
TIMESTAMPTZ; the 64-bit key is the first 16 hex digits of MD5 read as a
signed integer, exactly as ``stationflow.functions.keys`` computes it.
"""

# Typed bike staging rows (one per snapshot and station entry).
STG_BIKE_STATUS_SQL = """
WITH e AS (
  SELECT snapshot_id, updated_at, unnest(retVal) AS s FROM bike_snapshots
)
SELECT snapshot_id,
       CAST(s.sno AS BIGINT) AS station_id,
       s.sna AS station_name, s.sarea AS district,
       CAST(s.lat AS DOUBLE) AS latitude, CAST(s.lng AS DOUBLE) AS longitude,
       COALESCE(
         try_strptime(updated_at, ['%Y-%m-%dT%H:%M:%S%z', '%Y-%m-%dT%H:%M:%S.%f%z']),
         timezone('UTC', try_strptime(updated_at, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S']) - INTERVAL 8 HOUR)
       ) AS api_request_at,
       strptime(s.mday, '%Y%m%d%H%M%S') AS data_updated_at,
       CAST(s.sbi AS BIGINT) AS available_bikes, CAST(s.bemp AS BIGINT) AS empty_docks,
       CAST(s.tot AS BIGINT) AS total_docks, s.ar AS address, CAST(s.act AS BIGINT) AS is_active,
       CAST(s.sbi_detail.eyb AS BIGINT) AS electric_bikes, CAST(s.sbi_detail.yb2 AS BIGINT) AS normal_bikes
FROM e
"""

# 64-bit key of (station, instant): MD5 of '<station>:<epoch micros>', first 16 hex digits, signed.
_KEY = """CASE WHEN {s} IS NULL OR {t} IS NULL THEN NULL ELSE CAST(
  CASE WHEN ('0x' || substr(md5(CAST({s} AS VARCHAR) || ':' || CAST(epoch_us({t}) AS VARCHAR)), 1, 16))::UBIGINT::HUGEINT
            >= 9223372036854775808
       THEN ('0x' || substr(md5(CAST({s} AS VARCHAR) || ':' || CAST(epoch_us({t}) AS VARCHAR)), 1, 16))::UBIGINT::HUGEINT
            - 18446744073709551616
       ELSE ('0x' || substr(md5(CAST({s} AS VARCHAR) || ':' || CAST(epoch_us({t}) AS VARCHAR)), 1, 16))::UBIGINT::HUGEINT
  END AS BIGINT) END"""

BIKE_FACT_KEY_SQL = _KEY.format(s="station_id", t="api_request_at")

# Bike fact table rebuilt from all staging rows.
FACT_BIKE_STATUS_FULL_REFRESH_SQL = f"""
WITH stg AS ({STG_BIKE_STATUS_SQL})
SELECT {BIKE_FACT_KEY_SQL} AS Surrogate_Key, station_id AS station_id_key, api_request_at, data_updated_at,
       available_bikes, empty_docks, total_docks, electric_bikes, normal_bikes, is_active
FROM stg
"""

# Appended rows: staging rows strictly newer than the history's latest request time.
FACT_BIKE_STATUS_LOAD_SQL = f"""
WITH f AS ({FACT_BIKE_STATUS_FULL_REFRESH_SQL}),
m AS (SELECT max(api_request_at) AS mark FROM bike_status_history)
SELECT f.* FROM f, m WHERE f.api_request_at IS NOT NULL AND (m.mark IS NULL OR f.api_request_at > m.mark)
"""

# Distinct station attribute combinations.
DIM_BIKE_STATIONS_SQL = f"""
WITH stg AS ({STG_BIKE_STATUS_SQL})
SELECT DISTINCT station_id, station_name, district, address, latitude, longitude FROM stg
"""

# Latest snapshot per (feed, page) by captured_at, then snapshot_id.
LATEST_BIKE_SNAPSHOT_SQL = """
SELECT feed, page, snapshot_id, captured_at, updated_at FROM bike_snapshots
QUALIFY row_number() OVER (PARTITION BY feed, page ORDER BY captured_at DESC, snapshot_id DESC) = 1
"""

# Responses stored more than once.
SNAPSHOT_DUPLICATE_CAPTURES_SQL = """
SELECT feed, page, updated_at, count(*) AS copies, list_sort(list(snapshot_id)) AS snapshot_ids
FROM bike_snapshots GROUP BY feed, page, updated_at HAVING count(*) > 1
"""

# Staging rows skipped by the incremental load.
LATE_BIKE_ROWS_REPORT_SQL = f"""
WITH stg AS ({STG_BIKE_STATUS_SQL}),
m AS (SELECT max(api_request_at) AS mark FROM bike_status_history)
SELECT snapshot_id, station_id, api_request_at,
       CASE WHEN api_request_at IS NULL THEN 'null_time' ELSE 'not_after_mark' END AS reason
FROM stg, m
WHERE api_request_at IS NULL OR (m.mark IS NOT NULL AND api_request_at <= m.mark)
"""

# Facts with the attributes of each matching dimension row.
BIKE_STATUS_ENRICHED_SQL = f"""
WITH f AS ({FACT_BIKE_STATUS_FULL_REFRESH_SQL}), d AS ({DIM_BIKE_STATIONS_SQL})
SELECT f.Surrogate_Key, f.station_id_key, f.api_request_at, f.available_bikes, f.empty_docks, f.total_docks,
       d.station_name, d.district, d.address, d.latitude, d.longitude
FROM f LEFT JOIN d ON f.station_id_key = d.station_id
"""

# Exact distinct active stations per feed and local day (a valid answer for the estimate).
APPROX_ACTIVE_STATIONS_PER_DAY_SQL = f"""
WITH stg AS (
  SELECT b.feed, s.* FROM ({STG_BIKE_STATUS_SQL}) s JOIN bike_snapshots b USING (snapshot_id)
)
SELECT feed, CAST((api_request_at AT TIME ZONE 'UTC') + INTERVAL 8 HOUR AS DATE) AS day,
       CAST(count(DISTINCT station_id) AS DOUBLE) AS approx_stations
FROM stg WHERE is_active = 1 AND station_id IS NOT NULL AND api_request_at IS NOT NULL
GROUP BY 1, 2
"""

# Rows per UTC day after an appending load versus a day-replacing load.
INSERT_OVERWRITE_LOSS_REPORT_SQL = f"""
WITH new AS ({FACT_BIKE_STATUS_LOAD_SQL}),
hist AS (SELECT * FROM bike_status_history),
new_days AS (SELECT DISTINCT CAST(api_request_at AT TIME ZONE 'UTC' AS DATE) AS d FROM new),
appended AS (SELECT api_request_at FROM hist UNION ALL SELECT api_request_at FROM new),
replaced AS (
  SELECT api_request_at FROM hist
  WHERE api_request_at IS NULL OR CAST(api_request_at AT TIME ZONE 'UTC' AS DATE) NOT IN (SELECT d FROM new_days)
  UNION ALL SELECT api_request_at FROM new),
a AS (SELECT CAST(api_request_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS appended_rows
      FROM appended WHERE api_request_at IS NOT NULL GROUP BY 1),
r AS (SELECT CAST(api_request_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS replaced_rows
      FROM replaced WHERE api_request_at IS NOT NULL GROUP BY 1)
SELECT a.day, a.appended_rows, COALESCE(r.replaced_rows, 0) AS replaced_rows,
       a.appended_rows - COALESCE(r.replaced_rows, 0) AS lost_rows
FROM a LEFT JOIN r USING (day)
"""

# Archive location of every snapshot.
BIKE_CAPTURE_ARCHIVE_SQL = """
SELECT snapshot_id, feed, page,
       CAST((captured_at AT TIME ZONE 'UTC') + INTERVAL 8 HOUR AS DATE) AS capture_date,
       feed || '_raw/' || strftime((captured_at AT TIME ZONE 'UTC') + INTERVAL 8 HOUR, '%Y/%m/%d/%Y%m%d_%H%M%S')
         || CASE WHEN page IS NULL THEN '' ELSE '_p' || CAST(page AS VARCHAR) END || '.json' AS archive_path
FROM bike_snapshots
"""

# Violations of the raw bike not-null checks.
CHECK_RAW_BIKE_SQL = """
WITH e AS (SELECT unnest(retVal) AS s FROM bike_snapshots)
SELECT 'bike_raw:not_null:updated_at' AS "check", (SELECT count(*) FROM bike_snapshots WHERE updated_at IS NULL) AS failures
UNION ALL SELECT 'bike_raw:not_null:retVal.mday', (SELECT count(*) FROM e WHERE s.mday IS NULL)
UNION ALL SELECT 'bike_raw:not_null:retVal.sna', (SELECT count(*) FROM e WHERE s.sna IS NULL)
UNION ALL SELECT 'bike_raw:not_null:retVal.lng', (SELECT count(*) FROM e WHERE s.lng IS NULL)
UNION ALL SELECT 'bike_raw:not_null:retVal.sno', (SELECT count(*) FROM e WHERE s.sno IS NULL)
"""

# Mark and size of both loaded fact tables.
FACT_HIGH_WATER_MARKS_SQL = """
SELECT 'bike_status' AS fact_table, max(api_request_at) AS mark, count(*) AS row_count FROM bike_status_history
UNION ALL
SELECT 'weather_obs', max(observation_timestamp), count(*) FROM weather_obs_history
"""

# Day-replacing load: history rows on days that receive new rows are replaced by the new rows.
FACT_BIKE_STATUS_INSERT_OVERWRITE_SQL = f"""
WITH new AS ({FACT_BIKE_STATUS_LOAD_SQL}),
new_days AS (SELECT DISTINCT CAST(api_request_at AT TIME ZONE 'UTC' AS DATE) AS d FROM new)
SELECT Surrogate_Key, station_id_key, api_request_at, data_updated_at, available_bikes, empty_docks, total_docks,
       electric_bikes, normal_bikes, is_active
FROM bike_status_history
WHERE api_request_at IS NULL OR CAST(api_request_at AT TIME ZONE 'UTC' AS DATE) NOT IN (SELECT d FROM new_days)
UNION ALL SELECT * FROM new
"""

# Rebuild of every UTC day the snapshots cover from the full refresh; other history days stay.
REBUILD_FACT_DAYS_SQL = f"""
WITH full_rows AS ({FACT_BIKE_STATUS_FULL_REFRESH_SQL}),
days AS (SELECT DISTINCT CAST(api_request_at AT TIME ZONE 'UTC' AS DATE) AS d FROM full_rows
         WHERE api_request_at IS NOT NULL)
SELECT Surrogate_Key, station_id_key, api_request_at, data_updated_at, available_bikes, empty_docks, total_docks,
       electric_bikes, normal_bikes, is_active
FROM bike_status_history
WHERE api_request_at IS NULL OR CAST(api_request_at AT TIME ZONE 'UTC' AS DATE) NOT IN (SELECT d FROM days)
UNION ALL
SELECT * FROM full_rows
WHERE CAST(api_request_at AT TIME ZONE 'UTC' AS DATE) IN (SELECT d FROM days)
"""

# The merged fact table: one row per station and time, staged rows before loaded ones.
BIKE_FACT_MERGE_SQL = f"""
WITH s AS ({STG_BIKE_STATUS_SQL}),
n AS (
  SELECT station_id AS station_id_key, api_request_at, data_updated_at, available_bikes, empty_docks, total_docks, electric_bikes, normal_bikes, is_active
  FROM s WHERE station_id IS NOT NULL AND api_request_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY station_id, api_request_at ORDER BY snapshot_id DESC, available_bikes DESC NULLS LAST) = 1
),
o AS (
  SELECT * EXCLUDE (Surrogate_Key) FROM bike_status_history h
  WHERE NOT EXISTS (FROM n WHERE n.station_id_key = h.station_id_key AND n.api_request_at = h.api_request_at)
  QUALIFY station_id_key IS NULL OR api_request_at IS NULL
    OR row_number() OVER (PARTITION BY station_id_key, api_request_at ORDER BY Surrogate_Key DESC) = 1
)
SELECT {_KEY.format(s="station_id_key", t="api_request_at")} AS Surrogate_Key, *
FROM (FROM n UNION ALL BY NAME FROM o)
"""

# Old keys with the station number and microseconds in hex.
REKEY_BIKE_FACTS_SQL = f"""
SELECT Surrogate_Key AS old_key, station_id_key, api_request_at,
       lpad(to_hex(station_id_key), 16, '0') || lpad(to_hex(epoch_us(api_request_at)), 16, '0') AS wide_key
FROM (FROM bike_status_history UNION ALL BY NAME ({FACT_BIKE_STATUS_LOAD_SQL}))
"""

# Unbroken runs of readings without bikes or docks, over readings later than all captured before them.
STATION_ALERTS_SQL = f"""
WITH s AS ({STG_BIKE_STATUS_SQL}),
a AS (
  SELECT s.*, row_number() OVER (PARTITION BY station_id ORDER BY captured_at, snapshot_id, available_bikes DESC, empty_docks) AS place
  FROM s JOIN (SELECT snapshot_id, captured_at FROM bike_snapshots) USING (snapshot_id)
  WHERE station_id IS NOT NULL AND api_request_at IS NOT NULL AND available_bikes IS NOT NULL AND empty_docks IS NOT NULL
),
r AS (
  SELECT * FROM a
  QUALIFY coalesce(api_request_at > max(api_request_at) OVER (PARTITION BY station_id ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)
),
k AS (
  SELECT station_id, 'no_bikes' AS kind, api_request_at, available_bikes = 0 AS met FROM r
  UNION ALL SELECT station_id, 'no_docks', api_request_at, empty_docks = 0 FROM r
),
g AS (SELECT *, sum(CAST(NOT met AS INTEGER)) OVER (PARTITION BY station_id, kind ORDER BY api_request_at) AS run FROM k)
SELECT m.station_id, m.kind, min(m.api_request_at) AS started_at, min(e.api_request_at) AS ended_at
FROM g m LEFT JOIN g e ON NOT e.met AND e.station_id = m.station_id AND e.kind = m.kind AND e.run = m.run + 1
WHERE m.met GROUP BY m.station_id, m.kind, m.run
"""
