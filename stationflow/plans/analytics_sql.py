"""DuckDB SQL stating what the analytics jobs return (used by the test suite)."""

from stationflow.plans.bike_sql import STG_BIKE_STATUS_SQL
from stationflow.plans.weather_sql import WEATHER_VERSION_GATE_SQL

# Availability per station, local day and local hour over distinct readings.
STATION_AVAILABILITY_HOURLY_SQL = f"""
WITH stg AS ({STG_BIKE_STATUS_SQL}),
r AS (
  SELECT DISTINCT ON (station_id, api_request_at) * FROM stg
  WHERE station_id IS NOT NULL AND api_request_at IS NOT NULL
)
SELECT station_id,
       CAST((api_request_at AT TIME ZONE 'UTC') + INTERVAL 8 HOUR AS DATE) AS day,
       CAST(hour((api_request_at AT TIME ZONE 'UTC') + INTERVAL 8 HOUR) AS INTEGER) AS hour,
       count(*) AS readings, avg(available_bikes) AS avg_available_bikes, avg(empty_docks) AS avg_empty_docks,
       min(available_bikes) AS min_available_bikes,
       avg(CASE WHEN available_bikes = 0 THEN 1.0 ELSE 0.0 END) AS empty_share,
       avg(CASE WHEN empty_docks = 0 THEN 1.0 ELSE 0.0 END) AS full_share
FROM r GROUP BY 1, 2, 3
"""

# Age of accepted versions at capture, per feed and local day.
WEATHER_FEED_FRESHNESS_SQL = f"""
WITH g AS ({WEATHER_VERSION_GATE_SQL}),
a AS (
  SELECT feed, polled_at,
         try_strptime(version, ['%Y-%m-%dT%H:%M:%S%z', '%Y-%m-%dT%H:%M:%S.%g%z', '%Y-%m-%dT%H:%M:%S.%f%z']) AS sent
  FROM g WHERE outcome = 'accepted'
)
SELECT feed, CAST((polled_at AT TIME ZONE 'UTC') + INTERVAL 8 HOUR AS DATE) AS day,
       count(*) AS versions, count(sent) AS timed_versions,
       avg((epoch_us(polled_at) - epoch_us(sent)) / 1000000.0) AS avg_age_seconds,
       max((epoch_us(polled_at) - epoch_us(sent)) / 1000000.0) AS max_age_seconds
FROM a GROUP BY 1, 2
"""

# Maximal runs of inactive readings per station (gaps and islands over distinct readings).
STATION_OUTAGE_PERIODS_SQL = f"""
WITH stg AS ({STG_BIKE_STATUS_SQL}),
r AS (
  SELECT station_id, api_request_at, min(is_active) AS is_active FROM stg
  WHERE station_id IS NOT NULL AND api_request_at IS NOT NULL AND is_active IS NOT NULL
  GROUP BY 1, 2
),
m AS (
  SELECT *,
    max(CASE WHEN is_active <> 0 THEN api_request_at END) OVER (
      PARTITION BY station_id ORDER BY api_request_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
      AS last_active_at,
    min(CASE WHEN is_active <> 0 THEN api_request_at END) OVER (
      PARTITION BY station_id ORDER BY api_request_at ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
      AS resumed_at
  FROM r
)
SELECT station_id, min(api_request_at) AS outage_start, max(api_request_at) AS outage_end, count(*) AS readings,
       last_active_at, min(resumed_at) AS resumed_at
FROM m WHERE is_active = 0
GROUP BY station_id, last_active_at
"""

# Runs of a feed's non-empty responses in which a station is missing.
STATION_ABSENCE_PERIODS_SQL = """
WITH s AS (
  SELECT snapshot_id, feed, page, captured_at,
         lead(captured_at) OVER w AS next_t,
         lag(captured_at) OVER w AS prev_t
  FROM bike_snapshots WHERE len(retVal) > 0
  WINDOW w AS (PARTITION BY feed, page ORDER BY captured_at, snapshot_id)
),
last_t AS (SELECT feed, page, max(captured_at) AS feed_last FROM s GROUP BY 1, 2),
seen AS (
  SELECT DISTINCT b.snapshot_id, CAST(e.sno AS BIGINT) AS station_id
  FROM bike_snapshots b, unnest(b.retVal) AS u(e) WHERE e.sno IS NOT NULL
),
a AS (
  SELECT s.feed, s.page, seen.station_id, s.snapshot_id, s.captured_at, s.next_t,
         lead(s.snapshot_id) OVER v AS next_seen_id, lead(s.captured_at) OVER v AS next_seen_t
  FROM seen JOIN s USING (snapshot_id)
  WINDOW v AS (PARTITION BY s.feed, s.page, seen.station_id ORDER BY s.captured_at, s.snapshot_id)
)
SELECT a.feed, a.page, a.station_id, a.captured_at AS last_seen_at, a.next_t AS absent_from,
       COALESCE(r.prev_t, l.feed_last) AS absent_to, a.next_seen_t AS returned_at
FROM a
LEFT JOIN s r ON r.snapshot_id = a.next_seen_id
LEFT JOIN last_t l ON l.feed IS NOT DISTINCT FROM a.feed AND l.page IS NOT DISTINCT FROM a.page
WHERE a.next_t IS NOT NULL AND (a.next_seen_t IS NULL OR a.next_t < a.next_seen_t)
"""

# Changes of each station's reported attributes between consecutive distinct readings.
STATION_STATUS_CHANGES_SQL = f"""
WITH stg AS ({STG_BIKE_STATUS_SQL}),
r AS (
  SELECT station_id, api_request_at,
         min({{'station_name': station_name, 'district': district, 'address': address,
               'latitude': latitude, 'longitude': longitude}}) AS a
  FROM stg WHERE station_id IS NOT NULL AND api_request_at IS NOT NULL GROUP BY 1, 2
),
l AS (
  SELECT *, lag(a) OVER w AS prev_a, lag(api_request_at) OVER w AS previous_at
  FROM r WINDOW w AS (PARTITION BY station_id ORDER BY api_request_at)
)
SELECT station_id, api_request_at AS changed_at, a.station_name, a.district, a.address, a.latitude, a.longitude,
       previous_at
FROM l WHERE previous_at IS NULL OR prev_a IS DISTINCT FROM a
"""

# Attribute versions of each station with their validity intervals.
STATION_DIMENSION_HISTORY_SQL = f"""
WITH c AS ({STATION_STATUS_CHANGES_SQL})
SELECT station_id, station_name, district, address, latitude, longitude, changed_at AS valid_from,
       lead(changed_at) OVER (PARTITION BY station_id ORDER BY changed_at) AS valid_to,
       lead(changed_at) OVER (PARTITION BY station_id ORDER BY changed_at) IS NULL AS is_current
FROM c
"""
