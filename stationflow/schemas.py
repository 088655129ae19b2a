"""Raw and modelled schemas.

Raw leaves are text on purpose: feeds send numbers quoted in some places and
bare in others, and a text leaf accepts both, so every conversion happens
once, explicitly, in staging.
"""

from __future__ import annotations

# One station entry of a bike feed response (the elements of retVal).
BIKE_STATION_DDL = (
    "sno string, sna string, snaen string, scity string, scityen string, sarea string, "
    "sareaen string, ar string, aren string, lat string, lng string, tot string, sbi string, "
    "bemp string, act string, mday string, sbi_detail struct<yb2: string, eyb: string>"
)

# A bike response as archived: one JSON object per file.
BIKE_RESPONSE_DDL = f"updated_at string, retCode string, retVal array<struct<{BIKE_STATION_DDL}>>"

# One weather station record, as found in the feed envelope's Station array.
WEATHER_RECORD_DDL = (
    "StationId string, StationName string, ObsTime struct<DateTime: string>, "
    "GeoInfo struct<Coordinates: array<struct<CoordinateName: string, CoordinateFormat: string, "
    "StationLatitude: string, StationLongitude: string>>, StationAltitude: string, "
    "CountyName: string, TownName: string, CountyCode: string, TownCode: string>, "
    "WeatherElement struct<Weather: string, VisibilityDescription: string, SunshineDuration: string, "
    "Now: struct<Precipitation: string>, WindDirection: string, WindSpeed: string, "
    "AirTemperature: string, RelativeHumidity: string, AirPressure: string, UVIndex: string, "
    "Max10MinAverage: struct<WindSpeed: string, Occurred_at: struct<WindDirection: string, DateTime: string>>, "
    "GustInfo: struct<PeakGustSpeed: string, Occurred_at: struct<WindDirection: string, DateTime: string>>, "
    "DailyExtreme: struct<DailyHigh: struct<TemperatureInfo: struct<AirTemperature: string, "
    "Occurred_at: struct<DateTime: string>>>, DailyLow: struct<TemperatureInfo: struct<"
    "AirTemperature: string, Occurred_at: struct<DateTime: string>>>>>"
)

# The weather envelope, read only as far as the version and the station list.
# The version stays a variant so its JSON kind can be checked; stations stay
# raw JSON text so every field survives unwrapping.
ENVELOPE_VERSION_DDL = "cwaopendata struct<sent: variant>"
ENVELOPE_STATIONS_DDL = "cwaopendata struct<dataset: struct<Station: array<string>>>"

BIKE_FACT_COLUMNS = [
    "Surrogate_Key", "station_id_key", "api_request_at", "data_updated_at", "available_bikes",
    "empty_docks", "total_docks", "electric_bikes", "normal_bikes", "is_active",
]
BIKE_FACT_DDL = (
    "Surrogate_Key long, station_id_key long, api_request_at timestamp, data_updated_at timestamp_ntz, "
    "available_bikes long, empty_docks long, total_docks long, electric_bikes long, normal_bikes long, "
    "is_active long"
)

WEATHER_FACT_COLUMNS = [
    "surrogate_key", "weather_station_id_key", "observation_timestamp", "air_temperature",
    "air_pressure", "relative_humidity", "wind_speed", "precipitation", "uv_index",
    "sunshine_duration", "weather_description", "wind_direction", "visibility_description",
    "daily_low_temp", "daily_high_temp",
]
WEATHER_FACT_DDL = (
    "surrogate_key string, weather_station_id_key string, observation_timestamp timestamp, "
    "air_temperature double, air_pressure double, relative_humidity double, wind_speed double, "
    "precipitation double, uv_index long, sunshine_duration double, weather_description string, "
    "wind_direction double, visibility_description string, daily_low_temp double, daily_high_temp double"
)

BIKE_DIM_COLUMNS = ["station_id", "station_name", "district", "address", "latitude", "longitude"]
WEATHER_DIM_COLUMNS = ["station_id", "station_name", "county_name", "town_name", "station_altitude",
                       "latitude", "longitude"]

# Name of the day partition column of both fact tables (UTC date of the event time).
DAY_COLUMN = "event_date"
# Station columns of the fact tables, by which their files are sorted.
STATION_KEYS = ("station_id_key", "weather_station_id_key")
