"""Column expressions shared by every job: casts, sentinels, times, keys, JSON kinds.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from stationflow.functions.casts import (
    lenient_double, lenient_long, null_sentinel, null_text_sentinel,
    strict_double, strict_long, to_double, to_long,
)
from stationflow.functions.times import (
    OFFSET_PATTERN, LOCAL_OFFSET, in_local_day, lenient_compact_local, lenient_request_instant,
    local_date, local_time_path, parse_compact_local, parse_offset_instant,
    parse_request_instant, strict_offset_instant, utc_date, utc_text,
)
from stationflow.functions.keys import fingerprint64, instant_key_text, station_instant_key, wide_station_key
from stationflow.functions.json_values import variant_kind

__all__ = [
    "lenient_double", "lenient_long", "null_sentinel", "null_text_sentinel",
    "strict_double", "strict_long", "to_double", "to_long",
    "OFFSET_PATTERN", "LOCAL_OFFSET", "in_local_day", "lenient_compact_local", "lenient_request_instant",
    "local_date", "local_time_path", "parse_compact_local", "parse_offset_instant",
    "parse_request_instant", "strict_offset_instant", "utc_date", "utc_text",
    "fingerprint64", "instant_key_text", "station_instant_key", "variant_kind", "wide_station_key",
]
