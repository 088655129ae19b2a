"""stationflow: a Spark warehouse for recurring JSON snapshots of bike-share
station status and weather observations.

The package turns raw captures (one API response per row or file) into typed
staging rows, station dimensions and day-partitioned fact tables, with the
incremental-load rules, archive layouts, streaming ingest and data-quality
checks that such a warehouse needs.

Layout:
  functions/  column expressions: strict casts, sentinels, time parsing, keys
  sources/    raw table access and the JSON file archive (write, list, read)
  operators/  DataFrame -> DataFrame building blocks (gate, unwrap, flatten,
              dimensions, incremental loads, checks, as-of pairing)
  plans/      the named warehouse jobs, each a function of (spark, data_dir)
  streaming/  Structured Streaming versions of the ingest jobs
"""

__version__ = "0.1.0"
