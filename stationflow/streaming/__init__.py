"""Structured Streaming versions of the ingest jobs.

Streams read capture files as they land in a folder (``readStream`` over
Parquet), run the same transforms as the batch jobs, and commit output and
progress together through a checkpoint, so a stopped and restarted stream
neither repeats nor skips input.  ``run_available`` processes everything that
has arrived and stops (``trigger(availableNow=True)``).
"""
