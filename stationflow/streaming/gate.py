"""The weather version gate as a stateful stream.

State is one value per feed: the greatest version accepted so far, kept in
the checkpoint, so a version served again after a restart is not accepted
again.  Validity and the version text are computed JVM-side before the
state function; the function only orders one micro-batch of one feed and
compares versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from stationflow.operators.gate import OK_STATUS, with_version

GATE_STATE_DDL = "max_version string"
ACCEPTED_DDL = "poll_id long, feed string, polled_at timestamp, version string, payload string"


def feed_gate_state_function():
    """The per-feed state function (nested, so tasks carry it by value)."""
    def gate_feed(key, batches, state):
        import pandas as pd
        frames = [b for b in batches if len(b)]
        prior = state.get[0] if state.exists else None
        columns = ["poll_id", "feed", "polled_at", "version", "payload"]
        if not frames:
            yield pd.DataFrame(columns=columns)
            return
        polls = pd.concat(frames, ignore_index=True).sort_values(["polled_at", "poll_id"], kind="stable")
        keep = []
        for version in polls["version"]:
            ok = prior is None or version > prior
            keep.append(ok)
            if ok:
                prior = version
        if prior is not None:
            state.update((prior,))
        yield polls[keep][columns]
    return gate_feed


def gate_stream(polls: DataFrame) -> DataFrame:
    """Accepted polls of a poll stream: poll_id, feed, polled_at, version, payload."""
    checked = with_version(polls.select("poll_id", "feed", "polled_at", "status", "payload"))
    valid = checked.where((F.col("status") == OK_STATUS) & F.col("version").isNotNull()) \
        .select("poll_id", "feed", "polled_at", "version", "payload")
    return valid.groupBy("feed").applyInPandasWithState(
        feed_gate_state_function(), outputStructType=ACCEPTED_DDL, stateStructType=GATE_STATE_DDL,
        outputMode="append", timeoutConf=GroupStateTimeout.NoTimeout)
