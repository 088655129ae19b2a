"""Feed version gate: keep only polls that bring a new version of their feed.

A poll is valid when it succeeded (status 200) and its body is one JSON value
holding a text version at ``cwaopendata.sent``.  Within a feed, in poll order,
a valid poll is accepted when its version is greater (by code points) than
every earlier valid version; otherwise it is a repeat or a regression.
Versions are compared exactly as given.

The running maximum of earlier versions is an ordered scan over the polls of
a feed (``running_extreme``), computed on the narrow key columns only; the
payloads are joined back by poll id where a job needs them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.functions import variant_kind
from stationflow.operators.scan import running_extreme
from stationflow.schemas import ENVELOPE_VERSION_DDL

ACCEPTED = "accepted"
REPEAT = "repeat"
REGRESSION = "regression"
FAILED = "failed"
INVALID = "invalid"

OK_STATUS = 200


def is_single_json_value(text: Column) -> Column:
    """True when the text is exactly one JSON value (truncated or concatenated bodies are not).

    Wrapping the text in brackets makes any trailing content a syntax error,
    and the array length must then be exactly one.  The check streams over the
    tokens without building the value, so it has no size limit.
    """
    return F.coalesce(F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1, F.lit(False))


def with_version(polls: DataFrame) -> DataFrame:
    """Add ``json_ok`` (body is one JSON value) and ``version`` (text at cwaopendata.sent, or NULL)."""
    envelope = F.from_json(F.col("payload"), ENVELOPE_VERSION_DDL)
    sent = envelope["cwaopendata"]["sent"]
    json_ok = F.col("payload").isNotNull() & is_single_json_value(F.col("payload"))
    return (polls
            .withColumn("json_ok", json_ok)
            .withColumn("_sent", F.when(F.col("json_ok"), sent))
            .withColumn("version", F.when(variant_kind(F.col("_sent")) == "string",
                                          F.variant_get(F.col("_sent"), "$", "string")))
            .drop("_sent"))


def distinct_polls(polls: DataFrame) -> DataFrame:
    """One row per poll id (repeated rows of a poll are copies).

    ``dropDuplicates`` aggregates partially before the shuffle, so a poll
    logged many times costs one row per task, not one task for all copies.
    """
    return polls.dropDuplicates(["poll_id"])


def gate_decisions(polls: DataFrame, buckets: int | None = None, starting: DataFrame | None = None) -> DataFrame:
    """One row per distinct poll: poll_id, feed, polled_at, version (NULL unless valid), outcome.

    Versions are extracted first and copies removed on the narrow key
    columns, so payloads are never shuffled.  ``starting`` (feed, version) holds
    the last version of each feed from an earlier run; feeds without one start afresh.
    """
    checked = with_version(polls.select("poll_id", "feed", "polled_at", "status", "payload"))
    valid = (F.col("status") == OK_STATUS) & F.col("version").isNotNull()
    keyed = distinct_polls(checked.select(
        "poll_id", "feed", "polled_at",
        F.when(valid, F.col("version")).alias("version"),
        F.coalesce(F.col("status") == OK_STATUS, F.lit(False)).alias("_ok"),
    ))
    scanned = running_extreme(keyed, "version", "_prior", order_cols=["polled_at", "poll_id"],
                              group_cols=["feed"], agg="max", direction="before", buckets=buckets)
    if starting is not None:
        scanned = scanned.join(starting.select("feed", F.col("version").alias("_start")), "feed", "left") \
            .withColumn("_prior", F.greatest("_prior", "_start"))
    outcome = (F.when(~F.col("_ok"), F.lit(FAILED))
               .when(F.col("version").isNull(), F.lit(INVALID))
               .when(F.col("_prior").isNull() | (F.col("version") > F.col("_prior")), F.lit(ACCEPTED))
               .when(F.col("version") == F.col("_prior"), F.lit(REPEAT))
               .otherwise(F.lit(REGRESSION)))
    return scanned.select("poll_id", "feed", "polled_at", "version", outcome.alias("outcome"))


def accepted_polls(polls: DataFrame, buckets: int | None = None,
                   decisions: DataFrame | None = None) -> DataFrame:
    """The accepted polls with their payloads: poll_id, feed, polled_at, version, payload.

    ``decisions`` may pass an already computed ``gate_decisions`` of ``polls``.
    """
    if decisions is None:
        decisions = gate_decisions(polls, buckets)
    decisions = decisions.where(F.col("outcome") == ACCEPTED).select("poll_id", "version")
    bodies = polls.select("poll_id", "feed", "polled_at", "payload").join(decisions, "poll_id")
    return distinct_polls(bodies).select("poll_id", "feed", "polled_at", "version", "payload")


def quarantine_reasons(polls: DataFrame) -> DataFrame:
    """Successful polls whose body is unusable, with the first reason that applies.

    Returns (poll_id, feed, polled_at, reason) with reason 'null_payload',
    'not_json' or 'no_version'.
    """
    checked = with_version(distinct_polls(polls.where(F.col("status") == OK_STATUS)))
    reason = (F.when(F.col("payload").isNull(), F.lit("null_payload"))
              .when(~F.col("json_ok"), F.lit("not_json"))
              .when(F.col("version").isNull(), F.lit("no_version")))
    return (checked.select("poll_id", "feed", "polled_at", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def usable_polls(polls: DataFrame) -> DataFrame:
    """Successful polls with a usable body, passed on unchanged (all input columns)."""
    checked = with_version(distinct_polls(polls.where(F.col("status") == OK_STATUS)))
    return checked.where(F.col("version").isNotNull()).drop("json_ok", "version")
