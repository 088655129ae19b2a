"""Judging URLs by pattern rules, each looked up by its rarest word.

A rule names the literal words that any URL it fits must have.  The one that is
rarest in the URLs at hand is its key; a URL's words fetch the rules keyed by
them, and only those rules' regular expressions run.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.llm.tables import LOOKUP_ROWS


class UrlRule(NamedTuple):
    """A regular expression over host and path together; ``words`` are lower-case runs of letters and digits it implies."""

    name: str
    pattern: str
    words: tuple[str, ...]
    verdict: str
    is_site: bool


def site_rule(name: str, verdict: str) -> UrlRule:
    """A host, its subdomains and a beginning of the path, as ``example.com/en/``."""
    host, slash, path = name.partition("/")
    host = host.lower()
    # The last path word may go on in the URL, so only words that end inside the rule are sure.
    sure = re.findall("[a-z0-9]+", host) + re.findall("([a-z0-9]+)(?=[^a-z0-9])", path.lower())
    return UrlRule(name, rf"^([^/]*\.)?{re.escape(host)}{re.escape(slash + path)}", tuple(sure), verdict, True)


def word_rule(word: str, verdict: str = "block") -> UrlRule:
    """A whole word of the host name, as ``casino`` in ``casino-win.example.org``."""
    return UrlRule(word, rf"^[^/]*(?<![a-z0-9]){word}(?![a-z0-9])[^/]*(/|$)", (word,), verdict, False)


# Words that mark sites of adverts, gambling and adult content.
BLOCKED_HOST_WORDS = ("ads", "adult", "bet", "bets", "casino", "gambling", "lottery", "poker", "porn", "sex", "slots", "xxx")
DEFAULT_RULES = tuple(word_rule(word) for word in BLOCKED_HOST_WORDS)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What follows the first ``://`` up to ``/ ? #``, with A-Z in lower case, and what follows up to ``? #``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def judge_urls(pages: DataFrame, rules: tuple[UrlRule, ...]) -> DataFrame:
    """Add host, path, rule and verdict to rows with a ``url``; columns of these names are replaced.

    Site rules come first, the longest of them wins, and ``rule`` names it; else
    any other blocking rule blocks, and what no rule fits is allowed.  A null URL
    or one without ``://`` has an empty host and path and is allowed.
    """
    pages = pages.drop("host", "path", "rule", "verdict")
    host, path = host_and_path(F.col("url"))
    pages = pages.withColumns({"host": host, "path": path})
    places = pages.select("host", "path").distinct()
    words = places.select("host", "path", F.explode(F.array_distinct(
        F.split(F.lower(F.concat("host", "path")), "[^a-z0-9]+"))).alias("word"))

    table = pages.sparkSession.createDataFrame(
        [(k, *rule) for k, rule in enumerate(rules)],
        "id int, name string, pattern string, words array<string>, verdict string, is_site boolean")
    # A list of rules may be long: beyond this size Spark chooses the joins.
    small = F.broadcast if len(rules) <= LOOKUP_ROWS else lambda rows: rows
    literal = table.select("id", F.explode("words").alias("word"))
    often = words.join(small(literal.select("word").distinct()), "word").groupBy("word").count()
    keys = literal.join(often, "word", "left").groupBy("id").agg(F.min(F.struct(F.coalesce("count", F.lit(0)), "word"))["word"].alias("word"))
    index = table.join(keys, "id").select("word", "name", "pattern", "verdict", "is_site")

    fits = words.join(small(index), "word").where(F.expr("concat(host, path) rlike pattern"))
    best = fits.groupBy("host", "path").agg(F.max(F.struct(
        "is_site", F.when(F.col("is_site"), F.length("name")).otherwise(0).alias("size"), (F.col("verdict") == "block").alias("blocks"),
        "name", "verdict")).alias("best"))
    return pages.join(best, ["host", "path"], "left").withColumns({
        "rule": F.when(F.col("best.is_site"), F.col("best.name")),
        "verdict": F.coalesce("best.verdict", F.lit("allow"))}).drop("best")
