"""Finding secrets in texts with patterns behind a trigram index.

Each pattern is reduced to the three-letter strings that any match must hold.
One pass over the texts makes the postings of those trigrams; a pattern's
candidates are the documents that its postings leave over, and the pattern runs
on those alone.  Patterns without such trigrams run on every text.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.llm.tables import lookup, stored


class SecretRule(NamedTuple):
    """Matches of ``pattern`` whose ``group`` has ``least`` characters or more."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


BASE_RULES = (
    SecretRule("assign", r"""((?i)password|passwd|secret|token|api_?key)(?-i)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    SecretRule("access", "AKIA[A-Z0-9]+", 0, 16),
    SecretRule("hex", "[0-9a-f]{32,}"),  # runs of 32 or more are the long ones among all maximal runs
)
MORE_RULES = (
    SecretRule("private_key", "-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    SecretRule("code_host", "gh[opsu]_[A-Za-z0-9]{36,}"),
    SecretRule("signed_token", r"eyJ[A-Za-z0-9_-]{8,}[.]eyJ[A-Za-z0-9_-]{8,}[.][A-Za-z0-9_-]+"),
    SecretRule("url_login", "://[^/:@?#\\x00-\\x20]+:[^/:@?#\\x00-\\x20]+@"),
)
RULES = BASE_RULES + MORE_RULES

# Beyond so many different strings, a part of a pattern is no longer spelled out.
_MOST_STRINGS = 32
# Arrays are gone through in runs of this length.  Each append copies what it appends to, which is one run at most.
_RUN = 128
_SPANS = "array<struct<start:int,order:int,kind:string,end:int>>"


def _strings(part) -> set[str] | None:
    """All strings that a parsed part can match, in lower case, if they are few."""
    name, value = str(part[0]), part[1]
    if name == "LITERAL":
        return {chr(value).lower()}
    if name == "IN" and all(str(kind) == "LITERAL" for kind, _ in value):
        return {chr(code).lower() for _, code in value}
    if name == "SUBPATTERN":
        return _joined(value[-1])
    if name == "BRANCH":
        options = [_joined(option) for option in value[1]]
        return None if None in options else set().union(*options)
    if name == "MAX_REPEAT" and value[1] <= 3:
        once = _joined(value[2])
        return once and {"".join(x) for n in range(value[0], value[1] + 1) for x in itertools.product(once, repeat=n)}
    return None


def _joined(parts) -> set[str] | None:
    whole = {""}
    for part in parts:
        more = _strings(part)
        if more is None or len(whole) * len(more) > _MOST_STRINGS:
            return None
        whole = {x + y for x in whole for y in more}
    return whole


def trigram_query(pattern: str) -> list[list[list[str]]]:
    """What lower-cased texts with a match must hold: of each clause one option, of an option all trigrams."""
    clauses, whole = [], {""}

    def close() -> None:
        if min(map(len, whole)) >= 3:
            options = {frozenset(x[i:i + 3] for i in range(len(x) - 2)) for x in whole}
            # An option that holds all of another one adds nothing.
            clauses.append(sorted(sorted(x) for x in options if not any(y < x for y in options)))

    # Case switches don't matter to lower-cased trigrams.
    for part in re._parser.parse(pattern.replace("(?i)", "").replace("(?-i)", "")):
        more = _strings(part)
        if more is None or len(whole) * len(more) > _MOST_STRINGS:
            close()
            whole = {""}
            if more is None:
                continue
        whole = {x + y for x in whole for y in more}
    close()
    return clauses


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _runs(items: Column) -> Column:
    """An array cut into arrays of ``_RUN`` elements."""
    return _bound(items, lambda all_: F.transform(
        F.sequence(F.lit(0), F.floor((F.greatest(F.size(all_), F.lit(1)) - 1) / _RUN).cast("int")), lambda k: F.slice(all_, k * _RUN + 1, _RUN)))


def _scanned(items: Column, add: Callable[[Column, Column], Column], kind: str) -> Column:
    """What ``add`` appends to ``out`` as it takes the items in turn, from a state (at, out) that starts at 0 and empty."""
    none = F.array().cast(kind)

    def add_run(done: Column, run: Column) -> Column:
        return F.aggregate(run, F.struct(done["at"].alias("at"), none.alias("out")), add,
                           lambda part: F.struct(part["at"].alias("at"), F.concat(done["out"], F.array(part["out"])).alias("out")))

    return F.flatten(F.aggregate(_runs(items), F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{kind}>").alias("out")), add_run, lambda done: done["out"]))


def candidates(docs: DataFrame, rules: tuple[SecretRule, ...]) -> DataFrame:
    """(doc_id, kinds): documents whose trigrams allow a match of the rules that have a trigram query."""
    rows = [(rule.kind, len(query), c, o, len(option), gram)
            for rule in rules for query in [trigram_query(rule.pattern)]
            for c, clause in enumerate(query) for o, option in enumerate(clause) for gram in option]
    queries = lookup(docs.sparkSession, rows, "kind string, clauses int, clause int, option int, grams int, gram string")
    wanted = F.array(*(F.lit(gram) for gram in sorted({row[-1] for row in rows})))
    held = _bound(F.lower("text"), lambda text: F.filter(wanted, lambda gram: F.contains(text, gram)))
    postings = docs.select("doc_id", F.explode(held).alias("gram"))
    options = postings.distinct().join(queries, "gram").groupBy("doc_id", "kind", "clauses", "clause", "option", "grams").count()
    clauses = options.where("count = grams").groupBy("doc_id", "kind", "clauses").agg(F.countDistinct("clause").alias("met"))
    return clauses.where("met = clauses").groupBy("doc_id").agg(F.collect_set("kind").alias("kinds"))


def _matches(rule: SecretRule, order: int) -> Column:
    """The rule's leftmost matches that don't overlap, as structs of start, order, kind and end.

    What lies between the matches and the matches themselves, taken in turn,
    add up to the positions.
    """
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.transform(F.split("text", rule.pattern, -1), F.length).alias("before"),
        F.transform(F.regexp_extract_all("text", pattern, F.lit(0)), F.length).alias("size"),
        F.transform(F.regexp_extract_all("text", pattern, F.lit(rule.group)), F.length).alias("value"))

    def add(done: Column, part: Column) -> Column:
        start = done["at"] + part["before"]
        end = start + F.coalesce(part["size"], F.lit(0))
        span = F.array(F.struct(start.alias("start"), F.lit(order).alias("order"), F.lit(rule.kind).alias("kind"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(part["value"] >= rule.least, F.concat(done["out"], span)).otherwise(done["out"]).alias("out"))

    return F.when(F.col("text").rlike(rule.pattern), _scanned(parts, add, _SPANS)).otherwise(F.array().cast(_SPANS))


def find_secrets(docs: DataFrame, rules: tuple[SecretRule, ...] = RULES, into: str = "secrets") -> DataFrame:
    """Add an array of (start, order, kind, end) by start and rule order to the documents, as column ``into``.

    ``docs``: doc_id, text and any other columns, which are kept; one named as
    ``into`` is replaced.  Positions are code points from 0, end exclusive.  Null
    and empty texts have no secrets; long ones are searched whole, in time that
    grows with their length.  Documents under a repeated or null doc_id are each
    searched on their own.
    """
    found = stored(candidates(docs, rules), "secret-candidates")
    # Built by Spark's size estimate of the stored table: a broadcast below its threshold, a shuffle above.
    marked = docs.alias("docs").join(found.alias("found"), F.expr("docs.doc_id <=> found.doc_id"), "left")
    none = F.array().cast(_SPANS)
    spans = [F.when(F.array_contains("found.kinds", rule.kind), _matches(rule, k)).otherwise(none) if trigram_query(rule.pattern) else _matches(rule, k)
             for k, rule in enumerate(rules)]
    secrets = F.when(F.col("text").isNull(), none).otherwise(F.array_sort(F.concat(*spans)))
    return marked.select(*(f"docs.`{name}`" for name in docs.columns if name.lower() != into.lower()), secrets.alias(into))


def masked(text: Column, secrets: Column) -> Column:
    """The text with every secret replaced by its kind in angle brackets; of overlapping ones the first counts."""
    def cut(done: Column, span: Column) -> Column:
        kept = F.array(F.struct(done["at"].alias("after"), span["start"].alias("start"), span["kind"].alias("kind")))
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"),
                        F.when(span["start"] >= done["at"], F.concat(done["out"], kept)).otherwise(done["out"]).alias("out"))

    def pieces(run: Column) -> Column:
        # Substrings are counted from the text's beginning, so each run takes its own part of the text first.
        first, last = run[0]["after"], F.element_at(run, -1)["start"]
        return _bound(F.substring(text, first + 1, last - first), lambda part: F.transform(run, lambda span: F.concat(
            F.substring(part, span["after"] - first + 1, span["start"] - span["after"]), F.lit("<"), span["kind"], F.lit(">"))))

    cuts = _scanned(secrets, cut, "array<struct<after:int,start:int,kind:string>>")
    end = F.array_max(F.transform(secrets, lambda span: span["end"]))
    whole = F.concat(F.array_join(F.flatten(F.transform(_runs(cuts), pieces)), ""), F.substring(text, end + 1, F.length(text)))
    return F.when(F.size(secrets) > 0, whole).otherwise(text)


def spans_text(secrets: Column) -> Column:
    """The spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
