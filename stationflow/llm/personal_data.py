"""Finding personal data in texts, with exact rules and with a classifier that needs no labels.

Mail and IP addresses, card and phone numbers are found by exact rules.  People's
names and other personal numbers have none: a pattern, a word list and the words
in front each vote on every candidate.  Expectation-maximisation estimates from
their agreement alone how reliable each voter is, and its verdicts train the
classifier of votes and shapes that decides.  All of it runs as column functions;
only counts of vote and shape combinations, 2,048 at most, reach the driver.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from stationflow.llm.tables import stored

# Possessive, and starting only where a run of fitting characters starts, so that
# long runs take linear time; the matches are those of the plain patterns.
_LOCAL = "A-Za-z0-9._%+-"
EMAIL = rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9]){15,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"

_TITLES = "Mrs|Mr|Ms|Dr|Prof|Herr|Frau|Mme|Mlle|Sra|Sr"
_TITLE = rf"(?:{_TITLES})\.?\x20"
# A capitalised word that is no title and doesn't introduce a name.
_WORD = rf"(?!(?:{_TITLES}|Dear|Name|Contact|Signed|Author|By|Call|Sincerely|Regards|Liebe|Lieber|Cher|Chère|Querido|Querida)\b)\p{{Lu}}\p{{Ll}}++"
# Neither stands inside an address or right behind other digits.
NAME = rf"(?=\p{{Lu}})(?<![\p{{L}}0-9@._%+-])(?:{_TITLE}{_WORD}(?:\x20{_WORD})*+|{_WORD}(?:\x20{_WORD})++)(?![\p{{L}}{_LOCAL}]*+@)"
NUMBER = rf"(?=[0-9(])(?<![A-Za-z0-9@+./_-])(?<![0-9][\x20()./-]{{1,2}})\(?[0-9](?:[\x20()./-]{{0,2}}[0-9]){{6,14}}+(?![A-Za-z0-9])(?![{_LOCAL}]*+@)"
# What every address, card, phone or other number holds.
_DIGITS = r"[0-9][\x20()./0-9-]{5}"

BASE_KINDS = ("email", "ip", "card", "phone")
MORE_KINDS = ("name", "number")

# Common given names of the corpus's languages.
GIVEN_NAMES = (
    "Alexander Alice Andrea Andrew Anna Anne Antonio Barbara Carlos Carmen Catherine Charles Charlotte Christian Claire Daniel David "
    "Elena Elizabeth Emma Eric Fernando Francisco Franz George Hans Helen Isabel Jack James Jane Javier Jean Jennifer Jessica John "
    "Jorge Joseph Juan Julia Karl Laura Louis Lucia Luis Manuel Maria Marie Mark Martin Mary Michael Miguel Monika Nicolas Olivia Pablo "
    "Patricia Paul Pedro Peter Philippe Pierre Rachel Richard Robert Sandra Sarah Sofia Sophie Stefan Susan Thomas Ursula William Wolfgang"
).split()

# (pattern, word list, words in front) of each of MORE_KINDS; the last one is sought at the end of the text before.
VOTERS = (
    (rf"^{_TITLE}", rf"^(?:{_TITLE})?(?:{'|'.join(GIVEN_NAMES)})\b",
     r"(?i)\b(?:dear|name|named|called|contact|signed|author|sincerely|regards|liebe|lieber|heißt|cher|chère|appelle|querido|querida|llamo)\b\W{0,3}(?:is|:|me)?\W{0,3}$"),
    (r"^(?:\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}|[0-9]{3}-[0-9]{2}-[0-9]{4}|0[0-9]{1,4}[\x20/-][0-9]{4,9})$",
     r"^\(?0(?:0[1-9]|[1-9])",
     r"(?i)\b(?:tel|phone|telephone|mobile|cell|call|fax|ssn|passport|account|telefon|handy|konto|téléphone|compte|teléfono|cuenta)\b\W{0,3}(?:number|no|nr|is)?\W{0,3}$"),
)


class Reliability(NamedTuple):
    """What is taken for granted before any vote is seen, and how many candidates' worth it counts."""

    share: float = 0.02
    right: float = 0.7
    wrong: float = 0.02
    weight: float = 50.0


def running_totals(sizes: Column) -> Column:
    """The sums of an array's first 1, 2, ... values, in pieces of about the root of its length.

    Appending copies an array, so one pass over n values would copy n * n / 2 of them.
    """
    add = lambda sums, x: F.concat(sums, F.array(F.element_at(sums, -1) + x))
    zero = F.array(F.lit(0).cast("long"))

    def of_pieces(sizes: Column) -> Column:
        width = F.ceil(F.sqrt(F.size(sizes))).cast("int")
        return F.transform(F.sequence(F.lit(1), F.size(sizes), width), lambda k: F.aggregate(F.slice(sizes, k, width), zero, add))

    def shifted(pieces: Column) -> Column:
        first = F.aggregate(pieces, zero, lambda sums, piece: add(sums, F.element_at(piece, -1)))
        return F.flatten(F.zip_with(pieces, F.slice(first, 1, F.size(pieces)), lambda piece, start: F.transform(
            F.slice(piece, 2, F.size(piece)), lambda x: x + start)))

    # A transform of an array of one binds what is used several times, so it is computed once.
    once = lambda value, use: F.element_at(F.transform(F.array(value), use), 1)
    return F.when(F.size(sizes) == 0, F.array().cast("array<long>")).otherwise(once(once(sizes, of_pieces), shifted))


def matches(text: Column, pattern: str, holds: Column) -> Column:
    """The pattern's matches as structs of start, end, value and before (up to 40 characters in front of it).

    ``holds`` is a cheaper condition that is true of every text with a match.
    """
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.filter(F.arrays_zip(values.alias("value"), F.split(text, pattern, -1).alias("before")), lambda p: p["value"].isNotNull())
    bound = F.transform(F.array(parts), lambda p: F.arrays_zip(
        running_totals(F.transform(p, lambda x: F.length(x["before"]) + F.length(x["value"]))).alias("end"), p.alias("part")))
    found = F.transform(F.flatten(bound), lambda x: F.struct(
        (x["end"] - F.length(x["part"]["value"])).alias("start"), x["end"].alias("end"), x["part"]["value"].alias("value"),
        F.right(x["part"]["before"], F.lit(40)).alias("before")))
    return F.when(holds & text.rlike(pattern), found).otherwise(F.array().cast("array<struct<start:bigint,end:bigint,value:string,before:string>>"))


def exact_spans(text: Column, digits_near: Column) -> Column:
    """Spans of the exact rules: structs of kind, start and end, by kind, then start."""
    digits = lambda value: F.regexp_replace(value, "[^0-9]", "")
    part = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
    tests = (
        (EMAIL, text.contains("@"), lambda v: F.lit(True)),
        (IP, digits_near, lambda v: v.rlike(rf"^{part}(?:\.{part}){{3}}$")),
        (CARD, digits_near, lambda v: F.length(digits(v)).between(16, 19) & F.call_function("luhn_check", digits(v))),
        (PHONE, digits_near & text.contains("+"), lambda v: F.length(digits(v)).between(8, 15)),
    )
    of_kind = lambda kind, pattern, holds, test: F.transform(
        F.filter(matches(text, pattern, holds), lambda m: test(m["value"])),
        lambda m: F.struct(F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end")))
    return F.concat(*(of_kind(kind, *rule) for kind, rule in zip(BASE_KINDS, tests, strict=True)))


def candidates(text: Column, digits_near: Column) -> Column:
    """Possible names and numbers: structs of kind (its place in MORE_KINDS), start, end, votes and shape.

    ``votes`` has a bit for each voter; ``words``, ``long`` and ``opens`` (whether it opens a line or sentence) are below 8.
    """
    def rated(kind: int, found: Column) -> Column:
        def rate(m: Column) -> Column:
            votes = [F.when(m[of].rlike(pattern), 1 << k).otherwise(0) for k, (of, pattern) in enumerate(zip(("value", "value", "before"), VOTERS[kind], strict=True))]
            return F.struct(
                F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end"), (votes[0] + votes[1] + votes[2]).alias("votes"),
                F.least(F.size(F.split(m["value"], r"[\x20/.-]")), F.lit(7)).alias("words"), F.least((F.length(m["value"]) / 4).cast("int"), F.lit(7)).alias("long"),
                F.when(m["before"].rlike(r"(?:^|[.!?\n])\s*$"), 1).otherwise(0).alias("opens"))

        return F.transform(found, rate)

    # Addresses and phone numbers have their own rules.
    number = lambda m: ~m["value"].rlike(IP) & ~m["before"].rlike(r"\+[0-9][\x20().0-9-]*$")
    return F.concat(rated(0, matches(text, NAME, F.lit(True))), rated(1, F.filter(matches(text, NUMBER, digits_near), number)))


def voter_weights(counts: dict[int, float], start: Reliability = Reliability(), rounds: int = 100) -> tuple[float, list[tuple[float, float]]]:
    """Estimate how many candidates are real and how often each voter says yes to real and to other ones.

    ``counts``: candidates by votes.  Votes count as independent given the truth.
    """
    share, voters = start.share, [(start.right, start.wrong)] * 3
    for _ in range(rounds):
        real = {v: chance(v, share, voters) * n for v, n in counts.items()}
        n_real, n = sum(real.values()), sum(counts.values())
        said = [(sum(r for v, r in real.items() if v >> k & 1), sum(counts[v] - r for v, r in real.items() if v >> k & 1)) for k in range(3)]
        share = (n_real + start.weight * start.share) / (n + start.weight)
        voters = [((yes + start.weight * start.right) / (n_real + start.weight), (no + start.weight * start.wrong) / (n - n_real + start.weight)) for yes, no in said]
    return share, voters


def chance(votes: int, share: float, voters: list[tuple[float, float]]) -> float:
    """How likely a candidate with these votes is real."""
    real, other = share, 1 - share
    for k, (right, wrong) in enumerate(voters):
        real *= right if votes >> k & 1 else 1 - right
        other *= wrong if votes >> k & 1 else 1 - wrong
    return real / (real + other)


def train(cells: list[Row]) -> dict[str, list[float]]:
    """Weights of the span classifier: for each feature, one for each kind and value (8 a kind).

    ``cells``: candidates counted by kind, votes, words, long and opens.
    """
    shapes = ("words", "long", "opens")
    weights = {name: [0.0] * 8 * len(MORE_KINDS) for name in ("votes", *shapes)}
    for kind in range(len(MORE_KINDS)):
        own = [c for c in cells if c["kind"] == kind]
        counts = {v: float(sum(c["count"] for c in own if c["votes"] == v)) for v in range(8)}
        share, voters = voter_weights(counts)
        real = {v: chance(v, share, voters) for v in range(8)}
        for v in range(8):
            weights["votes"][8 * kind + v] = math.log(real[v] / (1 - real[v]))
        for name in shapes:
            sums = [[1.0, 1.0] for _ in range(8)]
            for c in own:
                sums[c[name]][0] += c["count"] * real[c["votes"]]
                sums[c[name]][1] += c["count"] * (1 - real[c["votes"]])
            totals = [sum(s[side] for s in sums) for side in (0, 1)]
            for x, (yes, no) in enumerate(sums):
                # A third of the say each, as the shapes depend on each other.
                weights[name][8 * kind + x] = math.log(yes / totals[0] * totals[1] / no) / len(shapes)
    return weights


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data in every document.

    ``docs``: doc_id and text; other columns are left out.  Returns doc_id and spans, an array of
    (kind, start, end): email, ip, card and phone by exact rules, then name and number as the
    classifier decides.  Positions are code points from 0, end exclusive.  Null and empty texts
    have no spans; texts of any length are searched whole, and repeated rows each on their own.
    """
    text, near = F.col("text"), F.col("digits_near")
    marked = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("digits_near", text.rlike(_DIGITS))
    found = stored(marked.select("doc_id", exact_spans(text, near).alias("exact"), candidates(text, near).alias("more")), "personal-data")
    cells = found.select(F.explode("more").alias("c")).groupBy("c.kind", "c.votes", "c.words", "c.long", "c.opens").count().collect()
    weights = train(cells)

    def real(c: Column) -> Column:
        return sum(F.element_at(F.lit(values), c["kind"] * 8 + c[name] + 1) for name, values in weights.items()) > 0

    names = F.lit(list(MORE_KINDS))
    more = F.transform(F.filter("more", real), lambda c: F.struct(c["kind"].alias("at"), F.element_at(names, c["kind"] + 1).alias("kind"), c["start"], c["end"]))
    more = F.transform(F.array_sort(more), lambda c: F.struct(c["kind"], c["start"], c["end"]))
    return found.select("doc_id", F.concat("exact", more).alias("spans"))
