"""Personal data: exact rules against plain patterns, and the voters' classifier.  All people and numbers are made up."""

from __future__ import annotations

import re

import pytest

from stationflow.llm import personal_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TEXTS = [
    "a@b.c_d@e.f.", "é 😀 x@y.z", "a@b", "..@a.b@c.d%x@y.z", "1.2.3.4.5.6.7.8.9", "0000255.1.1.1 256.1.1.1", "4111 1111 1111 1111-22",
    "4111-1111-1111-1111", "4111 1111 1111 1111, 4111111111111111", "4111111111111112", "+1 (017) 555-7713..", "+12345678 +1--------2",
    "+1234567890123456", "mail ann@x.org or +44 20 7946 0000 from 10.0.0.1", "a" * 50_000 + "1" * 50_000, "x@y.z " * 3000, "", None,
]


def _luhn(digits):
    values = [int(c) for c in reversed(digits)]
    return sum(values[::2] + [2 * x - 9 * (x > 4) for x in values[1::2]]) % 10 == 0


def _right(kind, value):
    digits = re.sub("[^0-9]", "", value)
    return {"email": True, "ip": kind == "ip" and all(int(x) <= 255 for x in value.split(".")),
            "card": 16 <= len(digits) <= 19 and _luhn(digits), "phone": 8 <= len(digits) <= 15}[kind]


def _spans(spark, texts):
    rows = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], "doc_id long, text string, digits_near int")
    return {r["doc_id"]: [tuple(s) for s in r["spans"]] for r in personal_data.find_personal_data(rows).collect()}


def test_exact_rules_match_plain_patterns(spark):
    found = _spans(spark, TEXTS)
    for k, text in enumerate(TEXTS):
        expected = [(kind, m.start(), m.end()) for kind, p in PLAIN.items() for m in re.finditer(p, text or "") if _right(kind, m[0])]
        assert [s for s in found[k] if s[0] in PLAIN] == expected, text


def test_voters_find_names_and_numbers(spark):
    texts = ["Dear Anna Weber, call 555-123-4567 or phone: (030) 123-4567. Signed Dr. Peter Smith", "The Old Bridge opened. 1234567 rows, Red Green"]
    found = _spans(spark, texts)
    assert [texts[0][a:b] for _, a, b in found[0]] == ["Anna Weber", "Dr. Peter Smith", "555-123-4567", "(030) 123-4567"]
    assert found[1] == []


def test_no_documents(spark):
    assert _spans(spark, TEXTS[:1])[0] and personal_data.find_personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_reliabilities_are_recovered():
    # Of 10,000 made-up candidates 1,000 are real; the voters are right and wrong at known rates.
    truth = [(0.9, 0.05), (0.8, 0.1), (0.7, 0.02)]
    rates = lambda v, side: [r[side] if v >> k & 1 else 1 - r[side] for k, r in enumerate(truth)]
    product = lambda x: x[0] * x[1] * x[2]
    counts = {v: 1000 * product(rates(v, 0)) + 9000 * product(rates(v, 1)) for v in range(8)}
    share, voters = personal_data.voter_weights(counts, rounds=500)
    assert share == pytest.approx(0.1, abs=0.02)
    assert all(a == pytest.approx(b, abs=0.05) for pair, known in zip(voters, truth, strict=True) for a, b in zip(pair, known, strict=True))
