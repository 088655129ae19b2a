"""The corpus pipeline on a small made-up corpus: what goes, what stays, and the tokens that come out."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

import corpus_pipeline
from stationflow.llm.queries import tokenizer_json

WORDS = [a + b + c for a in ("ka", "lo", "mi", "ru") for b in ("n", "st", "v") for c in ("a", "e", "o")]


def _text(seed, n=60):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the tokenizer files")
def test_tokens_of_kept_documents(spark, scratch):
    from tokenizers import Tokenizer
    question = "Anna has 12 red apples and buys 30 more apples, then 12 friends each take some of them home today"
    # "zzbad" stands for an insult, and the password is made up.
    bad = lambda k: f"{_text(k)} zzbad {_text(k + 1)}"
    texts = {k: bad(k) if k % 2 else _text(k, 120) for k in range(200)}
    texts |= {300: _text(300), 301: _text(300) + " end", 302: f"{_text(302)} {question}", 303: f"{_text(303)} password = abcdefgh12 {_text(304)}", 304: None, 305: ""}
    rows = [(k, t, "en", "s", None if t is None else len(t)) for k, t in texts.items()]
    tables = {
        "documents": spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long"),
        "labels": spark.createDataFrame([(k, 1, k % 2) for k in range(200)], "doc_id long, quality int, toxic int"),
        "benchmark": spark.createDataFrame([(1, question)], "item_id long, text string"),
    }
    for name, table in tables.items():
        table.write.parquet(f"{scratch}/{name}.parquet")

    pieces = corpus_pipeline.run(spark, scratch).collect()
    kept = {k: t for k, t in texts.items() if k not in (301, 302) and "zzbad" not in (t or "")}
    kept[303] = kept[303].replace("password = abcdefgh12", "<assign>")
    tokenizer = Tokenizer.from_str(tokenizer_json())
    found = {k: [] for k in kept}
    for p in sorted(pieces, key=lambda p: (p["doc_id"], p["start"])):
        found[p["doc_id"]] += np.frombuffer(p["ids"], "<u4").tolist()
    assert found == {k: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for k, t in kept.items()}
