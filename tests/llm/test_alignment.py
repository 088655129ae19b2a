"""Token alignment against all pairs of overlapping tokens."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest

from stationflow.llm import alignment
from stationflow.llm.queries import piece_model, tokenizer_json

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the tokenizer files")

TEXTS = [None, "", "x", " ", "a▁b", "é é ﬁ 😀😀 <s> <|endoftext|>", "\r\n\n  x  ;\r\n y \t z", "Unbelievably long-winded tokenization, 12345!",
         "Unbelievably long", "Unbelievably long", "\n" * 300_000 + "x", "one  two " * 40]


def _tokens(pair, text):
    """(start, end, id) of A's and B's tokens; none where a tokenizer alters the text."""
    if not text:
        return [], []
    sides = []
    for ids, sizes in ((pair.a.slow.encode(" " + text, add_special_tokens=False).ids, pair.a_bytes), (pair.b.encode(text), pair.b_bytes)):
        if b"".join(sizes[i] for i in ids) != (" " + text).encode():
            return [], []
        ends = np.cumsum([len(sizes[i]) for i in ids]).tolist()
        sides.append(list(zip([0, *ends[:-1]], ends, ids, strict=True)))
    return sides


def _expected(pair, text):
    a, b = _tokens(pair, text)
    cuts = [0, *sorted({e for _, e, _ in a} & {e for _, e, _ in b})]
    inside = lambda side, low, high: ",".join(str(i) for s, _, i in side if low <= s < high)
    groups = ";".join(f"{inside(a, low, high)}|{inside(b, low, high)}" for low, high in zip(cuts, cuts[1:], strict=False))
    links = [(x, y) for s, e, x in a for t, f, y in b if s < f and t < e]
    return len(a), len(b), len(cuts) - 1, groups, links


@pytest.mark.parametrize("frequent", [0, 3, 1000])
def test_links_match_all_overlaps(spark, scratch, frequent):
    texts = [t for t in TEXTS if len(t or "") < 1000]
    pair = alignment.tokenizer_pair(tokenizer_json(), piece_model())
    rows = spark.createDataFrame([(k // 2, t, 0) for k, t in enumerate(texts)], "doc_id long, text string, row int").repartition(3)
    alignment.align_tokens(rows, tokenizer_json(), piece_model()).write.parquet(f"{scratch}/aligned")
    found = alignment.score_links(spark.read.parquet(f"{scratch}/aligned"), alignment.vocabulary_size(piece_model()), frequent).collect()
    expected = [(k // 2, *_expected(pair, t)) for k, t in enumerate(texts)]
    counts = Counter(link for *_, links in expected for link in links)
    highest = {}
    for (_, b), n in counts.items():
        highest[b] = max(n, highest.get(b, 0))
    assert sorted((r["doc_id"], r["n_a"], r["n_b"], r["n_groups"], r["groups"], r["n_links"], r["n_best"], r["count_sum"]) for r in found) == sorted(
        (*e[:-1], len(e[-1]), sum(counts[x] == highest[x[1]] for x in e[-1]), sum(counts[x] for x in e[-1])) for e in expected)


def test_long_texts_are_aligned_whole():
    pair = alignment.tokenizer_pair(tokenizer_json(), piece_model())
    assert alignment.align_texts(TEXTS, pair, limit=7) == alignment.align_texts(TEXTS, pair)
    assert alignment.align_texts(["\n" * 300_000 + "x"], pair)[0][0] > 1
