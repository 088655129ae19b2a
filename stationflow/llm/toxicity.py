"""Tagging toxic words with a linear-chain conditional random field.

Labels exist for whole documents only.  Words and word beginnings that occur in
significantly more toxic than other documents label the words of toxic
documents; a two-state chain learns from those labels which words are toxic in
their surroundings.  Forward and backward passes give each word its marginal
probability; the sum of a document's marginals, calibrated on labelled documents
that the chain didn't see, gives its score, and the likely words its spans.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.llm.text import ASCII_NON_WORD, Block, blocks, range_hashes, words

FEATURE_BITS = 18
PREFIX_BYTES = (4, 6, 7, 8, 10)
# The chain is cut into pieces of this length, whose steps run side by side.
PIECE = 64
# Chains are handled together up to about so many words.
WORDS_AT_ONCE = 1 << 17

SCHEMA = "doc_id long, score double, n_toxic_words double, spans array<struct<start:long,end:long,probability:double>>"


class Tagger(NamedTuple):
    """Word feature weights, log transitions [from, to], log start weights, and the document score's coefficients."""

    weights: np.ndarray
    moves: np.ndarray
    starts: np.ndarray
    scale: np.ndarray


def word_features(block: Block) -> tuple[np.ndarray, object]:
    """Feature numbers [feature, word] of a block's words: the whole word and its beginnings."""
    found = words(block, ASCII_NON_WORD)
    hashes = range_hashes(block.data, found.start, found.end, *(np.minimum(found.start + k, found.end) for k in PREFIX_BYTES))
    features = np.stack([((h + np.uint64(k * 0x9E3779B97F4A7C15 & (1 << 64) - 1)) * np.uint64(0xD6E8FEB86659FD93)
                          >> np.uint64(64 - FEATURE_BITS)).astype(np.int32) for k, h in enumerate(hashes)])
    return features, found


def _sweep(weight: np.ndarray, fresh: np.ndarray, fresh_ratio: float, step) -> np.ndarray:
    """Carry the ratio of state 1 to state 0 along the chains, all pieces side by side.

    Each piece starts from what the piece before left at the last sweep; sweeps
    repeat until that no longer changes, usually once, as chains forget quickly.
    """
    n = len(weight)
    columns = -(-n // PIECE)
    lay = lambda x, fill: np.ascontiguousarray(np.concatenate((x, np.full(columns * PIECE - n, fill, x.dtype))).reshape(columns, PIECE).T)
    weight, fresh = lay(weight, 1.0), lay(fresh, True)
    out = np.empty_like(weight)
    entry = np.full(columns, fresh_ratio)
    for _ in range(columns + 1):
        now = entry
        for k in range(PIECE):
            now = out[k] = step(now, weight[k], fresh[k])
        left = np.concatenate(([fresh_ratio], now[:-1]))
        if np.allclose(left, entry, rtol=1e-9, atol=0):
            break
        entry = left
    return out.T.reshape(-1)[:n]


def marginals(emission: np.ndarray, first: np.ndarray, moves: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``chain_marginals`` of any number of words, some whole chains at a time to save memory."""
    begins = np.flatnonzero(first)
    cuts = np.unique([0, *begins[np.searchsorted(begins, np.arange(WORDS_AT_ONCE, begins[-1:].max(initial=0) + 1, WORDS_AT_ONCE))], len(emission)])
    p, expected = np.zeros(len(emission)), np.zeros((2, 2))
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        p[a:b], more = chain_marginals(emission[a:b], first[a:b], moves, starts)
        expected += more
    return p, expected


def chain_marginals(emission: np.ndarray, first: np.ndarray, moves: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over many chains laid end to end.

    ``emission``: each word's log weight for state 1 against state 0; ``first``:
    whether it begins a chain.  Returns the probability of state 1 per word, and
    the expected number of each move summed over all chains.
    """
    (m00, m01), (m10, m11) = np.exp(moves).tolist()
    begin = float(np.exp(starts[1] - starts[0]))
    weight = np.exp(np.clip(emission, -30, 30))
    ahead = lambda r, w, new: w * np.where(new, begin, (m01 + r * m11) / (m00 + r * m10))
    forward = _sweep(weight, first, 1.0, ahead)
    # Going back, a word hands on what lies behind it, and the last word of a chain starts from 1.
    after = np.concatenate((weight[1:], [1.0]))
    last = np.concatenate((first[1:], [True]))
    behind = lambda r, w, new: np.where(new, 1.0, (m10 + m11 * w * r) / (m00 + m01 * w * r))
    backward = _sweep(after[::-1], last[::-1], 1.0, behind)[::-1]
    both = forward * backward
    inner = ~first[1:]
    r, w = forward[:-1][inner], (weight * backward)[1:][inner]
    pairs = np.stack([np.full_like(r, m00), m01 * w, m10 * r, m11 * r * w])
    return both / (1 + both), (pairs / pairs.sum(axis=0)).sum(axis=1).reshape(2, 2)


def _emission(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Log weight of each word for being toxic; words are not, unless their features say so."""
    total = np.full(features.shape[1], -3.0)
    for row in features:
        total += weights[row]
    return total


def _is_first(text: np.ndarray) -> np.ndarray:
    return np.diff(text, prepend=-1) != 0


def _word_labels(features: np.ndarray, text: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """1 for words of toxic documents that have a feature typical of such documents."""
    n_toxic, n_other = max(toxic.sum(), 1), max((~toxic).sum(), 1)
    typical = np.zeros(1 << FEATURE_BITS, bool)
    for row in features:
        pairs = np.unique(text * np.int64(1 << FEATURE_BITS) + row)
        feature, of_toxic = pairs & ((1 << FEATURE_BITS) - 1), toxic[pairs >> FEATURE_BITS]
        a = np.bincount(feature[of_toxic], minlength=len(typical)).astype(float)
        b = np.bincount(feature[~of_toxic], minlength=len(typical)).astype(float)
        expected = (a + b) * n_toxic / (n_toxic + n_other)
        with np.errstate(divide="ignore", invalid="ignore"):
            surprise = 2 * (np.where(a > 0, a * np.log(a / expected), 0) + np.where(b > 0, b * np.log(b / (a + b - expected)), 0))
        typical |= (surprise > 16) & (a / n_toxic > 8 * (b + 0.5) / n_other)
    return toxic[text] & typical[features].any(axis=0)


def _summary(p: np.ndarray, text: np.ndarray, n_texts: int) -> np.ndarray:
    """What a document's score is made of: constant, log of expected toxic words, largest marginal, log of length."""
    total = np.bincount(text, p, n_texts)
    most = np.zeros(n_texts)
    np.maximum.at(most, text, p)
    return np.stack([np.ones(n_texts), np.log(total + 0.01), most, np.log1p(np.bincount(text, minlength=n_texts))], axis=1)


def _logistic(x: np.ndarray, y: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Coefficients by Newton's method with a small penalty; each row stands for ``count`` documents."""
    w = np.zeros(x.shape[1])
    penalty = np.diag([1e-3, 0.1, 0.1, 0.1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x * (count * p * (1 - p))[:, None]).T @ x + penalty, x.T @ (count * (y - p)) - penalty @ w)
    return w


def train(texts: list[str], toxic: list[int], toxic_share: float, rounds: int = 20) -> Tagger:
    """Fit the chain on three quarters of the documents and the document score on the others.

    ``toxic_share`` is the share among all labelled documents, which the sample may not keep.

    Without documents of both kinds every text scores near the known kind's share.
    """
    known = np.array(toxic, bool)
    parts = []
    for block in blocks(pa.array(texts, pa.large_string())):
        features, found = word_features(block)
        parts.append((features, found.text + block.first))
    features = np.concatenate([f for f, _ in parts], axis=1) if parts else np.zeros((len(PREFIX_BYTES) + 1, 0), np.int32)
    text = np.concatenate([t for _, t in parts]) if parts else np.zeros(0, np.int64)
    parts.clear()
    part = np.arange(len(known)) % 4 > 0
    use = part[text] if len(text) else np.zeros(0, bool)
    f, t = features[:, use], text[use]
    label = _word_labels(f, t, known).astype(float) if len(t) else np.zeros(0)
    first, size = _is_first(t), 1 << FEATURE_BITS
    weights, moves, starts = np.zeros(size), np.zeros((2, 2)), np.array([0.0, -3.0])
    seen = np.array([[np.sum(~first[1:] & (label[:-1] == i) & (label[1:] == j)) for j in (0, 1)] for i in (0, 1)], float)
    past, past_moves = np.full(size, 1e-6), np.full((2, 2), 1e-6)
    for _ in range(rounds if label.any() else 0):
        p, expected = marginals(_emission(weights, f), first, moves, starts)
        slope = sum(np.bincount(row, label - p, size) for row in f) - 0.01 * weights
        past += slope**2
        weights += 0.7 * slope / np.sqrt(past)
        slope_moves = seen - expected - 0.01 * moves
        past_moves += slope_moves**2
        moves += 0.2 * slope_moves / np.sqrt(past_moves)
    tagger = Tagger(weights.astype(np.float32), moves, starts, np.zeros(4))
    p, _ = marginals(_emission(weights, features), _is_first(text), moves, starts)
    x = _summary(p, text, len(known))
    rest = ~part if len(np.unique(known[~part])) == 2 else np.ones(len(known), bool)
    y = known[rest]
    count = np.where(y, toxic_share / max(y.mean(), 1e-9), (1 - toxic_share) / max(1 - y.mean(), 1e-9)) if y.any() and not y.all() else np.ones(len(y))
    return tagger._replace(scale=_logistic(x[rest], y.astype(float), count))


def labelled_sample(docs: DataFrame, labels: DataFrame, limit: int) -> tuple[list[str], list[int], float]:
    """At most ``limit`` labelled texts of either kind, chosen by a hash of their ids, with their labels and the toxic share of all labels.

    Labels other than 0 and 1 are left out; a document labelled both ways counts as toxic.
    """
    known = labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = known.agg(F.avg("toxic")).first()[0]
    chosen = None
    for kind in (0, 1):
        part = known.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
        chosen = part if chosen is None else chosen.unionAll(part)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id", "text").toArrow()
    return rows["text"].to_pylist(), rows["toxic"].to_pylist(), share or 0.0


def score_documents(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Score every whole text and mark its toxic spans.

    ``docs``: doc_id (long) and text.  Returns a row per row: doc_id, score (0 to
    1), n_toxic_words (expected number), and spans of likely toxic words in code
    points, end exclusive.  Null and empty texts have no words, no spans and the
    score of a text without toxic words.
    """
    model = docs.sparkSession.sparkContext.broadcast(tagger)

    def tag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, moves, starts, scale = model.value
        for batch in batches:
            for block in blocks(batch.column(1)):
                n = len(block.offsets) - 1
                features, found = word_features(block)
                p, _ = marginals(_emission(weights, features), _is_first(found.text), moves, starts)
                x = _summary(p, found.text, n)
                score = 1 / (1 + np.exp(-np.clip(x @ scale, -30, 30)))
                points = np.concatenate(([0], np.cumsum((block.data & 0xC0) != 0x80)))
                at = np.flatnonzero(p >= 0.5)
                origin = points[block.offsets[found.text[at]]]
                spans = pa.StructArray.from_arrays(
                    [pa.array(points[found.start[at]] - origin), pa.array(points[found.end[at]] - origin), pa.array(p[at])],
                    ["start", "end", "probability"])
                bounds = np.searchsorted(found.text[at], np.arange(n + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, n), pa.array(score), pa.array(np.bincount(found.text, p, n).astype(float)),
                     pa.ListArray.from_arrays(pa.array(bounds), spans)],
                    ["doc_id", "score", "n_toxic_words", "spans"])

    return docs.select("doc_id", "text").mapInArrow(tag, SCHEMA)
