"""Scoring text by masked pseudo-likelihood with a small network on both sides' words.

The network predicts each word from the words before and after it; a document's
score is the sum of these conditional log-probabilities.  Words are tokens of a
fixed number: the most frequent ones in the whole corpus have their own, the
others share the rest by hash.  A token's probability is that of its group times
its own within the group, so no step looks at all tokens.  A word that shares a
token also has its share of the token's occurrences, from the counts of all words;
words that were never counted together have the share of a single occurrence.

Every task trains a copy of the network on its part of the corpus, and the copies
are averaged by the words that they saw; what moves is the size of the network.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.llm.tables import stored
from stationflow.llm.text import ASCII_NON_WORD, Block, blocks, range_hashes, words

GROUPS = 32
TOKENS = GROUPS * GROUPS
# Tokens shared by the words that have none of their own; a power of two.
SHARED = 128
HIDDEN = 16
# Where the words that predict a word stand.
PLACES = (-2, -1, 1, 2)
STEP_WORDS = 8192


class Vocabulary(NamedTuple):
    """Hashes of the words with a token of their own, ascending, their tokens, and each token's share of the corpus.

    ``pooled`` has the occurrences of each shared token's words, one more for
    words never counted; 1 for other tokens.
    """

    hashes: np.ndarray
    tokens: np.ndarray
    share: np.ndarray
    pooled: np.ndarray


class Network(NamedTuple):
    """Context weights [place, token or edge, hidden], group weights and bias, token weights [group, hidden, member] and bias."""

    context: np.ndarray
    group: np.ndarray
    group_bias: np.ndarray
    member: np.ndarray
    member_bias: np.ndarray


def count_words(docs: DataFrame) -> DataFrame:
    """(word, n): hashes of all words of the corpus and how often each occurs."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(0)):
                found = words(block, ASCII_NON_WORD)
                hashes, n = np.unique(range_hashes(block.data, found.start, found.end)[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(n)], ["word", "n"])

    return docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def build_vocabulary(counts: DataFrame) -> Vocabulary:
    """Tokens by frequency, and all tokens' shares, from the counts of all words."""
    own = TOKENS - SHARED
    top = counts.orderBy(F.desc("n"), "word").limit(own).toArrow()
    hashes, n = top["word"].to_numpy().view(np.uint64), top["n"].to_numpy()
    # Deal frequent tokens over all groups, so groups weigh about the same.
    spread = np.arange(TOKENS).reshape(GROUPS, GROUPS).T.ravel()
    share = np.ones(TOKENS)
    share[spread[:len(hashes)]] += n
    sums = counts.groupBy(F.col("word").bitwiseAND(SHARED - 1).alias("place")).agg(F.sum("n").alias("n")).toArrow()
    pooled = np.ones(TOKENS)
    pooled[spread[own:][sums["place"].to_numpy()]] += sums["n"].to_numpy()
    np.subtract.at(pooled, _shared_token(hashes), n)
    share += pooled - 1
    order = np.argsort(hashes)
    return Vocabulary(hashes[order], spread[:len(hashes)][order], share / share.sum(), pooled)


def _shared_token(hashes: np.ndarray) -> np.ndarray:
    shared = np.arange(TOKENS).reshape(GROUPS, GROUPS).T.ravel()[TOKENS - SHARED:]
    return shared[(hashes % np.uint64(SHARED)).astype(np.int64)]


def tokenize(block: Block, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The token of each word of a block, the word's text, its hash, and whether it shares its token."""
    found = words(block, ASCII_NON_WORD)
    (hashes,) = range_hashes(block.data, found.start, found.end)
    token, sharing = _shared_token(hashes), np.ones(len(hashes), bool)
    if len(vocabulary.hashes):
        at = np.minimum(np.searchsorted(vocabulary.hashes, hashes), len(vocabulary.hashes) - 1)
        sharing = vocabulary.hashes[at] != hashes
        token = np.where(sharing, token, vocabulary.tokens[at])
    return token, found.text, hashes, sharing


def contexts(token: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Tokens around each word [place, word]; ``TOKENS`` beyond the text's edge."""
    out = np.full((len(PLACES), len(token)), TOKENS)
    n = len(token)
    for row, place in zip(out, PLACES, strict=True):
        a, b = max(0, -place), min(n, n - place)
        if a < b:
            row[a:b] = np.where(text[a + place:b + place] == text[a:b], token[a + place:b + place], TOKENS)
    return out


def new_network(share: np.ndarray, seed: int = 1) -> Network:
    """Small random weights; the biases start from the tokens' shares."""
    chance = np.random.default_rng(seed)
    small = lambda *shape: (chance.standard_normal(shape) * 0.1).astype(np.float32)
    by_group = share.reshape(GROUPS, GROUPS)
    return Network(small(len(PLACES), TOKENS + 1, HIDDEN), small(HIDDEN, GROUPS), np.log(by_group.sum(axis=1)).astype(np.float32),
                   small(GROUPS, HIDDEN, GROUPS), np.log(by_group / by_group.sum(axis=1, keepdims=True)).astype(np.float32))


_ONES = np.ones(GROUPS, np.float32)


def _softmax(x: np.ndarray) -> np.ndarray:
    """In place.  Hidden values lie between -1 and 1, so the sums stay far from overflow."""
    np.exp(np.clip(x, -60, 60, out=x), out=x)
    x *= (1 / (x @ _ONES))[:, None]
    return x


def _by_token(token: np.ndarray) -> np.ndarray:
    return np.argsort(token.astype(np.uint16), kind="stable")


def _predict(net: Network, around: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hidden values, group probabilities and, within each word's own group, token probabilities.  ``group`` ascends."""
    hidden = net.context[0].take(around[0], axis=0)
    for table, row in zip(net.context[1:], around[1:], strict=True):
        hidden += table.take(row, axis=0)
    np.tanh(hidden, out=hidden)
    inner = np.empty((len(group), GROUPS), np.float32)
    bounds = np.searchsorted(group, np.arange(GROUPS + 1))
    for g in range(GROUPS):
        a, b = bounds[g], bounds[g + 1]
        inner[a:b] = hidden[a:b] @ net.member[g] + net.member_bias[g]
    return hidden, _softmax(hidden @ net.group + net.group_bias), _softmax(inner)


def train_on(net: Network, token: np.ndarray, around: np.ndarray, rate: float = 0.5) -> None:
    """One pass over the words in small steps, changing the network in place."""
    for first in range(0, len(token), STEP_WORDS):
        order = first + _by_token(token[first:first + STEP_WORDS])
        group, member = np.divmod(token[order], GROUPS)
        near, n, each = around[:, order], len(order), np.arange(len(order))
        hidden, outer, inner = _predict(net, near, group)
        outer[each, group] -= 1
        inner[each, member] -= 1
        back = outer @ net.group.T
        bounds = np.searchsorted(group, np.arange(GROUPS + 1))
        for g in range(GROUPS):
            a, b = bounds[g], bounds[g + 1]
            if a < b:
                back[a:b] += inner[a:b] @ net.member[g].T
                # A group sees few of the words, so its step is larger.
                net.member[g] -= rate / max(b - a, 32) * (hidden[a:b].T @ inner[a:b])
                net.member_bias[g] -= rate / max(b - a, 32) * inner[a:b].sum(axis=0)
        net.group[:] -= rate / n * (hidden.T @ outer)
        net.group_bias[:] -= rate / n * outer.sum(axis=0)
        back *= 1 - hidden**2
        for table, row in zip(net.context, near, strict=True):
            alike = _by_token(row)
            row = row[alike]
            cut = np.flatnonzero(np.diff(row, prepend=-1))
            times = np.diff(cut, append=len(row))
            table[row[cut]] -= np.add.reduceat(back[alike], cut, axis=0) * (rate / np.maximum(times, 8)).astype(np.float32)[:, None]


def log_probabilities(net: Network, token: np.ndarray, around: np.ndarray) -> np.ndarray:
    """Each word's log-probability given the words around it."""
    out = np.empty(len(token))
    for first in range(0, len(token), STEP_WORDS):
        order = first + _by_token(token[first:first + STEP_WORDS])
        group, member = np.divmod(token[order], GROUPS)
        _, outer, inner = _predict(net, around[:, order], group)
        each = np.arange(len(order))
        out[order] = np.log(outer[each, group] + 1e-30) + np.log(inner[each, member] + 1e-30)
    return out


def fit(docs: DataFrame, vocabulary: Broadcast) -> Network:
    """Train on every document: one pass per task over its own part, then the average over all tasks."""
    start = new_network(vocabulary.value.share)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net, seen = new_network(vocabulary.value.share), 0
        for batch in batches:
            for block in blocks(batch.column(0)):
                token, text, _, _ = tokenize(block, vocabulary.value)
                train_on(net, token, contexts(token, text))
                seen += len(token)
        if seen:
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(len(net))), pa.array([seen] * len(net)), pa.array([x.astype(np.float32).tobytes() for x in net])], ["part", "words", "weights"])

    def average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        count: dict[int, int] = {}
        for batch in batches:
            for part, n, weights in zip(*(batch.column(k) for k in range(3)), strict=True):
                part, n = part.as_py(), n.as_py()
                total[part] = total.get(part, 0) + n * np.frombuffer(weights.as_buffer(), np.float32).astype(np.float64)
                count[part] = count.get(part, 0) + n
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(total), pa.int64()), pa.array([count[p] for p in total], pa.int64()),
             pa.array([(total[p] / count[p]).astype(np.float32).tobytes() for p in total], pa.binary())], ["part", "words", "weights"])

    kind = "part long, words long, weights binary"
    rows = docs.select("text").mapInArrow(learn, kind).repartition("part").mapInArrow(average, kind).collect()
    found = {row["part"]: np.frombuffer(row["weights"], np.float32) for row in rows}
    return Network(*(found[k].reshape(x.shape) if k in found else x for k, x in enumerate(start)))


def score_texts(docs: DataFrame) -> DataFrame:
    """Score every whole text by a network trained on all of them.

    ``docs``: doc_id (long) and text.  Returns a row per row: doc_id, n_words,
    log_likelihood (sum over all words) and mean_log_likelihood.  Null and empty
    texts have no words, the sum 0 and a null mean.
    """
    context = docs.sparkSession.sparkContext
    counts = stored(count_words(docs), "word-counts")
    vocabulary = context.broadcast(build_vocabulary(counts))
    network = context.broadcast(fit(docs, vocabulary))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                n = len(block.offsets) - 1
                token, text, hashes, sharing = tokenize(block, vocabulary.value)
                each = log_probabilities(network.value, token, contexts(token, text)) - np.log(vocabulary.value.pooled)[token]
                ends = np.concatenate(([0], np.cumsum(np.bincount(text[sharing], minlength=n))))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, n), pa.array(np.bincount(text, minlength=n)), pa.array(np.bincount(text, each, n).astype(float)),
                     pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(hashes[sharing].view(np.int64)))],
                    ["doc_id", "n_words", "log_likelihood", "sharing"])

    scored = docs.select("doc_id", "text").mapInArrow(score, "doc_id long, n_words long, log_likelihood double, sharing array<long>")
    # Stored, so each row keeps its number.
    scored = stored(scored.withColumn("row", F.monotonically_increasing_id()), "token-scores")
    # A word counted once adds log 1, as does one never counted.
    shares = scored.select("row", F.explode("sharing").alias("word")).join(counts.where("n > 1"), "word")
    shares = shares.groupBy("row").agg(F.sum(F.log("n")).alias("shares"))
    scored = scored.drop("sharing").join(shares, "row", "left").select(
        "doc_id", "n_words", (F.col("log_likelihood") + F.coalesce("shares", F.lit(0.0))).alias("log_likelihood"))
    return scored.withColumn("mean_log_likelihood", F.expr("try_divide(log_likelihood, n_words)"))
