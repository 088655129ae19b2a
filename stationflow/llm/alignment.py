"""Aligning the tokens of a byte-level tokenizer (A) with those of a piece tokenizer (B).

Both cut the same bytes, so tokens are intervals.  Sorted by start, a group of
tokens ends where the next start reaches the greatest end so far; within groups,
overlapping tokens are linked.  How often each id pair is linked in the whole
corpus shows which pairs belong together.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stationflow.llm.byte_tokens import ByteTokenizer
from stationflow.llm.tables import stored

# So many characters are aligned at a time; longer texts are cut before a space.
PART_CHARS = 1 << 20
# So many of the most frequent id pairs are looked up in memory, the others by a join.
FREQUENT_PAIRS = 1 << 19

# The piece tokenizer adds the first space itself, so a part needs more than that.
_CUT = re.compile(r"(?<=\S) (?!\Z)")


class TokenizerPair:
    """Both tokenizers with the bytes, sizes and decimal digits of their ids."""

    def __init__(self, definition: str, model: bytes) -> None:
        from sentencepiece import SentencePieceProcessor

        self.a, self.b = ByteTokenizer(definition, plain=True), SentencePieceProcessor(model_proto=model)
        pieces = [(k, self.b.id_to_piece(k)) for k in range(self.b.get_piece_size())]
        self.a_bytes = {k: token for token, k in self.a.ranks.items()}
        self.b_bytes = {k: bytes([int(x[3:5], 16)]) if self.b.is_byte(k) else x.replace("▁", " ").encode() for k, x in pieces}
        self.a_sizes, self.b_sizes = (np.array([len(x.get(k, b"")) for k in range(max(x) + 1)]) for x in (self.a_bytes, self.b_bytes))
        if len(self.a_sizes) * len(self.b_sizes) >= 1 << 32:
            raise ValueError("the vocabularies have too many pairs for 32-bit keys")
        names = [str(k).encode() for k in range(max(len(self.a_sizes), len(self.b_sizes)))]
        self.digits = np.array(names, f"S{len(names[-1]) + 1}").view(np.uint8).reshape(len(names), -1)

    def encode(self, part: str) -> tuple[np.ndarray, list[int]] | None:
        """Ids of a part that begins with a space, unless either tokenizer alters its bytes."""
        a, b, raw = self.a.encode(part), self.b.encode(part[1:], num_threads=1), part.encode()
        same = b"".join(map(self.a_bytes.__getitem__, a.tolist())) == raw == b"".join(map(self.b_bytes.__getitem__, b))
        return (a, b) if same else None


def vocabulary_size(model: bytes) -> int:
    """How many ids the piece tokenizer has."""
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_proto=model).get_piece_size()


@functools.lru_cache(maxsize=1)
def tokenizer_pair(definition: str, model: bytes) -> TokenizerPair:
    """One pair for all tasks of a worker."""
    return TokenizerPair(definition, model)


def parts(text: str, limit: int = PART_CHARS) -> Iterator[str]:
    """A space and the text, cut before spaces into parts of ``limit`` characters or little more.

    No token of either kind spans the end of a word and the space behind it.
    """
    text, at = " " + text, 0
    while cut := _CUT.search(text, at + limit):
        yield text[at:cut.start()]
        at = cut.start()
    yield text[at:]


def align(encoded: list[tuple[np.ndarray, list[int]]], pair: TokenizerPair) -> Iterator[tuple[int, str, np.ndarray]]:
    """For each part's ids: the number of groups, their ids as ``a1,a2|b1;a3|b2``, and the keys of all links.

    A link's key is the A id times the size of B's vocabulary, plus the B id.
    """
    if not encoded:
        return
    a = np.concatenate([x for x, _ in encoded]).astype(np.int64)
    b = np.concatenate([np.array(x, np.int64) for _, x in encoded])
    size = np.concatenate((pair.a_sizes[a], pair.b_sizes[b]))
    end = np.concatenate((np.cumsum(size[:len(a)]), np.cumsum(size[len(a):])))
    side = np.repeat(np.array([0, 1], np.int8), (len(a), len(b)))
    order = np.lexsort((side, end - size))
    start, end, side, ids = (end - size)[order], end[order], side[order], np.concatenate((a, b))[order]
    opens = np.append(True, start[1:] >= np.maximum.accumulate(end)[:-1])
    # The bytes between two starts lie in one token of either side: the latest ones.
    last = np.append(start[1:] > start[:-1], True)
    at = np.arange(len(ids))
    in_a, in_b = (np.maximum.accumulate(np.where(side == s, at, 0))[last] for s in (0, 1))
    links = (ids[in_a] * len(pair.b_sizes) + ids[in_b]).astype("<u4")

    group = np.cumsum(opens)
    shown = np.lexsort((side, group))
    rows = pair.digits[ids[shown]]
    width = (rows != 0).sum(1)
    new_side, new_group = np.diff(side[shown]) != 0, np.diff(group[shown]) != 0
    rows[at, width] = np.append(np.where(new_group, ord(";"), np.where(new_side, ord("|"), ord(","))), ord(";"))
    text, shown_end = rows[rows != 0].tobytes(), np.append(0, np.cumsum(width + 1))

    bounds = np.cumsum([0, *(pair.a_sizes[x].sum() for x, _ in encoded)])
    of_tokens, of_groups, of_links = (np.searchsorted(x, bounds) for x in (start, start[opens], start[last]))
    for k in range(len(encoded)):
        yield (int(of_groups[k + 1] - of_groups[k]), text[shown_end[of_tokens[k]]:shown_end[of_tokens[k + 1]] - 1].decode(),
               links[of_links[k]:of_links[k + 1]])


def align_texts(texts: Iterable[str | None], pair: TokenizerPair, limit: int = PART_CHARS) -> list[tuple]:
    """n_a, n_b, n_groups, groups and links (bytes) of each text."""
    found: list[list | None] = []
    waiting: list[tuple[int, tuple]] = []
    size = 0

    def finish() -> None:
        for (k, (a, b)), (n, groups, links) in zip(waiting, align([x for _, x in waiting], pair), strict=True):
            if found[k] is not None:
                found[k].append((len(a), len(b), n, groups, links.tobytes()))
        waiting.clear()

    for k, text in enumerate(texts):
        found.append([])
        for part in parts(text, limit) if text else ():
            ids = pair.encode(part)
            if ids is None:
                found[k] = None
                break
            waiting.append((k, ids))
            size += len(part)
            if size >= limit:
                finish()
                size = 0
    finish()
    return [(*(sum(p[c] for p in x or ()) for c in range(3)), ";".join(p[3] for p in x or ()), b"".join(p[4] for p in x or ())) for x in found]


def align_tokens(docs: DataFrame, definition: str, model: bytes) -> DataFrame:
    """Token groups and links of every document.

    ``docs``: doc_id (long) and text; ``definition`` and ``model`` are the files of tokenizers A
    and B.  Returns row (a number of its own for each row), doc_id, n_a, n_b, n_groups, groups
    (``a1,a2|b1;a3|b2``) and links (32-bit keys).  Texts that are null, empty or altered by a
    tokenizer have no tokens.  Texts of any length are aligned whole, in parts.
    """
    files = docs.sparkSession.sparkContext.broadcast((definition, model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = tokenizer_pair(*files.value)
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            at = 0
            while at < batch.num_rows:
                # As many texts as make a part, so results don't pile up.
                sizes = np.cumsum(pc.utf8_length(batch.column(1).slice(at)).fill_null(0).to_numpy(zero_copy_only=False))
                n = max(1, int(np.searchsorted(sizes, PART_CHARS)))
                some = batch.slice(at, n)
                columns = list(zip(*align_texts(some.column(1).to_pylist(), pair), strict=True))
                kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(range(row, row + some.num_rows), pa.int64()), some.column(0),
                     *(pa.array(c, t) for c, t in zip(columns, kinds, strict=True))],
                    ["row", "doc_id", "n_a", "n_b", "n_groups", "groups", "links"])
                row, at = row + some.num_rows, at + some.num_rows

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "row long, doc_id long, n_a long, n_b long, n_groups long, groups string, links binary")


def pair_counts(aligned: DataFrame, b_ids: int) -> DataFrame:
    """How many links of the corpus hold each id pair: key, n, and whether that is its B id's highest."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, n = np.unique(np.frombuffer(b"".join(batch.column(0).to_pylist()), "<u4"), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys.astype(np.int64)), pa.array(n.astype(np.int64))], ["key", "n"])

    counts = aligned.select("links").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    # A B id has no more pairs than A has ids.
    of_b = Window.partitionBy(F.col("key") % b_ids)
    return counts.withColumn("best", F.col("n") == F.max("n").over(of_b))


def score_links(aligned: DataFrame, b_ids: int, frequent: int = FREQUENT_PAIRS) -> DataFrame:
    """Rate each document's links by how often the corpus links the same ids.

    ``aligned``: a stored result of ``align_tokens`` with its row and links; other columns are
    kept.  Adds n_links, n_best (links whose pair is the most frequent of its B id) and
    count_sum (the pairs' counts, summed over the links).  The ``frequent`` pairs go to every
    task; the links of all others are joined.
    """
    pairs = stored(pair_counts(aligned, b_ids), "token-pairs")
    top = pairs.orderBy(F.desc("n"), "key").limit(frequent).toPandas().sort_values("key")
    known = aligned.sparkSession.sparkContext.broadcast((top["key"].to_numpy(np.uint32), top["n"].to_numpy(np.int64), top["best"].to_numpy(bool)))
    kept = [c for c in aligned.columns if c != "links"]

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts, best = known.value
        for batch in batches:
            rows = []
            for raw in batch.column("links").to_pylist():
                links = np.frombuffer(raw, "<u4")
                at = np.minimum(np.searchsorted(keys, links), max(len(keys) - 1, 0))
                found = keys[at] == links if len(keys) else np.zeros(len(links), bool)
                rows.append((len(links), int(best[at[found]].sum()), int(counts[at[found]].sum()), links[~found].astype(np.int64)))
            columns = list(zip(*rows, strict=True)) or [()] * 4
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *(pa.array(c, t) for c, t in zip(columns, kinds, strict=True))],
                                             [*kept, "n_links", "n_best", "count_sum", "rest"])

    shape = StructType([*aligned.select(kept).schema, *StructType.fromDDL("n_links long, n_best long, count_sum long, rest array<long>")])
    rated = stored(aligned.select(*kept, "links").mapInArrow(rate, shape), "rated-links")
    rest = rated.select("row", F.explode("rest").alias("key")).join(pairs, "key").groupBy("row").agg(
        F.sum(F.col("best").cast("long")).alias("more_best"), F.sum("n").alias("more_count"))
    both = lambda a, b: (F.col(a) + F.coalesce(b, F.lit(0))).alias(a)
    return rated.join(rest, "row", "left").select(*kept, "n_links", both("n_best", "more_best"), both("count_sum", "more_count"))
