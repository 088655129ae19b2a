"""Linking documents whose sets of word n-grams overlap.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold.  That is a T-occurrence search: a partner must appear in at least T
of the inverted lists of a document's shingles.  A partner that misses all of
the rarest ``n - T + 1`` lists can't reach T, so only those short lists are
merged to find candidates; the long lists of frequent shingles are never built,
but probed by binary search in each candidate's sorted set.

No list is expanded into all of its pairs:

* documents with equal sets form one class, which its smallest id stands for;
* each member of a list is compared with the list's first member, the hub, if
  their sizes allow a link;
* the Jaccard distance is a metric, so two members whose distances from the hub
  differ by more than the allowed distance can't link; neither need pairs be
  compared that hang together already;
* a pair is looked up at its rarest shared shingle, so at others only as far as
  the shingles that come after them could still make a link;
* in a few rounds, some more members of each list are compared with the rest,
  which joins most of what hangs together.  Only the pairs left over are compared.

The result is exact up to collisions of 64-bit shingle hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.llm.graph import components
from stationflow.llm.tables import stored
from stationflow.llm.text import Block, blocks, mix, range_hashes, windows, words

# Shingles are counted in this many slots; the size of the counts doesn't grow with the corpus.
COUNT_SLOTS = 1 << 20
# Slots in which each set's shingles are counted, to tell most different sets apart without reading them.
SHAPE_SLOTS = 256
# Bits that tell where shared shingles lie; their number doesn't grow either.
FILTER_BITS = 24
# Rounds in which members of a list are compared with the others, and members compared in each.
PIVOT_ROUNDS, PIVOTS = 2, 4


def shingle_sets(block: Block, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of a block's texts, ascending within each text, and the text of each."""
    found = words(block)
    (hashes,) = range_hashes(block.data, found.start, found.end)
    shingles, at = windows(hashes, found.text, size)
    text = found.text[at]
    n_words = np.bincount(found.text, minlength=len(block.offsets) - 1)
    first = np.concatenate(([0], np.cumsum(n_words)))
    for n in range(1, size):  # a text with fewer words is one shingle
        short = np.flatnonzero(n_words == n)
        whole = np.full(len(short), n, np.uint64)
        for k in range(n):
            whole = mix(whole * np.uint64(0x9E3779B97F4A7C15) + hashes[first[short] + k])
        shingles, text = np.concatenate((shingles, whole)), np.concatenate((text, short))
    order = np.lexsort((shingles, text))
    shingles, text = shingles[order], text[order]
    new = np.ones(len(shingles), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (text[1:] != text[:-1])
    return shingles[new], text[new]


def _slots(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(44)).astype(np.int64)


def shingle_counts(docs: DataFrame, size: int) -> np.ndarray:
    """How many texts have a shingle in each slot, over all documents."""
    part_slots = COUNT_SLOTS // 64

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNT_SLOTS, np.int64)
        for batch in batches:
            for block in blocks(batch.column(0)):
                total += np.bincount(_slots(shingle_sets(block, size)[0]), minlength=COUNT_SLOTS)
        yield pa.RecordBatch.from_arrays([pa.array(range(64)), pa.array([x.tobytes() for x in total.reshape(64, part_slots)])], ["part", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                total[part] = total.get(part, 0) + np.frombuffer(counts.as_buffer(), np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int64()), pa.array([x.tobytes() for x in total.values()], pa.binary())], ["part", "counts"])

    kind = "part long, counts binary"
    counts = np.zeros((64, part_slots), np.int64)
    for row in docs.select("text").mapInArrow(count, kind).repartition("part").mapInArrow(add, kind).collect():
        counts[row["part"]] = np.frombuffer(row["counts"], np.int64)
    return counts.ravel()


def _needed(n: np.ndarray, percent: int) -> np.ndarray:
    """The least overlap of a set of n with any set that it links to."""
    return -(-percent * n // 100)


def short_list_keys(docs: DataFrame, size: int, percent: int, counts: Broadcast) -> DataFrame:
    """(doc_id, n, low, high, keys, shape): the set's size, its fingerprint, its rarest n - T + 1 shingles and its counts by slot."""
    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        often = counts.value
        for batch in batches:
            for block in blocks(batch.column(1)):
                shingles, text = shingle_sets(block, size)
                n = np.bincount(text, minlength=len(block.offsets) - 1)
                first = np.concatenate(([0], np.cumsum(n)))
                add = lambda x: np.diff(np.concatenate((np.zeros(1, np.uint64), np.cumsum(x, dtype=np.uint64)))[first])
                order = np.lexsort((shingles, often[_slots(shingles)], text))
                rank = np.arange(len(shingles)) - first[text]
                n_keys = np.where(n > 0, n - _needed(n, percent) + 1, 0)
                keys = shingles[order][rank < n_keys[text]]
                bounds = np.concatenate(([0], np.cumsum(n_keys))).astype(np.int32)
                shape = np.bincount(text * SHAPE_SLOTS + (shingles & np.uint64(SHAPE_SLOTS - 1)).astype(np.int64), minlength=len(n) * SHAPE_SLOTS)
                shape = np.minimum(shape, 65535).astype(np.uint16).reshape(len(n), SHAPE_SLOTS)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(block.first, len(n)), pa.array(n),
                    pa.array(add(shingles).view(np.int64)), pa.array(add(mix(shingles)).view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(bounds), pa.array(keys.view(np.int64))),
                    pa.array([x.tobytes() for x in shape], pa.binary())], ["doc_id", "n", "low", "high", "keys", "shape"])

    return docs.select("doc_id", "text").mapInArrow(profile, "doc_id long, n long, low long, high long, keys array<long>, shape binary")


def _shared_keys(profiles: DataFrame) -> DataFrame:
    """Rows (key, room, n, low, high, doc_id) of the keys that different sets have, and of few others.

    ``room``: the set's shingles from this key on, in order of rarity.

    Most shingles are unique.  A bit for each range of hashes says where shared
    ones lie, so rows of the others aren't shuffled with all their columns.
    """
    shared = profiles.select("low", F.explode("keys").alias("key")).groupBy("key").agg(
        F.min("low").alias("x"), F.max("low").alias("y")).where("x <> y")
    slot = F.shiftrightunsigned("key", 64 - FILTER_BITS)
    masks = shared.groupBy(F.shiftright(slot, 6).alias("at")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (slot % 64).cast("int"))).alias("mask"))
    masks = stored(masks, "shared-slots").toArrow()
    bits = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    bits[masks["at"].to_numpy()] = masks["mask"].to_numpy()
    known = profiles.sparkSession.sparkContext.broadcast(bits.view(np.uint64))

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0)
            key = keys.flatten().to_numpy()
            row = np.repeat(np.arange(len(keys)), keys.value_lengths().to_numpy())
            slot = key.view(np.uint64) >> np.uint64(64 - FILTER_BITS)
            keep = np.flatnonzero((known.value[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1))
            rest = pa.Table.from_batches([batch.select([1, 2, 3, 4])]).take(pa.array(row[keep])).combine_chunks()
            sizes = keys.value_lengths().to_numpy()
            room = batch.column(1).to_numpy()[row] - np.arange(len(key)) + (np.cumsum(sizes) - sizes)[row]
            for part in rest.add_column(0, "room", pa.array(room[keep])).add_column(0, "key", pa.array(key[keep])).to_batches():
                yield part

    return profiles.select("keys", "n", "low", "high", "doc_id").mapInArrow(select, "key long, room long, n long, low long, high long, doc_id long")


def _sets(docs: DataFrame, ids: DataFrame, size: int) -> DataFrame:
    """(doc_id, shingles): whole sorted sets of the chosen documents, as bytes."""
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                shingles, text = shingle_sets(block, size)
                bounds = np.searchsorted(text, np.arange(len(block.offsets))) * 8
                data = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(shingles)])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, len(bounds) - 1), data.cast(pa.binary())], ["doc_id", "shingles"])

    chosen = docs.select("doc_id", "text").join(ids, "doc_id", "left_semi")
    return chosen.mapInArrow(collect, "doc_id long, shingles binary").dropDuplicates(["doc_id"])


def _joined(pairs: DataFrame, table: DataFrame, value: str) -> DataFrame:
    """(a, b, of_a, of_b): the value of both documents of each pair."""
    of = lambda id_: table.select(F.col("doc_id").alias(id_), F.col(value).alias(f"of_{id_}"))
    return pairs.join(of("b"), "b").join(of("a"), "a").select("a", "b", "of_a", "of_b")


def _bounds(pairs: DataFrame, profiles: DataFrame) -> DataFrame:
    """(a, b, most) of pairs (a, b): an upper bound of their similarity.

    Two sets share no more of a slot than the one that has less of it.
    """
    def bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                x, y = (np.frombuffer(b"".join(batch.column(k).to_pylist()), np.uint16).reshape(len(batch), -1) for k in (2, 3))
                full = (x == 65535).any(axis=1) | (y == 65535).any(axis=1)
                both, total = np.minimum(x, y).sum(axis=1, dtype=np.int64), x.sum(axis=1, dtype=np.int64) + y.sum(axis=1, dtype=np.int64)
                most = np.where(full, 1.0, both / (total - both))
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(most)], ["a", "b", "most"])

    shapes = profiles.select("doc_id", "shape").dropDuplicates(["doc_id"])
    return _joined(pairs, shapes, "shape").mapInArrow(bound, "a long, b long, most double")


def _overlaps(
    pairs: DataFrame, docs: DataFrame, profiles: DataFrame, size: int, percent: int, name: str,
) -> tuple[DataFrame, DataFrame]:
    """(a, b, most) of pairs (a, b), with an upper bound of their similarity, and (a, b, both, either) of those that this
    lets link, with the sizes of their sets' intersection and union."""
    every = stored(_bounds(pairs, profiles), f"{name}-pairs")
    pairs = every.where(F.col("most") >= percent / 100 - 1e-9).select("a", "b")
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = stored(_sets(docs, stored(ids, f"{name}-ids"), size), f"{name}-sets")

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both, either = [], []
            for x, y in zip(batch.column(2), batch.column(3), strict=True):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                if len(x) > len(y):
                    x, y = y, x
                at = np.minimum(np.searchsorted(y, x), len(y) - 1)
                both.append(int(np.count_nonzero(y[at] == x)))
                either.append(len(x) + len(y) - both[-1])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(both, pa.int64()), pa.array(either, pa.int64())],
                ["a", "b", "both", "either"])

    return every, stored(_joined(pairs, sets, "shingles").mapInArrow(probe, "a long, b long, both long, either long"), f"{name}-overlaps")


def _placed(members: DataFrame, joined: DataFrame) -> DataFrame:
    """List members with the component that each belongs to so far."""
    return members.join(joined.withColumnRenamed("id", "doc"), "doc", "left").withColumn("component", F.coalesce("component", "doc"))


def _split_lists(placed: DataFrame) -> DataFrame:
    """The lists whose members don't all hang together; of lists with the same hub and members, one for all.

    Members keep the most room that they have in any of these, so no pair is lost.
    """
    lists = placed.groupBy("key").agg(
        F.min("component").alias("x"), F.max("component").alias("y"), F.count("*").alias("size"),
        F.bit_xor(F.xxhash64("doc", "hub")).alias("one"), F.bit_xor(F.xxhash64("doc", F.lit(1))).alias("two"))
    names = lists.where("x <> y").select("key", F.xxhash64("size", "one", "two").alias("name"))
    return placed.join(names, "key").groupBy(F.col("name").alias("key"), "doc", "n", "least_far", "most_far", "component").agg(
        F.max("room").alias("room"))


def _pivots(placed: DataFrame, turn: int) -> DataFrame:
    """Some members of each list that is still split: of each share by a hash, the one with the fewest shingles rarer than the list's.

    Copies with changes of their own differ most from each other, and less from those that have few changes.
    """
    member = F.struct(*(c for c in placed.columns if c != "key"))
    by_hash = F.xxhash64("doc", F.lit(turn))
    least = [F.min_by(member, F.when(F.pmod(by_hash, F.lit(PIVOTS)) == k, F.struct(F.col("n") - F.col("room"), by_hash))).alias(f"p{k}")
             for k in range(PIVOTS)]
    split = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"), *least).where("low <> high")
    return split.select("key", F.explode(F.array_compact(F.array(*(f"p{k}" for k in range(PIVOTS))))).alias("p")).select("key", "p.*")


def link_documents(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents that hang together through links of similar shingle sets.

    ``docs``: doc_id (long) and text; other columns are ignored.  Words are
    separated by ASCII white space, A-Z counts as a-z, a shingle is ``size``
    consecutive words, and a text with fewer words is one shingle.  Documents
    link when ``100 * intersection >= percent * union``.

    Returns one row per row of ``docs``: doc_id, n_shingles, component_id (the
    smallest doc_id that links lead to, its own included).  Null, empty and
    blank texts have no shingles and link with nothing.  Equal rows get equal
    results; if texts differ under one doc_id, one of them is compared for it.
    """
    spark = docs.sparkSession
    counts = spark.sparkContext.broadcast(shingle_counts(docs, size))
    profiles = stored(short_list_keys(docs, size, percent, counts), "shingle-profiles")
    lists = _shared_keys(profiles).groupBy("key", "room", "n", "low", "high").agg(F.min("doc_id").alias("doc"))
    hubs = lists.groupBy("key").agg(F.min(F.struct("n", "doc", "room")).alias("hub"), F.count("*").alias("size")).where("size > 1")
    lists = stored(lists.join(hubs, "key").select(
        "key", "doc", "n", "room", F.col("hub.doc").alias("hub"), F.col("hub.n").alias("hub_n"), F.col("hub.room").alias("hub_room")),
        "short-lists")

    # What two sets can still share from a key on must be enough for a link; that holds at the first key that they share.
    fits = f"{100 + percent} * least({{0}}room, {{1}}room) >= {percent} * ({{0}}n + {{1}}n)"
    near = lists.where("doc <> hub").where(fits.format("", "hub_")).select(F.col("hub").alias("a"), F.col("doc").alias("b")).distinct()
    near, exact = _overlaps(near, docs, profiles, size, percent, "hub")
    linked = F.expr(f"100 * both >= {percent} * either")
    joined = components(exact.where(linked).select("a", "b"), "hub-components")

    placed = lists.where("doc <> hub").join(
        near.join(exact, ["a", "b"], "left").select(F.col("a").alias("hub"), F.col("b").alias("doc"), (1 - F.col("both") / F.col("either")).alias("far"), "most"),
        ["hub", "doc"], "left")
    # How far each member is from its hub, at least and at most.
    placed = placed.withColumns({
        "least_far": F.coalesce("far", 1 - F.least("most", F.least("n", "hub_n") / F.greatest("n", "hub_n"))),
        "most_far": F.coalesce("far", F.lit(1.0))})
    placed = _placed(placed, joined).select("key", "doc", "n", "room", "least_far", "most_far", "hub", "component")
    placed = stored(_split_lists(placed), "split-lists")

    can_link = f"""x.key = y.key and x.component <> y.component and {fits.format("x.", "y.")}
        and greatest(x.least_far - y.most_far, y.least_far - x.most_far) <= {1 - percent / 100} + 1e-9"""
    pair = F.least("x.doc", "y.doc").alias("a"), F.greatest("x.doc", "y.doc").alias("b")
    compared = None
    for turn in range(PIVOT_ROUNDS + 1):
        others = placed
        if turn < PIVOT_ROUNDS:
            others = _pivots(placed, turn)
        else:
            can_link += " and x.doc < y.doc"
        pairs = placed.alias("x").join(others.alias("y"), F.expr(can_link)).select(*pair).distinct()
        if compared is not None:
            pairs = pairs.join(compared, ["a", "b"], "left_anti")
        found, exact = _overlaps(pairs, docs, profiles, size, percent, f"round-{turn}")
        compared = found.select("a", "b") if compared is None else compared.unionAll(found.select("a", "b"))
        joined = components(joined.unionAll(exact.where(linked).select("a", "b")), f"components-{turn}")
        if turn < PIVOT_ROUNDS:
            placed = stored(_placed(placed.drop("component"), joined), f"placed-{turn}")

    classes = profiles.where("n > 0").groupBy("n", "low", "high").agg(F.min("doc_id").alias("id"), F.count("*").alias("copies"))
    classes = classes.join(joined, "id", "left").where("copies > 1 or component is not null").select(
        "n", "low", "high", F.coalesce("component", "id").alias("component"))
    return profiles.join(classes, ["n", "low", "high"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))
