"""Finding benchmark questions in documents, also with other numbers, names and units.

Each text becomes a template: numbers, units after numbers and capitalised
words inside a sentence turn into typed slots.  Windows of template words are
joined by their hashes; a document holds a question if it has enough of the
question's windows and fills its slots consistently, each value of the question
always with the same value.  Windows of plain lower-cased words with number
slots are matched beside, so changed capitals or punctuation don't hide a copy.
Questions that are too short or have too many numbers for such windows are
matched word by word, with their own numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.llm.tables import stored
from stationflow.llm.text import ASCII_NON_WORD, Block, blocks, range_hashes, windows, words

UNITS = ("mm cm m km in ft yd mi mg g kg t oz lb ml l gal s sec min h hr hours minutes seconds days weeks months years "
         "meters metres kilometers kilometres miles feet inches grams kilograms pounds liters litres "
         "percent dollars euros cents degrees mph kph").split()

# Which windows any question has: one bit per range of hashes, whatever the number of questions.
FILTER_BITS = 24

_NUMBER, _NAME, _UNIT = (np.uint64(k) for k in (1, 2, 3))
_SENTENCE_END = np.isin(np.arange(256), list(b".!?:\n\""))


def _hash_of(word: str) -> int:
    data = np.frombuffer(word.encode(), np.uint8)
    return int(range_hashes(data, np.array([0]), np.array([len(data)]))[0][0])


_UNIT_HASHES = np.sort(np.array([_hash_of(u) for u in UNITS], np.uint64))


def template_windows(block: Block, size: int, lengths: list[int] | None = None) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each form (0: typed slots, 1: number slots only): window hashes, their texts, and slot values [window, word].

    Values are hashes of the words in slots, 0 for other words.  Windows in
    which less than half of the words are literal are left out.  Form 1 + n has
    windows of n words without slots: for each n of ``lengths`` those of all
    texts; without ``lengths``, those of texts that have no other window, as
    long as the text is but ``size`` at most.
    """
    found = words(block, ASCII_NON_WORD)
    if not len(found.start):
        return
    # Latin capitals with accents, two bytes each, count as small letters like A-Z.
    accented = np.flatnonzero((block.data[:-1] == 0xC3) & (block.data[1:] >= 0x80) & (block.data[1:] <= 0x9E)) + 1
    if len(accented):
        folded = block.data.copy()
        folded[accented] += 32
        block = block._replace(data=folded)
    (value,) = range_hashes(block.data, found.start, found.end)
    head = block.data[found.start]
    number = (head >= 48) & (head <= 57)
    same_text = np.concatenate(([False], found.text[1:] == found.text[:-1]))
    ends = np.concatenate(([0], np.cumsum(_SENTENCE_END[block.data])))
    inside = same_text & (ends[found.start] == ends[np.concatenate(([0], found.end[:-1]))])
    second = block.data[np.minimum(found.start + 1, found.end - 1)]
    name = inside & (head >= 65) & (head <= 90) & ~((second >= 65) & (second <= 90))
    at = np.minimum(np.searchsorted(_UNIT_HASHES, value), len(_UNIT_HASHES) - 1)
    unit = same_text & np.concatenate(([False], number[:-1])) & (_UNIT_HASHES[at] == value)
    n_words = np.bincount(found.text, minlength=len(block.offsets) - 1)
    bare = np.ones(len(n_words), bool)
    for form, slot in enumerate((np.select([number, unit, name], [_NUMBER, _UNIT, _NAME], np.uint64(0)),
                                 np.where(number, _NUMBER, np.uint64(0)))):
        hashes, first = windows(np.where(slot > 0, slot, value) + np.uint64(form), found.text, size)
        filled = np.where(slot > 0, value, np.uint64(0))
        n_slots = np.concatenate(([0], np.cumsum(slot > 0)))
        keep = 2 * (n_slots[first + size] - n_slots[first]) <= size if len(first) else np.zeros(0, bool)
        hashes, first = hashes[keep], first[keep]
        bare[found.text[first]] = False
        yield form, hashes, found.text[first], filled[first[:, None] + np.arange(size)]
    for length in range(1, size + 1) if lengths is None else lengths:
        hashes, first = windows(value + np.uint64(2), found.text, length)
        if lengths is None:
            keep = (bare & (np.minimum(n_words, size) == length))[found.text[first]]
            hashes, first = hashes[keep], first[keep]
        elif length == 1:  # a single word says nothing among others
            keep = (n_words == 1)[found.text[first]]
            hashes, first = hashes[keep], first[keep]
        yield 1 + length, hashes, found.text[first], np.zeros((len(first), size), np.uint64)


def _window_rows(texts: DataFrame, size: int, known: object = None, lengths: list[int] | None = None) -> DataFrame:
    """(id, form, window, position, values) of the texts' windows; with ``known`` only those it may hold."""
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = None if known is None else known.value
        for batch in batches:
            ids = batch.column(0)
            for block in blocks(batch.column(1)):
                for form, hashes, text, values in template_windows(block, size, lengths):
                    position = np.arange(len(text)) - np.searchsorted(text, text)
                    if bits is not None:
                        slot = (hashes >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
                        keep = (bits[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 > 0
                        hashes, text, values, position = hashes[keep], text[keep], values[keep], position[keep]
                    yield pa.RecordBatch.from_arrays(
                        [ids.take(pa.array(text + block.first)), pa.array(np.full(len(text), form, np.int32)),
                         pa.array(hashes.view(np.int64)), pa.array(position),
                         pa.ListArray.from_arrays(pa.array(np.arange(len(text) + 1, dtype=np.int32) * size),
                                                  pa.array(np.ascontiguousarray(values).view(np.int64).ravel()))],
                        ["id", "form", "window", "position", "slots"])

    return texts.mapInArrow(emit, "id long, form int, window long, position long, slots array<long>")


def find_leaks(docs: DataFrame, questions: DataFrame, size: int = 5, least: float = 0.5, consistent: float = 0.8, run: int = 20) -> DataFrame:
    """Pairs of a document and a benchmark question that it holds.

    ``docs``: doc_id and text; ``questions``: item_id and text.  Returns one row
    per pair with doc_id, item_id, coverage (share of the question's windows of
    ``size`` words found in the document; ``least`` at least, unless ``run`` of
    them stand in the document as in the question) and consistency
    (share of slots filled with their value's usual counterpart, ``consistent``
    at least).  A question shorter than a window, or with too many numbers in
    every window, must be found whole, with its own numbers; one of a single word
    matches documents of that word alone.  Null and empty texts match nothing;
    repeated rows count once.
    """
    spark = docs.sparkSession
    asked = stored(_window_rows(questions.select("item_id", "text"), size), "question-windows")
    used = asked.select(F.shiftrightunsigned("window", 64 - FILTER_BITS).alias("slot")).distinct().toArrow()["slot"].to_numpy()
    bits = np.zeros(1 << FILTER_BITS, bool)
    bits[used] = True
    known = spark.sparkContext.broadcast(np.packbits(bits, bitorder="little"))
    lengths = sorted(row["form"] - 1 for row in asked.where("form > 1").select("form").distinct().collect())
    sizes = asked.groupBy("id", "form").agg(F.countDistinct("window").alias("n"))
    asked = asked.dropDuplicates(["id", "form", "window"]).select(
        F.col("id").alias("item_id"), "form", "window", F.col("slots").alias("asked"), F.col("position").alias("place"))
    held = _window_rows(docs.select("doc_id", "text"), size, known, lengths).select(F.col("id").alias("doc_id"), "form", "window", "slots", "position")
    found = stored(held.join(asked, ["form", "window"]), "shared-windows")

    pair = ["doc_id", "item_id", "form"]
    # Windows that follow each other in both texts lie equally far apart.
    runs = found.groupBy(*pair, F.col("position") - F.col("place")).agg(F.countDistinct("window").alias("run")).groupBy(*pair).agg(F.max("run").alias("run"))
    coverage = found.groupBy(*pair, "window").count().groupBy(*pair).agg(F.count("*").alias("shared")).join(runs, pair)
    coverage = coverage.join(sizes.withColumnRenamed("id", "item_id"), ["item_id", "form"]).where(
        (F.col("shared") >= F.when(F.col("form") > 1, 1.0).otherwise(least) * F.col("n")) | (F.col("form") <= 1) & (F.col("run") >= run))
    filled = found.select(*pair, F.explode(F.arrays_zip("asked", "slots")).alias("slot")).where("slot.asked <> 0")
    filled = filled.groupBy(*pair, "slot.asked", "slot.slots").agg(F.count("*").alias("times"))
    usual = filled.groupBy(*pair, "asked").agg(F.max("times").alias("most"), F.sum("times").alias("all"))
    usual = usual.groupBy(*pair).agg((F.sum("most") / F.sum("all")).alias("consistency"))
    pairs = coverage.join(usual, pair, "left").select(
        "doc_id", "item_id", (F.col("shared") / F.col("n")).alias("coverage"), F.coalesce("consistency", F.lit(1.0)).alias("consistency"))
    return pairs.where(F.col("consistency") >= consistent).groupBy("doc_id", "item_id").agg(
        F.max("coverage").alias("coverage"), F.max("consistency").alias("consistency"))
