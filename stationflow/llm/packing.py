"""Packing tokenized documents into training sequences of a fixed capacity.

Harmonic packing: a piece of up to ``capacity / k`` tokens belongs to class k,
and each sequence of a class takes k pieces.  Documents are cut so that their
pieces fill a class's share exactly, but for short ends.  Each worker packs its
own documents; what its unfilled sequences hold in the end is joined and cut
anew, the last of it into lengths that are powers of two and need no padding.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from stationflow.llm.byte_tokens import ByteTokenizer
from stationflow.llm.text import blocks

# Ends of documents up to this length are not cut further.
SHORT = 64
# Texts are tokenized in blocks of about this size, as ids take far more memory than texts.
BLOCK_BYTES = 1 << 20

SCHEMA = "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long"


@functools.lru_cache(maxsize=1)
def byte_tokenizer(tokenizer_json: str) -> ByteTokenizer:
    """One tokenizer for all tasks of a worker."""
    return ByteTokenizer(tokenizer_json)


def piece_sizes(n: int, capacity: int) -> list[int]:
    """Cut n tokens into whole sequences, then the largest exact shares of one, then a short end."""
    sizes = [capacity] * (n // capacity)
    n %= capacity
    while n > SHORT:
        share = capacity // -(-capacity // n)
        sizes.append(share)
        n -= share
    return sizes + [n] * (n > 0)


def pack_documents(docs: DataFrame, tokenizer_json: str, capacity: int = 2048, end_id: int = 1) -> DataFrame:
    """Tokenize whole texts, end each with ``end_id`` and pack them into sequences.

    ``docs``: doc_id (long) and text.  Returns one row per piece: doc_id, start
    (its document's ids before it), ids (little-endian unsigned 32-bit integers),
    doc_tokens (the document's ids, the last one included), sequence_id, and
    offset (ids before it in its sequence).  A null or empty text is the end id
    alone; repeated rows are packed each on its own.
    """
    tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_tokenizer(tokenizer.value)
        sequence = TaskContext.get().partitionId() << 32
        waiting: dict[int, list] = {}
        rows: list[tuple] = []

        def place(pieces: list) -> None:
            nonlocal sequence
            offset = 0
            for doc, start, ids, total in pieces:
                rows.append((doc, start, ids.tobytes(), total, sequence, offset))
                offset += len(ids)
            sequence += 1

        def flush() -> pa.RecordBatch:
            columns = list(zip(*rows, strict=True)) or [()] * 6
            rows.clear()
            kinds = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)],
                                              ["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"])

        for batch in batches:
            for block in blocks(batch.column(1), BLOCK_BYTES):
                names, texts = (batch.column(c).slice(block.first, len(block.offsets) - 1).to_pylist() for c in (0, 1))
                for name, text in zip(names, texts, strict=True):
                    ids = np.append(encoder.encode(text or ""), end_id).astype("<u4")
                    start, total = 0, len(ids)
                    for size in piece_sizes(total, capacity):
                        k = capacity // size
                        group = waiting.setdefault(k, [])
                        # A piece that waits must not keep its whole document in memory.
                        group.append((name, start, ids[start:start + size].copy(), total))
                        if len(group) == k:
                            place(waiting.pop(k))
                        start += size
                yield flush()

        rest = [piece for k in sorted(waiting) for piece in waiting[k]]
        left = sum(len(piece[2]) for piece in rest)
        while rest:
            room = capacity if left >= capacity else 1 << (left.bit_length() - 1)
            left -= room
            pieces = []
            while room:
                doc, start, ids, total = rest.pop()
                if len(ids) > room:
                    rest.append((doc, start + room, ids[room:], total))
                    ids = ids[:room]
                pieces.append((doc, start, ids, total))
                room -= len(ids)
            place(pieces)
        yield flush()

    return docs.select("doc_id", "text").mapInArrow(pack, SCHEMA)
