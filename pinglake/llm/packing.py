"""Packing documents into training sequences of one length.

A sequence of 2,048 tokens takes one piece of that length, two of half, three
of a third and so on. Each piece belongs to the class with the smallest such
share that holds it, and every sequence of a class takes the same number of
pieces. Documents are cut so that their pieces nearly fill their shares, into
two or three pieces in most cases.

No sequence depends on another one, so every task packs the documents that it
reads by itself. What a task has left at the end, less than one sequence for
each class, is laid end to end. Its last tokens go into sequences whose lengths
are powers of two, which need no padding.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from pinglake.llm.token_files import slices, text_encoder
from pinglake.llm.workers import ship_package

CAPACITY = 2048
#: A piece isn't cut if it fills its share up to so many percent ...
FILLED = 99
#: ... or if so many of its length fit into a sequence.
SHORT = 16
#: Sequences handed to Spark at once.
ROWS = 64

SEQUENCES = pa.schema([("sequence_id", pa.int64()), ("ids", pa.binary()), ("pieces", pa.list_(pa.struct(
    [(name, pa.int64()) for name in ("doc_id", "start", "length", "doc_tokens", "offset")])))])


class Piece(NamedTuple):
    """Tokens of a document from ``start`` on, as little-endian 32-bit ids."""
    doc_id: int | None
    start: int
    doc_tokens: int
    ids: bytes

    def __len__(self) -> int:
        return len(self.ids) // 4

    def cut(self, start: int, end: int) -> Piece:
        return Piece(self.doc_id, self.start + start, self.doc_tokens, self.ids[4 * start:4 * end])


@lru_cache(maxsize=None)
def shares(length: int, capacity: int = CAPACITY) -> tuple[int, ...]:
    """Lengths of the pieces into which so many tokens, a sequence at most, are cut."""
    count = capacity // length
    if count >= SHORT or 100 * count * length >= FILLED * capacity:
        return length,
    share = capacity // (count + 1)
    return share, *shares(length - share, capacity)


def pieces_of(document: Piece, capacity: int) -> Iterator[Piece]:
    """The document in whole sequences, and its end in shares."""
    start = 0
    while len(document) - start >= capacity:
        yield document.cut(start, start + capacity)
        start += capacity
    for length in shares(len(document) - start, capacity) if start < len(document) else ():
        yield document.cut(start, start + length)
        start += length


def end_to_end(pieces: list[Piece], capacity: int) -> Iterator[list[Piece]]:
    """Sequences of pieces laid end to end: full ones, then some whose lengths
    are powers of two."""
    left, room, sequence = sum(map(len, pieces)), 0, []
    for piece in pieces:
        start = 0
        while start < len(piece):
            if not room:
                room = min(capacity, 1 << left.bit_length() - 1)
            end = min(len(piece), start + room)
            sequence.append(piece.cut(start, end))
            left, room, start = left - (end - start), room - (end - start), end
            if not room:
                yield sequence
                sequence = []


def pack(documents: Iterator[Piece], capacity: int = CAPACITY) -> Iterator[list[Piece]]:
    """The pieces of each sequence."""
    classes = defaultdict(list)
    for document in documents:
        for piece in pieces_of(document, capacity):
            count = capacity // len(piece)
            classes[count].append(piece)
            if len(classes[count]) == count:
                yield classes.pop(count)
    yield from end_to_end([piece for count in sorted(classes) for piece in classes[count]], capacity)


def encoded_documents(batches: Iterator[pa.RecordBatch], tokenizer_path: str, end_id: int) -> Iterator[Piece]:
    encoder = text_encoder(tokenizer_path)
    for batch in (piece for whole in batches for piece in slices(whole)):
        ids, lengths = encoder(pc.fill_null(batch["text"], ""))
        ids, end = ids.astype("<u4"), np.uint32(end_id).astype("<u4").tobytes()
        ends = np.cumsum(lengths)
        for doc_id, start, stop in zip(batch["doc_id"].to_pylist(), (ends - lengths).tolist(), ends.tolist()):
            yield Piece(doc_id, 0, stop - start + 1, ids[start:stop].tobytes() + end)


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end_id: int = 1) -> DataFrame:
    """One row per sequence: its ``sequence_id``, its ``ids`` (little-endian
    32-bit integers) and its ``pieces``, in order. A piece has its ``doc_id``,
    its ``start`` in that document, its ``length``, the document's length
    (``doc_tokens``) and its ``offset`` in the sequence.

    ``docs`` has ``doc_id`` and ``text``. Each document ends with ``end_id``; a
    missing text is empty. Rows with missing or repeated ids are packed like any
    others. A lost task packs its documents again, without effect on others.
    """
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, first = [], TaskContext.get().partitionId() << 40
        for number, sequence in enumerate(pack(encoded_documents(batches, tokenizer_path, end_id), capacity)):
            pieces, offset = [], 0
            for piece in sequence:
                pieces.append({"doc_id": piece.doc_id, "start": piece.start, "length": len(piece),
                               "doc_tokens": piece.doc_tokens, "offset": offset})
                offset += len(piece)
            rows.append({"sequence_id": first + number, "ids": b"".join(piece.ids for piece in sequence), "pieces": pieces})
            if len(rows) == ROWS:
                yield pa.RecordBatch.from_pylist(rows, schema=SEQUENCES)
                rows = []
        yield pa.RecordBatch.from_pylist(rows, schema=SEQUENCES)

    ship_package(docs.sparkSession)
    piece = "struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>"
    return docs.select("doc_id", "text").mapInArrow(packed, f"sequence_id long, ids binary, pieces array<{piece}>")


def packing_report(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """One row per piece, with the place it got and a checksum of its ids there."""
    checked = F.transform("pieces", lambda p: p.withField(
        "ids_crc32", F.crc32(F.substring("ids", (4 * p["offset"] + 1).cast("int"), (4 * p["length"]).cast("int")))))
    return (pack_documents(docs, tokenizer_path).select("sequence_id", F.explode(checked).alias("p"))
            .select("p.doc_id", "p.start", "p.length", "p.ids_crc32", "p.doc_tokens", "sequence_id", "p.offset"))
