"""Packed sequences give back every document, with little padding."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import pytest
from hypothesis import given, settings, strategies as st
from tokenizers import Tokenizer

from pinglake.llm.packing import CAPACITY, Piece, pack, packing_report, shares


def padding(lengths: list[int]) -> int:
    return sum(CAPACITY - n for n in lengths if n & (n - 1))


def made_up(lengths: list[int]) -> list[Piece]:
    return [Piece(i, 0, n, b"".join((i * 7 + j).to_bytes(4, "little") for j in range(n))) for i, n in enumerate(lengths)]


def test_shares_nearly_fill_their_part_of_a_sequence():
    for length in range(1, CAPACITY + 1):
        cut = shares(length)
        assert sum(cut) == length and len(cut) <= 5
        assert all(CAPACITY // n >= 16 or (CAPACITY // n) * n >= 0.99 * CAPACITY for n in cut)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(1, 5000), max_size=60))
def test_every_token_is_packed_once(lengths):
    documents, found = made_up(lengths), defaultdict(dict)
    for sequence in pack(iter(documents)):
        assert 0 < sum(map(len, sequence)) <= CAPACITY
        for piece in sequence:
            found[piece.doc_id][piece.start] = piece.ids
    assert [b"".join(ids for _, ids in sorted(found[d.doc_id].items())) for d in documents] == [d.ids for d in documents]


@pytest.mark.parametrize("longest", [60, 700, 3000])
def test_little_padding_and_few_pieces(longest):
    draw = random.Random(longest)
    lengths = [draw.randint(1, longest) for _ in range(4000)]
    sequences = list(pack(iter(made_up(lengths))))
    assert padding([sum(map(len, s)) for s in sequences]) < 0.012 * sum(lengths)
    assert sum(map(len, sequences)) < 4 * len(lengths)


def test_report_reads_the_sequences_back(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = ["some words " * 900, "", None, "one", "a <|endoftext|> b", "é" * 50_000, *(f"text {i} " * i for i in range(120))]
    docs = spark.createDataFrame([(i, text, 5, 5) for i, text in enumerate(texts)] + [(None, "one", 5, 5), (3, "one", 5, 5)],
                                 "doc_id long, text string, ids int, start int").repartition(3)
    rows, ids = packing_report(docs, path).collect(), {}
    tokenizer = Tokenizer.from_file(path)
    for i, text in enumerate(texts):
        ids[i] = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
    ends, pieces = defaultdict(int), defaultdict(list)
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == ends[row.sequence_id]
        ends[row.sequence_id] += row.length
        part = ids[3 if row.doc_id is None else row.doc_id][row.start:row.start + row.length]
        assert row.ids_crc32 == zlib.crc32(b"".join(i.to_bytes(4, "little") for i in part))
        pieces[row.doc_id].append((row.start, row.length))
    assert max(ends.values()) <= CAPACITY
    for i in ids:
        assert sum(n for _, n in pieces[i]) == len(ids[i]) * (2 if i == 3 else 1)
    assert sum(n for _, n in pieces[None]) == 2
    assert packing_report(docs.where("false"), path).count() == 0
