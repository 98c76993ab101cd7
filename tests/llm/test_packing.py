"""Packing: whole token sequences, no overlap, few sequences."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from signalyard.llm import packing

FOLDER = os.environ.get("TOKENIZER_DIR", "")
RANKS = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")


def test_pieces_fill_sequences_without_gaps(spark):
    texts = [None, "", "short", "word " * 95, "x" * 4000, "one two\n\n  three", "été 日本語 🙂 " * 30, "a b"] + [f"text {i} " * i for i in range(40)]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(7, "a b", None), (None, "no id", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length string")
    placed = packing.pack_documents(docs, RANKS, most=64, group_pieces=30).collect()
    encode = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json")).encode

    expected = []
    for doc_id, text, _ in rows:
        ids = np.array([*encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        first = len(ids) % 64 or 64
        bounds = [0, *range(first, len(ids), 64), len(ids)]
        for k, (a, b) in enumerate(zip(bounds, bounds[1:])):
            expected.append((doc_id, k, a, b - a, zlib.crc32(ids[a:b].tobytes())))
    assert sorted((tuple(r)[:5] for r in placed), key=str) == sorted(expected, key=str)

    sequences = defaultdict(list)
    for r in placed:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 64


def test_two_million_blanks(spark):
    text = "a" + " " * 2_000_000 + "b"
    docs = spark.createDataFrame([(1, text), (2, "c")], "doc_id long, text string")
    ids = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json")).encode(text, add_special_tokens=False).ids
    rows = packing.pack_documents(docs, RANKS).where("doc_id = 1").collect()
    assert sum(r.length for r in rows) == len(ids) + 1
    last = max(rows, key=lambda r: r.start)
    assert last.ids_crc32 == zlib.crc32(np.array([*ids, 0], "<u4")[last.start :].tobytes())


def test_few_sequences_are_wasted():
    lengths = np.random.default_rng(1).integers(1, 2048, 20_000)
    placed, _ = packing.sum_of_squares(lengths, 2048)
    assert len(set(placed.tolist())) <= 1.005 * lengths.sum() / 2048


def test_empty_table(spark):
    assert packing.pack_documents(spark.createDataFrame([], "doc_id long, text string"), RANKS).count() == 0
