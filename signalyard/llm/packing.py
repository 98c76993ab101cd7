"""Packing tokenised documents into training sequences of a fixed length.

Documents are tokenised where they are read; only the lengths of their pieces
move on.  Sum-of-squares packing then places each piece where the squares of
the counts of open sequences per fill level add up to least, which keeps gaps
of every size available.  It needs the counts alone, so one step costs the
same however many sequences are open.

Pieces are dealt evenly into groups of a bounded size that are packed
independently; a group wastes a few sequences at most.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from signalyard.sources.storage import checkpoint_root
from signalyard.sources.tables import table_path

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
# Pieces packed together by one task.
GROUP_PIECES = 50_000
# How the vocabulary's byte pairs were split into words.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


@lru_cache(1)
def load_encoding(ranks_file: str) -> tiktoken.Encoding:
    """The encoding of a byte-pair rank file (one ``base64 rank`` per line)."""
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(
        os.path.basename(ranks_file), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@lru_cache(1)
def load_tokenizer(ranks_file: str) -> Tokenizer:
    """The same vocabulary from the ``.json`` file beside the rank file."""
    return Tokenizer.from_file(f"{os.path.splitext(ranks_file)[0]}.json")


def token_ids(text: str | None, ranks_file: str) -> np.ndarray:
    """The whole text's ids and the end-of-document id, as little-endian uint32."""
    try:
        ids = load_encoding(ranks_file).encode_to_numpy(text or "")
    except ValueError:  # its splitter gives up on about a million blanks in a row
        ids = load_tokenizer(ranks_file).encode(text, add_special_tokens=False).ids
    return np.append(ids, END_OF_DOCUMENT).astype("<u4")


def piece_bounds(tokens: int, most: int) -> list[tuple[int, int]]:
    """``(start, length)`` of a document's pieces; a long one has its rest first."""
    if tokens <= most:
        return [(0, tokens)]
    first = tokens % most or most
    return [(0, first), *((start, most) for start in range(first, tokens, most))]


def token_pieces(docs: DataFrame, ranks_file: str, most: int = SEQUENCE_TOKENS) -> DataFrame:
    """The pieces of every row of ``docs``: its id, number, place in the
    document's ids, and a checksum of the piece's ids with which a loader that
    tokenises the text again can verify them."""

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = token_ids(text, ranks_file)
                for k, (start, length) in enumerate(piece_bounds(len(ids), most)):
                    rows.append((doc_id, k, start, length, zlib.crc32(ids[start : start + length].tobytes())))
            out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])
            yield out.astype({"doc_id": "Int64"})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(pieces, PIECES)


def sum_of_squares(lengths: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece; ``lengths`` from 1 to ``most``.

    Pieces go longest first, and a sequence is opened when no open one has room.
    """
    order = np.argsort(-lengths, kind="stable")
    open_bins: list[list[int]] = [[] for _ in range(most + 1)]
    count = np.zeros(most + 1, np.int64)
    placed, offsets, bins = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), 0
    for i in order:
        size = int(lengths[i])
        here = count[: most - size + 1]
        # Change of the sum of squares when a sequence goes from its level to level + size.
        change = np.where(here > 0, 2 * (count[size:] - here) + 2, np.iinfo(np.int64).max)
        if here[-1]:
            change[-1] = 1 - 2 * here[-1]  # a full sequence is no longer counted
        level = int(change.argmin())  # 0 if there is no room: no open sequence is empty
        if level:
            chosen = open_bins[level].pop()
            count[level] -= 1
        else:
            chosen, bins = bins, bins + 1
        placed[i], offsets[i] = chosen, level
        if level + size < most:
            open_bins[level + size].append(chosen)
            count[level + size] += 1
    return placed, offsets


def pack_documents(
    docs: DataFrame, ranks_file: str, most: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES
) -> DataFrame:
    """Every row of ``docs`` in pieces of at most ``most`` tokens, each with the
    ``sequence_id`` it goes to and its ``offset`` there.

    A NULL or empty text is one end-of-document token.  Repeated rows are packed
    as often as they occur; a NULL ``doc_id`` stays NULL.  Only ``doc_id`` and
    ``text`` are read.
    """
    pieces = token_pieces(docs, ranks_file, most).checkpoint()
    row = F.monotonically_increasing_id()
    full = pieces.where(F.col("length") == most).select(
        "*", (-1 - row).alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )
    rest = pieces.where(F.col("length") < most)
    groups = max(1, -(-rest.count() // group_pieces))

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        placed, offsets = sum_of_squares(group["length"].to_numpy(), most)
        sequence = (int(group["group"].iloc[0]) << 32) + placed
        return group.drop(columns="group").assign(sequence_id=sequence, offset=offsets)

    packed = (
        rest.withColumn("group", F.pmod(row, F.lit(groups)))
        .groupBy("group")
        .applyInPandas(pack, f"{PIECES}, sequence_id long, offset long")
    )
    return packed.unionByName(full)


def pack_documents_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    checkpoint_root(spark)
    ranks_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack_documents(spark.read.parquet(table_path(data_dir, "documents")), ranks_file)
