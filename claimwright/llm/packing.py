"""Packing tokenised documents into training windows with little padding.

A document longer than a window fills whole windows first; what remains of it
is packed with others by minimum bin slack.  A window starts with the longest
piece left.  A subset-sum table, one bit per length, then shows which multiset
of the remaining lengths comes closest to filling the window, and walking it
back gives how many pieces of each length to take.

Only the number of pieces of each length enters this, at most one number per
possible length, and a multiset is used for as many windows at once as the
counts allow.  Placing the pieces is then a matter of their rank among pieces
of the same length, found with windows over many small groups.
"""

from __future__ import annotations

import os
from base64 import b64decode
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimwright.llm.stages import documents
from claimwright.session import ship_package
from claimwright.sources.storage import stored

WINDOW = 2048
# Pieces ranked together in one group, on average.
GROUP_ROWS = 50_000
# How a byte-level BPE text is split before merging, as published with the vocabulary.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_ID = 1
# The vocabulary's one special token, which isn't among the ranks; where a text holds it, it is one id.
SPECIAL = {"<|endoftext|>": 50256}

PIECE = "id long, start long, length long, doc_tokens long, ids binary"


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def token_pieces(docs: DataFrame, key: str, text: str, ranks_file: str, window: int = WINDOW) -> DataFrame:
    """Each document's token ids and an end id, cut into pieces of at most ``window``.

    ``ids`` holds unsigned 32-bit little-endian numbers.  A NULL text is empty,
    so its only id is the end id.  ``ranks_file`` is a vocabulary of byte
    strings and ranks that every executor can read.
    """
    encoders: list[tiktoken.Encoding] = []

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not encoders:
            encoders.append(tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=read_ranks(ranks_file), special_tokens=SPECIAL))
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part, rows = batch.slice(first, 500), []
                for doc, words in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    ids = np.array([*encoders[0].encode(words or "", allowed_special="all"), END_ID], "<u4")
                    rows += [(doc, a, min(window, len(ids) - a), len(ids), ids[a : a + window].tobytes())
                             for a in range(0, len(ids), window)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64()] * 4 + [pa.binary()])],
                    ["id", "start", "length", "doc_tokens", "ids"])

    chosen = docs.select(F.col(key).cast("long"), F.col(text).cast("string"))
    return chosen.mapInArrow(cut, PIECE)


def fill(counts: dict[int, int], room: int) -> dict[int, int]:
    """The multiset of available lengths with the largest sum up to ``room``.

    Bit s of ``sums`` says that some multiset adds up to s.  Lengths with many
    pieces are tried first, and the search ends once the room can be filled.
    """
    sums, within, steps = 1, (1 << (room + 1)) - 1, []
    for length in sorted((n for n in counts if n <= room and counts[n]), key=lambda n: (-counts[n], -n)):
        left, batch = min(counts[length], room // length), 1
        while left and not sums >> room & 1:
            batch = min(batch, left)
            steps.append((length, batch, sums))
            sums |= sums << length * batch & within
            left, batch = left - batch, batch * 2
        if sums >> room & 1:
            break
    total, chosen = sums.bit_length() - 1, {}
    for length, batch, before in reversed(steps):
        if not before >> total & 1:
            total -= length * batch
            chosen[length] = chosen.get(length, 0) + batch
    return chosen


def plan(counts: dict[int, int], window: int = WINDOW) -> list[tuple[int, int, int, int, int, int]]:
    """(length, first, last, each, sequence, offset) rows that place every piece.

    Pieces of ``length`` with ranks from ``first`` to before ``last`` go, ``each``
    to a window, into windows from ``sequence`` on, starting at ``offset``.
    """
    left, used, rows, sequence = {n: c for n, c in counts.items() if c}, dict.fromkeys(counts, 0), [], 0
    while left:
        longest = max(left)
        left[longest] -= 1
        chosen = fill(left, window - longest)
        left[longest] += 1
        chosen[longest] = chosen.get(longest, 0) + 1
        times, offset = min(left[n] // each for n, each in chosen.items()), 0
        for length, each in sorted(chosen.items(), reverse=True):
            rows.append((length, used[length], used[length] + times * each, each, sequence, offset))
            used[length] += times * each
            left[length] -= times * each
            offset += length * each
            if not left[length]:
                del left[length]
        sequence += times
    return rows


def pack(pieces: DataFrame, window: int = WINDOW) -> DataFrame:
    """``pieces`` with their ``sequence_id`` and ``offset`` in it.

    Needs columns id, start and length, and reads the input several times, so
    it should be stored.  Repeated rows are placed one by one.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    groups = 1 + sum(counts.values()) // GROUP_ROWS
    grouped = pieces.withColumn("_group", F.pmod(F.xxhash64("id", "start"), F.lit(groups)))
    sizes = grouped.groupBy("length", "_group").agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("length", "_group", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    inside = Window.partitionBy("length", "_group").orderBy("id", "start")
    ranked = grouped.withColumn("_place", F.row_number().over(inside) - 1).join(before, ["length", "_group"])
    ranked = ranked.withColumn("_rank", F.col("_place") + F.col("_before"))
    rows = pieces.sparkSession.createDataFrame(
        plan(counts, window), "_length long, _first long, _last long, _each long, _sequence long, _offset long")
    fits = (F.col("length") == F.col("_length")) & (F.col("_rank") >= F.col("_first")) & (F.col("_rank") < F.col("_last"))
    nth = F.col("_rank") - F.col("_first")
    # The plan has a few rows per possible length, however many pieces there are.
    placed = ranked.join(F.broadcast(rows), fits)
    return placed.select(*pieces.columns, (F.col("_sequence") + F.floor(nth / F.col("_each"))).alias("sequence_id"),
                         (F.col("_offset") + nth % F.col("_each") * F.col("length")).alias("offset"))


def packed_documents(docs: DataFrame, ranks_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every piece of the documents with its token ids and place."""
    ship_package(docs.sparkSession)
    return pack(stored(token_pieces(docs, key, text, ranks_file), "token-pieces"))


def ranks_path() -> str:
    """The vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packed_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus packed into windows of 2048 tokens, with a checksum of each piece's ids."""
    pieces = stored(token_pieces(documents(spark, data_dir), "doc_id", "text", ranks_path()), "token-pieces")
    placed = pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
    return placed.select(F.col("id").alias("doc_id"), "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
