"""Candidates for near copies among short texts, from sketches of their shingle sets.

A sketch says of 256 buckets whether a set has an odd number of shingles in
them.  Two sketches can't differ in more bits than their sets differ in shingles,
so comparing 32 bytes rules out a pair without fetching either set, and never
one that is similar enough.  Sets of up to about 400 shingles are told apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwright.llm.words import mix

SKETCH_BITS = 256
# Most sets that are meant to meet in one part of a block, and rows that are compared at once.
PART_SETS = 10_000
ROWS_AT_ONCE = 200_000


def sketch(shingles: np.ndarray) -> bytes:
    """Whether each bucket has an odd number of the shingles, one bit each."""
    odd = np.bincount((shingles & np.uint64(SKETCH_BITS - 1)).astype(np.int64), minlength=SKETCH_BITS) & 1
    return np.packbits(odd.astype(bool)).tobytes()


def meeting_blocks(shingles: np.ndarray, sets: np.ndarray, own: int) -> np.ndarray:
    """The blocks in which a set meets all others that have one of ``shingles``.

    ``sets`` is at least how many sets have each shingle, and ``own`` a number
    of this set.  A rare shingle is a block.  The sets of a common one are dealt
    into parts, and any two parts meet in a block of their own.
    """
    parts = -(-sets // PART_SETS)
    blocks = [shingles[parts <= 1]]
    for shingle, count in zip(shingles[parts > 1], parts[parts > 1]):
        part, others = own % int(count), np.arange(int(count), dtype=np.uint64)
        others = others[others != part]
        pair = np.minimum(others, np.uint64(part)) * np.uint64(count) + np.maximum(others, np.uint64(part))
        blocks.append(mix(shingle + mix(pair + np.uint64(1))))
    return np.concatenate(blocks)


def with_partner(block: np.ndarray, sizes: np.ndarray, bits: np.ndarray, percent: int) -> np.ndarray:
    """Which rows, sorted by block, may be linked to another row of their block.

    All blocks are compared at once: every row with the next one, then with the
    one after that, until no block is that long.  Pairs of rows that both have
    a partner already are passed over, so many near copies cost little.
    """
    found = np.zeros(len(block), bool)
    step, rows = 1, np.arange(len(block))
    while True:
        rows = rows[: np.searchsorted(rows, len(block) - step)]
        rows = rows[block[rows] == block[rows + step]]
        if not len(rows):
            return found
        a = rows[~(found[rows] & found[rows + step])]
        b = a + step
        both = sizes[a] + sizes[b]
        needed = -(-percent * both // (100 + percent))
        differ = np.bitwise_count(bits[a] ^ bits[b]).sum(axis=1, dtype=np.int64)
        alike = (differ <= both - 2 * needed) & (needed <= np.minimum(sizes[a], sizes[b]))
        found[a[alike]] = found[b[alike]] = True
        step += 1


def sketched_groups(sets: DataFrame, percent: int) -> DataFrame:
    """(hub, id, n): groups that together hold every pair of sets that can be linked.

    ``sets`` have an ``id``, their size ``n``, a ``sketch`` and the blocks they
    meet others in as ``head``.  Only sets with a likely partner are in a group.
    """

    def groups(rows: pa.Table) -> pa.RecordBatch:
        block, ids, sizes = (rows[c].to_numpy() for c in ["block", "id", "n"])
        bits = np.frombuffer(b"".join(rows["sketch"].to_pylist()), np.uint64).reshape(len(block), -1)
        found = with_partner(block, sizes, bits, percent)
        block, ids, sizes = block[found], ids[found], sizes[found]
        _, first, length = np.unique(block, return_index=True, return_counts=True)
        hubs = np.repeat(np.minimum.reduceat(ids, first), length) if len(ids) else ids
        return pa.RecordBatch.from_arrays([pa.array(hubs), pa.array(ids), pa.array(sizes)], ["hub", "id", "n"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, count = [], 0
        for batch in batches:
            if count >= ROWS_AT_ONCE and batch.num_rows:
                # The last block may go on in this batch.
                rows = pa.Table.from_batches(waiting)
                whole = int(np.searchsorted(rows["block"].to_numpy(), rows["block"][-1].as_py()))
                if whole:
                    yield groups(rows.slice(0, whole))
                    waiting, count = rows.slice(whole).to_batches(), len(rows) - whole
            waiting.append(batch)
            count += batch.num_rows
        if count:
            yield groups(pa.Table.from_batches(waiting))

    meeting = sets.select(F.explode("head").alias("block"), "id", "n", "sketch")
    dealt = meeting.repartition("block").sortWithinPartitions("block")
    return dealt.mapInArrow(compare, "hub long, id long, n long").distinct()
