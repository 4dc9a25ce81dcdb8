"""Dealing rows to shards with a consistent-hash ring that has bounded loads.

Every shard has several virtual nodes on a ring of cells, and a row belongs to
the first node clockwise from its own cell.  A shard takes no more rows than
its bound; the rows of a cell that find it full continue clockwise to the next
shard with room.  Adding a shard therefore moves few rows, while no shard can
outgrow its bound.

Rows are only counted per cell to plan this, so the plan is as small for a
billion rows as for a thousand.  Everything else is a window per cell and a
join with the plan.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimwright.llm.stages import documents, small_table

CELLS = 4096
NODES = 64


def ring(shards: int, nodes: int, cells: int) -> list[tuple[int, int]]:
    """(cell, shard) of every virtual node, clockwise."""
    return sorted((zlib.crc32(f"{node}/{shard}".encode()) % cells, shard)
                  for shard in range(shards) for node in range(nodes))


def plan(counts: dict[int, int], shards: int, nodes: int, cells: int, slack: float) -> list[dict]:
    """Which rows of each cell go where: {cell, first, last, shard, slot}, ``last`` excluded.

    The row of rank ``first`` in its cell gets slot ``slot``, and so on.  With
    no slack the bounds add up to the number of rows, so every shard is filled
    and sizes differ by one at most.
    """
    total = sum(counts.values())
    bound = [total // shards + (s < total % shards) for s in range(shards)]
    if slack:
        bound = [-int(-total * (1 + slack) // shards)] * shards
    used, nodes_at = [0] * shards, ring(shards, nodes, cells)
    places, pieces, waiting = [cell for cell, _ in nodes_at], [], []

    def take(cell: int, first: int, shard: int) -> int:
        n = min(counts[cell] - first, bound[shard] - used[shard])
        if n > 0:
            pieces.append({"cell": cell, "first": first, "last": first + n, "shard": shard, "slot": used[shard]})
            used[shard] += n
        return first + n

    for cell in sorted(counts):
        home = bisect_left(places, cell) % len(nodes_at)
        first = take(cell, 0, nodes_at[home][1])
        if first < counts[cell]:
            waiting.append((cell, first, home))
    for cell, first, node in waiting:
        while first < counts[cell]:
            node = (node + 1) % len(nodes_at)
            first = take(cell, first, nodes_at[node][1])
    return pieces


def deal(rows: DataFrame, keys: list[str], shards: int, slack: float = 0.0, nodes: int = NODES,
         cells: int = CELLS) -> DataFrame:
    """``rows`` with their ``shard`` (from 0) and ``slot``, gapless from 0 within the shard.

    ``keys`` decide a row's place on the ring and should be nearly unique;
    NULLs in them count as a value, and equal rows get slots of their own.
    ``slack`` is how far a shard may exceed the mean, as a fraction.  Columns
    named like an output are replaced.
    """
    kept = [c for c in rows.columns if c not in ("shard", "slot")]
    at = F.xxhash64(*keys)
    # A row's columns stay together in one, so none can clash with those used here.
    placed = rows.select(F.struct(*kept).alias("row"), at.alias("at"), F.struct(*keys).alias("keys"), F.pmod(at, F.lit(cells)).cast("int").alias("own_cell"))
    counts = {r["own_cell"]: r["count"] for r in placed.groupBy("own_cell").count().collect()}
    pieces = small_table(rows.sparkSession, plan(counts, shards, nodes, cells, slack),
                         "cell int, first long, last long, shard int, slot long")
    inside = Window.partitionBy("own_cell").orderBy("at", "keys")
    ranked = placed.withColumn("rank", F.row_number().over(inside) - 1)
    fits = (F.col("own_cell") == F.col("cell")) & (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("last"))
    # At most one row per cell and shard: the plan's size doesn't depend on the data.
    return ranked.join(F.broadcast(pieces), fits).select("row.*", "shard", (F.col("slot") + F.col("rank") - F.col("first")).alias("slot"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus in 16 shards whose document counts differ by one at most."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    sized = documents(spark, data_dir).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    dealt = deal(sized, ["doc_id"], shards=16)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))
