"""Exact search for the vectors with the highest inner product, by distances to pivots.

Every vector is keyed by its nearest pivot and its distance to it, and the
index is sorted by both, so that consecutive rows form a thin ring around a
pivot.  By the triangle inequality a query whose distance to the pivot differs
from a ring's by d is at least d away from every vector in it, which bounds
their inner products from above.  A query goes through the rings from the most
promising one outwards and stops where no ring can improve its result.

Queries are taken in blocks of bounded size, and each block is held against
all partitions of the index at once.  Its result is stored before the next
block is read, so the driver never holds more than one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimwright.session import ship_package
from claimwright.sources.storage import new_run_dir, stored

PIVOTS = 64
QUERIES_PER_PASS = 4096
RING_ROWS = 256
# Vectors that a task holds at once.
HELD_ROWS = 32_768


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """Lists of numbers as rows; missing trailing components are 0."""
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width))
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def index(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """(id, v, pivot, distance), stored in order of pivot and distance."""

    def key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column(1), pivots.shape[1])
            away = (x * x).sum(1)[:, None] - 2 * x @ pivots.T + (pivots * pivots).sum(1)
            nearest = away.argmin(1)
            exact = np.sqrt(((x - pivots[nearest]) ** 2).sum(1))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(nearest, pa.int32()), pa.array(exact)],
                                             ["id", "v", "pivot", "distance"])

    keyed = stored(vectors.mapInArrow(key, "id long, v array<double>, pivot int, distance double"), "vectors")
    # The id splits a crowd of equal vectors over several partitions.
    n = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return stored(keyed.repartitionByRange(n, "pivot", "distance", "id").sortWithinPartitions("pivot", "distance", "id"), "index")


class Best:
    """The best ``k`` candidates of each query so far, ties to the smaller id."""

    def __init__(self, ids: np.ndarray, k: int) -> None:
        self.ids, self.k = ids, k
        self.found = [np.zeros((0, 2), np.int64) for _ in ids]
        self.least = np.full(len(ids), -np.inf)

    def add(self, query: int, ids: np.ndarray, scores: np.ndarray) -> None:
        use = (ids != self.ids[query]) & (scores >= self.least[query])
        if use.any():
            rows = np.concatenate([self.found[query], np.stack([ids[use], scores[use]], axis=1)])
            rows = rows[np.lexsort((rows[:, 0], -rows[:, 1]))[: self.k]]
            self.found[query] = rows
            if len(rows) == self.k:
                self.least[query] = max(self.least[query], rows[-1, 1])


def products(queries: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers."""
    if np.abs(queries).max(initial=0) * np.abs(x).max(initial=0) * x.shape[1] < 2**53:
        return (queries @ x.T).astype(np.int64)
    return queries.astype(np.int64) @ x.astype(np.int64).T


def search_rings(best: Best, queries: np.ndarray, pivots: np.ndarray, ids: np.ndarray, x: np.ndarray,
                 pivot: np.ndarray, distance: np.ndarray) -> None:
    """Go through index rows ring by ring, each query from its best bound down.

    Files of the index are each sorted, but one task may read several in any
    order, so a ring also ends where the distance falls.
    """
    new = np.flatnonzero((np.diff(pivot, prepend=-1) != 0) | (np.diff(distance, prepend=0) < 0))
    cuts = np.unique(np.concatenate([np.arange(a, b, RING_ROWS) for a, b in zip(new, [*new[1:], len(pivot)])]))
    ends = np.append(cuts[1:], len(pivot))
    to_pivot = np.sqrt(((queries[:, None] - pivots[None, np.unique(pivot)]) ** 2).sum(2))
    to_ring = to_pivot[:, np.searchsorted(np.unique(pivot), pivot[cuts])]
    gap = np.maximum(0, np.maximum(distance[cuts] - to_ring, to_ring - distance[ends - 1]))
    longest = np.maximum.reduceat((x * x).sum(1), cuts)
    # |q - v| >= gap, so q.v <= (|q|^2 + |v|^2 - gap^2) / 2; also q.v <= |q||v|.  A little is added for rounding.
    square = (queries * queries).sum(1)[:, None]
    bound = np.minimum((square + longest - gap**2) / 2, np.sqrt(square * longest)) * (1 + 1e-9) + 1
    order = np.argsort(-bound, axis=1)
    active = np.arange(len(queries))
    for step in range(len(cuts)):
        ring = order[active, step]
        hopeful = bound[active, ring] >= best.least[active]
        active, ring = active[hopeful], ring[hopeful]
        if not len(active):
            break
        for r in np.unique(ring):
            asking, rows = active[ring == r], slice(cuts[r], ends[r])
            for query, scores in zip(asking, products(queries[asking], x[rows])):
                if scores.max() >= best.least[query]:
                    best.add(query, ids[rows], scores)


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 10, pivots: int = PIVOTS) -> DataFrame:
    """(query_id, rank, id, score): the ``k`` vectors with the highest inner product with each query.

    Both inputs are (id, v) with whole-number components and no NULLs.  A query
    never finds its own id, and equal scores go to the smaller id.  Of rows that
    share an id, the one with the smallest vector counts.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    vectors, queries = (rows.groupBy("id").agg(F.min("v").alias("v")) for rows in (vectors, queries))
    width = vectors.agg(F.max(F.size("v"))).first()[0] or 1
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(pivots).collect()
    centres = np.zeros((max(1, len(sample)), width))
    for i, row in enumerate(sample):
        centres[i, : len(row["v"])] = row["v"]
    indexed, path = index(vectors, centres), f"{new_run_dir(spark, 'neighbours')}/data"
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")

    def search(ids: np.ndarray, asked: np.ndarray) -> None:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            best = Best(ids, k)
            for table in held(batches):
                search_rings(best, asked, centres, table["id"].to_numpy(), matrix(table["v"].combine_chunks(), width),
                             table["pivot"].to_numpy(), table["distance"].to_numpy())
            sizes = [len(f) for f in best.found]
            rows = np.concatenate(best.found) if sizes else np.zeros((0, 2), np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(ids, sizes)), pa.array(rows[:, 0]), pa.array(rows[:, 1])],
                                             ["query_id", "id", "score"])

        found = indexed.mapInArrow(run, "query_id long, id long, score long").withColumn("rank", F.row_number().over(order))
        found.where(F.col("rank") <= k).select(*names).write.mode("append").parquet(path)

    names = ["query_id", "rank", "id", "score"]
    block: list[tuple[int, list[float]]] = []
    for row in queries.select("id", "v").toLocalIterator():
        block.append((row["id"], row["v"]))
        if len(block) == QUERIES_PER_PASS:
            search(*_block(block, width))
            block = []
    search(*_block(block, width))
    return spark.read.schema("query_id long, rank int, id long, score long").parquet(path)


def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Consecutive batches together, up to a bounded number of rows."""
    kept: list[pa.RecordBatch] = []
    for batch in batches:
        kept.append(batch)
        if sum(b.num_rows for b in kept) >= HELD_ROWS:
            yield pa.Table.from_batches(kept)
            kept = []
    if sum(b.num_rows for b in kept):
        yield pa.Table.from_batches(kept)


def _block(rows: list[tuple[int, list[float]]], width: int) -> tuple[np.ndarray, np.ndarray]:
    asked = np.zeros((len(rows), width))
    for i, (_, v) in enumerate(rows):
        asked[i, : len(v)] = v[:width]
    return np.array([r[0] for r in rows], np.int64), asked


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others, in fixed-point numbers."""
    table = spark.read.parquet(f"{data_dir.rstrip('/')}/embeddings.parquet")
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024).cast("double"))
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    vectors = table.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()).where(
        F.forall("embedding", finite)).select(F.col("vec_id").cast("long").alias("id"), scaled.alias("v"))
    found = top_products(vectors, vectors.where(F.col("id") % 100 == 0))
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
