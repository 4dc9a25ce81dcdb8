"""Hard negatives for contrastive training: wrong matches that score almost as high as right ones.

Vectors are cut into tiles, and every anchor tile meets every candidate tile.
Their inner products come from Strassen's recursion on whole numbers: sides are
padded with zeros to even lengths, and additions wrap around exactly, so only
the final products have to fit in 64 bits.

Each anchor keeps its best positives in a heap of fixed size.  Each positive
then sets a window of scores, and the best negatives inside it form a second
heap.  Heaps of the same anchor from different tiles and tasks merge without
loss, so no step holds the scores of an anchor with all candidates.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimwright.session import ship_package
from claimwright.sources.storage import new_run_dir, stored

# Recursion ends where a side is this short.
LEAF = 48
# Rows of a tile, fewer where vectors are long, so that a tile has at most 4 MB.
ANCHOR_ROWS = 1024
CANDIDATE_ROWS = 4096
TILE_CELLS = 1 << 19
# Anchor tiles that one pass over the candidates broadcasts: 64 MB at most.
TILES_PER_PASS = 16

NONE = np.iinfo(np.int64).min


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The exact product of two int64 matrices, from seven products of half the size."""
    n, k, m = a.shape[0], a.shape[1], b.shape[1]
    if min(n, k, m) <= LEAF:
        largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * k
        if 0 <= largest < 2**53:
            # Doubles hold all whole numbers of this size, and multiply much faster.
            return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
        return a @ b
    a = np.pad(a, ((0, n % 2), (0, k % 2)))
    b = np.pad(b, ((0, k % 2), (0, m % 2)))
    i, j, l = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:i, :j], a[:i, j:], a[i:, :j], a[i:, j:]
    b11, b12, b21, b22 = b[:j, :l], b[:j, l:], b[j:, :l], b[j:, l:]
    out = np.zeros((2 * i, 2 * l), np.int64)
    c11, c12, c21, c22 = out[:i, :l], out[:i, l:], out[i:, :l], out[i:, l:]
    for product, plus, minus in (
        (strassen(a11 + a22, b11 + b22), (c11, c22), ()),
        (strassen(a21 + a22, b11), (c21,), (c22,)),
        (strassen(a11, b12 - b22), (c12, c22), ()),
        (strassen(a22, b21 - b11), (c11, c21), ()),
        (strassen(a11 + a12, b22), (c12,), (c11,)),
        (strassen(a21 - a11, b11 + b12), (c22,), ()),
        (strassen(a12 - a22, b21 + b22), (c11,), ()),
    ):
        for part in plus:
            part += product
        for part in minus:
            part -= product
    return out[:n, :m]


class Heap:
    """For each of some rows the ``k`` highest scores offered so far, ties to the smaller id."""

    def __init__(self, rows: int, k: int) -> None:
        self.score = np.full((rows, k), NONE)
        self.id = np.full((rows, k), np.iinfo(np.int64).max)

    def offer(self, ids: np.ndarray, scores: np.ndarray, rows: slice = slice(None)) -> None:
        """Take in scores for ``rows``, with a column for each of the ascending ``ids``; NONE is no score."""
        scores, every = scores.copy(), np.arange(len(scores))
        top_ids, top_scores = [self.id[rows]], [self.score[rows]]
        least = np.maximum(self.score[rows, -1], NONE + 1)
        for _ in range(min(self.score.shape[1], len(ids))):
            # The first of equal scores has the smallest id.
            best = scores.argmax(axis=1)
            top = scores[every, best]
            if not (top >= least).any():
                break
            top_ids.append(ids[best][:, None])
            top_scores.append(top[:, None])
            scores[every, best] = NONE
        id_, score = np.hstack(top_ids), np.hstack(top_scores)
        # ~x orders whole numbers from the highest down, without overflow.
        order = np.lexsort((id_, ~score), axis=1)[:, : self.score.shape[1]]
        self.id[rows], self.score[rows] = np.take_along_axis(id_, order, 1), np.take_along_axis(score, order, 1)

    def rows(self, **keys: np.ndarray) -> pa.RecordBatch:
        """All entries as (keys, id, score), where each key has one value per row."""
        held = self.score.ravel() > NONE
        columns = {name: np.repeat(values, self.score.shape[1]) for name, values in keys.items()}
        columns |= {"id": self.id.ravel(), "score": self.score.ravel()}
        return pa.RecordBatch.from_pydict({name: pa.array(values[held]) for name, values in columns.items()})


def tiles(vectors: DataFrame, rows: int, name: str) -> tuple[DataFrame, int]:
    """``vectors`` gathered into stored tiles of about ``rows`` rows, and the number of tiles."""
    n = max(1, -(-vectors.count() // rows))
    columns = F.struct(*[F.col(c) for c in vectors.columns])
    gathered = vectors.groupBy(F.pmod(F.xxhash64("id"), F.lit(n)).alias("_tile")).agg(F.array_sort(F.collect_list(columns)).alias("_rows"))
    return stored(gathered.select(F.col("_tile").alias(f"{name}_tile"), F.col("_rows").alias(name)), f"{name}_tiles"), n


def matrix(rows: pa.StructArray, width: int) -> np.ndarray:
    """The vectors of a tile; missing trailing components are 0."""
    v = rows.field("v")
    sizes = np.diff(v.offsets.to_numpy())
    out = np.zeros((len(rows), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = v.flatten().to_numpy(zero_copy_only=False)
    return out


def scores_by_tile(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[int, pa.StructArray, pa.StructArray, np.ndarray]]:
    """(tile number, anchors, candidates, scores) for each pair of tiles; an anchor has no score with its own id."""
    for batch in batches:
        for i in range(batch.num_rows):
            number, anchors, candidates = (batch.column(c)[i] for c in ("anchor_tile", "anchor", "candidate"))
            anchors, candidates = anchors.values, candidates.values
            a, b = matrix(anchors, width), matrix(candidates, width)
            longest = [np.sqrt((x.astype(np.float64) ** 2).sum(1).max()) for x in (a, b)]
            if longest[0] * longest[1] >= 2.0**63:
                raise ValueError("components are too large: inner products must fit in 64 bits")
            scores = strassen(a, b.T)
            scores[anchors.field("id").to_numpy()[:, None] == candidates.field("id").to_numpy()] = NONE
            yield number.as_py(), anchors, candidates, scores


def meet(anchors: DataFrame, tile_count: int, candidates: DataFrame, run: Callable, schema: str, name: str) -> DataFrame:
    """Apply ``run`` to every anchor tile paired with every candidate tile, some anchor tiles at a time.

    The candidates are read once for each 16 anchor tiles, whose size is
    bounded, and nothing else is moved.
    """
    spark = anchors.sparkSession
    path = f"{new_run_dir(spark, name)}/data"
    for first in range(0, tile_count, TILES_PER_PASS):
        last = min(first + TILES_PER_PASS, tile_count) - 1
        some = anchors.where(F.col("anchor_tile").between(first, last))
        asked = candidates.select("candidate", F.explode(F.sequence(F.lit(first), F.lit(last)).cast("array<long>")).alias("anchor_tile"))
        pairs = asked.join(F.broadcast(some), "anchor_tile").select("anchor_tile", "anchor", "candidate")
        pairs.mapInArrow(run, schema).write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)


def share(score: np.ndarray, percent: int) -> np.ndarray:
    """``percent`` of whole numbers, rounded down."""
    whole, rest = np.divmod(score, 100)
    return whole * percent + rest * percent // 100


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                   least: int = 50, most: int = 95) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``vectors`` are (id, label, v) with whole numbers in all three, and
    ``is_anchor`` is a condition on these columns.  An anchor's positives are
    the ``positives`` rows of its label with the highest inner product.  For
    each of them the ``negatives`` best rows of other labels are returned among
    those that score ``least`` to ``most`` percent of the positive, so a
    positive with a negative score has none.  Equal scores go to the smaller id.

    Rows with a NULL id, label or vector take no part, and of rows that share
    an id only the one with the smallest label and vector does.  Shorter
    vectors count as padded with zeros.  Inner products must fit in 64 bits.
    """
    ship_package(vectors.sparkSession)
    usable = vectors.select(F.col("id").cast("long"), F.col("label").cast("long"), F.col("v").cast("array<long>"))
    usable = usable.where("id IS NOT NULL AND label IS NOT NULL AND v IS NOT NULL AND NOT exists(v, x -> x IS NULL)")
    usable = stored(usable.groupBy("id").agg(F.min(F.struct("label", "v")).alias("_r")).select("id", "_r.*"), "vectors")
    width = usable.agg(F.max(F.size("v"))).first()[0] or 1
    fits = max(1, TILE_CELLS // width)
    candidates, _ = tiles(usable, min(CANDIDATE_ROWS, fits), "candidate")
    anchors = usable.where(is_anchor)

    def find_positives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heaps: dict[int, tuple[np.ndarray, Heap]] = {}
        for number, asked, others, scores in scores_by_tile(batches, width):
            _, heap = heaps.setdefault(number, (asked.field("id").to_numpy(), Heap(len(asked), positives)))
            same = asked.field("label").to_numpy()[:, None] == others.field("label").to_numpy()
            heap.offer(others.field("id").to_numpy(), np.where(same, scores, NONE))
        for ids, heap in heaps.values():
            yield heap.rows(anchor_id=ids)

    found = meet(*tiles(anchors, min(ANCHOR_ROWS, fits), "anchor"), candidates, find_positives,
                 "anchor_id long, id long, score long", "positives")
    # At most ``positives`` rows for each anchor.
    chosen = first(found, ["anchor_id"], positives).groupBy("anchor_id").agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    asking = anchors.join(chosen, F.col("id") == F.col("anchor_id")).select("id", "label", "v", "positives")

    def find_negatives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heaps: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray, Heap]] = {}
        for number, asked, others, scores in scores_by_tile(batches, width):
            kept = asked.field("positives")
            owner = np.repeat(np.arange(len(asked)), np.diff(kept.offsets.to_numpy()))
            positive = kept.flatten()
            high_score = positive.field("score").to_numpy()
            keys = asked.field("id").to_numpy()[owner], positive.field("id").to_numpy(), high_score
            *_, heap = heaps.setdefault(number, (*keys, Heap(len(owner), negatives)))
            other = asked.field("label").to_numpy()[:, None] != others.field("label").to_numpy()
            low, high = -share(-high_score, least)[:, None], share(high_score, most)[:, None]
            for start in range(0, len(owner), ANCHOR_ROWS):
                part = slice(start, start + ANCHOR_ROWS)
                score = scores[owner[part]]
                inside = other[owner[part]] & (score >= low[part]) & (score <= high[part])
                heap.offer(others.field("id").to_numpy(), np.where(inside, score, NONE), part)
        for anchor, positive, score, heap in heaps.values():
            yield heap.rows(anchor_id=anchor, positive_id=positive, positive_score=score)

    found = meet(*tiles(asking, min(ANCHOR_ROWS, fits), "anchor"), candidates, find_negatives,
                 "anchor_id long, positive_id long, positive_score long, id long, score long", "negatives")
    return first(found, ["anchor_id", "positive_id"], negatives).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))


def first(found: DataFrame, keys: list[str], k: int) -> DataFrame:
    """The ``k`` best rows for each key, merged from the heaps of all tasks, with their rank."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def fixed_point(table: DataFrame, key: str, label: str, vector: str, scale: int) -> DataFrame:
    """(id, label, v): components times ``scale``, rounded down; the vector is NULL if one isn't finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))
    return table.select(F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"), scaled.alias("v"))
