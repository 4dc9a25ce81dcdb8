"""Long passages that several documents share, found with a sparse suffix array.

A suffix array of a whole corpus has an entry for every word.  Here only
suffixes that start at a minimiser are kept: of every run of neighbouring word
groups, the one with the smallest hash.  The choice depends on the words
alone, so a passage long enough to hold such a run keeps the same suffixes
wherever it occurs.

A start that occurs twice gives a pair of places.  One that occurs more often,
such as a line of a licence, says little about the words around it, so there
the suffixes are told apart by every window of the least length that chose
them.  Equal windows are sorted by document, and neighbours are paired.  A
passage that a million documents share gives a million pairs and not their
square, and every shared window is in some pair.  Each pair is extended word by
word in both directions, as far as the windows that led to it reach.

Of each shared window the document with the smallest id keeps its copy.  What
the others may lose is worked out window by window, so that cutting all copies
at once never loses a window altogether.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwright.llm.stages import documents
from claimwright.llm.words import blocks, joined, words
from claimwright.session import ship_package
from claimwright.sources.storage import stored

LEAST_WORDS = 50
# Words that a suffix is known by; a passage of LEAST_WORDS holds a full run of groups.
GROUP_WORDS = 20
ROWS_PER_SORT = 2_000_000
# Bits that mark the starts of crowded suffixes; two starts with one bit only cost time.
MARK_BITS = 27

PAIR = "id long, place int, other long, other_place int"


def chosen_suffixes(texts: pa.Array, least_words: int) -> Iterator[tuple[np.ndarray, ...]]:
    """For every window of ``least_words``: its text's row, its own hash, and hash and place of the suffix it chooses."""
    run = least_words - GROUP_WORDS + 1
    for row, data, offsets in blocks(texts):
        hashes, _, _, first = words(data, offsets)
        near = joined(hashes, GROUP_WORDS)
        if len(near) < run:
            continue
        owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
        starts = np.arange(len(near) - run + 1)
        starts = starts[owner[starts] == owner[starts + least_words - 1]]
        chosen = np.lib.stride_tricks.sliding_window_view(near, run)[starts].argmin(axis=1) + starts
        own = owner[starts]
        yield row + own, joined(hashes, least_words)[starts].view(np.int64), near[chosen].view(np.int64), (chosen - first[own]).astype(np.int32)


def suffixes(texts: DataFrame, least_words: int) -> DataFrame:
    """(near, id, place): the suffixes kept, by a hash of their first words."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for row, _, near, place in chosen_suffixes(batch.column(1), least_words):
                # Later windows never choose an earlier place.
                new = (np.diff(row, prepend=-1) != 0) | (np.diff(place, prepend=-1) != 0)
                yield pa.RecordBatch.from_arrays([pa.array(near[new]), pa.array(ids[row[new]]), pa.array(place[new])], ["near", "id", "place"])

    return texts.mapInArrow(keep, "near long, id long, place int")


def marks(crowded: DataFrame) -> np.ndarray:
    """A bit for the first ``MARK_BITS`` bits of every ``near``, as bytes."""
    slot = F.shiftrightunsigned("near", 64 - MARK_BITS) + 1
    parts = crowded.groupBy(F.bitmap_bucket_number(slot).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    out = np.zeros((1 << MARK_BITS) // 8, np.uint8)
    for part, bits in parts.toLocalIterator():
        out[(part - 1) * len(bits) : part * len(bits)] = np.frombuffer(bits, np.uint8)
    return out


def windows(texts: DataFrame, marked: np.ndarray, least_words: int) -> DataFrame:
    """(near, window, id, place): every window that chose a marked suffix, by its hash."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for row, window, near, place in chosen_suffixes(batch.column(1), least_words):
                slot = near.view(np.uint64) >> np.uint64(64 - MARK_BITS)
                use = (marked[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(near[use]), pa.array(window[use]), pa.array(ids[row[use]]), pa.array(place[use])], ["near", "window", "id", "place"])

    return texts.mapInArrow(read, "near long, window long, id long, place int")


def runs(window: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The run of equal window and id that each sorted row belongs to, and where the runs start and end."""
    new = (np.diff(window) != 0) | (np.diff(ids) != 0)
    return np.append(0, np.cumsum(new)), np.concatenate([[0], np.flatnonzero(new) + 1, [len(ids)]])


def neighbour_pairs(window: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each sorted row, one with the same window from the document before, else the one after, or -1."""
    run, edges = runs(window, ids)
    before, after = edges[run] - 1, edges[run + 1]
    after[after == len(ids)] = -1
    before[(before >= 0) & (window[before] != window)] = -1
    after[(after >= 0) & (window[after] != window)] = -1
    return np.where(before >= 0, before, after)


def window_pairs(found: DataFrame) -> DataFrame:
    """(id, place, other, other_place): every window's suffix with that of an equal window in another document."""
    spark = found.sparkSession

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches), pa.schema(
            [("near", pa.int64()), ("window", pa.int64()), ("id", pa.int64()), ("place", pa.int32())]))
        if not len(table):
            return
        window, ids, place = (table[c].to_numpy() for c in ("window", "id", "place"))
        other = neighbour_pairs(window, ids)
        rows = np.flatnonzero(other >= 0)
        pairs = pa.table([ids[rows], place[rows], ids[other[rows]], place[other[rows]]], names[:4])
        # The windows of one suffix are close together here and mostly give the same pair.
        for batch in pairs.group_by(names[:4]).aggregate([]).select(names[:4]).to_batches():
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.nulls(len(batch), pa.int64())], names)
        # The outermost documents may have their neighbour in another partition.
        run, _ = runs(window, ids)
        ends = np.flatnonzero((run == 0) | (run == run[-1]))
        yield pa.RecordBatch.from_arrays([pa.array(ids[ends]), pa.array(place[ends]), pa.nulls(len(ends), pa.int64()),
                                          pa.nulls(len(ends), pa.int32()), pa.array(window[ends])], names)

    names = ["id", "place", "other", "other_place", "window"]
    n = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1 + found.count() // ROWS_PER_SORT)
    # Equal windows of one document stay in one partition.
    order = ["near", "window", "id"]
    pairs = stored(found.repartitionByRange(n, *order).sortWithinPartitions(*order).mapInArrow(pair, f"{PAIR}, window long"), "window-pairs")
    ends, at = pairs.where("window IS NOT NULL"), F.struct("id", "place")
    outer = ends.groupBy("window").agg(F.min(at).alias("low"), F.max(at).alias("high")).where("low.id != high.id")
    other = F.when(F.col("id") != F.col("low.id"), F.col("low")).otherwise(F.col("high"))
    across = ends.join(outer, "window").select("id", "place", other["id"].alias("other"), other["place"].alias("other_place"))
    return pairs.where("window IS NULL").select(names[:4]).unionByName(across)


def suffix_pairs(docs: DataFrame, key: str, text: str, least_words: int) -> DataFrame:
    """(id, place, other, other_place): places that together lie in every window that two documents share."""
    texts = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long"), F.col(text).cast("string"))
    at = F.struct("id", "place")
    repeated = stored(suffixes(texts, least_words).groupBy("near").agg(
        F.count(F.lit(1)).alias("n"), F.min(at).alias("a"), F.max(at).alias("b")).where("a.id != b.id"), "repeated-suffixes")
    twice = repeated.where("n = 2").selectExpr("a.id", "a.place", "b.id AS other", "b.place AS other_place")
    crowded = marks(repeated.where("n > 2"))
    return twice.unionByName(window_pairs(stored(windows(texts, crowded, least_words), "windows")))


def joined_runs(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs of whole numbers, with those that overlap or touch made one."""
    order = np.argsort(first, kind="stable")
    first, reach = first[order], np.maximum.accumulate(last[order])
    new = np.flatnonzero(np.append(True, first[1:] > reach[:-1] + 1)) if len(first) else np.zeros(0, np.int64)
    return first[new], reach[np.append(new[1:], len(first))[: len(new)] - 1]


def extend(a: np.ndarray, b: np.ndarray, seeds: np.ndarray, least_words: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For both texts, runs (first, last) of the starts of windows that the other text has too.

    ``seeds`` are places in both texts with the same words.  A window that
    chose a place begins less than a run of groups before it, so nothing
    further away is compared.  That keeps the work in proportion to the seeds,
    also where a text repeats itself over and over.
    """
    left, right = least_words - GROUP_WORDS, least_words
    # Borders that equal nothing in the other text.
    a, b = (np.concatenate([np.full(left, edge, np.uint64), text, np.full(right, edge, np.uint64)]) for edge, text in ((1, a), (2, b)))
    around, found = np.arange(-left, right), []
    for start in range(0, len(seeds), 8192):
        part = seeds[start : start + 8192]
        same = a[part[:, :1] + around + left] == b[part[:, 1:] + around + left]
        before = np.argmin(np.column_stack([same[:, :left][:, ::-1], np.zeros(len(part), bool)]), axis=1)
        after = np.argmin(np.column_stack([same[:, left:], np.zeros(len(part), bool)]), axis=1)
        use = before + after >= least_words
        found.append(np.column_stack([part[use] - before[use, None], (before + after - least_words)[use]]))
    runs = np.concatenate([np.zeros((0, 3), np.int64), *found])
    return [joined_runs(runs[:, side], runs[:, side] + runs[:, 2]) for side in (0, 1)]


def matches(docs: DataFrame, pairs: DataFrame, least_words: int) -> DataFrame:
    """(id, first, last, other): runs of the starts of windows that ``other`` has too, for both sides of each pair."""
    ordered = F.col("id") < F.col("other")
    seeds = pairs.select(
        F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b"),
        F.struct(F.when(ordered, F.col("place")).otherwise(F.col("other_place")).alias("i"),
                 F.when(ordered, F.col("other_place")).otherwise(F.col("place")).alias("j")).alias("seed")
    ).groupBy("a", "b").agg(F.collect_set("seed").alias("seeds"))
    both = seeds.join(docs.toDF("a", "text_a"), "a").join(docs.toDF("b", "text_b"), "b").select("a", "b", "seeds", "text_a", "text_b")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns: list[list[np.ndarray]] = [[np.zeros(0, np.int64)] for _ in range(4)]
            for a, b, seeds, text_a, text_b in zip(*(batch.column(i) for i in range(5))):
                places = np.column_stack([seeds.values.field(side).to_numpy() for side in "ij"]).astype(np.int64)
                runs = extend(placed_words(text_a)[0], placed_words(text_b)[0], places, least_words)
                for own, other, (first, last) in ((a, b, runs[0]), (b, a, runs[1])):
                    for column, values in zip(columns, (np.full(len(first), own.as_py()), first, last, np.full(len(first), other.as_py()))):
                        column.append(values)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c), pa.int64()) for c in columns], ["id", "first", "last", "other"])

    return both.mapInArrow(compare, "id long, first long, last long, other long")


def covered(first: np.ndarray, last: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` places lie in a run."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, first, 1)
    np.add.at(change, last + 1, -1)
    return np.cumsum(change[:-1]) > 0


def stretches(own: int, first: np.ndarray, last: np.ndarray, other: np.ndarray, size: int, least_words: int) -> list[tuple[int, int, int]]:
    """(first word, last word, first_id) for the shared parts of a text of ``size`` words.

    Words in a shared window that no smaller id has are kept, with the text's
    own id as ``first_id``.  The rest of what smaller ids have too may be cut.
    """
    earlier = other < own
    older, newer = covered(first[earlier], last[earlier], size), covered(first[~earlier], last[~earlier], size)

    def words_of(windows: np.ndarray, length: int = least_words) -> np.ndarray:
        starts = np.flatnonzero(windows)
        return covered(starts, starts + length - 1, size)

    kept = words_of(newer & ~older)
    state = np.where(kept, 2, words_of(older).astype(int))
    # Two passages side by side, without a window across their border, stay apart.
    apart = np.append(True, ~words_of(newer | older, least_words - 1))
    edges = np.flatnonzero((np.diff(state, prepend=0, append=0) != 0) | apart)
    out = []
    for a, b in zip(edges, edges[1:]):
        if state[a]:
            meets = earlier & (first < b) & (last + least_words > a)
            out.append((int(a), int(b) - 1, own if state[a] == 2 else int(other[meets].min())))
    return out


def placed_words(text: pa.Scalar) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes with the code points where each word starts and ends."""
    data = np.frombuffer(text.as_py().encode(), np.uint8)
    hashes, start, end, _ = words(data, np.array([0, len(data)]))
    points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    return hashes, points[start], points[end]


def repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", least_words: int = LEAST_WORDS) -> DataFrame:
    """(id, start, end, first_id): what lies in a run of ``least_words`` words that another document has too.

    Offsets count code points, and rows of a document don't overlap.  Rows
    whose ``first_id`` is another document's are the ones to cut: that document
    has a smaller id and, like all windows of ``least_words`` words that
    documents share, the cut ones remain whole in some document.  Rows with the
    document's own id are to be kept.  A passage that only repeats within its
    own document is not reported.  Rows without an id or text are left out, and
    of rows that share an id only one counts.
    """
    ship_package(docs.sparkSession)
    texts = docs.where(F.col(key).isNotNull() & F.col(text).isNotNull()).select(F.col(key).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    found = matches(texts, suffix_pairs(texts, "id", "text", least_words), least_words)
    # A window is paired with one document before and one after it, so a text bounds its number of runs.
    runs = found.groupBy("id").agg(F.collect_list(F.struct("first", "last", "other")).alias("runs"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for own, runs, words_ in zip(*(batch.column(i) for i in range(3))):
                _, start, end = placed_words(words_)
                first, last, other = (runs.values.field(name).to_numpy() for name in ("first", "last", "other"))
                rows += [(own.as_py(), int(start[a]), int(end[b]), first_id)
                         for a, b, first_id in stretches(own.as_py(), first, last, other, len(start), least_words)]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], ["id", "start", "end", "first_id"])

    return runs.join(texts, "id").select("id", "runs", "text").mapInArrow(cut, "id long, start long, `end` long, first_id long")


def shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of at least 50 words that documents of the corpus share."""
    return repeated_passages(documents(spark, data_dir)).withColumnRenamed("id", "doc_id")
