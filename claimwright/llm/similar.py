"""Near-duplicate documents: an exact Jaccard join of word shingle sets.

All sets are put in one global order of shingles, rare ones first.  Two sets
that overlap enough must then share several shingles near their starts, so
only documents that do are compared.  Every shingle that occurs near several
starts elects one of its documents as hub, and the documents around a hub form
a group that holds every pair worth comparing.  Inside a group the sets are
stored in a prefix tree, which is walked once for all documents of the group:
the overlaps counted on the way to a node are shared by everything below it,
and a subtree is left as soon as its remaining length can't reach the
threshold any more.

Documents with equal sets count as one from the start.  Groups with many
documents are compared in blocks, and each block reports a spanning forest of
its links, never all pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwright.functions.components import components
from claimwright.llm.sketches import meeting_blocks, sketch, sketched_groups
from claimwright.llm.stages import documents, small_or_shuffled
from claimwright.llm.words import shingle_sets
from claimwright.session import ship_package
from claimwright.sources.storage import stored

# Shingles are counted in this many slots: enough to tell passages that very many documents share.
SLOT_BITS = 18
# Most documents and shingles of one block of a large group.
BLOCK_DOCUMENTS = 512
BLOCK_SHINGLES = 1_000_000
# Shingles that a task gathers before it hands their sets on.
SENT_SHINGLES = 250_000


def _needed(a, b, percent: int):
    """Least overlap of two sets of ``a`` and ``b`` shingles that reaches the threshold."""
    return -(-percent * (a + b) // (100 + percent))


def _shared(n, percent: int):
    """How many shingles two linked sets share near their starts, when the smaller has ``n``."""
    return np.maximum(1, percent * n // 2500)


def _slots(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def shingle_counts(docs: DataFrame, text: str, width: int) -> np.ndarray:
    """How many distinct document shingles fall into each slot, over all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << SLOT_BITS, np.int64)
        for batch in batches:
            for shingles in shingle_sets(batch.column(0), width):
                np.add.at(total, _slots(shingles), 1)
        slots = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(total[slots])], ["slot", "n"])

    counted = docs.select(F.col(text).cast("string")).mapInArrow(count, "slot long, n long")
    out = np.zeros(1 << SLOT_BITS, np.int64)
    for slot, n in counted.groupBy("slot").agg(F.sum("n")).collect():
        out[slot] = n
    return out


def set_starts(docs: DataFrame, key: str, text: str, width: int, percent: int, short: bool = False) -> DataFrame:
    """Per document: set size, a digest of its set, and the start of the set in global order.

    For ``short`` texts there is a sketch too, and the start is given as the blocks in which sets meet.
    """
    counts = shingle_counts(docs, text, width)

    def starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, heads, sketches = [], [], [], []
            for shingles in shingle_sets(batch.column(1), width):
                n = len(shingles)
                length = n - -(-percent * n // 100) + (1 if short else int(_shared(n, percent))) if n else 0
                order = np.lexsort((shingles, counts[_slots(shingles)]))[:length]
                head = shingles[order]
                sizes.append(n)
                digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                if short:
                    head = meeting_blocks(head, counts[_slots(head)], int.from_bytes(digests[-1][:4], "big"))
                    sketches.append(sketch(shingles))
                heads.append(head.view(np.int64))
            columns = {"id": batch.column(0), "n": pa.array(sizes, pa.int64()), "digest": pa.array(digests, pa.binary()),
                       "head": pa.array(heads, pa.list_(pa.int64()))}
            yield pa.RecordBatch.from_pydict(columns | ({"sketch": pa.array(sketches, pa.binary())} if short else {}))

    chosen = docs.select(F.col(key).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    return chosen.mapInArrow(starts, "id long, n long, digest binary, head array<long>" + (", sketch binary" if short else ""))


def candidate_groups(sets: DataFrame, percent: int) -> DataFrame:
    """(hub, id, n): groups that together hold every pair of sets that can be linked."""
    postings = sets.select("id", "n", F.explode("head").alias("shingle"))
    repeated = stored(postings.groupBy("shingle").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1").select("shingle"),
                      "repeated-shingles")
    shared = stored(postings.join(small_or_shuffled(repeated), "shingle"), "shared-shingles")
    # A partner has at least percent % of this set's size, and shares as many shingles as that size asks for.
    least = F.greatest(F.lit(1), F.floor(F.ceil(F.col("n") * percent / 100) * percent / 2500))
    rich = shared.groupBy("id").agg(F.count(F.lit(1)).alias("common"), F.first("n").alias("n")).where(F.col("common") >= least)
    kept = shared.join(rich.select("id", "common"), "id")
    hubs = kept.groupBy("shingle").agg(
        F.max(F.struct("common", "id")).getField("id").alias("hub"), F.count(F.lit(1)).alias("sets")
    ).where("sets > 1").select("shingle", "hub")
    member = kept.join(hubs, "shingle").groupBy("id", "hub").agg(F.count(F.lit(1)).alias("through"), F.first("n").alias("n"))
    # What two linked sets share is spread over the hubs of either, so one hub has at least an even part of it.
    even = member.groupBy("id").agg(F.count(F.lit(1)).alias("hubs"))
    return member.join(even, "id").where(F.col("through") * F.col("hubs") >= least).select("hub", "id", "n")


def tree_links(names: np.ndarray, sizes: np.ndarray, sets: list[np.ndarray], stored_rows: np.ndarray,
               asking: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links between the sets in ``stored_rows`` and those in ``asking``, as a spanning forest.

    The tree is never built as nodes: sets sorted by their shingles are a tree
    whose nodes are ranges of neighbours with a common start.
    """
    flat = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, token, count = np.unique(flat, return_inverse=True, return_counts=True)
    # Common shingles come first, so paths share long starts; one that a single set has can't overlap.
    rank = np.empty(len(count), np.int64)
    rank[np.argsort(-count, kind="stable")] = np.arange(len(count))
    common = count[token] > 1
    token, owner = rank[token[common]], owner[common]
    order = np.lexsort((token, owner))
    token, owner = token[order], owner[order]
    paths = np.split(token, np.searchsorted(owner, np.arange(1, len(sets))))
    asks = np.zeros(len(sets), bool)
    asks[asking] = True
    having = asks[owner]
    by_token = np.argsort(token[having], kind="stable")
    holders = owner[having][by_token]
    first = np.searchsorted(token[having][by_token], np.arange(len(count) + 1))

    leaves = sorted(stored_rows.tolist(), key=lambda i: paths[i].astype(">u4").tobytes())
    parent = list(range(len(sets)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    links = []
    stack = [(0, len(leaves), 0, np.zeros(len(sets), np.int64), asking)]
    while stack:
        lo, hi, depth, overlap, active = stack.pop()
        a, b = paths[leaves[lo]], paths[leaves[hi - 1]]
        short = min(len(a), len(b))
        differ = np.flatnonzero(a[depth:short] != b[depth:short])
        end = depth + int(differ[0]) if len(differ) else short
        if end > depth:
            found = np.concatenate([holders[first[t] : first[t + 1]] for t in a[depth:end]])
            overlap = overlap + np.bincount(found, minlength=len(sets))
        below = leaves[lo:hi]
        remaining = max(len(paths[i]) for i in below) - end
        least = int(sizes[below].min())
        active = active[overlap[active] + remaining >= _needed(sizes[active], least, percent)]
        if not len(active):
            continue
        while lo < hi and len(paths[leaves[lo]]) == end:
            leaf = leaves[lo]
            for other in active[overlap[active] >= _needed(sizes[active], sizes[leaf], percent)]:
                x, y = root(int(other)), root(leaf)
                if x != y:
                    parent[x] = y
                    links.append((int(names[other]), int(names[leaf])))
            lo += 1
        while lo < hi:
            step = paths[leaves[lo]][end]
            last = lo + 1
            while last < hi and paths[leaves[last]][end] == step:
                last += 1
            stack.append((lo, last, end, overlap, active))
            lo = last
    return links


def hashed_sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """(id, shingles) for batches of (id, text), a few sets at a time: together they are larger than the texts."""
    for batch in batches:
        first, sets, size = 0, [], 0
        for end, shingles in enumerate(shingle_sets(batch.column(1), width), 1):
            sets.append(shingles.view(np.int64))
            size += len(shingles)
            if size >= SENT_SHINGLES or end == batch.num_rows:
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, end - first), pa.array(sets, pa.list_(pa.int64()))], ["id", "shingles"])
                first, sets, size = end, [], 0


def linked_pairs(docs: DataFrame, key: str, text: str, width: int, groups: DataFrame, percent: int) -> DataFrame:
    """(a, b): links that connect every group's similar sets.

    In a large group everyone is first compared with the hub.  Those linked to
    it are connected already and needn't be compared with each other, so only
    the rest, the open ones, meet all others in blocks.
    """
    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).cast("string").alias("text"))

    def sets_of(ids: DataFrame) -> DataFrame:
        wanted = small_or_shuffled(stored(ids.distinct(), "similar-candidates"))
        return texts.join(wanted, "id", "left_semi").mapInArrow(lambda batches: hashed_sets(batches, width), "id long, shingles array<long>")

    def parts(open_: Column) -> Column:
        """How many blocks' worth of documents a group has, of those with the given flag."""
        members, shingles = F.count_if(open_), F.coalesce(F.sum(F.when(open_, F.col("n"))), F.lit(0))
        return F.greatest(F.ceil(members / BLOCK_DOCUMENTS), F.ceil(shingles / BLOCK_SHINGLES)).cast("int")

    large = groups.join(groups.groupBy("hub").agg(parts(F.lit(True)).alias("parts")).where("parts > 1").select("hub"), "hub")
    near = stored(hub_links(large, sets_of(large.select("id").unionByName(large.select(F.col("hub").alias("id")))), percent), "hub-links")
    flagged = groups.join(near.withColumn("linked", F.lit(True)), ["hub", "id"], "left").withColumn("open", F.col("linked").isNull())
    sized = flagged.groupBy("hub").agg(parts(F.col("open")).alias("open_parts"), parts(~F.col("open")).alias("linked_parts"))
    # Parts of open documents come first.  Blocks (i, j) with i <= j hold two parts, of which the first is open.
    own = F.pmod(F.xxhash64("id"), F.when(F.col("open"), F.col("open_parts")).otherwise(F.col("linked_parts"))).cast("int")
    others = F.col("open_parts") + F.when(F.col("open"), F.col("linked_parts")).otherwise(0)
    blocked = flagged.join(sized.where("open_parts > 0"), "hub").withColumns({
        "part": own + F.when(F.col("open"), 0).otherwise(F.col("open_parts")), "other": F.explode(F.sequence(F.lit(0), others - 1))}).select(
        "id", "hub", "part", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"))
    sets = sets_of(groups.select("id"))

    def compare(block: pa.Table) -> pa.Table:
        block = block.combine_chunks()
        names, part = block["id"].to_numpy(), block["part"].to_numpy()
        lists = block["shingles"].combine_chunks()
        values, offsets = lists.values.to_numpy(zero_copy_only=False), lists.offsets.to_numpy()
        sets = [values[a:b] for a, b in zip(offsets[:-1], offsets[1:])]
        i, j = block["i"][0].as_py(), block["j"][0].as_py()
        found = tree_links(names, np.array([len(s) for s in sets]), sets, np.flatnonzero(part == j),
                           np.flatnonzero(part == i), percent) if (part == i).any() and (part == j).any() else []
        return pa.table({"a": pa.array([x[0] for x in found], pa.int64()), "b": pa.array([x[1] for x in found], pa.int64())})

    compared = blocked.join(sets, "id").groupBy("hub", "i", "j").applyInArrow(compare, "a long, b long")
    return compared.unionByName(near.select(F.col("id").alias("a"), F.col("hub").alias("b")))


def hub_links(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(hub, id): the members (hub, id) of large groups that are linked to their hub, or are it."""
    hubs = sets.select(F.col("id").alias("hub"), F.col("shingles").alias("hub_shingles"))
    both = members.select("hub", "id").join(hubs, "hub").join(sets, "id")
    common = F.size(F.array_intersect("shingles", "hub_shingles"))
    union = F.size("shingles") + F.size("hub_shingles") - common
    return both.where(common * 100 >= union * percent).select("hub", "id")


def similar_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5,
                      percent: int = 80, short: bool = False) -> DataFrame:
    """Per document: ``id``, set size ``n`` and ``component``, the smallest id it is linked to by any path.

    Two documents are linked when their sets of ``width``-word shingles overlap
    by at least ``percent`` of their union.  A text of fewer words is one
    shingle.  A NULL or blank text has an empty set and is its own component.
    A row without an id links to nothing, but gets the component of an equal
    text that has one.  Rows that repeat an id are one document whose text is
    any of theirs.  Other columns are not read.  The result is the same with
    ``short``, which suits very many texts of up to about 400 words: sketches
    rule out most pairs, so few sets are moved to be compared.
    """
    ship_package(docs.sparkSession)
    sets = stored(set_starts(docs, key, text, width, percent, short), "shingle-sets")
    # Equal sets are one class, named after its smallest id.
    named = sets.where("n > 0 AND id IS NOT NULL").groupBy("digest")
    classes = named.agg(
        F.min(F.struct("id", *[c for c in sets.columns if c not in ("id", "digest")])).alias("first")).select("digest", "first.*")
    groups = stored((sketched_groups if short else candidate_groups)(classes, percent), "similar-groups")
    links = stored(linked_pairs(docs, key, text, width, groups, percent), "similar-links")
    joined = components(links)
    first = named.agg(F.min("id").alias("first_id"))
    return (
        sets.select("id", "n", "digest").join(first, "digest", "left")
        .join(joined.withColumnRenamed("id", "first_id"), "first_id", "left")
        .select("id", "n", F.when(F.col("n") > 0, F.coalesce("component", "first_id")).otherwise(F.col("id"))
                .alias("component"))
    )


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of the corpus: 4-word shingles, 85 % overlap."""
    found = similar_documents(documents(spark, data_dir), width=4, percent=85)
    return found.select(F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"),
                        F.coalesce("component", "id").alias("component_id"))
