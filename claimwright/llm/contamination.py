"""Benchmark items that documents contain, up to a few edits.

An item with a budget of k edits is cut into k + 1 pieces.  k edits can't touch
all of them, so wherever the item occurs at least one piece occurs unchanged.
Every document is searched for all pieces at once, and each hit is verified by
Myers' bit-parallel edit distance around the place where the item would lie.

Case is ignored and each white space character is read as a space, so line
breaks don't matter.  Offsets count code points of the original text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimwright.llm.stages import documents
from claimwright.session import ship_package

# One edit per this many characters of an item.
CHARS_PER_EDIT = 20
# A shorter item is searched for as it is, between word boundaries: an edit could make it another phrase.
EDITED_FROM_CHARS = 40
# Items searched for in one pass over the documents; more take more passes.
ITEMS_PER_PASS = 5000

MATCH = "array<struct<item_id: long, start: long, `end`: long, distance: int>>"
_SPACES = "\t\n\v\f\r\xa0"


def plain(text: str) -> str:
    """``text`` in lower case with plain spaces, at unchanged offsets."""
    low = text.lower()
    if len(low) != len(text):
        # A few capitals become two characters; they stay as they are.
        low = "".join(c if len(c.lower()) > 1 else c.lower() for c in text)
    for space in _SPACES:
        low = low.replace(space, " ")
    return low


def nearest_end(pattern: str, text: str) -> tuple[int, int]:
    """Least edit distance of ``pattern`` to any part of ``text``, and where the first such part ends."""
    m = len(pattern)
    top, every = 1 << (m - 1), (1 << m) - 1
    masks: dict[str, int] = {}
    for i, c in enumerate(pattern):
        masks[c] = masks.get(c, 0) | 1 << i
    plus, minus, distance = every, 0, m
    best, best_end = m, 0
    for end, c in enumerate(text, 1):
        equal = masks.get(c, 0)
        vertical = equal | minus
        diagonal = (((equal & plus) + plus) ^ plus) | equal
        up, down = minus | ~(diagonal | plus) & every, plus & diagonal
        if up & top:
            distance += 1
        elif down & top:
            distance -= 1
        up, down = up << 1 & every, down << 1 & every
        plus, minus = down | ~(vertical | up) & every, up & vertical
        if distance < best:
            best, best_end = distance, end
    return best, best_end


def apart(text: str, start: int, end: int) -> bool:
    """Whether a part of ``text`` neither begins nor ends within a word."""
    inside = lambda i: 0 < i < len(text) and text[i - 1].isalnum() and text[i].isalnum()
    return not inside(start) and not inside(end)


class Items:
    """The benchmark items of one pass, ready for searching."""

    def __init__(self, items: list[tuple[int, str]], chars_per_edit: int) -> None:
        self.items = [(item_id, text, len(text) // chars_per_edit if len(text) >= EDITED_FROM_CHARS else 0) for item_id, text in items]
        pieces: dict[str, list[tuple[int, int]]] = {}
        for n, (_, text, edits) in enumerate(self.items):
            cuts = [len(text) * i // (edits + 1) for i in range(edits + 2)]
            for a, b in zip(cuts, cuts[1:]):
                pieces.setdefault(text[a:b], []).append((n, b))
        self.pieces = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.pieces.add_word(piece, places)
        self.pieces.make_automaton()

    def matches(self, text: str) -> list[dict]:
        """Occurrences by item and place; those of one item don't overlap."""
        text = plain(text)
        starts: dict[int, set[int]] = {}
        for last, places in self.pieces.iter(text):
            for n, piece_end in places:
                starts.setdefault(n, set()).add(last + 1 - piece_end)
        found = []
        for n, guesses in starts.items():
            item_id, item, edits = self.items[n]
            done = 0
            for guess in sorted(guesses):
                if guess + edits < done:
                    continue
                lo = max(done, guess - edits)
                distance, end = nearest_end(item, text[lo : guess + len(item) + edits])
                if distance > edits:
                    continue
                end += lo
                if len(item) < EDITED_FROM_CHARS and not apart(text, end - len(item), end):
                    continue
                before = text[max(lo, end - len(item) - edits) : end]
                start = end - nearest_end(item[::-1], before[::-1])[1]
                found.append({"item_id": item_id, "start": start, "end": end, "distance": distance})
                done = end
        return sorted(found, key=lambda f: (f["start"], f["item_id"]))


def passes(benchmark: DataFrame, item: str, text: str) -> Iterator[list[tuple[int, str]]]:
    """The benchmark's usable items, a bounded number at a time."""
    usable = benchmark.select(F.col(item).cast("long"), F.col(text).cast("string")).where(
        F.col(text).isNotNull() & F.col(item).isNotNull())
    block: list[tuple[int, str]] = []
    for item_id, words in usable.toLocalIterator():
        if words.strip():
            block.append((item_id, plain(words.strip())))
        if len(block) == ITEMS_PER_PASS:
            yield block
            block = []
    if block:
        yield block


def finder(items: list[tuple[int, str]], chars_per_edit: int = CHARS_PER_EDIT) -> Callable[[Column], Column]:
    """A column function from a text to its matches with ``items``."""
    kept: list[Items] = []
    kind = StructType.fromDDL(f"m {MATCH}")["m"].dataType
    arrow = pa.list_(pa.struct([("item_id", pa.int64()), ("start", pa.int64()), ("end", pa.int64()), ("distance", pa.int32())]))

    def find(texts: pa.Array) -> pa.Array:
        if not kept:
            kept.append(Items(items, chars_per_edit))
        return pa.array([kept[0].matches(t.as_py() or "") for t in texts], arrow)

    return F.arrow_udf(find, kind)


def contaminated(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                 item: str = "item_id", item_text: str = "text") -> DataFrame:
    """(key, item_id, start, end, distance): every occurrence of a benchmark item in a document.

    Items under 40 characters must occur word for word.  NULL and blank items
    match nothing, and so do NULL texts.
    """
    ship_package(docs.sparkSession)
    chosen = docs.select(F.col(key), F.col(text).cast("string").alias("_text"))
    out = None
    for items in passes(benchmark, item, item_text):
        found = chosen.select(key, F.inline(finder(items)("_text")))
        out = found if out is None else out.unionByName(found)
    return out if out is not None else chosen.select(key, F.inline(F.lit(None).cast(MATCH)))


def clean_documents(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without those that contain a benchmark item; rows with a NULL text stay.

    An item of a single common word would take many documents with it, so such
    items should be left out of ``benchmark``.
    """
    ship_package(docs.sparkSession)
    for items in passes(benchmark, "item_id", "text"):
        docs = docs.where(F.size(finder(items)(F.col(text).cast("string"))) == 0)
    return docs


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in the corpus, with its place and edit distance."""
    benchmark = spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet")
    return contaminated(documents(spark, data_dir), benchmark)
