"""Document fingerprints that tell how much of one text another holds, however unequal their lengths.

A fingerprint keeps every word shingle whose hash lies below a fixed fraction
of all hashes.  Its size grows with the text, so a short text can be looked up
in a long one: the share of its kept hashes found there estimates the share of
all its shingles.  Fingerprints of parts merge into that of the whole.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwright.llm.words import shingle_sets
from claimwright.session import ship_package

SHINGLE_WORDS = 5
# One hash in this many is kept.
KEEP_ONE_IN = 8


def fingerprint(width: int = SHINGLE_WORDS, keep_one_in: int = KEEP_ONE_IN) -> Callable[[Column], Column]:
    """A column function from whole texts to their kept hashes, ascending.

    A text of fewer than ``width`` words is one shingle.  If none of a text's
    hashes is low enough, its lowest one is kept, so only a NULL text and one
    without words have an empty fingerprint.  Case of A-Z doesn't matter.
    """
    limit = np.uint64((1 << 64) // keep_one_in - 1)

    def sketch(texts: pa.Array) -> pa.Array:
        kept = [hashes[: max(1, int(np.searchsorted(hashes, limit, side="right")))] for hashes in shingle_sets(texts, width)]
        offsets = np.cumsum([0, *map(len, kept)], dtype=np.int32)
        # One bit less makes every hash a positive number.
        values = np.concatenate([*kept, np.zeros(0, np.uint64)]) >> np.uint64(1)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.astype(np.int64)))

    run = F.arrow_udf(sketch, "array<long>")
    return lambda text: run(F.coalesce(text.cast("string"), F.lit("")))


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the smaller text's shingles that the other text has, from 0 to 1.

    It is 1 for two texts without words, and 0 if only one of them has none.
    """
    least = F.least(F.size(a), F.size(b))
    return F.when(least > 0, F.size(F.array_intersect(a, b)) / least).otherwise((F.size(a) == F.size(b)).cast("double"))


def merged(a: Column, b: Column, keep_one_in: int = KEEP_ONE_IN) -> Column:
    """The fingerprint of two texts together, without shingles across their border."""
    both = F.array_sort(F.array_union(a, b))
    low = F.filter(both, lambda h: h < (1 << 63) // keep_one_in)
    return F.when(F.size(low) > 0, low).otherwise(F.slice(both, 1, 1))


def as_text(sketch: Column) -> Column:
    """A fingerprint as one string of hexadecimal numbers."""
    return F.array_join(F.transform(sketch, F.hex), " ")


def with_fingerprints(docs: DataFrame, texts: dict[str, str]) -> DataFrame:
    """``docs`` with a fingerprint in column ``texts[c]`` for each text column ``c``."""
    ship_package(docs.sparkSession)
    sketch = fingerprint()
    return docs.withColumns({name: sketch(F.col(text)) for text, name in texts.items()})
