"""Spelling variants: words one edit away from a much more frequent one.

Words one edit apart agree in the first or in the last half of the shorter
one.  So words are grouped by each half, and only the rest of each word is
compared.  The rests of a group form a sorted list, which is read once: a row
of the edit matrix belongs to a prefix, so the next word reuses the rows of all
characters it shares with the word before.  Each row holds the few words still
within one edit of the prefix, and where only the word itself is left, the rest
of it isn't looked at.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwright.llm.stages import documents
from claimwright.session import ship_package
from claimwright.sources.storage import stored

LETTERS = "[A-Za-zÀ-ÿ]+"
LEAST_LETTERS = 5
LEAST_COUNT = 3
# A word is a variant of one that occurs at least this many times as often.
TIMES = 2
# A larger group is split by more characters before its words are compared.
LARGEST_GROUP = 50_000


def lower_ascii(word: Column) -> Column:
    """A-Z as a-z; other capitals stay."""
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.when(word.rlike("[À-Þ]"), F.translate(word, capitals, capitals.lower())).otherwise(F.lower(word))


def document_words(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, word): every run of Latin letters of every text, A-Z in lower case."""
    runs = F.regexp_extract_all(F.col(text).cast("string"), F.lit(LETTERS), F.lit(0))
    return docs.select(key, F.explode(runs).alias("word")).select(key, lower_ascii(F.col("word")).alias("word"))


def within_one_edit(rests: np.ndarray, sizes: np.ndarray, whole: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs (a, b) of sorted distinct strings one edit apart.

    ``rests`` has a row of code points for each string, filled up with zeros.
    Strings have ``whole`` characters or one more; ``a`` is always one of the
    former, so of the matrix only the main diagonal and the one beside it
    matter.
    """
    columns, sizes = np.ascontiguousarray(rests.T), sizes.tolist()
    differs = rests[1:] != rests[:-1]
    shared = [0, *np.where(differs.any(1), differs.argmax(1), rests.shape[1]).tolist()]
    start = np.flatnonzero(np.asarray(sizes) == whole)
    # By length of the prefix: words in reach, their edits if no character was added yet, and if one was.
    rows = [(start, np.zeros(len(start), np.int8), np.full(len(start), 2, np.int8))]
    left, right = [], []
    for i, size in enumerate(sizes):
        del rows[shared[i] + 1 :]
        while (depth := len(rows) - 1) < size:
            near, same, more = rows[-1]
            if len(near) == 0 or (len(near) == 1 and near[0] == i):
                break
            c = rests[i, depth]
            if depth:
                more = more + (columns[depth - 1][near] != c)
            more = np.minimum(more, same + np.int8(1))
            same = same + (columns[depth][near] != c) if depth < whole else np.full(len(near), 2, np.int8)
            keep = np.minimum(same, more) <= 1
            rows.append((near[keep], same[keep], more[keep]))
        else:
            near, same, more = rows[size]
            found = near[(same if size == whole else more) == 1]
            left.append(found)
            right.append(np.full(len(found), i))
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *left]), np.concatenate([none, *right])


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by their first column, cut only where it changes."""
    kept: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows:
            keys = batch.column(0)
            cut = pc.index(keys, keys[-1]).as_py()
            if cut or (kept and kept[-1].column(0)[-1] != keys[0]):
                yield pa.Table.from_batches([*kept, batch.slice(0, cut)])
                kept = []
            kept.append(batch.slice(cut))
    if kept:
        yield pa.Table.from_batches(kept)


def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(word, near, near_n) in both directions, from groups (key, rest, whole, word, n) in order of key and rest."""
    for table in whole_groups(batches):
        keys = table["key"].combine_chunks()
        rests = np.array(table["rest"].to_pylist(), dtype=np.str_)
        sizes = np.char.str_len(rests)
        codes = rests.view(np.uint32).reshape(len(rests), -1)
        whole = table["whole"].to_numpy()
        cuts = np.flatnonzero(np.r_[True, pc.not_equal(keys[1:], keys[:-1]).to_numpy(zero_copy_only=False), True])
        pairs = [(np.zeros(0, np.int64),) * 2]
        for a, b in zip(cuts, cuts[1:]):
            if b - a > 1:
                pairs.append(tuple(a + side for side in within_one_edit(codes[a:b], sizes[a:b], int(whole[a]))))
        one, other = (np.concatenate(side) for side in zip(*pairs))
        # Words of equal length meet in both directions already.
        longer = sizes[other] > sizes[one]
        word, near = np.r_[other, one[longer]], np.r_[one, other[longer]]
        yield pa.RecordBatch.from_arrays([table["word"].combine_chunks().take(word), table["word"].combine_chunks().take(near),
                                          table["n"].combine_chunks().take(near)], ["word", "near", "near_n"])


def halves(words: DataFrame) -> DataFrame:
    """Each word in two groups: with one half of its open characters settled, then with the other.

    ``head`` and ``tail`` count the settled characters at both ends, and
    ``whole`` the open ones between them in the shorter word of a pair.
    """
    half = F.floor(F.col("whole") / 2).cast("int")
    sides = F.array(F.struct((F.col("head") + half).alias("head"), F.col("tail").alias("tail"), (F.col("whole") - half).alias("whole")),
                    F.struct(F.col("head").alias("head"), (F.col("tail") + F.col("whole") - half).alias("tail"), half.alias("whole")))
    split = words.select("word", "n", F.inline(sides))
    open_part = F.substring("word", F.col("head") + 1, F.char_length("word") - F.col("head") - F.col("tail"))
    ends = F.substring("word", F.lit(1), F.col("head")), F.right("word", F.col("tail"))
    return split.withColumns({"rest": open_part, "key": F.concat_ws(" ", "whole", *ends)})


def near_words(words: DataFrame, least_letters: int = LEAST_LETTERS) -> DataFrame:
    """(word, near, near_n): all pairs of distinct ``words`` (word, n) exactly one edit apart, in both directions."""
    ship_package(words.sparkSession)
    letters = F.char_length("word")
    # A pair is found by the length of its shorter word, which may be one less than a word's own.
    shorter = F.explode(F.array(letters, letters - 1)).alias("whole")
    open_ = words.select("word", "n", shorter).where(F.col("whole") >= least_letters)
    groups = halves(open_.withColumns({"head": F.lit(0), "tail": F.lit(0)}))
    while True:
        large = groups.where("whole > 1").groupBy("key").count().where(F.col("count") > LARGEST_GROUP).select("key")
        large = stored(large, "large_groups")
        if large.isEmpty():
            break
        groups = stored(groups.join(large, "key", "left_anti").unionByName(halves(groups.join(large, "key", "left_semi"))), "groups")
    ordered = groups.select("key", "rest", "whole", "word", "n").repartition("key").sortWithinPartitions("key", "rest")
    return ordered.mapInArrow(compare, "word string, near string, near_n long").distinct()


def roots(forms: DataFrame) -> DataFrame:
    """(word, root) for ``forms`` (word, form): where following forms from a word ends.

    Every pass doubles the distance covered, and counts at least double at each
    step, so a few passes are enough.
    """
    links = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if links.join(onward, "root", "left_semi").isEmpty():
            return links
        links = stored(links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")


def spelling_forms(words: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT, times: int = TIMES) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word with enough letters and occurrences.

    ``words`` has one row for each occurrence in column ``word``; NULLs don't
    count.  A word's form is the most frequent word one edit away, if it occurs
    at least ``times`` as often, and its root is where following forms ends.
    Equally frequent words are taken in code-point order.
    """
    counted = words.where(F.char_length("word") >= least_letters).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    vocabulary = stored(counted.where(F.col("n") >= least_count), "vocabulary")
    best = near_words(vocabulary, least_letters).groupBy("word").agg(
        F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near")).alias("best"), F.count(F.lit(1)).alias("n_near"))
    enough = -F.col("best.minus_n") >= times * F.col("n")
    forms = stored(vocabulary.join(best, "word", "left").select(
        "word", F.when(enough, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(enough, -F.col("best.minus_n")).alias("form_n")), "forms")
    ends = roots(forms.where("form IS NOT NULL"))
    return forms.join(ends, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spelling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spelling variants among the words of all documents."""
    return spelling_forms(document_words(documents(spark, data_dir)))
