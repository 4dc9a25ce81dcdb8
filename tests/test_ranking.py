"""The distributed rank equals rank() over one global window, ties included."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from claimwright.functions.ranking import cut_points, has_descent, with_global_rank, with_lazy_rank


def test_global_rank_matches_window_rank(spark):
    rng = random.Random(7)
    rows = [(rng.choice([None, 0.1, 0.2, 0.35, 0.5]), rng.choice(["a", "b", "c", None, "d"])) for _ in range(3000)]
    df = spark.createDataFrame(rows, "score double, key string")
    order = [F.col("score").desc_nulls_last(), F.col("key").asc_nulls_last()]
    got = with_global_rank(df, order, ["score", "key"], partitions=7).groupBy("score", "key", "rank").count()
    want = df.withColumn("rank", F.rank().over(Window.orderBy(*order))).groupBy("score", "key", "rank").count()
    assert sorted(got.collect(), key=repr) == sorted(want.collect(), key=repr)


def test_lazy_rank_holds_for_any_cuts(spark):
    rng = random.Random(8)
    rows = [(rng.choice([None, *map(float, range(40))]), rng.choice(["a", "b", None])) for _ in range(2000)]
    df = spark.createDataFrame(rows, "score double, key string")
    key = F.struct(F.col("score").isNull(), F.col("score"), F.col("key"))
    want = sorted(df.withColumn("rank", F.rank().over(Window.orderBy(key))).collect(), key=repr)
    cuts = cut_points(df, key)
    assert len(cuts) > 20
    for chosen in (cuts, cuts[:1], cut_points(df.limit(3), key), []):
        assert sorted(with_lazy_rank(df, key, chosen).select("score", "key", "rank").collect(), key=repr) == want


def test_global_rank_on_empty_frame(spark):
    df = spark.createDataFrame([], "score double, key string")
    assert with_global_rank(df, [F.col("score").desc()], ["score"]).count() == 0


def test_hot_key_rank(spark):
    # One key carries most rows; ranks must still match rank() exactly.
    rows = [(0.5, "hot")] * 2000 + [(0.1 * (i % 7), f"k{i % 50}") for i in range(500)] + [(None, None)] * 30
    df = spark.createDataFrame(rows, "score double, key string")
    order = [F.col("score").desc_nulls_last(), F.col("key").asc_nulls_first()]
    got = with_global_rank(df, order, ["score", "key"], partitions=5).groupBy("score", "key", "rank").count()
    want = df.withColumn("rank", F.rank().over(Window.orderBy(*order))).groupBy("score", "key", "rank").count()
    assert sorted(got.collect(), key=repr) == sorted(want.collect(), key=repr)


def test_descent_across_ranges(spark):
    rng = random.Random(3)
    rows = []
    for k in range(40):
        size = 400 if k == 0 else rng.randint(1, 6)  # key 0 is hot and spans ranges
        values = sorted(rng.randint(0, 50) for _ in range(size))
        if k % 3 == 0 and size > 1:
            i = rng.randrange(size - 1)
            values[i], values[i + 1] = values[i + 1] + 1, values[i]
        rows += [(f"c{k}", j, values[j]) for j in range(size)]
    df = spark.createDataFrame(rows, "k string, o long, v long")
    got = {r["k"]: r["descends"] for r in has_descent(df, "k", "o", "v").collect()}
    want = {}
    for k, o, v in rows:
        want.setdefault(k, []).append((o, v))
    for k, pairs in want.items():
        vs = [v for _, v in sorted(pairs)]
        assert got[k] == any(b < a for a, b in zip(vs, vs[1:])), k
