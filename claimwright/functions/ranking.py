"""Ranking a large frame without funnelling it through one task.

``rank()`` over a window with no partition key moves every row to a single
task.  ``with_global_rank`` instead counts the rows of each distinct sort key,
range-partitions those keys, sums the counts of the smaller keys within each
range and adds the rows of all earlier ranges.  Rows with equal keys share a
rank exactly as with ``rank()``.  The offset table has one row per range
partition, a bound fixed by the partition count, so broadcasting it is safe.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from claimwright.sources.storage import work_root

_PART = "_range_part"
# Ranges of a lazy rank.
CUTS = 64


def with_global_rank(df: DataFrame, order: list[Column], keys: list[str], name: str = "rank",
                     partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1 + number of rows strictly before each row in ``order``.

    ``keys`` are the columns ``order`` sorts on.  Rows are first counted per
    distinct key, an aggregation that combines map-side, so a key carried by
    a large share of the rows is one counted row from then on.  The distinct
    keys are range-partitioned and checkpointed with their range number
    stored, so the per-range sizes and the positions within each range come
    from the very same ranges, and a lost executor recomputes from the
    checkpoint rather than re-sampling them.  A key's rank is 1 + the rows of
    all smaller keys; rows get it back through an equi-join on the key, which
    adaptive execution splits if one key is hot.
    """
    spark = df.sparkSession
    work_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Counted and joined from the same stored rows: a sum of doubles that is
    # computed twice can differ in its last bits and would not find its rank.
    df = df.checkpoint(eager=True)
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    ranged = counted.repartitionByRange(n, *order).withColumn(_PART, F.spark_partition_id()).checkpoint(eager=True)
    in_range = Window.partitionBy(_PART).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_before", F.coalesce(F.sum("_rows").over(in_range), F.lit(0)))
    sizes = ranged.groupBy(_PART).agg(F.sum("_rows").alias("_range_rows"))
    earlier = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(_PART, F.coalesce(F.sum("_range_rows").over(earlier), F.lit(0)).alias("_offset"))
    key_ranks = local.join(F.broadcast(offsets), _PART).select(
        *[F.col(k).alias(f"_k_{k}") for k in keys],
        (F.col("_offset") + F.col("_before") + 1).cast("int").alias(name),
    )
    condition = [df[k].eqNullSafe(key_ranks[f"_k_{k}"]) for k in keys]
    return df.join(key_ranks, condition, "inner").drop(*[f"_k_{k}" for k in keys])


def cut_points(df: DataFrame, key: Column) -> list[Row]:
    """Up to ``CUTS`` ascending values of a struct ``key`` that split the rows of ``df`` about evenly."""
    sample = df.select(key.alias("k")).orderBy(F.rand(1)).limit(CUTS * 32)
    values = [row["k"] for row in sample.distinct().orderBy("k").collect()]
    return values[:: max(1, -(-len(values) // CUTS))]


def with_lazy_rank(df: DataFrame, key: Column, cuts: list[Row], name: str = "rank") -> DataFrame:
    """Add the rank by ascending ``key``, a struct, without storing anything.

    This is for views, which read their sources each time they are queried.
    ``cuts`` split the rows into ranges: a row's rank is its rank within its
    range plus the rows of all lower ranges.  That holds for any cuts, so those
    chosen when a view is defined stay right as its data changes; they only
    decide how evenly the work is spread.
    """
    kind = df.select(key.alias("k")).schema["k"].dataType

    def range_of(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low)
        middle = (low + high + 1) // 2
        cut = F.struct(*[F.lit(value).cast(field.dataType).alias(field.name) for value, field in zip(cuts[middle - 1], kind)])
        return F.when(F.col("_key") < cut, range_of(low, middle - 1)).otherwise(range_of(middle, high))

    ranged = df.withColumn("_key", key).withColumn(_PART, range_of(0, len(cuts)))
    # One row per range, so neither the window nor the broadcast grows with the data.
    earlier = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    sizes = ranged.groupBy(_PART).agg(F.count(F.lit(1)).alias("_rows")).select(
        _PART, F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset"))
    rank = F.rank().over(Window.partitionBy(_PART).orderBy("_key")) + F.col("_offset")
    return ranged.join(F.broadcast(sizes), _PART).withColumn(name, rank.cast("int")).drop("_key", _PART, "_offset")


def number_within(df: DataFrame, key: str, order: list[str], name: str) -> DataFrame:
    """Number each ``key``'s rows from 1 in ascending ``order``.

    Rows are range-partitioned on key and order, so a key with very many rows
    spans several ranges.  They are numbered inside each range, then shifted by
    the key's rows in earlier ranges, which a summary with one row per key and
    range gives.  The ranged rows are checkpointed so both see the same ranges.
    """
    spark = df.sparkSession
    work_root(spark)
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, key, *order).withColumn(_PART, F.spark_partition_id()).checkpoint(eager=True)
    inside = F.row_number().over(Window.partitionBy(_PART, key).orderBy(*order))
    earlier = Window.partitionBy(key).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    shift = ranged.groupBy(key, _PART).agg(F.count(F.lit(1)).alias("_rows")).select(
        key, _PART, F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_shift"))
    numbered = ranged.withColumn("_place", inside).join(shift, [key, _PART])
    return numbered.withColumn(name, (F.col("_place") + F.col("_shift")).cast("int")).drop(_PART, "_place", "_shift")


def carried_forward(df: DataFrame, key: str, order: list[str], values: list[str]) -> DataFrame:
    """Add the last non-NULL value of each column of ``values``, among the rows of a ``key`` in ascending ``order``.

    ``<value>_now`` includes the row itself, ``<value>_before`` doesn't.  Rows
    are range-partitioned on key and order, so a key with very many rows spans
    several ranges.  What a range starts with comes from a summary with one row
    per key and range.  The ranged rows are checkpointed so both see the same
    ranges.
    """
    spark = df.sparkSession
    work_root(spark)
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, key, *order).withColumn(_PART, F.spark_partition_id()).checkpoint(eager=True)
    inside = Window.partitionBy(_PART, key).orderBy(*order)
    earlier = Window.partitionBy(key).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    ends = ranged.groupBy(key, _PART).agg(*[
        F.max_by(v, F.when(F.col(v).isNotNull(), F.struct(*order))).alias(f"_end_{v}") for v in values])
    starts = ends.select(key, _PART, *[F.last(f"_end_{v}", ignorenulls=True).over(earlier).alias(f"_start_{v}") for v in values])

    def last(value: str, to: int) -> Column:
        return F.last(value, ignorenulls=True).over(inside.rowsBetween(Window.unboundedPreceding, to))

    found = ranged.select("*", *[last(v, to).alias(f"{v}_{name}") for v in values for name, to in (("now", 0), ("before", -1))])
    return found.join(starts, [key, _PART]).select(*df.columns, *[
        F.coalesce(f"{v}_{name}", f"_start_{v}").alias(f"{v}_{name}") for v in values for name in ("now", "before")])


def small_rank(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Row number over a frame whose size is bounded by construction (a few tiers)."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def has_descent(df: DataFrame, key: str, order: str, value: str) -> DataFrame:
    """Per ``key``: whether ``value`` ever strictly decreases along ascending ``order``.

    Some pair with the larger ``order`` but a strictly smaller ``value`` exists
    exactly when some consecutive pair goes down.  Rows are range-partitioned
    on (key, order), so one key with very many rows spans several ranges;
    consecutive pairs inside a range are compared with a window over that
    range's rows of the key, and pairs across a range boundary through a
    summary with one row per key and range.  ``order`` values are unique per
    key.  The ranged rows are checkpointed so both steps see the same ranges.
    """
    spark = df.sparkSession
    work_root(spark)
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.select(key, order, value).repartitionByRange(n, F.col(key), F.col(order))
        .withColumn(_PART, F.spark_partition_id()).checkpoint(eager=True)
    )
    inside = Window.partitionBy(_PART, key).orderBy(order)
    local = ranged.withColumn("_down", F.col(value) < F.lag(value).over(inside))
    per_range = local.groupBy(key, _PART).agg(
        F.max(F.col("_down").cast("int")).alias("_down"),
        F.min_by(value, order).alias("_first"),
        F.max_by(value, order).alias("_last"),
    )
    # At most one row per key and range: this window is bounded by the range count.
    across = Window.partitionBy(key).orderBy(_PART)
    edges = per_range.withColumn("_edge", F.col("_first") < F.lag("_last").over(across))
    return edges.groupBy(key).agg(
        (F.greatest(F.coalesce(F.max("_down"), F.lit(0)), F.coalesce(F.max(F.col("_edge").cast("int")), F.lit(0)))
         == 1).alias("descends")
    )
