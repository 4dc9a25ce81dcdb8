"""Combinations of facts that go with fraud unusually often, as candidates for new scoring rules.

A condition is a column with a value.  Only combinations that a given share of
all claims meets are of interest, and every part of such a combination is met
at least as often.  So rare conditions are dropped first, and only frequent
patterns get one more condition.  Each task counts its claims in small tables of
numbers, and only those counts are shuffled, never the combinations a claim meets.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwright.sources.storage import stored

# In the order in which a pattern names them.
FACTS = sorted([
    "incident_type", "collision_type", "incident_severity", "authorities_contacted", "incident_state", "incident_city",
    "incident_hour_of_the_day", "number_of_vehicles_involved", "property_damage", "bodily_injuries", "witnesses",
    "police_report_available", "auto_make", "auto_model", "auto_year",
])
MOST_CONDITIONS = 3
# One pattern in this many claims, and how many halves of the overall fraud rate it must reach.
LEAST_ONE_IN = 100
LEAST_LIFT_HALVES = 3


def _code(parts: list[Column], base: int) -> Column:
    """One number for up to three condition numbers, each from 1 to below ``base``, in ascending order."""
    code = F.lit(0).cast("long")
    for part in parts:
        code = code * base + part
    return code


def count_longer(rows: DataFrame, patterns: list[tuple[int, ...]], values: list[int]) -> DataFrame:
    """(code, claims, fraud_claims) of ``patterns`` with one more condition, on a later column.

    ``rows`` are (fraud, n) with the number of each column's condition, 0 for a
    rare one.  Numbers go up from 1 through ``values``, the count of conditions
    of each column.  No claim meets two patterns on the same columns, so at most
    a hundred of those are frequent, which keeps a task's tables small.
    """
    starts, base = np.cumsum([1, *values]), sum(values) + 1
    alike: dict[tuple[int, ...], list[tuple[int, ...]]] = {}
    for pattern in sorted(patterns):
        alike.setdefault(tuple(int(c) for c in np.searchsorted(starts, pattern, side="right") - 1), []).append(pattern)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = np.zeros((base,) * len(patterns[0]), np.int16)
        for same in alike.values():
            place[tuple(np.transpose(same))] = np.arange(1, len(same) + 1)
        tables = {(columns, c): np.zeros((len(same), values[c] + 1, 2), np.int64)
                  for columns, same in alike.items() for c in range(columns[-1] + 1, len(values)) if values[c]}
        for batch in batches:
            fraud, n = batch.column(0).to_numpy(), batch.column(1).flatten().to_numpy().reshape(-1, len(values)).T
            # Within its column, twice a condition's number from 1 plus whether the claim is fraud.
            cells = [np.where(n[c] > 0, n[c] - starts[c] + 1, 0) * 2 + fraud for c in range(len(values))]
            for columns in alike:
                at = place[tuple(n[c] for c in columns)].astype(np.int64)
                met = np.flatnonzero(at)
                at = at[met] - 1
                for c in range(columns[-1] + 1, len(values)):
                    if values[c]:
                        table = tables[columns, c]
                        table += np.bincount(at * (2 * values[c] + 2) + cells[c][met], minlength=table.size).reshape(table.shape)
        for (columns, c), table in tables.items():
            pattern, value = np.nonzero(table[:, 1:].sum(axis=2))
            code = np.zeros(len(pattern), np.int64)
            for part in np.transpose(alike[columns]):
                code = code * base + part[pattern]
            found = table[pattern, value + 1]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (code * base + starts[c] + value, found.sum(axis=1), found[:, 1])],
                                             ["code", "claims", "fraud_claims"])

    counted = rows.select("fraud", "n").mapInArrow(count, "code long, claims long, fraud_claims long")
    return counted.groupBy("code").agg(F.sum("claims").alias("claims"), F.sum("fraud_claims").alias("fraud_claims"))


def discover_fraud_patterns(claims: DataFrame) -> DataFrame:
    """(pattern, claims, fraud_claims, fraud_rate, lift) over distinct rows labelled Y or N.

    A pattern has one to three conditions on different columns.  At least one
    claim in a hundred meets it, its fraud rate is at least 1.5 times that of
    all claims, and it is above that of every pattern with one condition less,
    so no condition is idle.  Rates are compared as whole numbers.
    """
    rows = stored(claims.where("fraud_reported IN ('Y', 'N')").dropDuplicates().select(
        (F.col("fraud_reported") == "Y").cast("long").alias("fraud"),
        F.array(*[F.concat(F.lit(f"{c}="), F.col(c).cast("string")) for c in FACTS]).alias("facts")), "claim-facts")
    total, fraud = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("fraud"), F.lit(0))).first()
    schema = "pattern string, claims bigint, fraud_claims bigint, fraud_rate double, lift double"
    if not fraud:
        return claims.sparkSession.createDataFrame([], schema)
    # At most a hundred values of each column are this frequent.
    frequent = F.col("claims") * LEAST_ONE_IN >= total
    single = rows.select("fraud", F.explode("facts").alias("fact")).where("fact IS NOT NULL").groupBy("fact").agg(
        F.count(F.lit(1)).alias("claims"), F.sum("fraud").alias("fraud_claims"))
    singles = sorted(single.where(frequent).collect(), key=lambda r: r["fact"].encode())
    if not singles:
        return claims.sparkSession.createDataFrame([], schema)
    names = [r["fact"] for r in singles]
    base, known = len(names) + 1, F.array(*[F.lit(n) for n in names])
    values = [sum(n.startswith(f"{c}=") for n in names) for c in FACTS]

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = pc.index_in(batch.column(1).flatten(), value_set=pa.array(names, batch.schema.field(1).type.value_type))
            n = pc.add(pc.fill_null(places, -1), 1).cast(pa.int32())
            lists = pa.ListArray.from_arrays(np.arange(0, len(n) + 1, len(FACTS), dtype=np.int32), n)
            yield pa.RecordBatch.from_arrays([batch.column(0), lists], ["fraud", "n"])

    numbered = stored(rows.select("fraud", "facts").mapInArrow(number, "fraud long, n array<int>"), "claim-conditions")
    counts = claims.sparkSession.createDataFrame(
        [(i, r["claims"], r["fraud_claims"]) for i, r in enumerate(singles, 1)], "code long, claims long, fraud_claims long")
    patterns = [(i,) for i in range(1, base)]
    for size in range(2, MOST_CONDITIONS + 1):
        longer = stored(count_longer(numbered, patterns, values).where(frequent), "patterns")
        counts = counts.unionByName(longer)
        patterns = [tuple(r["code"] // base**i % base for i in reversed(range(size))) for r in longer.select("code").collect()]
        if not patterns:
            break

    last, middle, first = F.col("code") % base, F.floor(F.col("code") / base) % base, F.floor(F.col("code") / base**2)
    split = counts.withColumn("parts", F.filter(F.array(first, middle, last), lambda n: n > 0))
    # Without one of two or three conditions; a single one is compared with all claims by its lift.
    less = F.when(F.size("parts") == 3, F.array(*[_code([F.get("parts", F.lit(i)) for i in p], base) for p in combinations(range(3), 2)])).when(
        F.size("parts") == 2, F.array(F.get("parts", F.lit(0)), F.get("parts", F.lit(1))))
    wide = lambda c: F.col(c).cast("decimal(19,0)")
    lifted = split.where(wide("fraud_claims") * 2 * total >= wide("claims") * LEAST_LIFT_HALVES * fraud)
    parents = counts.select(F.col("code").alias("less"), F.col("claims").alias("all"), F.col("fraud_claims").alias("of_all"))
    idle = lifted.withColumn("less", F.explode(less)).join(parents, "less").where(
        wide("fraud_claims") * wide("all") <= wide("of_all") * wide("claims")).select("code").distinct()
    rate = F.col("fraud_claims") / F.col("claims")
    return lifted.join(idle, "code", "left_anti").select(
        F.array_join(F.transform("parts", lambda n: F.element_at(known, n.cast("int"))), " AND ").alias("pattern"),
        "claims", "fraud_claims", rate.alias("fraud_rate"), (rate / F.lit(fraud / total)).alias("lift"))
