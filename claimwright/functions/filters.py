"""Filtering on expensive computed columns.

When a filter tests a column computed by an expensive expression (JSON
parsing, conversion of every field of a landed line), the optimizer pushes the
filter below the projection and substitutes the expression into it, so each
row parses twice or more.  ``where_once`` keeps the rows through a generator
instead: a filter is never pushed through a generator's own output, so the
expression is evaluated once, in the projection that defines it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_KEEP = "_keep_row"


def where_once(df: DataFrame, condition: Column) -> DataFrame:
    """Rows of ``df`` where ``condition`` is true, computing it once per row."""
    keep = F.explode(F.when(condition, F.array(F.lit(True))).otherwise(F.array().cast("array<boolean>")))
    return df.withColumn(_KEEP, keep).drop(_KEEP)
