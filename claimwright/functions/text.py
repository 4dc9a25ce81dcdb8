"""String helpers shared by several operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space: Unicode white space plus the ASCII
# separator controls, the same set Python's str.strip() removes.
_EDGE_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space of any kind; NULL stays NULL."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def is_blank(col: Column) -> Column:
    """True when the value is NULL or empty after stripping white space."""
    return col.isNull() | (strip_ws(col) == "")


def default_if_empty(col: Column, default: str) -> Column:
    """The value, or ``default`` when it is NULL or the empty string."""
    return F.coalesce(F.nullif(col, F.lit("")), F.lit(default))


def decision_words(col: Column) -> Column:
    """Lower-case with '_' read as a space, for comparing decisions with actions."""
    return F.lower(F.replace(col, F.lit("_"), F.lit(" ")))
