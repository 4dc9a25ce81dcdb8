"""Strict reading of text that should hold exactly one JSON value.

Spark's JSON parser ignores whatever follows a complete value.  So the text is
parsed as the first element of a list that ends with a marker no text can
contain: if the value ends early, the marker isn't found behind it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

# Drawn anew in every process.
_END = uuid.uuid4().hex


def parsed_alone(text: Column) -> Column:
    """The text and the marker as one parsed list, for :func:`only_value`; NULL if that isn't JSON."""
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END}"]')))


def only_value(parsed: Column) -> Column:
    """The JSON value that was the whole text, or NULL if there was more or less than one."""
    return F.when(F.try_variant_get(parsed, "$[1]", "string") == _END, F.try_variant_get(parsed, "$[0]", "variant"))
