"""Parsing language-model replies into the fields scoring uses.

A reply is free text meant to hold one JSON object.  It parses when, with
leading and trailing spaces removed, it starts with one complete JSON value;
later text is ignored and an object that repeats a key is invalid (this is what
Spark's ``try_parse_json`` does).  Failing that, the span from the first ``{``
to the last ``}``, across lines, is tried the same way.

The consistency flag takes a boolean as is; a number is true unless zero; a
string is read as true/t/yes/y/1 or false/f/no/n/0, trimmed and case-insensitive;
anything else present (another string, an array or an object) is not boolean.
A missing or null flag, or a reply that is not an object, reads as false.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FLAG_KEY = "narrative_inconsistent"
NOTES_KEY = "ai_initial_notes"
ACTION_KEY = "ai_recommended_action"
NOTES_MAX = 4000
ACTION_MAX = 1000

# Reject reasons, in the order they are checked.
UNPARSED = "unparsed"
FLAG_NOT_BOOLEAN = "flag_not_boolean"
NOTES_TOO_LONG = "notes_too_long"
ACTION_TOO_LONG = "action_too_long"


def direct_json(reply: Column) -> Column:
    return F.try_parse_json(F.trim(reply))


def recovered_json(reply: Column) -> Column:
    return F.try_parse_json(F.regexp_substr(reply, F.lit(r"(?s)\{.*\}")))


def with_parsed_reply(df, reply: str = "reply"):
    """Add parsed, recovered, narrative_inconsistent, initial_notes, model_action
    and reject_reason columns for the reply text in column ``reply``."""
    r = F.col(reply)
    staged = df.withColumns({"_direct": direct_json(r)}).withColumns(
        {
            "_value": F.when(F.col("_direct").isNotNull(), F.col("_direct")).otherwise(recovered_json(r)),
        }
    )
    v = F.col("_value")
    flag_raw = F.try_variant_get(v, f"$.{FLAG_KEY}", "variant")
    flag_present = flag_raw.isNotNull() & ~F.is_variant_null(flag_raw)
    flag_cast = F.try_variant_get(v, f"$.{FLAG_KEY}", "boolean")
    notes = F.try_variant_get(v, f"$.{NOTES_KEY}", "string")
    action = F.try_variant_get(v, f"$.{ACTION_KEY}", "string")
    out = staged.withColumns(
        {
            "parsed": v.isNotNull(),
            "recovered": F.col("_direct").isNull() & v.isNotNull(),
            "_flag_bad": flag_present & flag_cast.isNull(),
            "_flag": F.coalesce(flag_cast, F.lit(False)),
            "initial_notes": notes,
            "model_action": action,
        }
    )
    reason = (
        F.when(~F.col("parsed"), F.lit(UNPARSED))
        .when(F.col("_flag_bad"), F.lit(FLAG_NOT_BOOLEAN))
        .when(F.length("initial_notes") > NOTES_MAX, F.lit(NOTES_TOO_LONG))
        .when(F.length("model_action") > ACTION_MAX, F.lit(ACTION_TOO_LONG))
    )
    out = out.withColumn("reject_reason", reason).withColumn(
        "narrative_inconsistent",
        F.when(F.col("reject_reason").isNull(), F.col("_flag")),
    )
    return out.drop("_direct", "_value", "_flag_bad", "_flag")
