"""Reading and checking the decision path logged with every score.

The decision path is JSON text: normally an object ``{fraud_score,
triage_category, rules_fired: [{rule, weight, fired}] x6, model_used,
prompt_version}``; older rows may hold a bare list whose entries use ``rule`` or
``rule_name``, ``weight`` or ``score`` and ``fired`` or ``triggered``.  A text that isn't exactly
one JSON value, or has an object that repeats a key, is invalid.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwright.functions.filters import where_once
from claimwright.functions.json import only_value, parsed_alone

_ENTRY_COUNT = 6


def _with_path(score_log: DataFrame) -> DataFrame:
    """``score_log`` with the parsed decision path in ``_v``: NULL unless the whole text is one JSON value.

    The steps are columns of their own, so that each path is parsed once.
    """
    return score_log.withColumn("_parsed", parsed_alone(F.col("ai_decision_path"))).withColumn("_v", only_value(F.col("_parsed")))


def _is_array(v: Column) -> Column:
    return F.schema_of_variant(v).startswith("ARRAY")


def _entries(v: Column) -> Column:
    """Rule entries: ``rules_fired`` of an object, or the elements of a list."""
    return F.when(_is_array(v), F.try_variant_get(v, "$", "array<variant>")).otherwise(
        F.try_variant_get(v, "$.rules_fired", "array<variant>")
    )


def _entry_rule(e: Column) -> Column:
    return F.coalesce(
        F.try_variant_get(e, "$.rule", "string"), F.try_variant_get(e, "$.rule_name", "string"), F.lit("Unknown")
    )


def _entry_weight(e: Column) -> Column:
    return F.coalesce(F.try_variant_get(e, "$.weight", "double"), F.try_variant_get(e, "$.score", "double"))


def _entry_fired(e: Column) -> Column:
    return F.coalesce(
        F.try_variant_get(e, "$.fired", "boolean"), F.try_variant_get(e, "$.triggered", "boolean"), F.lit(False)
    )


def explain_rules(score_log: DataFrame) -> DataFrame:
    """One row per rule entry of each readable decision path."""
    v = F.col("_v")
    staged = _with_path(score_log).select(
        "batch_id", "claim_id",
        _entries(v).alias("_entries"),
        F.when(~_is_array(v), F.try_variant_get(v, "$.fraud_score", "double")).alias("path_fraud_score"),
        F.when(~_is_array(v), F.try_variant_get(v, "$.triage_category", "string")).alias("path_triage_category"),
    )
    exploded = staged.select(
        "batch_id", "claim_id", "path_fraud_score", "path_triage_category",
        F.posexplode("_entries").alias("_pos", "_e"),
    )
    e = F.col("_e")
    return exploded.select(
        "batch_id", "claim_id", (F.col("_pos") + 1).cast("int").alias("position"),
        _entry_rule(e).alias("rule"), _entry_weight(e).alias("weight"), _entry_fired(e).alias("fired"),
        "path_fraud_score", "path_triage_category",
    )


def _two_decimals(x: Column) -> Column:
    return F.round(x.cast("decimal(20,8)"), 2)


def audit_path_consistency(score_log: DataFrame) -> DataFrame:
    """Score-log rows whose decision path is missing, unreadable, legacy or disagrees."""
    staged = _with_path(score_log).select(
        "batch_id", "claim_id", "ai_fraud_score", "ai_triage_category", F.col("ai_decision_path").alias("_path"), "_v",
    ).withColumn("_entries", _entries(F.col("_v")))
    vv = F.col("_v")
    entries = F.col("_entries")
    # The weight sum is checked only for paths with exactly six entries, so it
    # reads the six positions directly and stays inside generated code.
    fired_sum = None
    for i in range(_ENTRY_COUNT):
        e = F.try_variant_get(vv, f"$.rules_fired[{i}]", "variant")
        term = F.when(_entry_fired(e), F.coalesce(_entry_weight(e), F.lit(0.0))).otherwise(F.lit(0.0))
        term = term.cast("decimal(20,8)")
        fired_sum = term if fired_sum is None else fired_sum + term
    stored = _two_decimals(F.col("ai_fraud_score"))
    path_score = _two_decimals(F.try_variant_get(vv, "$.fraud_score", "double"))
    path_tier = F.try_variant_get(vv, "$.triage_category", "string")
    issue = (
        F.when(F.col("_path").isNull(), F.lit("missing"))
        .when(vv.isNull(), F.lit("invalid"))
        .when(_is_array(vv), F.lit("legacy_list"))
        .when(entries.isNull() | (F.size(entries) != _ENTRY_COUNT), F.lit("entry_count"))
        .when(~path_score.eqNullSafe(stored), F.lit("score_mismatch"))
        .when(~F.round(fired_sum, 2).eqNullSafe(stored), F.lit("weight_sum_mismatch"))
        .when(~path_tier.eqNullSafe(F.col("ai_triage_category")), F.lit("tier_mismatch"))
    )
    issues = staged.select("batch_id", "claim_id", issue.alias("issue"))
    return where_once(issues, F.col("issue").isNotNull())
