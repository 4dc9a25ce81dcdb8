"""Who is behind the claims and what happened to them: histories, networks, audit trail.

A claimant is a person's stable identifier, linked to claim ids; names on the
claims are as typed by whoever filed and play no part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimwright import rules as R
from claimwright.functions.components import components
from claimwright.functions.ranking import number_within
from claimwright.operators.learning import single_rows
from claimwright.operators.scores import current_scores
from claimwright.sources.storage import stored

_TIER_COUNTS = [(R.CRITICAL, "critical"), (R.HIGH, "high"), (R.MEDIUM, "medium"), (R.LOW, "low")]
_FRAUD = "coalesce(fraud_reported = 'Y', false)"


def _identified(claims: DataFrame, links: DataFrame) -> DataFrame:
    """Claims rows whose claim id has a known claimant."""
    known = links.where("claim_id IS NOT NULL AND claimant_id IS NOT NULL").select("claim_id", "claimant_id").distinct()
    return claims.join(known, "claim_id")


def claim_history_by_claimant(claims: DataFrame, links: DataFrame, score_log: DataFrame) -> DataFrame:
    """Claims, policies, fraud labels, value and current tiers per claimant.

    Rows are first folded to one per claimant and claim, and to one per claimant
    and policy, so no claimant's rows are ever gathered.
    """
    rows = stored(
        _identified(claims.where("claim_id IS NOT NULL").dropDuplicates(), links).select(
            "claimant_id", "claim_id", "policy_number", "incident_date", "total_claim_amount_usd", F.expr(_FRAUD).alias("fraud")),
        "claimant-rows")
    per_claim = rows.groupBy("claimant_id", "claim_id").agg(
        F.max("fraud").alias("fraud"), F.sum("total_claim_amount_usd").alias("amount"),
        F.min("incident_date").alias("first"), F.max("incident_date").alias("last"))
    tiers = current_scores(score_log, ["batch_id", "ai_processed_at", "ai_triage_category"]).select(
        "claim_id", F.col("ai_triage_category").alias("tier"), F.lit(True).alias("scored"))
    history = per_claim.join(tiers, "claim_id", "left").groupBy("claimant_id").agg(
        F.count(F.lit(1)).alias("claims"), F.count_if("fraud").alias("fraud_claims"),
        F.sum("amount").alias("total_claim_amount_usd"),
        F.min("first").alias("first_incident"), F.max("last").alias("last_incident"),
        *[F.count_if(F.col("tier") == tier).alias(name) for tier, name in _TIER_COUNTS],
        F.count_if(F.col("scored").isNull()).alias("unscored"))
    policies = rows.where("policy_number IS NOT NULL").select("claimant_id", "policy_number").distinct().groupBy(
        "claimant_id").agg(F.count(F.lit(1)).alias("policies"))
    return history.join(policies, "claimant_id", "left").select(
        "claimant_id", "claims", F.coalesce("policies", F.lit(0)).cast("bigint").alias("policies"), "fraud_claims",
        "total_claim_amount_usd", "first_incident", "last_incident", *[name for _, name in _TIER_COUNTS], "unscored")


def claimant_networks(claims: DataFrame, links: DataFrame) -> DataFrame:
    """Groups of claimants connected through shared policies, with their totals.

    Each policy links its claimants to the smallest of them, so a fleet policy
    with very many claimants gives one link for each and not one per pair.
    Every policy and every claim is counted at one of its claimants, and the
    counts are then added up per network.
    """
    rows = stored(
        _identified(claims.where("policy_number IS NOT NULL"), links).select(
            "claimant_id", "policy_number", "claim_id", F.expr(_FRAUD).alias("fraud")).distinct(), "network-rows")
    hubs = rows.groupBy("policy_number").agg(F.min("claimant_id").alias("hub"))
    edges = rows.select("policy_number", "claimant_id").distinct().join(hubs, "policy_number").select(
        F.col("claimant_id").alias("a"), F.col("hub").alias("b"))
    per_claim = rows.groupBy("claim_id").agg(F.min("claimant_id").alias("id"), F.max("fraud").alias("fraud"))
    none = F.lit(0)
    counted = (
        rows.select(F.col("claimant_id").alias("id")).distinct()
        .select("id", F.lit(1).alias("claimants"), none.alias("policies"), none.alias("claims"), none.alias("fraud_claims"))
        .unionByName(hubs.select(F.col("hub").alias("id"), none.alias("claimants"), F.lit(1).alias("policies"),
                                 none.alias("claims"), none.alias("fraud_claims")))
        .unionByName(per_claim.select("id", none.alias("claimants"), none.alias("policies"), F.lit(1).alias("claims"),
                                      F.col("fraud").cast("int").alias("fraud_claims")))
    )
    totals = ["claimants", "policies", "claims", "fraud_claims"]
    per_claimant = counted.groupBy("id").agg(*[F.sum(c).alias(c) for c in totals])
    return per_claimant.join(components(edges), "id", "left").groupBy(
        F.coalesce("component", "id").alias("network_id")).agg(*[F.sum(c).alias(c) for c in totals])


def claim_audit_trail(accepted: DataFrame, score_log: DataFrame, reviewed: DataFrame) -> DataFrame:
    """Every landing, scoring and valid decision of each claim, numbered in time order.

    Events at the same time go landed, scored, decided, then by file and line,
    batch or decision.
    """
    nothing = F.lit(None).cast("string")
    landed = accepted.where("claim_id IS NOT NULL").select(
        "claim_id", F.lit("landed").alias("event"), F.col("landed_at").alias("at"),
        F.concat_ws(":", "upload_file", "line_number").alias("reference"),
        nothing.alias("actor"), nothing.alias("outcome"), nothing.alias("detail"),
        F.lit(0).alias("_kind"), F.col("upload_file").alias("_file"), F.col("line_number").cast("bigint").alias("_number"))
    scored = score_log.select(
        "claim_id", F.lit("scored").alias("event"), F.col("ai_processed_at").alias("at"),
        F.col("batch_id").cast("string").alias("reference"), F.col("ai_model_used").alias("actor"),
        F.col("ai_triage_category").alias("outcome"), F.col("ai_prompt_version").alias("detail"),
        F.lit(1).alias("_kind"), nothing.alias("_file"), F.col("batch_id").alias("_number"))
    decided = reviewed.where("reject_reason IS NULL").select(
        "claim_id", F.lit("decided").alias("event"), F.col("submitted_at").alias("at"),
        F.col("decision_id").cast("string").alias("reference"), F.col("adjuster_id").alias("actor"),
        F.col("decision").alias("outcome"), F.col("resolved_override_reason").alias("detail"),
        F.lit(2).alias("_kind"), nothing.alias("_file"), F.col("decision_id").alias("_number"))
    events = landed.unionByName(scored).unionByName(decided)
    numbered = number_within(events, "claim_id", ["at", "_kind", "_file", "_number"], "seq")
    return numbered.select("claim_id", "seq", "event", "at", "reference", "actor", "outcome", "detail")


# Days before an incident in which other claims count as recent.
RECENT_DAYS = 365


def _recent(rows: DataFrame, key: str, sums: dict[str, Column]) -> DataFrame:
    """Per ``key`` and day with an incident: the ``sums`` over its rows of the days before, and the last such day.

    Rows are added up by day first, so a window holds one row per day and not
    all claims of a fleet policy.
    """
    by_day = rows.where(F.col(key).isNotNull()).groupBy(key, "day").agg(*[F.sum(value).alias(name) for name, value in sums.items()])
    before = Window.partitionBy(key).orderBy("day")
    return by_day.select(
        key, "day", *[F.coalesce(F.sum(name).over(before.rangeBetween(-RECENT_DAYS, -1)), F.lit(0)).alias(f"recent_{name}") for name in sums],
        F.lag("day").over(before).alias("last_day"))


def _recent_policies(rows: DataFrame) -> DataFrame:
    """Per claimant and day with an incident: how many policies had a claim on the days before.

    A claim counts its policy from the next day on, until it is too long ago or
    the policy has another claim that takes over.  Adding up these beginnings
    and ends by day gives the number on any day.
    """
    held = rows.where("claimant_id IS NOT NULL AND policy_number IS NOT NULL").select("claimant_id", "policy_number", "day").distinct()
    again = F.lead("day").over(Window.partitionBy("claimant_id", "policy_number").orderBy("day"))
    spans = held.select("claimant_id", (F.col("day") + 1).alias("begin"), (F.least(F.col("day") + RECENT_DAYS, again) + 1).alias("end"))
    steps = spans.select("claimant_id", F.inline(F.array(
        F.struct(F.col("begin").alias("day"), F.lit(1).alias("step")), F.struct(F.col("end").alias("day"), F.lit(-1).alias("step")))))
    asked = rows.where("claimant_id IS NOT NULL").select("claimant_id", "day", F.lit(0).alias("step"), F.lit(True).alias("asked"))
    by_day = steps.unionByName(asked, allowMissingColumns=True).groupBy("claimant_id", "day").agg(F.sum("step").alias("step"), F.max("asked").alias("asked"))
    so_far = Window.partitionBy("claimant_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return by_day.withColumn("claimant_policies", F.sum("step").over(so_far)).where("asked").select("claimant_id", "day", "claimant_policies")


def claim_history_features(claims: DataFrame, links: DataFrame) -> DataFrame:
    """Per claim, what was on record about its policy and claimant on the days before its incident.

    Claims whose rows differ, and those without a date, play no part.  Nothing
    from the same day or later counts, so a model trained on these features
    doesn't look ahead.  Without a policy or claimant its features are NULL.
    """
    known = links.where("claim_id IS NOT NULL AND claimant_id IS NOT NULL").groupBy("claim_id").agg(F.min("claimant_id").alias("claimant_id"))
    single = single_rows(claims).where("incident_date IS NOT NULL")
    rows = stored(single.join(known, "claim_id", "left").select(
        "claim_id", "policy_number", "claimant_id", F.unix_date("incident_date").alias("day"),
        F.coalesce("total_claim_amount_usd", F.lit(0.0)).alias("amount")), "claim-days")
    policy = _recent(rows, "policy_number", {"claims": F.lit(1), "amount": F.col("amount")}).drop("last_day")
    person = _recent(rows, "claimant_id", {"own_claims": F.lit(1)})
    joined = rows.join(policy, ["policy_number", "day"], "left").join(person, ["claimant_id", "day"], "left").join(
        _recent_policies(rows), ["claimant_id", "day"], "left")
    return joined.select(
        "claim_id", F.col("recent_claims").alias("policy_claims"), F.col("recent_amount").cast("double").alias("policy_amount_usd"),
        F.col("recent_own_claims").alias("claimant_claims"), F.col("claimant_policies").cast("bigint").alias("claimant_policies"),
        (F.col("day") - F.col("last_day")).cast("int").alias("days_since_last"))
