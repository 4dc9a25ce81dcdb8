"""Data-quality and concentration profiles of the claims table.

These answer capacity and hygiene questions over very large claim volumes:
repeated claim ids, claims per policy, distinct claimants and amount quantiles.
Approximate answers use Spark's sketch aggregates (HyperLogLog++ and the
Greenwald-Khanna quantile summary), which merge partial states map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwright.functions.ranking import small_rank
from claimwright.operators.scoring import with_rules_only_score
from claimwright.schema import CLAIM_INPUT_COLUMNS


def duplicate_claim_ids(claims: DataFrame) -> DataFrame:
    """Claim ids on two or more rows, telling verbatim repeats from conflicts.

    Ids are counted on the id column alone; only rows of repeated ids (and NULL
    ids) are then compared whole, so the wide rows of the vast majority of
    claims never move.
    """
    repeated = claims.groupBy("claim_id").agg(F.count(F.lit(1)).alias("_n")).where(
        F.col("claim_id").isNotNull() & (F.col("_n") >= 2)
    ).select("claim_id")
    dup_rows = claims.join(repeated, "claim_id", "left_semi")
    null_rows = claims.where(F.col("claim_id").isNull())
    rows = dup_rows.unionByName(null_rows).select(*CLAIM_INPUT_COLUMNS)
    whole = rows.groupBy(*CLAIM_INPUT_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    per_id = whole.groupBy("claim_id").agg(
        F.sum("_copies").cast("bigint").alias("row_count"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
    )
    return per_id.select(
        "claim_id", "row_count", "distinct_rows",
        F.when(F.col("claim_id").isNotNull(), F.col("distinct_rows") > 1).alias("conflicting"),
    )


def policy_claim_totals(claims: DataFrame) -> DataFrame:
    """Per policy: rows, distinct claims, value, fraud labels, incident date range."""
    return claims.groupBy("policy_number").agg(
        F.count(F.lit(1)).cast("bigint").alias("claim_rows"),
        F.count_distinct("claim_id").cast("bigint").alias("distinct_claims"),
        F.sum("total_claim_amount_usd").alias("total_claim_amount_usd"),
        F.count_if(F.col("fraud_reported") == "Y").cast("bigint").alias("fraud_rows"),
        F.min("incident_date").alias("first_incident"),
        F.max("incident_date").alias("last_incident"),
    )


def approx_amount_quantiles_by_tier(claims: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of amounts per rules-only tier.

    ``percentile_approx`` returns amounts of the data whose rank error is at
    most rows / accuracy.
    """
    scored = with_rules_only_score(claims.where(F.col("total_claim_amount_usd").isNotNull()))
    q = F.percentile_approx("total_claim_amount_usd", [0.5, 0.9, 0.99], accuracy)
    agg = scored.groupBy("triage_category").agg(F.count(F.lit(1)).cast("bigint").alias("rows"), q.alias("_q"))
    return agg.select(
        "triage_category", "rows",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
    )


def approx_distinct_claimants_by_state(claims: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and the estimated distinct claimant names per policy state."""
    return claims.groupBy("policy_state").agg(
        F.count(F.lit(1)).cast("bigint").alias("claim_rows"),
        F.approx_count_distinct("claimant_name", rsd).cast("bigint").alias("distinct_claimants"),
    )


def top_policies(claims: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` policies with the most claims rows, with their counts.

    Counting is a grouped aggregation that combines map-side, so even the hot
    fleet policy costs one counter per task; the counts are exact, which meets
    any heavy-hitter error bound.  Selecting the top k is a distributed top-k.
    """
    counts = claims.where(F.col("policy_number").isNotNull()).groupBy("policy_number").agg(
        F.count(F.lit(1)).cast("bigint").alias("approx_claims")
    )
    order = [F.col("approx_claims").desc(), F.col("policy_number").asc()]
    top = counts.orderBy(*order).limit(k)
    # At most k rows after the top-k, so the numbering window is bounded.
    return small_rank(top, order).select("policy_number", "approx_claims", "rank")
