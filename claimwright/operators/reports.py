"""The named claims reports: dashboard, high-value pending, fraud risk, tiers.

Each report is a scan, a filter or a grouped aggregation and a rank.  Row
listings and groups of free-text categories are ranked with the distributed
:func:`with_global_rank`; reports with one row per triage tier, a fixed set,
are ranked over that small aggregated result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwright import rules as R
from claimwright.functions import scoring as S
from claimwright.functions.ranking import cut_points, small_rank, with_global_rank, with_lazy_rank
from claimwright.operators.scores import current_scores


def dashboard_groups(claims: DataFrame) -> DataFrame:
    """By incident type and severity: count, value, average, fraud share, pending."""
    agg = claims.groupBy("incident_type", "incident_severity").agg(
        F.count(F.lit(1)).alias("total_claims"),
        F.sum("total_claim_amount_usd").alias("total_value_usd"),
        F.avg("total_claim_amount_usd").alias("avg_value_usd"),
        F.count_if(F.col("fraud_reported") == "Y").alias("fraud_count"),
        F.count_if(F.col("processing_status") == R.PENDING).alias("pending_count"),
    )
    # fraud_pct = fraud_count * 100 / total_claims, half up to 1 decimal, in
    # integer arithmetic: floor((2000 * f + n) / (2n)) tenths.
    tenths = F.floor((F.col("fraud_count") * 2000 + F.col("total_claims")) / (F.col("total_claims") * 2))
    agg = agg.withColumn("fraud_pct", (tenths.cast("decimal(20,0)") / 10).cast("double"))
    return agg.select(
        "incident_type", "incident_severity", F.col("total_claims").cast("bigint"),
        "total_value_usd", "avg_value_usd", F.col("fraud_count").cast("bigint"), "fraud_pct",
        F.col("pending_count").cast("bigint"),
    )


def claims_dashboard(claims: DataFrame) -> DataFrame:
    """The groups of the dashboard, ranked by value.

    Groups of free-text categories are not bounded in number, so the rank over
    them is distributed too.
    """
    return with_global_rank(dashboard_groups(claims), [F.col("total_value_usd").desc_nulls_last()], ["total_value_usd"])


def largest_first() -> Column:
    """Largest amount first, unknown amounts and ids last, as one ascending sort key."""
    amount, claim = F.col("total_claim_amount_usd"), F.col("claim_id")
    return F.struct(amount.isNull().alias("no_amount"), (-amount).alias("minus_amount"), claim.isNull().alias("no_id"), claim.alias("id"))


def ranked_by_amount(rows: DataFrame) -> DataFrame:
    """Add the rank by falling amount, ties by claim id."""
    order = [F.col("total_claim_amount_usd").desc_nulls_last(), F.col("claim_id").asc_nulls_last()]
    return with_global_rank(rows, order, ["total_claim_amount_usd", "claim_id"])


def pending_above(claims: DataFrame, as_of: dt.date, min_amount: float) -> DataFrame:
    """Pending claims above ``min_amount``, with days since the incident."""
    return claims.where(
        (F.col("processing_status") == R.PENDING) & (F.col("total_claim_amount_usd") > F.lit(min_amount))
    ).select(
        "claim_id", "claimant_name", "incident_type", "incident_severity", "total_claim_amount_usd",
        "incident_state", "incident_city", "fraud_reported",
        F.datediff(F.lit(as_of), F.col("incident_date")).cast("int").alias("days_since_incident"),
    )


def high_value_pending(claims: DataFrame, as_of: dt.date = dt.date(2024, 2, 1), min_amount: float = 50000) -> DataFrame:
    """Pending claims above ``min_amount``, largest first, with days since the incident."""
    return ranked_by_amount(pending_above(claims, as_of, min_amount))


def labelled_fraud(claims: DataFrame) -> DataFrame:
    """Claims labelled as fraud, with the facts the rules read."""
    return claims.where(F.col("fraud_reported") == "Y").select(
        "claim_id", "claimant_name", "incident_type", "total_claim_amount_usd", "incident_state",
        "months_as_customer", "witnesses", "police_report_available", "bodily_injuries",
    )


def fraud_risk(claims: DataFrame) -> DataFrame:
    """Claims labelled as fraud, largest amount first, with the facts the rules read."""
    return ranked_by_amount(labelled_fraud(claims))


def tier_distribution(rows: DataFrame) -> DataFrame:
    """Per ai_triage_category: rows, half-up mean score, amount range, ranked."""
    agg = rows.groupBy(F.col("ai_triage_category").alias("triage_category")).agg(
        F.count(F.lit(1)).alias("claim_count"),
        S.mean_half_up(F.col("ai_fraud_score"), 2).alias("avg_fraud_score"),
        F.min("total_claim_amount_usd").alias("min_amount"),
        F.max("total_claim_amount_usd").alias("max_amount"),
    )
    ranked = small_rank(agg, [F.col("avg_fraud_score").desc(), F.col("triage_category").asc()])
    return ranked.select("triage_category", "claim_count", "avg_fraud_score", "min_amount", "max_amount", "rank")


def triage_distribution(claims: DataFrame, score_log: DataFrame) -> DataFrame:
    """How claims with a current score spread over its tiers."""
    scores = current_scores(score_log, ["batch_id", "ai_fraud_score", "ai_triage_category", "ai_processed_at"])
    rows = claims.select("claim_id", "total_claim_amount_usd").join(
        scores.select("claim_id", "ai_fraud_score", "ai_triage_category"), "claim_id"
    )
    return tier_distribution(rows)


VIEW_NAMES = ("claims_dashboard_v", "high_value_pending_v", "fraud_risk_v")


def register_views(spark: SparkSession, current_claims: DataFrame,
                   as_of: dt.date = dt.date(2024, 2, 1), min_amount: float = 50000) -> list[str]:
    """Register the three report views over ``current_claims`` in the session catalog.

    The views are lazy: they read the current claims each time they are
    queried.  Each listing is ranked in ranges of amounts, whose borders are
    chosen here from a sample.  The dashboard's groups are few enough to be
    ranked as they are.
    """
    groups = dashboard_groups(current_claims)
    by_value = F.struct(F.col("total_value_usd").isNull().alias("no_value"), (-F.col("total_value_usd")).alias("minus_value"))
    views = [
        with_lazy_rank(groups, by_value, []),
        *[with_lazy_rank(rows, largest_first(), cut_points(rows, largest_first()))
          for rows in (pending_above(current_claims, as_of, min_amount), labelled_fraud(current_claims))],
    ]
    for name, view in zip(VIEW_NAMES, views):
        view.createOrReplaceTempView(name)
    return list(VIEW_NAMES)


def view_sizes(spark: SparkSession, names: list[str]) -> DataFrame:
    """One row per registered view with the number of rows it returns."""
    parts = [spark.table(n).agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(n).alias("view_name"), "row_count") for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
