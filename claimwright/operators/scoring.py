"""Rule evaluation, rules-only scoring and the reports built on them.

All of these are narrow projections or single-pass aggregations over the
claims table: no join, one shuffle at most, and every aggregation combines
partially on the map side so that a hot policy or tier costs no more than any
other group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwright import rules as R
from claimwright.functions import documents as D
from claimwright.functions import scoring as S
from claimwright.functions.ranking import small_rank

STRUCTURED_CODES = [code for code, _, _ in R.STRUCTURED_RULES]


def rule_flags(claims: DataFrame) -> DataFrame:
    """Rules r1-r5 per claims row and the exact partial score (0.00 to 0.85)."""
    flagged = S.with_rule_flags(claims)
    return flagged.select("claim_id", *STRUCTURED_CODES, S.partial_score().alias("partial_score"))


def with_rules_only_score(claims: DataFrame) -> DataFrame:
    """Add fraud_score (decimal), triage_category and routed status, rule 6 not fired."""
    flagged = S.with_rule_flags(claims).withColumn("_score", S.partial_score())
    tier = S.triage_tier(F.col("_score"), F.col("total_claim_amount_usd"))
    return flagged.withColumn("triage_category", tier).withColumn(
        "routed_status", S.routed_status(F.col("triage_category"))
    )


def rules_only_score(claims: DataFrame) -> DataFrame:
    """Score and triage every claims row from the five structured rules alone."""
    scored = with_rules_only_score(claims)
    return scored.select(
        "claim_id",
        F.col("_score").cast("double").alias("fraud_score"),
        "triage_category",
        F.col("routed_status").alias("processing_status"),
    )


def _tier_summary(rows: DataFrame, score_cents: Column, amount: Column) -> DataFrame:
    """claim_count, exact half-up mean score, amount range per tier, ranked."""
    agg = rows.groupBy("triage_category").agg(
        F.count(F.lit(1)).alias("claim_count"),
        F.sum(score_cents).alias("_cents"),
        F.min(amount).alias("min_amount"),
        F.max(amount).alias("max_amount"),
    )
    agg = agg.withColumn("avg_fraud_score", S.mean_cents_half_up(F.col("_cents"), F.col("claim_count")))
    # At most one row per tier, so a single-partition window is bounded.
    ranked = small_rank(agg, [F.col("avg_fraud_score").desc(), F.col("triage_category").asc()])
    return ranked.select(
        "triage_category", "claim_count", "avg_fraud_score", "min_amount", "max_amount", "rank"
    )


def triage_summary(claims: DataFrame) -> DataFrame:
    """Claims per rules-only tier with mean score and amount range."""
    scored = with_rules_only_score(claims)
    return _tier_summary(scored, S.score_cents(F.col("_score")), F.col("total_claim_amount_usd"))


def score_histogram(claims: DataFrame) -> DataFrame:
    """Rows per (rules-only score, tier)."""
    scored = with_rules_only_score(claims)
    return scored.groupBy(F.col("_score").cast("double").alias("fraud_score"), "triage_category").agg(
        F.count(F.lit(1)).alias("claims")
    )


def tier_fraud_crosstab(claims: DataFrame) -> DataFrame:
    """Rules-only tier against the investigators' fraud label, with the tier share."""
    scored = with_rules_only_score(claims)
    counts = scored.groupBy("triage_category", "fraud_reported").agg(F.count(F.lit(1)).alias("claims"))
    tier_totals = counts.groupBy("triage_category").agg(F.sum("claims").alias("_tier_rows"))
    # One row per tier on the right: bounded, so the join is broadcast.
    joined = counts.join(F.broadcast(tier_totals), "triage_category")
    return joined.select(
        "triage_category", "fraud_reported", "claims",
        (F.col("claims") / F.col("_tier_rows")).alias("share"),
    )


def document_check(claims: DataFrame) -> DataFrame:
    """Rendered document list and missing checklist documents per claims row."""
    missing = D.missing_documents(F.col("submitted_docs"))
    return claims.select(
        "claim_id",
        D.docs_list(F.col("submitted_docs")).alias("docs_list"),
        missing.alias("missing_documents"),
        F.size(missing).cast("int").alias("missing_count"),
    )


def with_recommended_action(scored: DataFrame, tier_col: str = "triage_category",
                            out: str = "recommended_action") -> DataFrame:
    docs = F.col("submitted_docs")
    return scored.withColumn(
        out, D.recommended_action(F.col(tier_col), D.docs_list(docs), D.missing_documents(docs))
    )


def recommended_action(claims: DataFrame) -> DataFrame:
    """The tier's action template filled with submitted and missing documents."""
    scored = with_recommended_action(with_rules_only_score(claims))
    return scored.select("claim_id", "triage_category", "recommended_action")


def missing_documents_by_tier(claims: DataFrame) -> DataFrame:
    """Per rules-only tier and checklist document: rows lacking it, and the share.

    One pass with one counter per checklist document, unpivoted afterwards, so
    claims rows are never exploded before the shuffle.
    """
    scored = with_rules_only_score(claims).withColumn(
        "_missing", D.missing_documents(F.col("submitted_docs"))
    )
    counters = [
        F.count_if(F.array_contains(F.col("_missing"), F.lit(doc))).alias(f"_m{i}")
        for i, doc in enumerate(R.DOCUMENT_CHECKLIST)
    ]
    wide = scored.groupBy("triage_category").agg(F.count(F.lit(1)).alias("tier_claims"), *counters)
    pairs = ", ".join(f"'{doc}', _m{i}" for i, doc in enumerate(R.DOCUMENT_CHECKLIST))
    long = wide.selectExpr(
        "triage_category", "tier_claims",
        f"stack({len(R.DOCUMENT_CHECKLIST)}, {pairs}) as (document, missing)",
    )
    return long.select(
        "triage_category", "document", F.col("missing").cast("bigint").alias("missing"),
        "tier_claims", (F.col("missing") / F.col("tier_claims")).alias("share"),
    )


def rule_fraud_lift(claims: DataFrame) -> DataFrame:
    """Fraud rate when each structured rule fires versus when it does not."""
    labelled = S.with_rule_flags(claims.where(F.col("fraud_reported").isin("Y", "N")))
    is_fraud = F.col("fraud_reported") == "Y"
    aggs = []
    for code in STRUCTURED_CODES:
        fired = F.col(code)
        aggs += [
            F.count_if(fired).alias(f"{code}_fired"),
            F.count_if(fired & is_fraud).alias(f"{code}_fired_fraud"),
            F.count_if(~fired).alias(f"{code}_not_fired"),
            F.count_if(~fired & is_fraud).alias(f"{code}_not_fired_fraud"),
        ]
    wide = labelled.agg(*aggs)
    pairs = ", ".join(
        f"'{c}', {c}_fired, {c}_fired_fraud, {c}_not_fired, {c}_not_fired_fraud" for c in STRUCTURED_CODES
    )
    long = wide.selectExpr(
        f"stack({len(STRUCTURED_CODES)}, {pairs}) as (rule, fired, fired_fraud, not_fired, not_fired_fraud)"
    )
    rate_fired = F.when(F.col("fired") > 0, F.col("fired_fraud") / F.col("fired"))
    rate_not = F.when(F.col("not_fired") > 0, F.col("not_fired_fraud") / F.col("not_fired"))
    return long.select(
        "rule", "fired", "fired_fraud", "not_fired", "not_fired_fraud",
        rate_fired.alias("fraud_rate_fired"), rate_not.alias("fraud_rate_not_fired"),
    ).withColumn(
        "lift",
        F.when(F.col("fraud_rate_not_fired") != 0, F.col("fraud_rate_fired") / F.col("fraud_rate_not_fired")),
    )


def structured_rule_counts(claims: DataFrame) -> DataFrame:
    """Per structured rule: label, weight, rows evaluated and rows where it fires."""
    flagged = S.with_rule_flags(claims)
    wide = flagged.agg(F.count(F.lit(1)).alias("_n"), *[F.count_if(F.col(c)).alias(c) for c in STRUCTURED_CODES])
    pairs = ", ".join(
        f"'{code}', '{label}', CAST({weight} AS DECIMAL(3,2)), {code}"
        for code, label, weight in R.STRUCTURED_RULES
    )
    return wide.selectExpr(
        "_n AS evaluated", f"stack({len(STRUCTURED_CODES)}, {pairs}) AS (rule, label, weight, fired)"
    ).select("rule", "label", "weight", "evaluated", "fired")
