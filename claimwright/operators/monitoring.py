"""Monitoring reports over scoring results and submitted documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwright import rules as R
from claimwright.functions import documents as D
from claimwright.functions import scoring as S
from claimwright.operators.scoring import with_rules_only_score

_TIER_SHARES = [(R.CRITICAL, "critical_share"), (R.HIGH, "high_share"), (R.MEDIUM, "medium_share"),
                (R.LOW, "low_share")]


def scoring_drift_by_prompt_version(score_log: DataFrame) -> DataFrame:
    """Per prompt version and month of scoring: rows, mean score and tier shares.

    Watches how a new prompt shifts triage: every logged score counts, so a
    re-scored claim appears under each version it was scored with.
    """
    rows = score_log.select(
        "ai_prompt_version", F.trunc(F.to_date("ai_processed_at"), "month").alias("scored_month"),
        "ai_fraud_score", "ai_triage_category",
    )
    agg = rows.groupBy("ai_prompt_version", "scored_month").agg(
        F.count(F.lit(1)).cast("bigint").alias("scores"),
        S.mean_half_up(F.col("ai_fraud_score"), 2).alias("avg_fraud_score"),
        *[F.count_if(F.col("ai_triage_category") == tier).alias(f"_{name}") for tier, name in _TIER_SHARES],
    )
    return agg.select(
        "ai_prompt_version", "scored_month", "scores", "avg_fraud_score",
        *[(F.col(f"_{name}") / F.col("scores")).alias(name) for _, name in _TIER_SHARES],
    )


def document_completeness_trend(claims: DataFrame) -> DataFrame:
    """Per incident month and rules-only tier: claims, complete-document share, mean missing."""
    scored = with_rules_only_score(claims).withColumn(
        "_missing", F.size(D.missing_documents(F.col("submitted_docs")))
    )
    agg = scored.groupBy(F.trunc("incident_date", "month").alias("incident_month"), "triage_category").agg(
        F.count(F.lit(1)).cast("bigint").alias("claims"),
        F.count_if(F.col("_missing") == 0).cast("bigint").alias("complete"),
        F.avg("_missing").alias("avg_missing_documents"),
    )
    return agg.withColumn("complete_share", F.col("complete") / F.col("claims"))


def inference_usage_by_day(parsed: DataFrame, usage: DataFrame) -> DataFrame:
    """Per day, model and prompt version: tokens, waste on unusable replies and throughput.

    ``parsed`` has one row per attempt with its reject reason.  All figures but
    the number of attempts are over metered attempts; an unknown figure counts
    as 0.
    """
    metered = usage.where(F.col("attempt_id").isNotNull()).dropDuplicates(["attempt_id"]).withColumn("_metered", F.lit(True))
    tokens = F.coalesce("prompt_tokens", F.lit(0)).cast("bigint") + F.coalesce("reply_tokens", F.lit(0))
    usable = F.col("_metered") & F.col("reject_reason").isNull()

    def total(value: Column) -> Column:
        return F.coalesce(F.sum(value), F.lit(0)).cast("bigint")

    agg = parsed.join(metered, "attempt_id", "left").groupBy(
        F.to_date("requested_at").alias("request_day"), "model", "prompt_version"
    ).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if("_metered").alias("metered"),
        F.count_if(usable).alias("usable"),
        total(F.col("prompt_tokens")).alias("prompt_tokens"),
        total(F.col("reply_tokens")).alias("reply_tokens"),
        total(F.when(F.col("reject_reason").isNotNull(), tokens)).alias("wasted_tokens"),
        (total(F.col("latency_ms")) / 1000).alias("busy_seconds"),
    )
    return agg.select(
        "*",
        ((F.col("prompt_tokens") + F.col("reply_tokens")) / F.nullif("usable", F.lit(0))).alias("tokens_per_usable"),
        (F.col("usable") * 3600 / F.nullif("busy_seconds", F.lit(0.0))).alias("usable_per_hour"),
    )
