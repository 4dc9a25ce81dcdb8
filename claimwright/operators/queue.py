"""The adjusters' review queue and the views the review portal shows over it.

The queue is every current claims row with a score.  Headline counts, filter
choices and filtered views compose lazily on it, so only their small results
ever leave the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimwright import rules as R
from claimwright.functions.ranking import with_global_rank
from claimwright.functions.text import default_if_empty
from claimwright.operators.scores import current_scores, merge_score_results
from claimwright.schema import CLAIM_INPUT_COLUMNS, SCORED_CLAIM_COLUMNS
from claimwright.sources.storage import stored

ALL = "All"

QUEUE_COLUMNS = [
    "claim_id", "claimant_name", "incident_type", "incident_severity", "total_claim_amount_usd",
    "ai_fraud_score", "ai_triage_category", "processing_status",
]


def scored_rows(current: DataFrame) -> DataFrame:
    return current.where(F.col("ai_fraud_score").isNotNull())


def review_queue(current: DataFrame) -> DataFrame:
    """Scored current claims, highest fraud score first, with a tie-sharing rank."""
    rows = scored_rows(current).select(*QUEUE_COLUMNS)
    return with_global_rank(rows, [F.col("ai_fraud_score").desc(), F.col("claim_id").asc()],
                            ["ai_fraud_score", "claim_id"])


def filter_queue(queue: DataFrame, triage: str = ALL, incident_type: str = ALL) -> DataFrame:
    """Queue rows matching an optional tier and an optional incident type."""
    out = queue
    if triage != ALL:
        out = out.where(F.col("ai_triage_category") == triage)
    if incident_type != ALL:
        out = out.where(F.col("incident_type") == incident_type)
    return out


def queue_kpis(queue: DataFrame, triage: str = ALL, incident_type: str = ALL) -> DataFrame:
    """Total, critical, high, awaiting approval, and the rows the filter shows."""
    shown = F.lit(True)
    if triage != ALL:
        shown = shown & (F.col("ai_triage_category") == triage)
    if incident_type != ALL:
        shown = shown & (F.col("incident_type") == incident_type)
    return queue.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("ai_triage_category") == R.CRITICAL).alias("critical"),
        F.count_if(F.col("ai_triage_category") == R.HIGH).alias("high"),
        F.count_if(F.col("processing_status") == R.TIER_STATUS[R.LOW]).alias("pending_approval"),
        F.count_if(F.coalesce(shown, F.lit(False))).alias("showing"),
    ).select(*[F.col(c).cast("bigint") for c in ["total", "critical", "high", "pending_approval", "showing"]])


def filter_options(queue: DataFrame) -> DataFrame:
    """'All' then the sorted distinct tiers and incident types in the queue."""
    values = queue.select(
        F.explode(
            F.array(
                F.struct(F.lit("triage").alias("kind"), F.col("ai_triage_category").alias("value")),
                F.struct(F.lit("incident_type").alias("kind"), F.col("incident_type").alias("value")),
            )
        ).alias("_o")
    ).select("_o.*").where(F.col("value").isNotNull()).distinct()
    # Values are distinct within a kind, so one global rank over (kind, value)
    # minus the rank where the kind starts numbers each list; free-text types
    # are not bounded in number, so the rank is the distributed one.
    ranked = with_global_rank(values, [F.col("kind").asc(), F.col("value").asc()], ["kind", "value"], name="_r")
    starts = ranked.groupBy("kind").agg(F.min("_r").alias("_start"))
    numbered = ranked.join(F.broadcast(starts), "kind").withColumn(
        "position", (F.col("_r") - F.col("_start") + 2).cast("int")
    )
    heads = queue.sparkSession.createDataFrame(
        [("triage", 1, ALL), ("incident_type", 1, ALL)], "kind string, position int, value string"
    )
    return heads.unionByName(numbered.select("kind", "position", "value"))


def lookup_claims(current: DataFrame, ids: DataFrame) -> DataFrame:
    """Every current claims row whose claim_id is in ``ids`` (column claim_id)."""
    wanted = ids.select("claim_id").where(F.col("claim_id").isNotNull()).distinct()
    return current.join(wanted, "claim_id", "left_semi").select(*SCORED_CLAIM_COLUMNS)


def claim_detail(current: DataFrame) -> DataFrame:
    """Review record per scored claim with display formatting and defaults."""
    rows = scored_rows(current)
    amount = F.col("total_claim_amount_usd")
    return rows.select(
        "claim_id", "claimant_name", "incident_type", "collision_type", "incident_severity",
        "incident_date", "incident_state", "incident_city", "auto_make", "auto_model", "auto_year",
        F.when(amount.isNotNull(), F.concat(F.lit("$"), F.format_number(amount, 2))).alias("amount_display"),
        "police_report_available", "witnesses", "bodily_injuries",
        F.col("ai_fraud_score").alias("fraud_score"),
        "ai_triage_category",
        F.coalesce(F.col("ai_initial_notes"), F.lit("")).alias("notes"),
        default_if_empty(F.col("ai_recommended_action"), "N/A").alias("action"),
        default_if_empty(F.col("claim_narrative"), "No narrative available.").alias("narrative"),
        default_if_empty(F.col("police_report_text"), "No police report available.").alias("police_report"),
    )


def decision_summary(current: DataFrame) -> DataFrame:
    """Compact line per scored claim: id, name, two-decimal score, tier, action preview."""
    rows = scored_rows(current)
    score_text = F.regexp_replace(F.format_number(F.col("ai_fraud_score"), 2), ",", "")
    action = F.nullif(F.col("ai_recommended_action"), F.lit(""))
    return rows.select(
        "claim_id", "claimant_name", score_text.alias("score_text"), "ai_triage_category",
        F.coalesce(F.substring(action, 1, 40), F.lit("N/A")).alias("action_preview"),
    )


def latest_processed(claims: DataFrame, score_log: DataFrame, n: int = 10) -> DataFrame:
    """(claim_id, rank) of the ``n`` claims rows whose current score is the most recent.

    Only ids and times are read to choose them.
    """
    times = score_log.groupBy("claim_id").agg(F.max("ai_processed_at").alias("ai_processed_at"))
    order = [F.col("ai_processed_at").desc(), F.col("claim_id").asc()]
    # A distributed top-n; the window then runs over at most n rows.
    top = claims.select("claim_id").join(times.where("ai_processed_at IS NOT NULL"), "claim_id").orderBy(*order).limit(n)
    return top.select("claim_id", F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"))


def recently_processed(claims: DataFrame, score_log: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most recently scored claims rows, with previews and a position.

    The rows are chosen first, and then their notes and audit records are fetched.
    """
    top = F.broadcast(stored(latest_processed(claims, score_log, n), "recently_processed"))
    scores = current_scores(score_log.join(top, "claim_id", "left_semi"))
    return scores.join(top, "claim_id").select(
        "claim_id", "ai_fraud_score", "ai_triage_category", "processing_status", "ai_model_used",
        "ai_prompt_version", "ai_processed_at",
        F.substring("ai_initial_notes", 1, 120).alias("notes_preview"),
        F.substring("ai_recommended_action", 1, 120).alias("action_preview"),
        "ai_decision_path", "rank",
    )


# Per-tier quotas of the review sample and how each tier is ordered.
SAMPLE_QUOTAS = {R.CRITICAL: 10, R.HIGH: 15, R.MEDIUM: 15, R.LOW: 10}


def sample_slots(claims: DataFrame, score_log: DataFrame, quotas: dict[str, int]) -> DataFrame:
    """(claim_id, total_claim_amount_usd, slot): the top claims per tier by the tier's own ordering.

    Critical and Medium by score descending, High by amount descending (NULL
    last), Low by score ascending; ties to the smaller claim id.  Of the texts
    only whether they are NULL is carried along.  The literal bound on the row
    number lets Spark cut each tier to its quota inside every task before the
    shuffle, so at most a quota's worth of rows per tier and task moves,
    however large a tier is.
    """
    ready = F.col("ai_initial_notes").isNotNull() & F.col("ai_recommended_action").isNotNull()
    facts = score_log.select("claim_id", "batch_id", "ai_processed_at", "ai_fraud_score", "ai_triage_category", ready.alias("ready"))
    scores = current_scores(facts, ["ai_fraud_score", "ai_triage_category", "ready"])
    tier = F.col("ai_triage_category")
    cand = claims.select("claim_id", "total_claim_amount_usd").join(
        scores.where(F.col("ready") & F.col("ai_fraud_score").isNotNull() & tier.isin(*quotas)), "claim_id")
    score = F.col("ai_fraud_score")
    amount = F.col("total_claim_amount_usd")
    key1 = F.when(tier == R.HIGH, amount.isNull().cast("int")).otherwise(F.lit(0))
    key2 = (
        F.when(tier == R.HIGH, -amount)
        .when(tier == R.LOW, score)
        .otherwise(-score)
    )
    w = Window.partitionBy(tier).orderBy(key1.asc(), key2.asc_nulls_last(), F.col("claim_id").asc())
    quota = F.lit(None).cast("int")
    for name, k in quotas.items():
        quota = F.when(tier == name, F.lit(k)).otherwise(quota)
    ranked = cand.withColumn("slot", F.row_number().over(w).cast("int"))
    kept = ranked.where(F.col("slot") <= max(quotas.values())).where(F.col("slot") <= quota)
    return kept.select("claim_id", "total_claim_amount_usd", "slot")


def review_sample(claims: DataFrame, score_log: DataFrame, quotas: dict[str, int] | None = None) -> DataFrame:
    """The claims of :func:`sample_slots` with all their columns and their slot.

    Of several claims rows with the same id and amount, each takes one of the
    slots chosen for them.
    """
    quotas = quotas or SAMPLE_QUOTAS
    same = ["claim_id", "total_claim_amount_usd"]
    slots = stored(sample_slots(claims, score_log, quotas), "review_sample").withColumn(
        "_nth", F.row_number().over(Window.partitionBy(*same).orderBy("slot")))
    ids = F.broadcast(slots.select("claim_id").distinct())
    nth = F.row_number().over(Window.partitionBy(*same).orderBy(F.xxhash64(*CLAIM_INPUT_COLUMNS)))
    rows = claims.join(ids, "claim_id", "left_semi").withColumn("_nth", nth).where(F.col("_nth") <= sum(quotas.values()))
    slots = slots.select(F.col("claim_id").alias("_id"), F.col("total_claim_amount_usd").alias("_amount"), F.col("_nth").alias("_slot_nth"), "slot")
    chosen = rows.join(F.broadcast(slots), (F.col("claim_id") == F.col("_id")) & (F.col("_nth") == F.col("_slot_nth"))
                       & F.col("total_claim_amount_usd").eqNullSafe(F.col("_amount")))
    current = merge_score_results(chosen, score_log.join(ids, "claim_id", "left_semi"), ["slot"])
    return current.select(*SCORED_CLAIM_COLUMNS, "slot")
