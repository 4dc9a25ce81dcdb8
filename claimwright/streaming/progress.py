"""Following landed claims to their decision, in whatever order things arrive.

Landed lines, model replies and adjusters' decisions are three streams.  For
each claim one streaming aggregation keeps the upload, the reply and the
decision that count so far.  Each is a minimum or maximum, so late, repeated
and out-of-order arrivals give the same result.  A claim without a usable reply
waits for one, and a decision or reply without a claim is held back until the
claim lands.  Only the facts that scoring reads are kept, so the state grows
with the number of claims and not with their texts or lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwright.functions import documents as D
from claimwright.functions import scoring as S
from claimwright.functions.conversion import converted_columns
from claimwright.functions.filters import where_once
from claimwright.functions.replies import with_parsed_reply
from claimwright.operators import review
from claimwright.schema import CLAIM_INPUT_FIELDS, DECISIONS_SCHEMA, MODEL_REPLIES_SCHEMA, UPLOAD_SCHEMA
from claimwright.streaming import common as C
from claimwright.streaming import decisions as SD

# What the rules, the tier and the recommended action depend on.
FACTS = [
    "police_report_available", "witnesses", "total_claim_amount_usd", "bodily_injuries", "authorities_contacted",
    "incident_hour_of_the_day", "submitted_docs", "processing_status",
]
_FACT_TYPES = ", ".join(f"{name}: {kind.simpleString()}" for name, kind in CLAIM_INPUT_FIELDS if name in FACTS)
PROGRESS_SCHEMA = (
    f"claim_id string, upload struct<landed_at: timestamp_ntz, upload_file: string, line_number: int, {_FACT_TYPES}>, "
    f"reply struct<attempt_id: bigint, narrative_inconsistent: boolean>, {SD.WINNER_SCHEMA.split(', ', 1)[1]}"
)


def landed_claims(lines: DataFrame) -> DataFrame:
    """(claim_id, upload) of every line that converts and names a claim."""
    values, reason = converted_columns()
    facts = [values[name].alias(name) for name, _ in CLAIM_INPUT_FIELDS if name in FACTS]
    rows = lines.select(values["claim_id"].alias("claim_id"), reason.isNull().alias("accepted"),
                        F.struct("landed_at", "upload_file", "line_number", *facts).alias("upload"))
    return where_once(rows, F.col("accepted") & F.col("claim_id").isNotNull()).select("claim_id", "upload")


def usable_replies(replies: DataFrame) -> DataFrame:
    """(claim_id, reply) of every attempt that scoring can use."""
    parsed = with_parsed_reply(replies, "reply").select(
        "claim_id", "reject_reason", F.struct("attempt_id", "narrative_inconsistent").alias("reply"))
    return where_once(parsed, F.col("reject_reason").isNull()).select("claim_id", "reply")


def progress(events: DataFrame) -> DataFrame:
    """Per claim the latest upload, the first usable reply and the winning decision; NULL for what is missing."""
    return events.groupBy("claim_id").agg(F.max("upload").alias("upload"), F.min("reply").alias("reply"), F.max("winner").alias("winner"))


def rejected_lines(lines: DataFrame) -> DataFrame:
    _, reason = converted_columns()
    rows = lines.select("upload_file", "line_number", "landed_at", F.col("claim_id").alias("raw_claim_id"), reason.alias("reason"))
    return where_once(rows, F.col("reason").isNotNull())


def rejected_submissions(decisions: DataFrame) -> DataFrame:
    """Submissions that can never be applied; one for a claim that hasn't landed isn't among them."""
    rows = review.with_trimmed_ids(decisions)
    reason = F.when(F.col("claim_id").isNull(), F.lit(review.UNKNOWN_CLAIM)).otherwise(review.form_issue())
    return rows.select("decision_id", "claim_id", "adjuster_id", "decision", reason.alias("reason")).where("reason IS NOT NULL")


def run_progress_stream(spark: SparkSession, lines: str, replies: str, decisions: str, run_dir: str,
                        max_files_per_trigger: int | None = None, available_now: bool = True) -> list:
    """Take in what has landed in the three sources; a later run with the same ``run_dir`` goes on from there.

    Progress goes to ``progress`` in ``run_dir``, failing lines and submissions
    with their reason to ``rejected_lines`` and ``rejected_decisions``.
    """
    read = lambda source, schema: C.read_stream(spark, source, schema, max_files_per_trigger=max_files_per_trigger)
    events = landed_claims(read(lines, UPLOAD_SCHEMA))
    for other in (usable_replies(read(replies, MODEL_REPLIES_SCHEMA)), SD.well_formed(read(decisions, DECISIONS_SCHEMA))):
        events = events.unionByName(other, allowMissingColumns=True)
    return [
        C.run_to_directories(progress(events), f"{run_dir}/progress", f"{run_dir}/checkpoints/progress", "update", available_now=available_now),
        C.run_to_file_sink(rejected_lines(read(lines, UPLOAD_SCHEMA)), f"{run_dir}/rejected_lines", f"{run_dir}/checkpoints/lines",
                           available_now=available_now),
        C.run_to_file_sink(rejected_submissions(read(decisions, DECISIONS_SCHEMA)), f"{run_dir}/rejected_decisions",
                           f"{run_dir}/checkpoints/decisions", available_now=available_now),
    ]


def read_progress(spark: SparkSession, run_dir: str) -> DataFrame:
    """The current progress of every claim that anything is known of, landed or not."""
    return progress(C.read_batch_directories(spark, f"{run_dir}/progress", PROGRESS_SCHEMA))


def claim_outcomes(current: DataFrame) -> DataFrame:
    """Landed claims with their score, if a usable reply is there, and their applied decision, if any.

    An unscored claim keeps the status it was uploaded with, and its decision
    is compared with an empty recommendation.
    """
    landed = current.where("upload IS NOT NULL").select("claim_id", "upload.*", "reply", "winner")
    flagged = S.with_rule_flags(landed).withColumn("r6", F.coalesce("reply.narrative_inconsistent", F.lit(False)))
    tiered = flagged.withColumns({"score": S.final_score("r6"), "scored": F.col("reply").isNotNull()}).withColumn(
        "tier", S.triage_tier(F.col("score"), F.col("total_claim_amount_usd")))
    docs, when_scored = F.col("submitted_docs"), lambda value: F.when(F.col("scored"), value)
    action = when_scored(D.recommended_action(F.col("tier"), D.docs_list(docs), D.missing_documents(docs)))
    overrode = review.overrode(review.agrees(action, F.col("winner.decision")), F.col("winner.override_requested"))
    return tiered.select(
        "claim_id", "upload_file", "line_number", "scored",
        when_scored(F.col("score").cast("double")).alias("ai_fraud_score"),
        when_scored(F.col("tier")).alias("ai_triage_category"),
        when_scored(S.routed_status(F.col("tier"))).otherwise(F.col("processing_status")).alias("processing_status"),
        "winner.decision_id", "winner.adjuster_id", F.col("winner.decision").alias("adjuster_final_decision"),
        F.when(F.col("winner").isNotNull(), overrode).alias("adjuster_overrode_ai"),
    )
