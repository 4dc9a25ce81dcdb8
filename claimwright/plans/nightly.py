"""The nightly run: landed lines into claims, claims into scores, one new table version."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwright.operators import backlog as B
from claimwright.operators import inference as I
from claimwright.operators import saved_replies as R
from claimwright.operators import uploads as U
from claimwright.operators.scores import current_scores
from claimwright.plans.scoring_jobs import LOG_COLUMNS, NOW, read_scored, score_batch, write_outcomes
from claimwright.schema import AI_COLUMNS, CLAIM_INPUT_COLUMNS
from claimwright.sources import storage
from claimwright.sources.tables import read_table


def take_in(spark: SparkSession, data_dir: str, run: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Merge landed lines into the claims: (accepted lines, merged claims, scores that still stand), all stored.

    A logged score stands unless its claim now comes from a line that landed
    after the scoring.
    """
    storage.write_parquet(U.converted_distinct_lines(read_table(spark, data_dir, "claim_uploads")), f"{run}/converted")
    converted = spark.read.parquet(f"{run}/converted")
    storage.write_parquet(U.rejected_lines(converted), f"{run}/quarantine")
    accepted = U.accepted_lines(converted)
    storage.write_parquet(U.upsert_claims(read_table(spark, data_dir, "claims"), accepted, ["landed_at"]), f"{run}/merged")
    merged = spark.read.parquet(f"{run}/merged")

    corrected = merged.where("claim_id IS NOT NULL AND landed_at IS NOT NULL").select("claim_id", "landed_at")
    outdated = F.coalesce(F.col("landed_at") > F.col("ai_processed_at"), F.lit(False))
    standing = current_scores(read_table(spark, data_dir, "score_log")).join(corrected, "claim_id", "left").where(~outdated)
    storage.write_parquet(standing.select(*LOG_COLUMNS), f"{run}/kept")
    return accepted, merged, spark.read.parquet(f"{run}/kept")


def nightly_claims_run(spark: SparkSession, data_dir: str, now: dt.datetime = NOW) -> DataFrame:
    """Take in landed lines, score what is unscored or was corrected since, publish the table.

    Claims without a standing score are scored from their first recorded
    reply; unusable replies are kept with their reason.  Every run writes a
    version of its own (quarantine, scores, claims), which becomes readable as
    a whole with its commit, so a failure leaves the previous version as it
    was.  Returns the published rows' scoring state.
    """
    run = storage.new_run_dir(spark, "nightly_claims_run")
    _, merged, kept = take_in(spark, data_dir, run)

    backlog = B.backlog_rows(merged.select(*CLAIM_INPUT_COLUMNS), kept).select(*B.BATCH_COLUMNS)
    score_batch(spark, backlog, read_table(spark, data_dir, "model_replies"), f"{run}/scores", now)
    scores = kept.withColumn("score_origin", F.lit("kept")).unionByName(
        read_scored(spark, f"{run}/scores").select(*LOG_COLUMNS, F.lit("new").alias("score_origin")))
    # Rows without an id have no score and stay out of the join, where they would all meet in one task.
    named = merged.where("claim_id IS NOT NULL").join(
        scores.withColumnRenamed("processing_status", "_status"), "claim_id", "left")
    status = F.when(F.col("score_origin").isNull(), F.col("processing_status")).otherwise(F.col("_status"))
    published = named.withColumn("processing_status", status).drop("_status").unionByName(
        merged.where("claim_id IS NULL"), allowMissingColumns=True
    ).withColumn("score_origin", F.coalesce("score_origin", F.lit("none")))
    storage.write_parquet(
        published.select(*CLAIM_INPUT_COLUMNS, *AI_COLUMNS, "source", "score_origin"), f"{run}/claims")
    storage.commit(spark, run)
    return spark.read.parquet(f"{run}/claims").select(
        "claim_id", "source", "score_origin", "ai_fraud_score", "ai_triage_category", "processing_status")


def rescore_with_saved_replies(spark: SparkSession, data_dir: str, now: dt.datetime = NOW) -> DataFrame:
    """Score the nightly backlog from replies to prompts that haven't changed, and name the claims that need a call.

    Each recorded reply is kept under the prompt it answered (``saved_replies``
    of the run), so a correction that leaves a claim's prompt as it was costs
    nothing.  Prompts without a reply are written to ``prompts``, ready to be
    sent.  The scores are committed together.
    """
    run = storage.new_run_dir(spark, "rescore_with_saved_replies")
    accepted, merged, kept = take_in(spark, data_dir, run)
    backlog = B.scoreable_backlog(B.backlog_rows(merged.select(*CLAIM_INPUT_COLUMNS), kept).select(*B.BATCH_COLUMNS))
    storage.write_parquet(backlog.withColumn("prompt", R.prompt_digest()), f"{run}/backlog")
    backlog = spark.read.parquet(f"{run}/backlog")
    # Only attempts at claims of the backlog can be of use.
    asked = read_table(spark, data_dir, "model_replies").join(backlog.select("claim_id"), "claim_id", "left_semi")
    claims = read_table(spark, data_dir, "claims").join(backlog.select("claim_id"), "claim_id", "left_semi")
    landed = accepted.join(backlog.select("claim_id"), "claim_id", "left_semi")
    storage.write_parquet(R.saved_replies(R.answered_prompts(I.parse_model_replies(asked), landed, claims)), f"{run}/saved_replies")
    saved = spark.read.parquet(f"{run}/saved_replies")

    open_rows = backlog.join(saved.select("prompt"), "prompt", "left_anti")
    storage.write_parquet(I.build_prompts(open_rows.drop("prompt")), f"{run}/prompts")
    replies = backlog.select("claim_id", "prompt").join(saved, "prompt").drop("prompt")
    write_outcomes(spark, run, I.score_with_attempts(backlog.drop("prompt"), replies, now))
    scored = read_scored(spark, run, ["attempt_id"]).select("claim_id", "attempt_id", "ai_fraud_score", "ai_triage_category")
    return backlog.select("claim_id").join(scored, "claim_id", "left").select(
        "claim_id", F.col("attempt_id").isNull().alias("call_needed"), "attempt_id", "ai_fraud_score", "ai_triage_category")
