"""Backlog and scoring queries, each a function of (spark, data_dir).

Scoring queries write their batch to a fresh directory under the session's
work root (``spark.checkpoint.dir``) and return the committed rows read back,
so every result comes from exactly one evaluation of each reply.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwright import rules as R
from claimwright.operators import backlog as B
from claimwright.operators import inference as I
from claimwright.operators import scoring as SC
from claimwright.plans import scoring_jobs as J
from claimwright.sources import storage
from claimwright.sources.tables import read_table

AS_OF = dt.date(2024, 2, 1)
NOW = J.NOW


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "claims"), read_table(spark, data_dir, "score_log")


def unscored_batch(spark: SparkSession, data_dir: str, n: int | None = None) -> DataFrame:
    return B.unscored_batch(*_inputs(spark, data_dir), n)


def backlog_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.backlog_count(*_inputs(spark, data_dir))


def backlog_by_incident_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.backlog_by_incident_month(*_inputs(spark, data_dir), AS_OF)


def parse_model_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = I.parse_model_replies(read_table(spark, data_dir, "model_replies"))
    return parsed.select(*I.PARSE_COLUMNS)


def reply_quality_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.reply_quality_by_model(I.parse_model_replies(read_table(spark, data_dir, "model_replies")))


def score_backlog(spark: SparkSession, data_dir: str, now: dt.datetime = NOW) -> DataFrame:
    """Score the backlog from recorded replies; returns the committed batch."""
    claims, score_log = _inputs(spark, data_dir)
    replies = read_table(spark, data_dir, "model_replies")
    out = storage.new_run_dir(spark, "score_backlog")
    return J.score_batch(spark, B.unscored_batch(claims, score_log), replies, out, now)


def score_backlog_rules_only(spark: SparkSession, data_dir: str, now: dt.datetime = NOW) -> DataFrame:
    """Score the backlog with the structured rules alone; returns the committed batch."""
    claims, score_log = _inputs(spark, data_dir)
    out = storage.new_run_dir(spark, "score_backlog_rules_only")
    return J.score_batch(spark, B.unscored_batch(claims, score_log), None, out, now)


def _narrative_fired() -> F.Column:
    path = F.try_parse_json(F.col("ai_decision_path"))
    return F.coalesce(F.try_variant_get(path, "$.rules_fired[5].fired", "boolean"), F.lit(False))


def narrative_flag_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the narrative rule fired per incident type among scored backlog claims."""
    claims, score_log = _inputs(spark, data_dir)
    scored = score_backlog(spark, data_dir)
    types = B.scoreable_backlog(B.backlog_rows(claims.select(*B.BATCH_COLUMNS), score_log)).select(
        "claim_id", "incident_type"
    )
    rows = scored.select("claim_id", _narrative_fired().alias("_flag")).join(types, "claim_id")
    return rows.groupBy("incident_type").agg(
        F.count(F.lit(1)).cast("bigint").alias("scored"),
        F.count_if("_flag").cast("bigint").alias("flagged"),
    ).withColumn("flag_rate", F.col("flagged") / F.col("scored"))


def rule_fire_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules r1-r5 over all claims rows; r6 over the scored backlog claims."""
    claims, _ = _inputs(spark, data_dir)
    structured = SC.structured_rule_counts(claims)
    scored = score_backlog(spark, data_dir)
    code, label, weight = R.NARRATIVE_RULE
    narrative = scored.agg(
        F.count(F.lit(1)).cast("bigint").alias("evaluated"), F.count_if(_narrative_fired()).cast("bigint").alias("fired")
    ).select(
        F.lit(code).alias("rule"), F.lit(label).alias("label"), F.lit(weight).cast("decimal(3,2)").alias("weight"),
        "evaluated", "fired",
    )
    return structured.unionByName(narrative)


def process_batch(spark: SparkSession, data_dir: str, n: int = 10, now: dt.datetime = NOW,
                  run_dir: str | None = None) -> DataFrame:
    """Score and commit the next ``n`` claims; with a ``run_dir``, after the batches committed there."""
    claims, score_log = _inputs(spark, data_dir)
    replies = read_table(spark, data_dir, "model_replies")
    run = run_dir or storage.new_run_dir(spark, "process_batch")
    log = J.committed_score_log(spark, score_log, storage.committed_children(spark, run))
    return J.process_batch(spark, claims, log, replies, f"{run}/{uuid.uuid4().hex}", n, now)


def process_backlog_in_batches(spark: SparkSession, data_dir: str, batch_size: int = 1000, now: dt.datetime = NOW,
                               run_dir: str | None = None) -> DataFrame:
    """Offer every scoreable backlog claim once, a committed batch at a time, with a report line for each."""
    claims, score_log = _inputs(spark, data_dir)
    replies = read_table(spark, data_dir, "model_replies")
    run = run_dir or storage.new_run_dir(spark, "backlog_batches")
    return J.run_batches(spark, claims, score_log, replies, run, batch_size, now)


def _run_all(spark: SparkSession, data_dir: str, run_dir: str | None, now: dt.datetime) -> tuple[str, dict]:
    claims, score_log = _inputs(spark, data_dir)
    replies = read_table(spark, data_dir, "model_replies")
    run = run_dir or storage.new_run_dir(spark, "score_all_passes")
    return run, J.run_passes(spark, claims, score_log, replies, run, now)


def score_all_passes(spark: SparkSession, data_dir: str, run_dir: str | None = None,
                     now: dt.datetime = NOW) -> DataFrame:
    """Score the whole backlog in resumable passes; one row per claim scored."""
    run, _ = _run_all(spark, data_dir, run_dir, now)
    return J.passes_result(spark, run)


def process_all_summary(spark: SparkSession, data_dir: str, run_dir: str | None = None,
                        now: dt.datetime = NOW) -> DataFrame:
    """Run the passes to completion and report outcome, counts and work left."""
    _, summary = _run_all(spark, data_dir, run_dir, now)
    return J.summary_frame(spark, summary)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over views named after the tables.

UNSCORED_BATCH_SQL = """
SELECT claim_id, claimant_name, policy_number, incident_type, collision_type, incident_severity,
  incident_date, incident_hour_of_the_day, authorities_contacted, number_of_vehicles_involved, bodily_injuries,
  witnesses, police_report_available, total_claim_amount_usd, injury_claim_usd, property_claim_usd,
  vehicle_claim_usd, claim_narrative, police_report_text, submitted_docs, auto_make, auto_model, auto_year
FROM (SELECT DISTINCT * FROM claims) c
WHERE claim_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM score_log s WHERE s.claim_id = c.claim_id)
"""

BACKLOG_COUNT_SQL = """
SELECT
  CAST((SELECT count(DISTINCT claim_id) FROM claims c WHERE claim_id IS NOT NULL
        AND NOT EXISTS (SELECT 1 FROM score_log s WHERE s.claim_id = c.claim_id)) AS BIGINT) AS backlog_claims,
  CAST((SELECT count(DISTINCT claim_id) FROM claims c
        WHERE EXISTS (SELECT 1 FROM score_log s WHERE s.claim_id = c.claim_id)) AS BIGINT) AS scored_claims,
  CAST((SELECT count(*) FROM claims WHERE claim_id IS NULL) AS BIGINT) AS null_id_rows
"""

BACKLOG_BY_INCIDENT_MONTH_SQL = """
WITH b AS (
  SELECT DISTINCT * FROM claims c
  WHERE claim_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM score_log s WHERE s.claim_id = c.claim_id))
SELECT CAST(date_trunc('month', incident_date) AS DATE) AS incident_month, CAST(count(*) AS BIGINT) AS backlog_rows,
  sum(total_claim_amount_usd) AS total_claim_amount_usd,
  CAST(max(DATE '2024-02-01' - incident_date) AS INTEGER) AS oldest_days
FROM b GROUP BY 1
"""
