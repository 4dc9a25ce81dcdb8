"""Queries for fraud investigators, each a function of (spark, data_dir)."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwright.operators import history, investigation, learning, monitoring, patterns, review
from claimwright.operators import inference as I
from claimwright.operators import uploads as U
from claimwright.operators.scores import merge_score_results
from claimwright.sources import storage
from claimwright.sources.tables import read_table


def claim_history_by_claimant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims, fraud labels and tiers per claimant across policies, to spot repeat claimants."""
    return investigation.claim_history_by_claimant(
        *[read_table(spark, data_dir, t) for t in ["claims", "claimant_links", "score_log"]])


def claimant_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Networks of claimants connected through shared policies."""
    return investigation.claimant_networks(
        read_table(spark, data_dir, "claims"), read_table(spark, data_dir, "claimant_links"))


def claim_audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landing, scoring and valid decision of each claim in time order."""
    score_log = read_table(spark, data_dir, "score_log")
    landed = U.accepted_lines(U.converted_distinct_lines(read_table(spark, data_dir, "claim_uploads")))
    reviewed = review.reviewed_decisions(
        read_table(spark, data_dir, "adjuster_decisions"), read_table(spark, data_dir, "claims"), score_log)
    return investigation.claim_audit_trail(landed, score_log, reviewed)


def claim_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """What was on record about each claim's policy and claimant before its incident, for training fraud models."""
    return investigation.claim_history_features(read_table(spark, data_dir, "claims"), read_table(spark, data_dir, "claimant_links"))


def discover_fraud_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combinations of facts that go with fraud unusually often, as candidates for new scoring rules."""
    return patterns.discover_fraud_patterns(read_table(spark, data_dir, "claims"))


def claim_state_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every state each claim has been in, with its period, to rebuild any past moment."""
    claims, score_log = read_table(spark, data_dir, "claims"), read_table(spark, data_dir, "score_log")
    accepted = storage.stored(
        U.accepted_lines(U.converted_distinct_lines(read_table(spark, data_dir, "claim_uploads"))).select("claim_id", *U.META), "accepted")
    reviewed = review.validate_decisions(read_table(spark, data_dir, "adjuster_decisions"), claims)
    return history.claim_state_history(claims, accepted, score_log, reviewed)


def withdraw_prompt_version(spark: SparkSession, data_dir: str, prompt_version: str = "v3") -> DataFrame:
    """Take back every score made with a faulty prompt version.

    The run commits the claims table as it is without those scores
    (``claims``), the scores themselves for audits (``withdrawn``), and the
    decisions that were made while one of them was current
    (``decisions_to_review``).  The score log stays as it was written.
    """
    run = storage.new_run_dir(spark, "withdraw_prompt_version")
    claims, score_log = read_table(spark, data_dir, "claims"), read_table(spark, data_dir, "score_log")
    reviewed = review.validate_decisions(read_table(spark, data_dir, "adjuster_decisions"), claims)
    faulty = F.coalesce(F.col("ai_prompt_version") == prompt_version, F.lit(False))
    storage.write_parquet(score_log.where(faulty), f"{run}/withdrawn")
    storage.write_parquet(history.relying_decisions(reviewed, score_log, prompt_version), f"{run}/decisions_to_review")
    storage.write_parquet(merge_score_results(claims, score_log.where(~faulty)), f"{run}/claims")
    result = history.withdrawn_scores(score_log, spark.read.parquet(f"{run}/decisions_to_review"), prompt_version)
    storage.write_parquet(result, f"{run}/result")
    storage.commit(spark, run)
    return spark.read.parquet(f"{run}/result")


def inference_usage_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """What scoring with the language model costs per day, model and prompt version."""
    parsed = I.parse_model_replies(read_table(spark, data_dir, "model_replies"))
    return monitoring.inference_usage_by_day(parsed, read_table(spark, data_dir, "reply_usage"))


def learn_fraud_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each claim is fraud, learned from the labels of other claims.

    Also commits a model trained on all labelled claims, for claims to come, and
    a report comparing the learned score's area under the ROC curve with that
    of the rules.  Neither exists while only one label occurs.
    """
    run = storage.new_run_dir(spark, "learn_fraud_probability")
    storage.write_parquet(learning.claim_features(read_table(spark, data_dir, "claims")), f"{run}/features")
    features = spark.read.parquet(f"{run}/features")
    scored = learning.held_out_probabilities(features).select("claim_id", "label", "rules_score", "fraud_probability")
    storage.write_parquet(scored, f"{run}/scored")
    scored = spark.read.parquet(f"{run}/scored")
    labelled = features.where("label IS NOT NULL")
    if labelled.select("label").distinct().count() == 2:
        learning.fit_model(labelled).save(f"{run}/model")
        areas = {c: learning.area_under_roc(scored, c) for c in ["fraud_probability", "rules_score"]}
        storage.touch(spark, f"{run}/area_under_roc.json", json.dumps(areas))
    storage.commit(spark, run)
    return scored


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over views named after the tables.

CLAIM_HISTORY_BY_CLAIMANT_SQL = """
WITH known AS (SELECT DISTINCT claim_id, claimant_id FROM claimant_links WHERE claimant_id IS NOT NULL),
current AS (
  SELECT claim_id, arg_max(ai_triage_category, (ai_processed_at, batch_id)) AS tier FROM score_log GROUP BY 1),
r AS (
  SELECT k.claimant_id, c.*, s.tier, s.claim_id IS NOT NULL AS scored
  FROM (SELECT DISTINCT * FROM claims) c JOIN known k USING (claim_id) LEFT JOIN current s USING (claim_id))
SELECT claimant_id, count(DISTINCT claim_id) AS claims, count(DISTINCT policy_number) AS policies,
  count(DISTINCT claim_id) FILTER (fraud_reported = 'Y') AS fraud_claims,
  sum(total_claim_amount_usd) AS total_claim_amount_usd,
  min(incident_date) AS first_incident, max(incident_date) AS last_incident,
  count(DISTINCT claim_id) FILTER (tier = 'Critical_Fraud_Suspected') AS critical,
  count(DISTINCT claim_id) FILTER (tier = 'High_Escalate') AS high,
  count(DISTINCT claim_id) FILTER (tier = 'Medium_Needs_Review') AS medium,
  count(DISTINCT claim_id) FILTER (tier = 'Low_Standard_Review') AS low,
  count(DISTINCT claim_id) FILTER (NOT scored) AS unscored
FROM r GROUP BY 1
"""

CLAIMANT_NETWORKS_SQL = """
WITH RECURSIVE r AS (
  SELECT DISTINCT k.claimant_id, c.policy_number, c.claim_id, c.fraud_reported
  FROM claims c JOIN claimant_links k USING (claim_id) WHERE c.policy_number IS NOT NULL AND k.claimant_id IS NOT NULL),
hub AS (SELECT policy_number, min(claimant_id) AS h FROM r GROUP BY 1),
link AS (SELECT DISTINCT claimant_id AS a, h AS b FROM r JOIN hub USING (policy_number)),
reach AS (
  SELECT a, a AS b FROM link
  UNION
  SELECT reach.a, l.b FROM reach JOIN (SELECT a, b FROM link UNION SELECT b, a FROM link) l ON reach.b = l.a),
network AS (SELECT a AS claimant_id, min(b) AS network_id FROM reach GROUP BY 1)
SELECT network_id, count(DISTINCT claimant_id) AS claimants, count(DISTINCT policy_number) AS policies,
  count(DISTINCT claim_id) AS claims, count(DISTINCT claim_id) FILTER (fraud_reported = 'Y') AS fraud_claims
FROM r JOIN network USING (claimant_id) GROUP BY 1
"""
