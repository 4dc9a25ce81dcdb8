"""Paying for each prompt once: recorded replies found again by the prompt they answered.

Two claims rows give the same prompt if all facts in it are equal, so a reply
stays good as long as a correction leaves those facts alone.  A prompt is known
by a digest of its facts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwright.functions import documents as D
from claimwright.functions.ranking import carried_forward
from claimwright.operators.backlog import BATCH_COLUMNS

# Columns of a scoring batch that no prompt mentions.
UNMENTIONED = ["policy_number", "injury_claim_usd", "property_claim_usd", "vehicle_claim_usd"]
REPLY_FIELDS = ["attempt_id", "narrative_inconsistent", "initial_notes", "model_action", "reject_reason", "model", "prompt_version"]


def prompt_digest() -> Column:
    """A digest of all facts that a claims row puts into its prompt; NULL is a value of its own."""
    facts = [D.docs_list(F.col(c)).alias(c) if c == "submitted_docs" else F.col(c) for c in BATCH_COLUMNS if c not in UNMENTIONED]
    return F.sha2(F.to_json(F.struct(*facts), {"ignoreNullFields": "false"}), 256)


def answered_prompts(attempts: DataFrame, uploads: DataFrame, claims: DataFrame) -> DataFrame:
    """``attempts`` with the digest of the prompt that their claim had when they were requested.

    That is the prompt of the latest accepted upload landed by then, or else of
    the claims row.  It is NULL if there was no row, or several distinct ones.
    """
    landed = uploads.where("claim_id IS NOT NULL").select(
        "claim_id", F.col("landed_at").alias("at"), F.lit(0).alias("kind"), "upload_file", "line_number", prompt_digest().alias("landed_prompt"))
    asked = attempts.select("claim_id", F.col("requested_at").alias("at"), F.lit(1).alias("kind"), F.struct(*REPLY_FIELDS).alias("reply"))
    # At the same moment, uploads come before attempts.
    events = landed.unionByName(asked, allowMissingColumns=True)
    timed = carried_forward(events, "claim_id", ["at", "kind", "upload_file", "line_number"], ["landed_prompt"]).where("kind = 1")
    base = claims.where("claim_id IS NOT NULL").dropDuplicates().groupBy("claim_id").agg(
        F.count(F.lit(1)).alias("rows"), F.any_value(prompt_digest()).alias("base_prompt")).where("rows = 1")
    return timed.join(base, "claim_id", "left").select("claim_id", "reply.*", F.coalesce("landed_prompt_now", "base_prompt").alias("prompt"))


def saved_replies(answered: DataFrame) -> DataFrame:
    """(prompt, reply fields): the first usable reply to each prompt, of any model and prompt version."""
    usable = answered.where("prompt IS NOT NULL AND reject_reason IS NULL")
    first = usable.groupBy("prompt").agg(F.min_by(F.struct(*REPLY_FIELDS), "attempt_id").alias("reply"))
    return first.select("prompt", "reply.*")
