"""Claims whose narratives are copies or near copies of each other, a sign of organised fraud."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwright.functions.components import components
from claimwright.llm.similar import similar_documents
from claimwright.sources.storage import stored
from claimwright.sources.tables import read_table

PHRASE_WORDS = 5


def reused_narratives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of the stored claims that tell the same story."""
    return narrative_groups(read_table(spark, data_dir, "claims"))


def narrative_groups(claims: DataFrame) -> DataFrame:
    """(claim_id, group_id, group_claims) for claims linked by near copies of a narrative.

    Words are runs of letters and digits, whatever their case.  Two narratives
    are near copies when they share 80 % of the five-word phrases found in
    either; shorter narratives are left out, and so are rows without an id.  A
    claim with several narratives links those of all of them.  Equal narratives
    are compared once, however many claims repeat them.
    """
    plain = F.trim(F.lower(F.regexp_replace("claim_narrative", r"[^\p{L}\p{Nd}]+", " ")))
    told = stored(claims.where("claim_id IS NOT NULL").select("claim_id", plain.alias("text")).where(
        F.size(F.split("text", " ")) >= PHRASE_WORDS).withColumn("text_id", F.monotonically_increasing_id()), "narratives")
    similar = similar_documents(told, "text_id", "text", PHRASE_WORDS, 80, short=True).select(F.col("id").alias("text_id"), "component")
    story = stored(told.select("text_id", "claim_id").join(similar, "text_id").select("claim_id", "component"), "narrative-claims")
    # Each story links its claims to the smallest of them.
    first = story.groupBy("component").agg(F.min("claim_id").alias("first"))
    links = story.join(first, "component").select(F.col("claim_id").alias("a"), F.col("first").alias("b"))
    groups = stored(components(links), "narrative-groups")
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("group_claims"))
    return groups.join(sizes, "component").select(
        F.col("id").alias("claim_id"), F.col("component").alias("group_id"), "group_claims")
