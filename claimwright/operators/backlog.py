"""The scoring backlog: claims that have a claim id and no committed score.

Verbatim repeated claims rows count once.  The backlog is an anti-join on the
claim id, planned by Spark as a broadcast when the score log turns out small at
run time and as a sort-merge join otherwise.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The columns scoring reads, in the order a scoring batch carries them.
BATCH_COLUMNS = [
    "claim_id",
    "claimant_name",
    "policy_number",
    "incident_type",
    "collision_type",
    "incident_severity",
    "incident_date",
    "incident_hour_of_the_day",
    "authorities_contacted",
    "number_of_vehicles_involved",
    "bodily_injuries",
    "witnesses",
    "police_report_available",
    "total_claim_amount_usd",
    "injury_claim_usd",
    "property_claim_usd",
    "vehicle_claim_usd",
    "claim_narrative",
    "police_report_text",
    "submitted_docs",
    "auto_make",
    "auto_model",
    "auto_year",
]


def backlog_rows(claims: DataFrame, score_log: DataFrame) -> DataFrame:
    """Distinct claims rows with a non-NULL id and no score-log row for that id."""
    scored_ids = score_log.select("claim_id")
    return (
        claims.where(F.col("claim_id").isNotNull())
        .join(scored_ids, "claim_id", "left_anti")
        .dropDuplicates()
    )


def unscored_batch(claims: DataFrame, score_log: DataFrame, n: int | None = None) -> DataFrame:
    """Next batch to score: the backlog rows of the ``n`` smallest claim ids.

    Without ``n`` the whole backlog.  An id with several distinct rows brings
    all of them, also when they differ only in columns that scoring doesn't
    read.  Ids are compared as binary strings.
    """
    if n is not None:
        open_ids = claims.select("claim_id").where("claim_id IS NOT NULL").join(
            score_log.select("claim_id"), "claim_id", "left_anti")
        ids = open_ids.distinct().orderBy("claim_id").limit(n)
        # At most n ids: a bounded broadcast.
        claims = claims.join(F.broadcast(ids), "claim_id", "left_semi")
    return backlog_rows(claims, score_log).select(*BATCH_COLUMNS)


def conflicting_ids(backlog: DataFrame) -> DataFrame:
    """Backlog claim ids carried by more than one distinct row."""
    return backlog.groupBy("claim_id").count().where(F.col("count") > 1).select("claim_id")


def scoreable_backlog(backlog: DataFrame) -> DataFrame:
    """Backlog rows whose claim id has exactly one distinct row."""
    counted = backlog.groupBy("claim_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.any_value(F.struct(*backlog.columns)).alias("_row")
    )
    return counted.where(F.col("_rows") == 1).select("_row.*")


def backlog_count(claims: DataFrame, score_log: DataFrame) -> DataFrame:
    """Claims awaiting scoring, claims already scored, and rows with a NULL id.

    Rows are first folded to one row per distinct id (the NULL id is one group,
    combined map-side), then matched against the logged ids.
    """
    per_id = claims.groupBy("claim_id").agg(F.count(F.lit(1)).alias("_rows"))
    logged = score_log.select("claim_id").distinct().withColumn("_logged", F.lit(True))
    matched = per_id.join(logged, "claim_id", "left")
    has_id = F.col("claim_id").isNotNull()
    return matched.agg(
        F.count_if(has_id & F.col("_logged").isNull()).cast("bigint").alias("backlog_claims"),
        F.count_if(has_id & F.col("_logged").isNotNull()).cast("bigint").alias("scored_claims"),
        F.coalesce(F.sum(F.when(~has_id, F.col("_rows"))), F.lit(0)).cast("bigint").alias("null_id_rows"),
    )


def backlog_by_incident_month(claims: DataFrame, score_log: DataFrame,
                              as_of: dt.date = dt.date(2024, 2, 1)) -> DataFrame:
    """Unscored claims, their value and age per incident month."""
    rows = backlog_rows(claims, score_log)
    return rows.groupBy(F.trunc("incident_date", "month").alias("incident_month")).agg(
        F.count(F.lit(1)).alias("backlog_rows"),
        F.sum("total_claim_amount_usd").alias("total_claim_amount_usd"),
        F.max(F.datediff(F.lit(as_of), F.col("incident_date"))).cast("int").alias("oldest_days"),
    )
