"""Live-model scoring: one backend call per claim, replies drive rule 6 and notes."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from claimwright.operators import backlog as B
from claimwright.operators import inference as I


def test_prompt_carries_whole_texts(spark):
    rows = [("C1", "Line one.\nLine two mentions a parked car.\n" + "x" * 1800, "Parked Car")]
    df = spark.createDataFrame(rows, "claim_id string, claim_narrative string, incident_type string")
    full = df.select(*[F.col(c) if c in df.columns else F.lit(None).alias(c) for c in B.BATCH_COLUMNS])
    full = full.withColumn("submitted_docs", F.lit(None).cast("array<string>"))
    for c, t in [("witnesses", "int"), ("bodily_injuries", "int"), ("incident_hour_of_the_day", "int"),
                 ("total_claim_amount_usd", "double"), ("incident_date", "date")]:
        full = full.withColumn(c, F.col(c).cast(t))
    prompt = I.build_prompts(full).first()["prompt"]
    assert rows[0][1] in prompt
    reply = json.loads(I.KeywordBackend()([prompt])[0])
    assert reply["narrative_inconsistent"] is False
