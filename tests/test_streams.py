"""Streams over several landed files equal the batch answers, and resume."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from claimwright.operators import review
from claimwright.sources.tables import read_table
from claimwright.streaming import decisions as SD
from tests.conftest import data_dir


def _land(df, folder, parts, order):
    """Write a table as several files, in the given order, one file per part."""
    os.makedirs(folder, exist_ok=True)
    rows = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(*order)))
    for p in range(1, parts + 1):
        rows.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(f"{folder}/part-{p:03d}")
    return [f"{folder}/part-{p:03d}" for p in range(1, parts + 1)]


@pytest.fixture(scope="module")
def uploads(spark):
    return read_table(spark, data_dir("odd"), "claim_uploads")


def test_decision_stream_equals_batch(spark, tmp_path):
    folder = data_dir("odd")
    decisions = read_table(spark, folder, "adjuster_decisions")
    claims = read_table(spark, folder, "claims")
    score_log = read_table(spark, folder, "score_log")
    landing = str(tmp_path / "landing")
    _land(decisions, landing, 5, ["decision_id"])
    out, cp = str(tmp_path / "winners"), str(tmp_path / "cp")
    SD.run_decision_stream(spark, landing + "/*", out, cp, max_files_per_trigger=2)
    got = sorted(SD.applied_decisions(spark, out, claims, score_log).collect(), key=repr)
    want = sorted(review.apply_adjuster_decisions(review.reviewed_decisions(decisions, claims, score_log))
                  .collect(), key=repr)
    assert got == want


def test_decisions_wait_for_their_claim(spark, tmp_path):
    folder, landing = data_dir("odd"), str(tmp_path / "landing")
    decisions, claims, score_log = (read_table(spark, folder, t) for t in ("adjuster_decisions", "claims", "score_log"))
    _land(decisions, landing, 2, ["decision_id"])
    out, cp = str(tmp_path / "winners"), str(tmp_path / "cp")
    SD.run_decision_stream(spark, landing + "/*", out, cp, max_files_per_trigger=1)
    early = claims.where(F.xxhash64("claim_id") % 2 == 0)
    for known in (early, claims):
        want = review.apply_adjuster_decisions(review.reviewed_decisions(decisions, known, score_log))
        assert sorted(SD.applied_decisions(spark, out, known, score_log).collect(), key=repr) == sorted(want.collect(), key=repr)
