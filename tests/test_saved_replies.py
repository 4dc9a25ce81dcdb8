"""Replies found again by their prompt, against plain Python, and calls for new prompts only."""

from __future__ import annotations

import collections

import pytest
from pyspark.sql import functions as F

from claimwright.functions import documents as D
from claimwright.functions.ranking import carried_forward
from claimwright.operators import backlog as B
from claimwright.operators import saved_replies as R


def _prompts(rows, *carry):
    facts = [D.docs_list(F.col(c)).alias(c) if c == "submitted_docs" else F.col(c) for c in B.BATCH_COLUMNS if c not in R.UNMENTIONED]
    return [(tuple(r)[len(carry):], *tuple(r)[: len(carry)]) for r in rows.select(*[F.col(c).alias(f"_{c}") for c in carry], *facts).collect()]


def test_last_value_up_to_and_before_each_row(spark):
    rows = [(k, at, at * 10 if at % 3 == 0 else None) for k in ("hot", "a", "b") for at in range(1, 400 if k == "hot" else 6)]
    got = carried_forward(spark.createDataFrame(rows, "k string, at int, v int"), "k", ["at"], ["v"]).collect()
    assert len(got) == len(rows)
    assert all((r["v_now"], r["v_before"]) == (r["at"] // 3 * 30 or None, (r["at"] - 1) // 3 * 30 or None) for r in got)
