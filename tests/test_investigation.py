"""Audit trail, model usage, learned fraud score and nightly run against plain Python."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from claimwright.operators import learning
from claimwright.operators.audit import explain_rules
from claimwright.plans import backlog, investigation, nightly
from claimwright.sources.tables import read_table
from tests.conftest import data_dir


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request):
    return data_dir(request.param)


def test_usage_adds_up(spark, folder):
    reasons = {r.attempt_id: r.reject_reason for r in backlog.parse_model_replies(spark, folder).collect()}
    usage = {r.attempt_id: r for r in read_table(spark, folder, "reply_usage").collect() if r.attempt_id in reasons}
    tokens = {a: (u.prompt_tokens or 0) + (u.reply_tokens or 0) for a, u in usage.items()}
    rows = investigation.inference_usage_by_day(spark, folder).collect()
    assert sum(r.attempts for r in rows) == len(reasons)
    assert sum(r.metered for r in rows) == len(usage)
    assert sum(r.usable for r in rows) == sum(reasons[a] is None for a in usage)
    assert sum(r.prompt_tokens + r.reply_tokens for r in rows) == sum(tokens.values())
    assert sum(r.wasted_tokens for r in rows) == sum(n for a, n in tokens.items() if reasons[a] is not None)
    assert sum(r.busy_seconds for r in rows) == pytest.approx(sum(u.latency_ms or 0 for u in usage.values()) / 1000)


def test_learned_score_is_calibrated_and_ranks_like_the_rules(spark):
    scored = investigation.learn_fraud_probability(spark, data_dir("sf0.01"))
    assert scored.where("fraud_probability IS NULL OR fraud_probability NOT BETWEEN 0 AND 1").count() == 0
    mean, share = scored.where("label IS NOT NULL").agg(
        F.avg("fraud_probability"), F.avg((F.col("label") == "Y").cast("int"))).first()
    assert abs(mean - share) < 0.03
    assert learning.area_under_roc(scored, "fraud_probability") >= learning.area_under_roc(scored, "rules_score") - 0.02


def test_own_label_does_not_matter(spark):
    features = learning.claim_features(read_table(spark, data_dir("sf0.001"), "claims")).cache()
    one = features.where("label = 'N'").agg(F.min("claim_id")).first()[0]
    turned = features.withColumn("label", F.when(F.col("claim_id") == one, "Y").otherwise(F.col("label")))
    before, after = [learning.held_out_probabilities(f).where(F.col("claim_id") == one).first().fraud_probability
                     for f in (features, turned)]
    assert before == pytest.approx(after, abs=1e-3)


def test_without_labels_every_claim_is_even(spark):
    features = learning.claim_features(read_table(spark, data_dir("sf0.001"), "claims"))
    rows = learning.held_out_probabilities(features.withColumn("label", F.lit(None).cast("string")))
    assert {r[0] for r in rows.select("fraud_probability").distinct().collect()} == {0.5}


def test_decision_path_must_be_one_json_value(spark):
    paths = ['{"rules_fired": [{"rule": "a"}]}', '[{"rule": "a"}]', '[{"rule": "a"}] tail', '[{"rule": "a"}]]',
             '{"rules_fired": [{"rule": "a"}]}}', '[{"rule": "a"}], 1', ""]
    log = spark.createDataFrame([(i, "C", p) for i, p in enumerate(paths)],
                                "batch_id long, claim_id string, ai_decision_path string")
    assert sorted(r.batch_id for r in explain_rules(log).collect()) == [0, 1]
