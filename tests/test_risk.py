"""Denial risk model: held-out quality, one score per later claim, and no use of the
later claims' outcomes in training."""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from claimwise import jobs
from claimwise.plans import risk


def auc(pairs):
    """Area under the ROC curve by rank sums, ties counted as half."""
    ranked = sorted(pairs)
    positives = sum(1 for _, y in ranked if y)
    negatives = len(ranked) - positives
    rank_sum, i = 0.0, 0
    while i < len(ranked):
        j = i
        while j < len(ranked) and ranked[j][0] == ranked[i][0]:
            j += 1
        mid = (i + 1 + j) / 2
        rank_sum += mid * sum(1 for _, y in ranked[i:j] if y)
        i = j
    return (rank_sum - positives * (positives + 1) / 2) / (positives * negatives)


def test_scores_later_claims_with_held_out_quality(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    scores = {r["claim_id"]: r["denial_probability"] for r in jobs.denial_risk_model(spark, root).collect()}
    later = jobs.fact_claims(spark, root).where(F.col("date_key") >= risk.DEFAULT_CUT)
    labels = {r["claim_id"]: r["denied"] for r in
              later.groupBy("claim_id").agg(F.max("is_denied").alias("denied")).collect()}
    assert set(scores) == set(labels)
    assert all(0.0 <= p <= 1.0 for p in scores.values())
    pairs = [(scores[c], bool(labels[c])) for c in labels]
    assert auc(pairs) >= 0.60
    share = sum(y for _, y in pairs) / len(pairs)
    assert abs(sum(p for p, _ in pairs) / len(pairs) - share) <= 0.03


def test_training_ignores_outcomes_after_the_cut(spark, sf_small, tmp_path):
    features = risk.claim_features(jobs.model(spark, sf_small))
    assert features.where(F.col("date_key") >= risk.DEFAULT_CUT).count() > 0
    flipped = features.withColumn(
        "is_denied",
        F.when(F.col("date_key") >= risk.DEFAULT_CUT, 1 - F.col("is_denied")).otherwise(F.col("is_denied")),
    )
    kept, changed = str(tmp_path / "kept"), str(tmp_path / "changed")
    risk.train_denial_model(features, risk.DEFAULT_CUT, kept)
    risk.train_denial_model(flipped, risk.DEFAULT_CUT, changed)
    a = PipelineModel.load(kept).stages[-1]
    b = PipelineModel.load(changed).stages[-1]
    assert a.coefficients.toArray().tolist() == b.coefficients.toArray().tolist()
    assert a.intercept == b.intercept
    got = {tuple(r) for r in risk.score_claims(features, risk.DEFAULT_CUT, kept).collect()}
    again = {tuple(r) for r in risk.score_claims(flipped, risk.DEFAULT_CUT, changed).collect()}
    assert got == again
