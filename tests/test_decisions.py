from dataclasses import replace

import numpy as np

from riskloom.jobs.decide import Policy
from riskloom.models.folder import ModelFolder
from riskloom.plans.datasets_sql import PURCHASE_FEATURES
from riskloom.plans.deployed import purchase_decision_job, shapley_values
from riskloom.plans.rules_sql import DEVICE_VELOCITY_REVIEW
from tests.brute_force import query_to_pandas


def test_decisions_match_reference_implementation(spark, small_dir, tmp_path):
    decisions_pdf = (
        purchase_decision_job(spark, small_dir, report_dir=str(tmp_path))
        .toPandas()
        .set_index("row_id")
    )
    joined_pdf = query_to_pandas(small_dir, PURCHASE_FEATURES).join(
        decisions_pdf, validate="1:1"
    )
    assert (
        len(joined_pdf) == len(decisions_pdf)
        and (joined_pdf.held_out == (joined_pdf.purchase_time >= "2025-10-01")).all()
    )

    train_pdf = joined_pdf[~joined_pdf.held_out]
    flagged_counts = (
        train_pdf.groupby("score")["class"]
        .agg(["sum", "size"])
        .sort_index(ascending=False)
        .cumsum()
    )
    fraud_rates = (
        train_pdf.groupby("country")["class"]
        .agg(["mean", "size"])
        .query("size >= 50")["mean"]
        .nlargest(15)
    )
    policy = Policy(
        flagged_counts[
            10 * flagged_counts["sum"] >= 9 * flagged_counts["size"]
        ].index.min(),
        flagged_counts[
            10 * flagged_counts["sum"] >= 8 * train_pdf["class"].sum()
        ].index.max(),
        tuple(sorted(fraud_rates[fraud_rates > train_pdf["class"].mean()].index)),
    )
    assert Policy.load(spark, str(tmp_path / "purchase_policy")) == policy

    high_velocity_row_ids = set(
        query_to_pandas(small_dir, DEVICE_VELOCITY_REVIEW).index
    )
    attributions = {
        row.row_id: np.array(row.attributions)
        for row in shapley_values(spark, small_dir).collect()
    }
    feature_names = ModelFolder(spark, small_dir).deployed("purchase").encoder.names
    for row in joined_pdf.fillna({"top_feature": ""}).itertuples():
        rule_matches = {
            "high_score": row.score >= policy.decline_at,
            "busy_device": row.Index in high_velocity_row_ids,
            "raised_score": row.score >= policy.challenge_at,
            "new_account": row.time_since_signup <= 86_400,
            "risky_country": row.country in policy.risky_countries,
        }
        reasons = [reason for reason, matched in rule_matches.items() if matched]
        decision_by_reason = {"high_score": "decline", "busy_device": "review"}
        decision = (
            decision_by_reason.get(reasons[0], "challenge") if reasons else "approve"
        )
        top_feature = (
            feature_names[
                np.argmax(
                    attributions[row.Index] >= attributions[row.Index].max() - 1e-9
                )
            ]
            if reasons
            else ""
        )
        assert (list(row.reasons), row.decision, row.top_feature) == (
            reasons,
            decision,
            top_feature,
        )


def test_applies_custom_policy_without_training(spark, awkward_dir):
    lenient_policy = replace(Policy(0.5, 0.1, ()), decline_at=None, challenge_at=None)
    reasons = {
        reason
        for row in purchase_decision_job(spark, awkward_dir, lenient_policy).collect()
        for reason in row.reasons
    }
    assert reasons == {"busy_device", "new_account"}


def test_empty_input_returns_no_decisions(spark, empty_dir):
    assert purchase_decision_job(spark, empty_dir).isEmpty()
