"""Purchase decisions based on the model score and three rules, with reason codes for review queues and disputes."""

from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.jobs.profile import COUNTRIES_SHOWN, COUNTRY_MIN_ROWS
from riskloom.models.trees import TreeModel
from riskloom.operators.behaviour import (
    find_high_velocity_device_purchases,
    is_aged_account,
)
from riskloom.operators.review import two_threshold_policy
from riskloom.operators.summaries import fraud_rates, top_by_fraud_rate
from riskloom.schemas import LABEL, ROW_ID
from riskloom.sources.tables import create_local_dataframe, read_single_row, write_table
from riskloom.workspace import run_in_parallel, materialize

_POLICY_SCHEMA = {
    "decline_at": "double",
    "challenge_at": "double",
    "risky_countries": "array<string>",
}
# Attributions within this tolerance of the maximum are treated as ties.
_TIE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Policy:
    """Score thresholds for declining and challenging purchases (None to disable), and the countries to challenge.

    A policy is plain data: it can be adjusted and reapplied without retraining.
    """

    decline_at: float | None
    challenge_at: float | None
    risky_countries: tuple[str, ...]

    @classmethod
    def fit(cls, scored: DataFrame) -> "Policy":
        """Fit thresholds on scored, labelled purchases, and select the top countries above the overall fraud rate."""
        predictions = scored.select(
            F.lit(0).alias("all"), F.col(LABEL).alias("label"), "prediction", "score"
        )
        thresholds, overall, top_countries = run_in_parallel(
            scored.sparkSession,
            [
                lambda: two_threshold_policy(predictions, ["all"])
                .select("decline_at", "challenge_at")
                .first(),
                fraud_rates(scored).first,
                top_by_fraud_rate(
                    scored, "country", COUNTRY_MIN_ROWS, COUNTRIES_SHOWN
                ).collect,
            ],
        )
        high_risk = sorted(
            row.country
            for row in top_countries
            if row.fraud_n * overall.n > overall.fraud_n * row.n
        )
        return cls(*(thresholds or (None, None)), tuple(high_risk))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Policy":
        """Load a policy written by :meth:`save`."""
        if (row := read_single_row(spark, path, _POLICY_SCHEMA)) is None:
            raise FileNotFoundError(f"There is no policy at {path}.")
        return cls(row.decline_at, row.challenge_at, tuple(row.risky_countries))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the policy as a single-row table, overwriting any existing one."""
        write_table(
            create_local_dataframe(spark, [astuple(self)], _POLICY_SCHEMA), path
        )


def decide_purchases(
    scored: DataFrame, model: TreeModel, policy: Policy, report_dir: str
) -> DataFrame:
    """Write the policy and a ``decision`` for each row of a persisted feature table scored by ``model``.

    A high score triggers a decline, a high-velocity device a review, and any other entry in ``reasons`` a challenge.
    ``top_feature`` is the feature with the highest attribution, computed only for purchases that are not approved.
    """
    high_velocity = find_high_velocity_device_purchases(scored).select(
        ROW_ID, F.lit(True).alias("is_busy")
    )
    rules = {
        "high_score": F.col("score") >= policy.decline_at,
        "busy_device": F.col("is_busy"),
        "raised_score": F.col("score") >= policy.challenge_at,
        "new_account": ~is_aged_account(),
        "risky_country": F.col("country").isin(list(policy.risky_countries)),
    }
    reasons = F.array_compact(
        F.array(*(F.when(condition, reason) for reason, condition in rules.items()))
    )
    decision = F.when(rules["high_score"], "decline").when(
        rules["busy_device"], "review"
    )
    decided = materialize(
        scored.join(high_velocity, ROW_ID, "left")
        .withColumn("reasons", reasons)
        .withColumn(
            "decision",
            decision.when(F.size("reasons") > 0, "challenge").otherwise("approve"),
        )
    )

    is_approved = F.col("decision") == "approve"
    output_cols = [ROW_ID, "purchase_time", "score", "decision", "reasons"]
    is_top_sql = f"transform(array(array_max(attributions)), top -> transform(attributions, a -> a >= top - {_TIE_TOLERANCE}D))[0]"
    explained = (
        model.explain(
            decided.filter(~is_approved).drop("margin", "score", "prediction")
        )
        .withColumn(
            "feature_no", F.expr(f"INT(array_position({is_top_sql}, true)) - 1")
        )
        .select(*output_cols, model.encoder.name_of("feature_no").alias("top_feature"))
    )
    policy.save(scored.sparkSession, f"{report_dir}/purchase_policy")
    decisions = explained.unionByName(
        decided.filter(is_approved).select(*output_cols), allowMissingColumns=True
    )
    return write_table(decisions, f"{report_dir}/purchase_decisions")
