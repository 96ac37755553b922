"""Estimate a run's failure probability from its job's run history."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costloom.operators.frames import aggregate, with_columns
from costloom.operators.skew import skew_join
from costloom.session import checkpoint
from costloom.sources.schemas import JOB_KEY

# Candidate weights for the prior (the overall failure rate), expressed as pseudo-counts of runs.
PRIOR_WEIGHTS = (1, 2, 3, 4, 6, 8, 12, 16, 24, 32, 64)


@dataclass(frozen=True)
class FailureModel:
    """Per-job failure rates, smoothed toward the overall rate for jobs with few runs."""

    job_records: DataFrame
    overall_rate: float
    prior_weight: float

    @classmethod
    def fit(cls, runs: DataFrame) -> "FailureModel":
        """Fit the model on runs with a boolean `failed` column.

        Selects the prior weight that minimizes leave-one-out squared error. Leaving a run out only
        changes its own job's counts, so the error can be computed from the counts in one pass.
        """
        job_counts = checkpoint(
            aggregate(runs, JOB_KEY, runs="count(*)", failures="count_if(failed)")
        )
        overall_rate = job_counts.selectExpr(
            "coalesce(sum(failures) / sum(runs), 0D)"
        ).first()[0]

        def squared_error_expr(weight: float) -> str:
            prior = f"{weight * overall_rate:.17e}D"
            denominator = f"(runs - 1 + {weight})"
            return f"""coalesce(sum(
                failures * pow(1 - (failures - 1 + {prior}) / {denominator}, 2)
                + (runs - failures) * pow((failures + {prior}) / {denominator}, 2)), 0)"""

        errors = job_counts.selectExpr(*map(squared_error_expr, PRIOR_WEIGHTS)).first()
        return cls(job_counts, overall_rate, min(zip(errors, PRIOR_WEIGHTS))[1])

    def score(self, runs: DataFrame) -> DataFrame:
        """Add a `failure_risk` column. Unseen jobs default to the overall rate."""
        prior = f"{self.prior_weight * self.overall_rate:.17e}D"
        risk_expr = f"(coalesce(failures, 0) + {prior}) / (coalesce(runs, 0) + {self.prior_weight})"
        joined = skew_join(runs, self.job_records, JOB_KEY, "left")
        return with_columns(joined, failure_risk=risk_expr).drop("runs", "failures")


def run_failure_risk(runs: DataFrame, cutoff_date: date) -> DataFrame:
    """Train on finished runs before `cutoff_date` and score those on or after it."""
    finished = with_columns(
        runs.where("result_state IS NOT NULL"), failed="result_state = 'FAILED'"
    )
    is_training = F.col("usage_date") < cutoff_date
    scored = FailureModel.fit(finished.where(is_training)).score(
        finished.where(~is_training)
    )
    return scored.select("workspace_id", "run_id", "job_id", "failed", "failure_risk")
