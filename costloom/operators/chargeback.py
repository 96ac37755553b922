"""Reports on allocated cost: chargeback by creator, cost by job, and retry cost."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costloom.config import DEFAULT_SCOPE, Period, Scope, filter_by_period
from costloom.functions import money
from costloom.operators.apportion import WEIGHTED_COST
from costloom.operators.frames import aggregate, with_columns
from costloom.operators.skew import with_total
from costloom.sources.schemas import JOB_KEY

CREATOR_DAY_KEY = ("job_run_creator", "usage_date")


def creator_daily_share(creator_cost: DataFrame) -> DataFrame:
    """Return each creator's daily cost and share of the day's total, sorted by date, then cost."""
    cost_column = f"creator_{WEIGHTED_COST}"
    daily_cost = aggregate(
        creator_cost, CREATOR_DAY_KEY, **{cost_column: f"sum({WEIGHTED_COST})"}
    )
    return (
        with_total(daily_cost, cost_column, "day_cost", by=["usage_date"])
        .selectExpr(
            *CREATOR_DAY_KEY,
            cost_column,
            f"{money.share(cost_column, 'day_cost', 4)} AS daily_pct_cost",
        )
        .orderBy("usage_date", F.desc(cost_column))
    )


def _compute_chargeback(
    creator_cost: DataFrame, period: Period, keys: Sequence[str]
) -> DataFrame:
    """Return the cost per key, rounded to cents, and that amount's share of the period total."""
    cost_by_key = aggregate(
        filter_by_period(creator_cost, period), keys, cost=f"sum({WEIGHTED_COST})"
    )
    return with_total(cost_by_key, "cost", "period_cost").selectExpr(
        *keys,
        "round(period_cost, 2) AS total_cluster_cost",
        "round(cost, 2) AS creator_cost",
        f"{money.share('creator_cost', 'period_cost', 2)} AS pct_attribution",
    )


def chargeback_by_creator(creator_cost: DataFrame, period: Period) -> DataFrame:
    """Return each creator's chargeback for the period, sorted by cost descending."""
    return _compute_chargeback(creator_cost, period, ["job_run_creator"]).orderBy(
        F.desc("creator_cost")
    )


def chargeback_by_creator_day(creator_cost: DataFrame, period: Period) -> DataFrame:
    """Return each creator's daily chargeback. Shares are still relative to the period total."""
    return _compute_chargeback(creator_cost, period, CREATOR_DAY_KEY)


def chargeback_month_pivot(creator_cost: DataFrame, period: Period) -> DataFrame:
    """Sum daily chargebacks into one `cost_<year>_<month>` column per month of the period."""
    monthly_aggregations = {
        f"cost_{month:%Y_%m}": (
            f"sum(creator_cost) FILTER (WHERE trunc(usage_date, 'month') = DATE '{month}')"
        )
        for month in period.months()
    }
    return aggregate(
        chargeback_by_creator_day(creator_cost, period),
        ["job_run_creator"],
        **monthly_aggregations,
    )


def _monthly_cluster_cost(
    job_cost: DataFrame, scope: Scope, keys: Sequence[str]
) -> DataFrame:
    return aggregate(
        with_columns(scope.narrow(job_cost), usage_month="trunc(usage_date, 'month')"),
        [*keys, "usage_month", "cluster_data_security_mode"],
        est_tot_cost=f"sum({WEIGHTED_COST})",
    )


def shared_cluster_cost(job_cost: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Return the cost allocated to jobs per cluster name, month and security mode."""
    return _monthly_cluster_cost(job_cost, scope, ["cluster_name"])


def shared_cluster_job_cost(
    job_cost: DataFrame, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Break down `shared_cluster_cost` by job name and workspace name."""
    return _monthly_cluster_cost(
        job_cost, scope, ["cluster_name", "job_name", "workspace_name"]
    )


def cost_by_attempt_type(run_cost: DataFrame, period: Period) -> DataFrame:
    """Return the cost of runs with and without retries, per job name."""
    keys = ["job_name", "attempt_type"]
    return aggregate(
        filter_by_period(run_cost, period), keys, total_cost="sum(total_cost)"
    )


def retry_cost(
    run_cost: DataFrame, period: Period, by: Sequence[str] = ()
) -> DataFrame:
    """Return the cost of retried runs per cluster name and job name, including first attempts."""
    retried_runs = filter_by_period(run_cost, period).where("attempt_type = 'RETRY'")
    return aggregate(
        retried_runs, ["cluster_name", "job_name", *by], retry_cost="sum(total_cost)"
    )


def retry_cost_by_error(run_cost: DataFrame, period: Period) -> DataFrame:
    """Break down `retry_cost` by day and by the run's final result state and message."""
    return retry_cost(
        run_cost, period, by=["usage_date", "result_state", "state_message"]
    )


def failed_run_cost(run_cost: DataFrame, period: Period) -> DataFrame:
    """Return the cost of unsuccessful runs for each job that has any, highest cost first."""
    failed_filter = "FILTER (WHERE result_state != 'SUCCESS')"
    job_totals = aggregate(
        filter_by_period(run_cost, period),
        [*JOB_KEY, "job_name"],
        failed_runs=f"count(DISTINCT run_id) {failed_filter}",
        failed_cost=f"sum(total_cost) {failed_filter}",
        total_cost="sum(total_cost)",
    )
    with_share = with_columns(
        job_totals, failed_share=money.share("failed_cost", "total_cost", 4)
    )
    return with_share.where("failed_runs > 0").orderBy(F.desc("failed_cost"))
