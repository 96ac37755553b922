"""Queries for allocating shared cluster cost by task duration and charging it back."""

from pyspark.sql import DataFrame, SparkSession

from costloom.config import DEFAULT_SCOPE, Period, Scope
from costloom.model import CostModel
from costloom.operators import apportion, chargeback, resources
from costloom.operators.frames import cast_decimals_to_double
from costloom.plans import defaults
from costloom.sources.inputs import Inputs


def run_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return task duration and retries per run, cluster and day."""
    return CostModel.open(spark, data_dir).run_duration


def job_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return task duration per job, cluster, day, creator and result state."""
    return CostModel.open(spark, data_dir).job_duration


def creator_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return task duration per creator, cluster, day and result state."""
    return CostModel.open(spark, data_dir).creator_duration


def cluster_day_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cost and total task duration per cluster and day."""
    return cast_decimals_to_double(CostModel.open(spark, data_dir).cluster_day_cost)


def run_weighted_cost(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> DataFrame:
    """Return the daily cluster cost allocated to each run."""
    return cast_decimals_to_double(
        CostModel.open(spark, data_dir, period).run_weighted_cost
    )


def run_costs(
    spark: SparkSession, data_dir: str, period: Period = defaults.RUN_COST_PERIOD
) -> DataFrame:
    """Return the allocated cost of runs in a period, regardless of result state."""
    return run_weighted_cost(spark, data_dir, period)


def job_weighted_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily cluster cost allocated to each job."""
    return cast_decimals_to_double(CostModel.open(spark, data_dir).job_weighted_cost)


def creator_weighted_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily cluster cost allocated to each creator."""
    return cast_decimals_to_double(
        CostModel.open(spark, data_dir).creator_weighted_cost
    )


def creator_daily_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each creator's daily cost and share of the daily total."""
    costs = CostModel.open(spark, data_dir).creator_weighted_cost
    return cast_decimals_to_double(chargeback.creator_daily_share(costs))


def chargeback_by_creator(
    spark: SparkSession, data_dir: str, period: Period = defaults.CHARGEBACK_PERIOD
) -> DataFrame:
    """Return the cluster cost charged back to each creator for their runs in a period."""
    costs = CostModel.open(spark, data_dir, period).creator_weighted_cost
    return cast_decimals_to_double(chargeback.chargeback_by_creator(costs, period))


def chargeback_by_creator_day(
    spark: SparkSession,
    data_dir: str,
    period: Period = defaults.DAILY_CHARGEBACK_PERIOD,
) -> DataFrame:
    """Return the chargeback for a period by creator and day."""
    costs = CostModel.open(spark, data_dir, period).creator_weighted_cost
    return cast_decimals_to_double(chargeback.chargeback_by_creator_day(costs, period))


def chargeback_month_pivot(
    spark: SparkSession,
    data_dir: str,
    period: Period = defaults.DAILY_CHARGEBACK_PERIOD,
) -> DataFrame:
    """Return each creator's chargeback for a period, pivoted by month."""
    costs = CostModel.open(spark, data_dir, period).creator_weighted_cost
    return cast_decimals_to_double(chargeback.chargeback_month_pivot(costs, period))


def shared_cluster_cost(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the cost allocated to jobs per cluster name, month and security mode."""
    costs = CostModel.open(spark, data_dir, scope.period).job_weighted_cost
    return cast_decimals_to_double(chargeback.shared_cluster_cost(costs, scope))


def shared_cluster_job_cost(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the allocated cost per job, cluster, workspace and month."""
    costs = CostModel.open(spark, data_dir, scope.period).job_weighted_cost
    return cast_decimals_to_double(chargeback.shared_cluster_job_cost(costs, scope))


def cost_by_attempt_type(
    spark: SparkSession, data_dir: str, period: Period = defaults.RUN_COST_PERIOD
) -> DataFrame:
    """Compare the cost of runs with and without retries for each job name."""
    costs = CostModel.open(spark, data_dir, period).run_weighted_cost
    return cast_decimals_to_double(chargeback.cost_by_attempt_type(costs, period))


def retry_cost(
    spark: SparkSession, data_dir: str, period: Period = defaults.RETRY_PERIOD
) -> DataFrame:
    """Return the cost of retried runs per cluster name and job name."""
    return cast_decimals_to_double(
        chargeback.retry_cost(
            CostModel.open(spark, data_dir, period).run_weighted_cost, period
        )
    )


def retry_cost_by_error(
    spark: SparkSession, data_dir: str, period: Period = defaults.RETRY_PERIOD
) -> DataFrame:
    """Return the cost of retried runs by day, final result state and error message."""
    costs = CostModel.open(spark, data_dir, period).run_weighted_cost
    return cast_decimals_to_double(chargeback.retry_cost_by_error(costs, period))


def cost_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily billed cost with run allocations, breaking down unallocated cost by reason."""
    model = CostModel.open(spark, data_dir)
    cluster_history = model.table("cluster_history")
    return cast_decimals_to_double(
        apportion.cost_reconciliation(
            model.priced_usage, model.task_time, model.run_duration, cluster_history
        )
    )


def failed_run_cost(
    spark: SparkSession, data_dir: str, period: Period = defaults.RUN_COST_PERIOD
) -> DataFrame:
    """Return the cost of failed, timed-out and cancelled runs per job."""
    costs = CostModel.open(spark, data_dir, period).run_weighted_cost
    return cast_decimals_to_double(chargeback.failed_run_cost(costs, period))


def run_cost_by_day_worked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate cluster cost to runs, splitting tasks that span midnight across days."""
    return cast_decimals_to_double(
        CostModel.open(spark, data_dir).run_cost_by_day_worked
    )


def warehouse_chargeback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each workspace's daily SQL warehouse cost to users by statement duration."""
    query_history = Inputs(spark, data_dir).read("query_history")
    priced_usage = CostModel.open(spark, data_dir).priced_usage
    return cast_decimals_to_double(
        resources.warehouse_chargeback(priced_usage, query_history)
    )
