"""Allocate each cluster's daily cost to runs, jobs and creators in proportion to task time.

Shares are rounded per output row and remainders are left unallocated. Days without tasks and time
from tasks with no matching run are also unallocated; `cost_reconciliation` accounts for them.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from costloom.functions import money
from costloom.operators.activity import CLUSTER_DAY_KEY, CREATOR_GRAIN, JOB_GRAIN
from costloom.operators.frames import aggregate, with_columns
from costloom.operators.skew import skew_join
from costloom.sources.schemas import RUN_KEY

WEIGHTED_COST = "exec_duration_weighted_cluster_cost"


def _sum_cluster_task_time(attempts: DataFrame) -> DataFrame:
    return aggregate(
        attempts,
        CLUSTER_DAY_KEY,
        day_cluster_task_exec_duration="sum(execution_duration)",
    )


def cluster_day_cost(
    priced_usage: DataFrame,
    attempts: DataFrame,
    clusters: DataFrame,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return cost and task time for each known cluster and day that has both.

    `by` adds grouping columns for the cost, such as the billed workspace; task time remains the
    cluster-day total. Both sides are aggregated before the join to avoid fan-out.
    """
    aggregations = {
        "day_cluster_est_infra_cost": "sum(est_infra_cost)",
        "day_cluster_est_dbu_cost": "sum(est_dbu_cost)",
        "day_cluster_est_total_cost": "sum(est_total_cost)",
    }
    return (
        aggregate(priced_usage, [*CLUSTER_DAY_KEY, *by], **aggregations)
        .join(_sum_cluster_task_time(attempts), list(CLUSTER_DAY_KEY))
        .join(clusters, "cluster_id")
        .selectExpr(
            "usage_date",
            "cluster_id",
            *by,
            "cluster_name",
            "data_security_mode AS cluster_data_security_mode",
            "cluster_source",
            *aggregations,
            "day_cluster_task_exec_duration",
        )
    )


def _allocate_costs(
    weights: DataFrame, cluster_days: DataFrame, weight: str, **cost_columns: str
) -> DataFrame:
    """Add each row's duration in minutes and its prorated share of each daily cost.

    `cost_columns` maps output column names to the daily cost columns to prorate.
    """
    share_exprs = {
        name: money.prorate(cost_column, weight, "day_cluster_task_exec_duration")
        for name, cost_column in cost_columns.items()
    }
    joined = skew_join(weights, cluster_days, CLUSTER_DAY_KEY)
    return with_columns(
        joined,
        cluster_day_exec_duration_mins=money.millis_to_minutes(weight),
        **share_exprs,
    )


def run_weighted_cost(run_durations: DataFrame, cluster_days: DataFrame) -> DataFrame:
    """Return each run's infrastructure, DBU and total cost per cluster and day."""
    cost_columns = {
        "infra_cost": "day_cluster_est_infra_cost",
        "dbu_cost": "day_cluster_est_dbu_cost",
        "total_cost": "day_cluster_est_total_cost",
    }
    return _allocate_costs(
        run_durations, cluster_days, "job_run_exec_duration", **cost_columns
    ).select(
        *RUN_KEY,
        *CLUSTER_DAY_KEY,
        "job_id",
        "job_name",
        "cluster_name",
        "result_state",
        "state_message",
        "attempt_type",
        "job_run_exec_duration",
        "cluster_day_exec_duration_mins",
        *cost_columns,
    )


def job_weighted_cost(job_durations: DataFrame, cluster_days: DataFrame) -> DataFrame:
    """Return each job's total cost per cluster, day, creator and outcome."""
    cost_columns = {WEIGHTED_COST: "day_cluster_est_total_cost"}
    return _allocate_costs(
        job_durations, cluster_days, "job_runs_exec_duration", **cost_columns
    ).select(
        *JOB_GRAIN,
        "workspace_name",
        "job_name",
        "attempt_type",
        "cluster_name",
        "cluster_data_security_mode",
        "job_runs_exec_duration",
        "cluster_day_exec_duration_mins",
        WEIGHTED_COST,
    )


def creator_weighted_cost(
    creator_durations: DataFrame, cluster_days: DataFrame
) -> DataFrame:
    """Return each creator's total cost per cluster, day and outcome."""
    cost_columns = {WEIGHTED_COST: "day_cluster_est_total_cost"}
    return _allocate_costs(
        creator_durations, cluster_days, "job_creator_exec_duration", **cost_columns
    ).select(
        *CREATOR_GRAIN,
        "workspace_name",
        "attempt_type",
        "cluster_name",
        "job_creator_exec_duration",
        "cluster_day_exec_duration_mins",
        WEIGHTED_COST,
    )


def cost_reconciliation(
    priced_usage: DataFrame,
    attempts: DataFrame,
    run_durations: DataFrame,
    cluster_history: DataFrame,
) -> DataFrame:
    """Break down daily billed cost into cost allocated to runs and four unallocated categories."""
    known_clusters = cluster_history.selectExpr(
        "cluster_id", "true AS is_known"
    ).distinct()
    run_totals = aggregate(
        run_durations, CLUSTER_DAY_KEY, run_ms="sum(job_run_exec_duration)"
    )
    cluster_days = (
        aggregate(
            priced_usage, CLUSTER_DAY_KEY, billed="coalesce(sum(est_total_cost), 0)"
        )
        .join(_sum_cluster_task_time(attempts), list(CLUSTER_DAY_KEY), "left")
        .join(run_totals, list(CLUSTER_DAY_KEY), "left")
        .join(known_clusters, "cluster_id", "left")
        .selectExpr(
            "usage_date",
            "billed",
            "coalesce(run_ms, 0) AS run_ms",
            "nullif(day_cluster_task_exec_duration, 0) AS task_ms",
            """CASE WHEN cluster_id IS NULL THEN 'no_cluster'
                    WHEN is_known IS NULL THEN 'unknown_cluster'
                    WHEN task_ms IS NULL THEN 'no_task'
                    ELSE 'split' END AS fate""",
        )
    )

    def build_sum_expr(category: str, amount_expr: str = "billed") -> str:
        return f"sum(IF(fate = '{category}', {amount_expr}, 0))"

    return aggregate(
        cluster_days,
        ["usage_date"],
        billed_cost="sum(billed)",
        no_cluster_cost=build_sum_expr("no_cluster"),
        unknown_cluster_cost=build_sum_expr("unknown_cluster"),
        no_task_cost=build_sum_expr("no_task"),
        orphan_task_cost=build_sum_expr(
            "split", "billed * ((task_ms - run_ms) / task_ms)"
        ),
        apportioned_cost=build_sum_expr("split", "billed * (run_ms / task_ms)"),
    )
