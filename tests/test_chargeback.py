from datetime import date
from decimal import Decimal

import pytest

from costloom import CostModel, Period
from costloom.operators import apportion, chargeback
from costloom.operators.activity import split_at_midnight
from costloom.operators.apportion import WEIGHTED_COST
from costloom.operators.frames import aggregate, cast_decimals_to_double
from tests.rows import (
    SmallModel,
    at,
    make_attempt,
    collect_sorted,
    make_job,
    epoch_millis,
    run,
    make_usage,
    values,
    make_cluster_version,
)


def test_cost_is_allocated_in_proportion_to_task_time(spark):
    model = SmallModel(
        spark,
        billing_usage=[make_usage("50"), make_usage("10", workspace_id=None)],
        job_runs=[run(1), run(2, creator_user_name="bob")],
        job_runs_tasks=[make_attempt(1, 600_000), make_attempt(2, 1_800_000)],
    )
    day = date(2024, 3, 1)
    shares_df = chargeback.creator_daily_share(model.creator_weighted_cost)
    assert values(shares_df) == [("bob", day, 45, 0.75), ("ann", day, 15, 0.25)]

    pivot_df = chargeback.chargeback_month_pivot(
        model.creator_weighted_cost, Period(date(2023, 12, 31), day)
    )
    assert pivot_df.columns[1:] == [
        "cost_2023_12",
        "cost_2024_01",
        "cost_2024_02",
        "cost_2024_03",
    ]
    assert collect_sorted(pivot_df) == [
        ("ann", None, None, None, 15),
        ("bob", None, None, None, 45),
    ]


def test_each_grain_is_rounded_once_and_remainders_are_unallocated(spark):
    model = SmallModel(
        spark,
        billing_usage=[make_usage("1")],
        job_runs=[run(run_id) for run_id in range(3)],
        job_runs_tasks=[make_attempt(run_id, 1_000) for run_id in range(3)],
    )
    assert values(model.run_weighted_cost, "total_cost") == [(Decimal("0.3333"),)] * 3
    assert values(model.job_weighted_cost, WEIGHTED_COST) == [(1,)]


def test_allocated_cost_is_null_for_day_with_zero_task_time(spark):
    model = SmallModel(
        spark,
        billing_usage=[make_usage("1")],
        job_runs=[run(1)],
        job_runs_tasks=[make_attempt(1, 0)],
    )
    chargeback_df = chargeback.chargeback_by_creator(
        model.creator_weighted_cost, Period(date.min, date.max)
    )
    assert values(chargeback_df) == [("ann", None, None, None)]


def test_retries_use_own_start_date_and_latest_snapshot(spark):
    model = SmallModel(
        spark,
        jobs=[make_job(1), make_job(1)],
        job_runs=[
            run(1, result_state=None, snapshot_time=at("2024-03-01")),
            run(1),
            run(1),
        ],
        job_runs_tasks=[
            make_attempt(1, 7, start_time=epoch_millis("2024-02-29 23:59:59.999")),
            make_attempt(1, 99, number=1, snapshot_time=at("2024-03-01")),
            make_attempt(1, 10, number=1),
            make_attempt(1, None, number=2),
        ],
    )
    columns = (
        "usage_date",
        "result_state",
        "task_retries",
        "attempt_type",
        "job_run_exec_duration",
    )
    assert collect_sorted(model.run_duration, *columns) == [
        (date(2024, 2, 29), "SUCCESS", 0, "INITIAL", 7),
        (date(2024, 3, 1), "SUCCESS", 2, "RETRY", 10),
    ]


def test_job_and_run_ids_are_scoped_by_workspace(spark):
    model = SmallModel(
        spark,
        workspaces=[("1", "Main"), ("2", "Lab")],
        jobs=[make_job(1), make_job(1, workspace_id="2", name="other")],
        job_runs=[run(1), run(1, workspace_id="2"), run(1, workspace_id="3")],
        job_runs_tasks=[
            make_attempt(1, 5),
            make_attempt(1, 6, workspace_id="2"),
            make_attempt(1, 7, workspace_id="3"),
        ],
    )
    assert collect_sorted(model.run_duration, "job_name", "job_run_exec_duration") == [
        ("job 1", 5),
        ("other", 6),
    ]


def test_cluster_uses_latest_name(spark):
    history = [
        make_cluster_version("c", "b"),
        make_cluster_version("c", "a", "2024-02-01"),
        make_cluster_version("c", None, "2024-02-01"),
    ]
    latest_df = SmallModel(spark, cluster_history=history).clusters_latest
    assert values(latest_df, "cluster_name", "data_security_mode") == [("a", "")]


def test_duplicate_cluster_in_snapshot_is_charged_once(spark):
    pinned = [
        {"cluster_id": "c", "data_security_mode": mode, "last_activity_time": time}
        for mode, time in [("OLD", None), ("NEW", 2), ("NEW", 2)]
    ]
    model = SmallModel(
        spark,
        clusters_pinned=pinned,
        billing_usage=[make_usage("1")],
        job_runs=[run(1)],
        job_runs_tasks=[make_attempt(1, 5)],
    )
    costs = values(model.job_weighted_cost, "cluster_data_security_mode", WEIGHTED_COST)
    assert costs == [("NEW", 1)]


def test_reconciliation_accounts_for_total_billed_cost(spark):
    model = SmallModel(
        spark,
        cluster_history=[
            make_cluster_version("c", "busy"),
            make_cluster_version("idle", "idle"),
        ],
        billing_usage=[
            make_usage("1", cluster=None),
            make_usage("2", cluster="unknown"),
            make_usage("4", cluster="idle"),
            make_usage("80"),
            make_usage(None),
        ],
        job_runs=[run(1)],
        job_runs_tasks=[make_attempt(1, 3_000), make_attempt(404, 1_000)],
    )
    reconciliation_df = apportion.cost_reconciliation(
        model.priced_usage,
        model.task_time,
        model.run_duration,
        model.table("cluster_history"),
    )
    assert values(cast_decimals_to_double(reconciliation_df)) == [
        (date(2024, 3, 1), 87, 1, 2, 4, 20, 60)
    ]


def test_task_spanning_midnight_can_be_charged_per_day(spark):
    hour_ms = 3_600_000
    start_ms = epoch_millis("2024-03-01 23:00")
    model = SmallModel(
        spark,
        billing_usage=[
            make_usage("10"),
            make_usage("20", "2024-03-02"),
            make_usage("40", "2024-03-03"),
        ],
        job_runs=[run(1), run(2), run(3)],
        job_runs_tasks=[
            make_attempt(1, 25 * hour_ms, start_time=start_ms),
            make_attempt(2, hour_ms),
            make_attempt(3, None),
        ],
    )
    costs_df = model.run_cost_by_day_worked
    assert collect_sorted(
        costs_df, "run_id", "usage_date", "job_run_exec_duration", "total_cost"
    ) == [
        (1, date(2024, 3, 1), hour_ms, 5),
        (1, date(2024, 3, 2), 24 * hour_ms, 20),
        (2, date(2024, 3, 1), hour_ms, 5),
        (3, date(2024, 3, 1), None, None),
    ]


def test_split_at_midnight_preserves_total_task_time(spark, medium_dir):
    attempts_df = CostModel(spark, medium_dir).task_time
    reaggregated_df = aggregate(
        split_at_midnight(attempts_df),
        ["task_id"],
        start="min(start_time)",
        ms="sum(execution_duration)",
    )
    assert collect_sorted(reaggregated_df) == collect_sorted(
        attempts_df, "task_id", "start_time", "execution_duration"
    )


def test_period_rejects_end_before_start():
    with pytest.raises(ValueError):
        Period(date(2024, 3, 2), date(2024, 3, 1))
