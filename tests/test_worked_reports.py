"""Tests for reports on small inputs with hand-calculated expected results."""

from datetime import date, timedelta
from decimal import Decimal

from costloom import Period
from costloom.operators import (
    chargeback,
    incremental,
    resources,
    spend_watch,
    utilization,
)
from costloom.operators.rightsizing import cluster_rightsizing
from tests.rows import (
    NOON,
    SmallModel,
    at,
    make_attempt,
    collect_sorted,
    make_df,
    epoch_millis,
    run,
    sample,
    select,
    table,
    make_usage,
)

DAY = date(2024, 3, 1)


def test_only_spend_above_iqr_threshold_is_anomalous(spark):
    """Spend before March 5 is 0, 10, 20 and 30, so Q1 = 7.5, Q3 = 22.5 and threshold = 67.5."""
    daily_spend = {1: "10", 2: "30", 4: "20", 5: "68", 6: "69"}
    model = SmallModel(
        spark,
        billing_usage=[make_usage(x, f"2024-03-0{d}") for d, x in daily_spend.items()],
    )
    result_df = spend_watch.spend_anomalies(model.cost_by_workspace, trailing_days=4)
    assert collect_sorted(result_df) == [("1", date(2024, 3, 5), "Main", 68, 15, 67.5)]


def test_late_records_and_corrections_sum_to_final_cost(spark):
    arrivals = [("10", "ORIGINAL", 1), ("5", "ORIGINAL", 2), ("-10", "RETRACTION", 9)]
    arrivals.append(("7", "RESTATEMENT", 9))
    records = [
        make_usage(
            quantity,
            record_type=record_type,
            ingestion_date=DAY + timedelta(days=delay),
        )
        for quantity, record_type, delay in arrivals
    ]
    cost_df = SmallModel(spark, billing_usage=records).priced_usage
    assert collect_sorted(spend_watch.usage_restatements(cost_df)) == [
        (DAY, 10, 5, -3, 12, 9)
    ]


def test_rightsizing_uses_p95_utilization(spark):
    """20% of 16 cores equals 80% of 4 cores, but 30% of 64 MB does not fit in 16 MB."""
    node_types_df = table(
        spark, "node_types", [("lean", 4, 16), ("roomy", 4, 32), ("large", 16, 64)]
    )
    base_fields = {
        "node_type": "large",
        "cpu_system_percent": 5,
        "mem_used_percent": 30,
    }
    samples = [
        sample(cpu_user_percent=cpu_pct, **base_fields) for cpu_pct in [15] * 99 + [95]
    ]
    samples += [
        sample(cpu_user_percent=90, cluster_id="hot", **base_fields),
        sample(**base_fields),
    ]
    assert collect_sorted(
        cluster_rightsizing(table(spark, "node_timeline", samples), node_types_df)
    ) == [
        ("c", "worker", "large", 100, 20, 30, "roomy", 12),
        ("hot", "worker", "large", 1, 95, 30, None, None),
    ]


def test_unfinished_run_behind_its_workspace_watermark_is_stalled(spark):
    early_start = {"start_time": epoch_millis("2024-03-01 10:30")}
    runs = [
        run(1, result_state=None, **early_start),
        run(2, **early_start),
        run(3, result_state=None),
    ]
    runs.append(run(4, result_state=None, workspace_id="2", **early_start))
    result_df = incremental.stalled_runs(table(spark, "job_runs", runs))
    assert collect_sorted(result_df, "run_id", "hours_behind_mark") == [(1, 1.5)]


def test_failed_run_cost_is_prorated_and_excludes_in_progress_runs(spark):
    result_states = ["SUCCESS", "FAILED", "TIMEDOUT", None]
    model = SmallModel(
        spark,
        billing_usage=[make_usage("90")],
        job_runs=[run(n, result_state=state) for n, state in enumerate(result_states)],
        job_runs_tasks=[
            make_attempt(0, 5),
            make_attempt(1, 2),
            make_attempt(2, 1),
            make_attempt(3, 1),
        ],
    )
    result_df = chargeback.failed_run_cost(model.run_weighted_cost, Period(DAY, DAY))
    assert collect_sorted(result_df) == [
        ("1", 1, "job 1", 2, 30, 90, Decimal("0.3333"))
    ]


def test_run_started_before_period_is_still_charged(spark):
    early_run = run(
        1, start_time=epoch_millis("2024-02-01"), snapshot_time=at("2024-02-02")
    )
    tasks = [
        make_attempt(1, 5),
        make_attempt(2, 5, start_time=epoch_millis("2024-03-02")),
    ]
    model = SmallModel(
        spark,
        billing_usage=[make_usage("8")],
        job_runs=[early_run, run(2)],
        job_runs_tasks=tasks,
    )
    model.period = Period(DAY, DAY)
    assert collect_sorted(model.runs_of_attempts, "run_id") == [(1,)]
    assert collect_sorted(model.run_weighted_cost, "run_id", "total_cost") == [(1, 8)]


def test_idle_cost_is_proportional_to_idle_samples(spark):
    samples = [
        sample(cpu_user_percent=x, cpu_system_percent=1) for x in (9, 10, 41, 60, None)
    ]
    cost_df = SmallModel(spark, billing_usage=[make_usage("20")]).priced_usage
    result_df = utilization.idle_cluster_cost(
        cost_df, table(spark, "node_timeline", samples)
    )
    assert collect_sorted(result_df) == [("c", DAY, 4, 1, 31, 20, 5)]


def test_warehouse_cost_is_allocated_by_statement_duration(spark):
    warehouse = {"usage_metadata": {"warehouse_id": "w"}}
    records = [
        make_usage("10", **warehouse),
        make_usage("99"),
        make_usage("4", "2024-03-02", **warehouse),
    ]
    history = [
        select(n, None, executed_by=user, end_time=at(NOON) + timedelta(days=days))
        for n, (user, days) in enumerate(
            [("ann", 1), ("ann", 1), (None, 1), ("bob", 0)]
        )
    ]
    cost_df = SmallModel(spark, billing_usage=records).priced_usage
    result_df = resources.warehouse_chargeback(
        cost_df, table(spark, "query_history", history)
    )
    assert collect_sorted(
        result_df, "usage_date", "executed_by", "statement_count", "user_cost"
    ) == [
        (DAY, None, 1, Decimal("3.3333")),
        (DAY, "ann", 2, Decimal("6.6667")),
        (date(2024, 3, 2), None, 0, 4),
    ]


def test_usage_cost_is_attributed_to_each_referenced_resource(spark):
    records = [
        make_usage(x, usage_metadata={"notebook_id": "7", "warehouse_id": "07"})
        for x in "34"
    ]
    resource_dfs = {
        resource_type: make_df(
            spark, f"{key} int, {name} string, `{owner}` string", [(7, "seven", None)]
        )
        for resource_type, (_, key, name, owner) in resources.RESOURCES.items()
    }
    cost_df = SmallModel(spark, billing_usage=records).priced_usage
    result_df = resources.cost_by_resource(cost_df, resource_dfs)
    assert collect_sorted(
        result_df, "resource_type", "resource_name", "is_listed", "est_total_cost"
    ) == [
        ("notebook", "seven", True, 7),
        ("warehouse", None, False, 7),
    ]
