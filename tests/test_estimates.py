"""Validate forecasts, trained models and sketches against direct calculations and held-out data."""

from datetime import date, timedelta

import numpy as np
import pytest

from costloom import Period
from costloom.operators import failure_risk, forecast, load_profiles, quality
from costloom.plans import fleet, sql, workload
from costloom.plans import quality as checks
from tests.compare import run_sql
from tests.rows import (
    SmallModel,
    collect_sorted,
    make_job,
    epoch_millis,
    run,
    sample,
    table,
    make_usage,
    values,
)


def test_forecast_recovers_linear_trend_and_weekend_effect(spark):
    days = [date(2024, 3, 6) + timedelta(days=offset) for offset in range(28)]
    costs = [
        100 + 2 * offset - 30 * (day.weekday() >= 5) for offset, day in enumerate(days)
    ]
    records = [make_usage(cost, str(day)) for cost, day in zip(costs, days)]
    records.append(make_usage(None, "2024-03-07", workspace_id="2"))
    model = SmallModel(
        spark, billing_usage=records, workspaces=[("1", "Main"), ("2", "Idle")]
    )
    actual = collect_sorted(
        forecast.workspace_spend_forecast(
            model.cost_by_workspace, Period(days[0], days[20]), 7
        )
    )
    assert [row[:2] for row in actual] == [
        (workspace, day) for workspace in "12" for day in days[21:]
    ]
    expected = [
        (2, cost, total) for cost, total in zip(costs[21:], np.cumsum(costs[21:]))
    ]
    np.testing.assert_allclose([row[2:] for row in actual], expected + [(0, 0, 0)] * 7)


def test_failure_risk_generalizes_to_held_out_runs(spark, large_dir):
    scored = workload.run_failure_risk(spark, large_dir).toArrow().to_pandas()
    runs = run_sql(sql.statement("job_runs_named"), large_dir).to_pandas()
    runs = runs.dropna(subset=["result_state", "usage_date"]).assign(
        failed=runs.result_state == "FAILED"
    )
    training_runs = runs[runs.usage_date < date(2024, 4, 17)]
    assert len(scored) == len(runs) - len(training_runs) > 1_000
    assert scored.failure_risk.between(0, 1).all()

    base_rate = training_runs.failed.mean()
    job_stats = training_runs.groupby(["workspace_id", "job_id"]).failed.agg(
        ["sum", "size"]
    )
    holdout = scored.join(job_stats, on=["workspace_id", "job_id"]).fillna(0)

    def brier_score(risk):
        return ((risk - holdout.failed) ** 2).mean()

    assert brier_score(holdout.failure_risk) < brier_score(base_rate)
    assert brier_score(holdout.failure_risk) <= 1.01 * brier_score(
        (holdout["sum"] + 8 * base_rate) / (holdout["size"] + 8)
    )


def test_failure_risk_avoids_label_leakage_and_scores_unseen_jobs(spark):
    def score_runs(holdout_result, first_scored_day):
        runs = [
            run(1, result_state="FAILED"),
            run(2),
            run(3),
            run(4),
            run(5, result_state=None),
        ]
        runs += [
            run(
                10 + n,
                job_id=n,
                result_state=holdout_result,
                start_time=epoch_millis("2024-04-01"),
            )
            for n in (1, 2)
        ]
        model = SmallModel(spark, jobs=[make_job(1), make_job(2)], job_runs=runs)
        return dict(
            values(
                failure_risk.run_failure_risk(model.runs(), first_scored_day),
                "run_id",
                "failure_risk",
            )
        )

    actual = score_runs("FAILED", date(2024, 4, 1))
    assert actual == score_runs("SUCCESS", date(2024, 4, 1)) == {11: 0.25, 12: 0.25}
    assert set(score_runs("FAILED", date(2024, 1, 1)).values()) == {0}


def test_load_profiles_converge_and_fit_at_least_as_well_as_cpu_quartiles(
    spark, medium_dir
):
    actual = (
        fleet.cluster_load_profiles(spark, medium_dir)
        .toArrow()
        .to_pandas()
        .sort_values("cluster_id")
    )
    feature_columns = list(load_profiles.LOAD_FEATURES.values())
    samples = (
        run_sql("FROM node_timeline", medium_dir)
        .to_pandas()
        .dropna(subset=feature_columns)
    )
    points = samples.groupby("cluster_id")[feature_columns].mean().to_numpy()
    np.testing.assert_allclose(actual[list(load_profiles.LOAD_FEATURES)], points)

    centroids = np.array(
        [points[actual.profile == profile].mean(axis=0) for profile in range(4)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    np.testing.assert_allclose(
        actual.distance, distances[np.arange(len(points)), actual.profile]
    )
    assert (distances.argmin(axis=1) == actual.profile).mean() >= 0.98
    quartiles = np.array_split(points[points[:, 0].argsort(kind="stable")], 4)
    assert (actual.distance**2).sum() <= sum(
        ((quartile - quartile.mean(axis=0)) ** 2).sum() for quartile in quartiles
    )


@pytest.mark.parametrize(
    ("readings", "expected"),
    [([], []), ([5.0], [("c0", 0)]), ([5.0, 9.0], [("c0", 0), ("c1", 0)])],
)
def test_load_profiles_handle_fewer_clusters_than_profiles(spark, readings, expected):
    samples = [
        sample(
            cluster_id=f"c{i}",
            cpu_user_percent=cpu,
            cpu_wait_percent=1,
            mem_used_percent=1,
        )
        for i, cpu in enumerate([*readings, float("nan"), float("-inf"), None])
    ]
    result_df = load_profiles.cluster_load_profiles(
        table(spark, "node_timeline", samples)
    )
    assert collect_sorted(result_df, "cluster_id", "distance") == expected


def test_approx_resource_counts_are_close_to_exact_counts(spark, large_dir, tmp_path):
    exact_counts = run_sql(
        f"""SELECT coalesce(month, 'all'), count(*), count(DISTINCT cluster_id),
                   count(DISTINCT usage_metadata.job_run_id),
                   count(DISTINCT usage_metadata.notebook_id)
            FROM (SELECT *, strftime(usage_date, '%Y-%m') AS month
                  FROM ({sql.statement("priced_usage")}))
            GROUP BY ROLLUP (month) ORDER BY 1""",
        large_dir,
    )
    approx_counts = collect_sorted(
        checks.approx_billed_resources(spark, large_dir, str(tmp_path))
    )
    for approx_row, exact_row in zip(
        approx_counts,
        (tuple(row.values()) for row in exact_counts.to_pylist()),
        strict=True,
    ):
        assert approx_row[:2] == exact_row[:2]
        assert approx_row[2:] == pytest.approx(exact_row[2:], rel=0.03)


def test_sketches_deduplicate_ids_across_months_and_return_zero_for_empty_input(spark):
    def estimate_counts(records):
        priced_df = SmallModel(spark, billing_usage=records).priced_usage
        return collect_sorted(
            quality.approx_billed_resources(
                quality.monthly_resource_sketches(priced_df)
            )
        )

    assert estimate_counts([]) == [("all", 0, 0, 0, 0)]
    assert estimate_counts(
        [make_usage("1"), make_usage("1", "2024-04-01"), make_usage(None, cluster="")]
    ) == [
        ("2024-03", 2, 2, 0, 0),
        ("2024-04", 1, 1, 0, 0),
        ("all", 3, 2, 0, 0),
    ]
