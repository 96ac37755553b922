import random
from datetime import date

import numpy as np
import pytest

from costloom import Period
from costloom.operators import durations, reliability
from costloom.operators.activity import filter_loads_for_period
from tests.rows import (
    SmallModel,
    at,
    make_attempt,
    collect_sorted,
    make_job,
    epoch_millis,
    run,
    values,
)

MARCH = Period(date(2024, 3, 1), date(2024, 3, 31))


@pytest.fixture(scope="module")
def run_times():
    """Run durations in milliseconds by job ID. Job 1 spans many buckets, with duplicates and gaps."""
    rng = random.Random(3)
    durations_ms = [rng.randrange(40) * 77_777 + rng.randrange(5) for _ in range(3_001)]
    return {
        1: [*durations_ms, None],
        2: [1_000, 2_000, 3_000, 4_000],
        3: [5_000],
        4: [None],
    }


@pytest.fixture(scope="module")
def timed_runs(spark, run_times):
    runs = [
        run(job_id * 10_000 + index, job_id=job_id, execution_duration=ms)
        for job_id, durations_ms in run_times.items()
        for index, ms in enumerate(durations_ms)
    ]
    runs.append(run(0, job_id=2, execution_duration=9_000_000, result_state="FAILED"))
    return SmallModel(
        spark,
        jobs=[make_job(1, name=None), make_job(2), make_job(3), make_job(4)],
        job_runs=runs,
    ).runs()


def test_variance_and_exact_quartiles(timed_runs, run_times):
    seconds = np.array(run_times[1][:-1]) / 1000
    expected_stats = [seconds.var(ddof=1), seconds.max(), seconds.min(), seconds.mean()]
    actual = values(durations.duration_variance(timed_runs, MARCH))
    assert [row[:2] for row in actual] == [
        (None, 1),
        ("job 2", 2),
        ("job 3", 3),
        ("job 4", 4),
    ]
    assert [row[2:] for row in actual] == [
        pytest.approx(
            (*expected_stats, *np.quantile(seconds, [0.25, 0.5, 0.75])), rel=1e-12
        ),
        pytest.approx((5 / 3, 4, 1, 2.5, 1.75, 2.5, 3.25)),
        (None, 5, 5, 5, 5, 5, 5),
        (None,) * 7,
    ]


def test_duration_variance_supports_pagination(timed_runs):
    page_df = durations.duration_variance(timed_runs, MARCH, top_n=2, skip=1)
    assert values(page_df, "job_name", "variance_rank") == [("job 2", 2), ("job 3", 3)]


def test_approx_quantile_rank_error_is_within_one_percent(timed_runs, run_times):
    estimates = collect_sorted(durations.approx_duration_quartiles(timed_runs))
    assert [row[:2] for row in estimates] == [(None, 3_001), ("job 2", 4), ("job 3", 1)]
    for (_, count, *quantiles), durations_ms in zip(estimates, run_times.values()):
        seconds = np.array(durations_ms[:count]) / 1000
        assert quantiles == sorted(quantiles)
        for probability, estimate in zip([0.25, 0.5, 0.75, 0.95], quantiles):
            assert (seconds < estimate).sum() <= (probability + 0.01) * count + 1
            assert (seconds <= estimate).sum() >= (probability - 0.01) * count - 1


def test_busiest_jobs_timeline_breaks_ties_by_lowest_job_id(timed_runs):
    timeline_df = durations.busiest_jobs_timeline(timed_runs, MARCH, top_n=3)
    assert set(values(timeline_df, "job_id", "num_runs")) == {
        (1, 3_002),
        (2, 5),
        (3, 1),
    }


@pytest.fixture(scope="module")
def retried(spark):
    return SmallModel(
        spark,
        jobs=[make_job(1), make_job(2)],
        job_runs=[
            run(1, start_time=1),
            run(2, start_time=None),
            run(4, job_id=2, start_time=10**12),
        ],
        job_runs_tasks=[
            make_attempt(1, 1, number=1, start_time=100),
            make_attempt(1, 1, number=2, start_time=900),
            make_attempt(2, 1, start_time=150),
            make_attempt(2, 1, number=1, start_time=200),
            make_attempt(3, 1, number=1, start_time=200),
            make_attempt(4, 1, job_id=2, number=1, start_time=None),
        ],
    )


def test_task_history_selects_most_retried_or_specified_job(retried):
    attempts_df = retried.attempts()
    runs_df = retried.runs()
    assert collect_sorted(
        reliability.job_task_history(attempts_df, runs_df), "run_id"
    ) == [(1,), (1,), (2,), (2,)]
    assert collect_sorted(
        reliability.job_task_history(attempts_df, runs_df, job=("1", 2)), "run_id"
    ) == [(4,)]


def test_latest_attempt_detail_keeps_tied_runs(retried):
    attempts_df = retried.attempts()
    assert collect_sorted(reliability.latest_attempt_detail(attempts_df), "run_id") == [
        (2,),
        (2,),
        (3,),
    ]
    assert collect_sorted(
        reliability.latest_attempt_detail(attempts_df, attempt=2), "run_id"
    ) == [(1,), (1,)]
    assert (
        collect_sorted(reliability.latest_attempt_detail(attempts_df, job=("1", 2)))
        == []
    )


def test_run_log_is_sorted_newest_first(retried):
    days = values(reliability.job_run_log(retried.runs()), "day_date")
    assert days == [(date(2001, 9, 9),), (date(1970, 1, 1),), (None,)]


def test_period_filter_skips_older_loads_and_uses_latest_start_time_per_run(spark):
    def make_run_snapshot(run_id, start_time, snapshot_time):
        return run(
            run_id,
            start_time=start_time and epoch_millis(start_time),
            snapshot_time=at(snapshot_time),
        )

    model = SmallModel(
        spark,
        job_runs=[
            make_run_snapshot(1, "2024-02-01", "2024-02-02"),
            make_run_snapshot(2, None, "2024-02-28"),
            make_run_snapshot(2, "2024-03-01", "2024-03-02"),
            make_run_snapshot(3, "2024-03-05", "2024-03-06"),
            make_run_snapshot(3, "2024-04-01", "2024-04-02"),
            make_run_snapshot(4, "2024-03-31 23:59:59.999", "2024-05-01"),
        ],
    )
    assert collect_sorted(
        filter_loads_for_period(model.table("job_runs"), MARCH), "run_id"
    ) == [(2,), (3,), (3,), (4,)]
    assert collect_sorted(model.runs(period=MARCH), "run_id") == [(2,), (4,)]


def test_active_jobs_returns_zero_count_for_empty_input(spark):
    assert values(reliability.active_jobs(SmallModel(spark).run_duration)) == [
        ("all", None, None, 0),
    ]
