"""Job reliability metrics: activity, failures and task retries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costloom.config import Period, filter_by_period
from costloom.operators.frames import aggregate, with_columns, union_all
from costloom.operators.skew import skew_join
from costloom.sources.schemas import JOB_KEY, RUN_KEY

# A job's workspace_id and job_id.
JobKey = tuple[str, int]

DISTINCT_JOBS_EXPR = "count(DISTINCT workspace_id, job_id)"
ATTEMPT_ID_COLUMNS = (
    "task_id",
    *JOB_KEY,
    "job_name",
    "run_id",
    "task_index",
    "task_key",
)


def _count_runs_and_jobs(runs: DataFrame, period: Period, group_key: str) -> DataFrame:
    return aggregate(
        filter_by_period(runs, period),
        [group_key],
        job_runs="count(*)",
        jobs=DISTINCT_JOBS_EXPR,
    )


def runs_by_result(runs: DataFrame, period: Period) -> DataFrame:
    """Count runs and jobs per result state. Unfinished runs have a null result state."""
    result_label_expr = """IF(result_state = 'MAXIMUM_CONCURRENT_RUNS_REACHED',
                      'MAX CONCURRENT', result_state)"""
    return _count_runs_and_jobs(
        with_columns(runs, result_state=result_label_expr), period, "result_state"
    )


def failure_messages(runs: DataFrame, period: Period) -> DataFrame:
    """Count failed runs and their jobs per error message, most frequent first."""
    failed = runs.where("result_state = 'FAILED'")
    return _count_runs_and_jobs(failed, period, "state_message").orderBy(
        F.desc("job_runs")
    )


def failures_by_cluster(
    attempts: DataFrame, clusters: DataFrame, period: Period
) -> DataFrame:
    """Count failed attempts and their runs and jobs per cluster name and security mode."""
    failed = filter_by_period(attempts.where("result_state = 'FAILED'"), period)
    keys = ["cluster_name", "data_security_mode"]
    return aggregate(
        skew_join(failed, clusters.select("cluster_id", *keys), ["cluster_id"]),
        keys,
        tasks="count(*)",
        job_runs="count(DISTINCT workspace_id, run_id)",
        jobs=DISTINCT_JOBS_EXPR,
    ).orderBy(F.desc("cluster_name"))


def _count_jobs(run_time: DataFrame, keys: Sequence[str]) -> DataFrame:
    return aggregate(
        with_columns(run_time, run_date="usage_date"), keys, num_jobs=DISTINCT_JOBS_EXPR
    )


def active_job_count(run_time: DataFrame) -> DataFrame:
    """Count the distinct jobs that ran a task."""
    return _count_jobs(run_time, [])


def jobs_per_workspace(run_time: DataFrame) -> DataFrame:
    """Count the distinct jobs that ran a task, per workspace name."""
    return _count_jobs(run_time, ["workspace_name"])


def jobs_per_day(run_time: DataFrame) -> DataFrame:
    """Count the distinct jobs that ran a task, per day, newest first."""
    return _count_jobs(run_time, ["run_date"]).orderBy(F.desc("run_date"))


def active_jobs(run_time: DataFrame) -> DataFrame:
    """Count active jobs overall, per workspace and per day in one pass, labeled by `grain`."""
    counts = (
        with_columns(run_time, run_date="usage_date")
        .groupingSets(
            [[], ["workspace_name"], ["run_date"]], "workspace_name", "run_date"
        )
        .agg(
            F.expr("""CASE WHEN grouping(workspace_name) = 0 THEN 'workspace'
                           WHEN grouping(run_date) = 0 THEN 'day'
                           ELSE 'all' END AS grain"""),
            F.expr(f"{DISTINCT_JOBS_EXPR} AS num_jobs"),
        )
    )
    # Grouping sets return no rows for empty input, so add a zero grand total.
    zero_total = run_time.sparkSession.sql("SELECT 'all' AS grain, 0L AS num_jobs")
    keys = ["grain", "workspace_name", "run_date"]
    return aggregate(union_all([counts, zero_total]), keys, num_jobs="sum(num_jobs)")


def _jobs_per_day_and_result(runs: DataFrame) -> DataFrame:
    with_date = with_columns(runs, day_date="usage_date")
    return aggregate(
        with_date, ["day_date", "result_state"], num_jobs=DISTINCT_JOBS_EXPR
    )


def job_status_by_day(runs: DataFrame) -> DataFrame:
    """Count jobs per day and result state, with a daily total over the few states, newest first."""
    counts = _jobs_per_day_and_result(runs)
    with_daily_total = with_columns(
        counts, day_job_outcomes="sum(num_jobs) OVER (PARTITION BY day_date)"
    )
    return with_daily_total.orderBy(F.desc("day_date"))


def job_outcomes_per_day(runs: DataFrame) -> DataFrame:
    """Return the daily totals of `job_status_by_day`. A job counts once per result state."""
    return aggregate(
        _jobs_per_day_and_result(runs), ["day_date"], day_job_outcomes="sum(num_jobs)"
    )


def job_run_log(runs: DataFrame) -> DataFrame:
    """Return the date, result state and job name of every run, by descending start time."""
    sorted_runs = runs.orderBy(F.desc("start_time"))
    return sorted_runs.selectExpr("usage_date AS day_date", "result_state", "job_name")


def job_result_pairs(run_log: DataFrame) -> DataFrame:
    """Return the run count and latest run date per job name and result state."""
    keys = ["job_name", "result_state"]
    return aggregate(run_log, keys, run_count="count(*)", last_day="max(day_date)")


def retries_by_attempt(attempts: DataFrame) -> DataFrame:
    """Return the retry count and mean durations in seconds per attempt number, fastest first."""
    return aggregate(
        attempts.where("attempt_number > 0"),
        ["attempt_number"],
        runs="count(*)",
        log_runs="ln(count(*))",
        execution_duration_secs="avg(execution_duration) / 1000",
        setup_duration_secs="avg(setup_duration) / 1000",
        cleanup_duration_secs="avg(cleanup_duration) / 1000",
    ).orderBy("execution_duration_secs")


def retried_tasks(attempts: DataFrame) -> DataFrame:
    """Summarize retry attempt numbers and max durations in seconds per task, most retried first."""
    retry_stats = aggregate(
        attempts.where("attempt_number > 0"),
        [*JOB_KEY, "task_key", "job_name"],
        max_attempts="max(attempt_number)",
        avg_attempts="avg(attempt_number)",
        max_duration_secs="max(execution_duration) / 1000",
        max_setup_secs="max(setup_duration) / 1000",
        max_cleanup_secs="max(cleanup_duration) / 1000",
        mean_ms="avg(execution_duration)",
    )
    return retry_stats.orderBy(F.desc("max_attempts"), "mean_ms").drop("mean_ms")


def _filter_by_job(df: DataFrame, job: JobKey) -> DataFrame:
    workspace_id, job_id = job
    return df.where(
        (F.col("workspace_id") == workspace_id) & (F.col("job_id") == job_id)
    )


def job_task_history(
    attempts: DataFrame, runs: DataFrame, job: JobKey | None = None
) -> DataFrame:
    """Return a job's attempts across all runs, by task index. Defaults to the most retried job."""
    if job:
        job_runs = _filter_by_job(runs, job)
    else:
        retry_counts = aggregate(
            attempts.where("attempt_number > 0"), JOB_KEY, retries="count(*)"
        )
        most_retried = retry_counts.orderBy(
            F.desc("retries"), "job_id", "workspace_id"
        ).limit(1)
        job_runs = runs.join(F.broadcast(most_retried), list(JOB_KEY))
    history = skew_join(attempts, job_runs.select(*RUN_KEY), RUN_KEY)
    return history.select(*ATTEMPT_ID_COLUMNS, "state_message", "start_time").orderBy(
        "task_index"
    )


def latest_attempt_detail(
    attempts: DataFrame, attempt: int = 1, job: JobKey | None = None
) -> DataFrame:
    """For each job, return all attempts of the run that last started the given attempt number.

    All runs tied for the latest start time are included.
    """
    matching_attempts = attempts.where(F.col("attempt_number") == attempt)
    if job:
        matching_attempts = _filter_by_job(matching_attempts, job)
    candidates = matching_attempts.select(*JOB_KEY, "run_id", "start_time")
    latest_starts = aggregate(candidates, JOB_KEY, start_time="max(start_time)")
    latest_run_keys = (
        skew_join(candidates, latest_starts, [*JOB_KEY, "start_time"])
        .select(*RUN_KEY)
        .distinct()
    )
    return skew_join(attempts, latest_run_keys, RUN_KEY).selectExpr(
        *ATTEMPT_ID_COLUMNS,
        "attempt_number",
        "result_state",
        "state_message",
        "start_time",
        "execution_duration / 1000 AS duration_secs",
    )
