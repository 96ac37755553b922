"""The latest state of runs and task attempts, and the task durations used to allocate cost."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costloom.config import Period
from costloom.functions import utc
from costloom.operators.duplicates import get_latest_rows
from costloom.operators.frames import aggregate, with_columns
from costloom.operators.skew import skew_join
from costloom.sources.schemas import ATTEMPT_KEY, JOB_KEY, RUN_KEY

# Task time is grouped by outcome at every grain, so that failures and retries can be costed.
CLUSTER_DAY_KEY = ("cluster_id", "usage_date")
OUTCOME_COLUMNS = ("result_state", "state_message", "task_retries")
CREATOR_GRAIN = ("workspace_id", "job_run_creator", *CLUSTER_DAY_KEY, *OUTCOME_COLUMNS)
JOB_GRAIN = (*JOB_KEY, "job_run_creator", *CLUSTER_DAY_KEY, *OUTCOME_COLUMNS)


def filter_by_start_time(df: DataFrame, period: Period | None) -> DataFrame:
    """Filter to rows whose `start_time` is within the period, allowing predicate pushdown."""
    if period is None:
        return df
    first_day_ms, last_day_ms = (
        utc.midnight_millis(day) for day in (period.first, period.last)
    )
    return df.where(
        f"start_time >= {first_day_ms} AND start_time < {last_day_ms + utc.MS_PER_DAY}"
    )


def filter_loads_for_period(snapshots: DataFrame, period: Period | None) -> DataFrame:
    """Drop run or attempt loads older than the first with a `start_time` within the period.

    `start_time` can change between loads, so the period filter can't be applied before
    deduplication. Earlier loads neither contain nor supersede a row in the period, and skipping
    them avoids shuffling the full history for a report on recent days.
    """
    if period is None:
        return snapshots
    min_snapshot_time = filter_by_start_time(snapshots, period).selectExpr(
        "min(snapshot_time)"
    )
    return snapshots.where(F.col("snapshot_time") >= min_snapshot_time.scalar())


def get_latest_runs(job_runs: DataFrame, prunable: bool = False) -> DataFrame:
    """Return the latest snapshot of each run."""
    return get_latest_rows(job_runs, RUN_KEY, "snapshot_time", prunable)


def current_attempts(job_runs_tasks: DataFrame, prunable: bool = False) -> DataFrame:
    """Return the latest snapshot of each task attempt."""
    return get_latest_rows(job_runs_tasks, ATTEMPT_KEY, "snapshot_time", prunable)


def _join_known_jobs(df: DataFrame, jobs: DataFrame) -> DataFrame:
    """Add the job name and the UTC start date and timestamp, dropping rows with no matching job."""
    return with_columns(
        skew_join(df, aggregate(jobs, JOB_KEY, job_name="max(name)"), JOB_KEY),
        usage_date=utc.date_of_millis("start_time"),
        usage_ts=utc.millis_to_timestamp("start_time"),
    )


def job_runs_named(runs: DataFrame, jobs: DataFrame) -> DataFrame:
    """Return the current runs of known jobs, with `job_name`, `usage_date` and `usage_ts`."""
    return _join_known_jobs(runs, jobs)


def run_tasks_named(attempts: DataFrame, jobs: DataFrame) -> DataFrame:
    """Return the current attempts of known jobs, enriched like runs and with `attempt_type`."""
    enriched = _join_known_jobs(attempts, jobs)
    return with_columns(
        enriched, attempt_type="IF(attempt_number > 0, 'REPEAT', 'INITIAL')"
    )


def run_duration(
    attempts: DataFrame, runs: DataFrame, workspaces: DataFrame
) -> DataFrame:
    """Aggregate task time and retries per run, cluster and day.

    Each attempt is attributed entirely to its start date.
    """
    task_durations = aggregate(
        attempts,
        [*RUN_KEY, *CLUSTER_DAY_KEY],
        task_retries="count_if(attempt_number > 0)",
        job_run_exec_duration="sum(execution_duration)",
    )
    outcomes = runs.selectExpr(
        *RUN_KEY,
        "job_id",
        "job_name",
        "creator_user_name AS job_run_creator",
        "result_state",
        "state_message",
    ).join(workspaces.select("workspace_id", "workspace_name"), "workspace_id")
    return skew_join(task_durations, outcomes, RUN_KEY).selectExpr(
        *RUN_KEY,
        *CLUSTER_DAY_KEY,
        "workspace_name",
        "job_id",
        "job_name",
        "job_run_creator",
        *OUTCOME_COLUMNS,
        "IF(task_retries > 0, 'RETRY', 'INITIAL') AS attempt_type",
        "job_run_exec_duration",
    )


def job_duration(run_durations: DataFrame) -> DataFrame:
    """Roll up `run_duration` to the job grain."""
    keys = [*JOB_GRAIN, "workspace_name", "job_name", "attempt_type"]
    return aggregate(
        run_durations, keys, job_runs_exec_duration="sum(job_run_exec_duration)"
    )


def creator_duration(run_durations: DataFrame) -> DataFrame:
    """Roll up `run_duration` to the run creator grain."""
    keys = [*CREATOR_GRAIN, "workspace_name", "attempt_type"]
    return aggregate(
        run_durations, keys, job_creator_exec_duration="sum(job_run_exec_duration)"
    )


def split_at_midnight(attempts: DataFrame) -> DataFrame:
    """Split each attempt into one row per UTC day, with its start and duration clipped to that day.

    Attempts with no start time or no positive duration are left unchanged.
    """
    ms_per_day = utc.MS_PER_DAY
    has_run_expr = "start_time > 0 AND execution_duration > 0"
    with_end_time = with_columns(
        attempts, _end=f"IF({has_run_expr}, start_time + execution_duration, NULL)"
    )
    exploded = with_columns(
        with_end_time,
        _day=f"explode_outer(sequence(start_time div {ms_per_day}, (_end - 1) div {ms_per_day}))",
    )
    start_expr = f"greatest(start_time, _day * {ms_per_day})"
    end_expr = f"least(_end, (_day + 1) * {ms_per_day})"
    return with_columns(
        exploded,
        usage_date=utc.date_of_millis(start_expr),
        start_time=start_expr,
        execution_duration=f"coalesce({end_expr} - {start_expr}, execution_duration)",
    ).drop("_end", "_day")
