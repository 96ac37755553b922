"""Queries for job, run and task durations, failures and dependencies."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from costloom.config import Period
from costloom.model import CostModel
from costloom.operators import (
    cluster_groups,
    critical_path,
    durations,
    failure_risk,
    reliability,
)
from costloom.operators.reliability import JobKey
from costloom.plans import defaults


def job_runs_named(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs of known jobs with the job name, run date and start time to the second."""
    return CostModel.open(spark, data_dir).job_runs_named


def run_tasks_named(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return task attempts of known jobs with the job name, date and type (initial or retry)."""
    return CostModel.open(spark, data_dir).run_tasks_named


def duration_variance(
    spark: SparkSession,
    data_dir: str,
    period: Period = defaults.VARIANCE_PERIOD,
    top_n: int = 10,
    skip: int = 0,
) -> DataFrame:
    """Return the jobs whose successful runs vary most in duration, with their quartiles."""
    runs = CostModel.open(spark, data_dir).runs(period=period)
    return durations.duration_variance(runs, period, top_n, skip)


def approx_duration_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate duration quartiles and 95th percentile per job over the full history."""
    return durations.approx_duration_quartiles(CostModel.open(spark, data_dir).runs())


def busiest_jobs_timeline(
    spark: SparkSession,
    data_dir: str,
    period: Period = defaults.TIMELINE_PERIOD,
    top_n: int = 50,
) -> DataFrame:
    """Return run durations over time for the `top_n` jobs by run count."""
    runs = CostModel.open(spark, data_dir).runs(
        "result_state", "execution_duration", period=period
    )
    return durations.busiest_jobs_timeline(runs, period, top_n)


def runs_by_result(
    spark: SparkSession, data_dir: str, period: Period = defaults.FAILURE_PERIOD
) -> DataFrame:
    """Count runs and jobs in a period by result state."""
    runs = CostModel.open(spark, data_dir).runs(period=period)
    return reliability.runs_by_result(runs, period)


def failure_messages(
    spark: SparkSession, data_dir: str, period: Period = defaults.FAILURE_PERIOD
) -> DataFrame:
    """Count failed runs and affected jobs in a period by error message."""
    runs = CostModel.open(spark, data_dir).runs(period=period)
    return reliability.failure_messages(runs, period)


def failures_by_cluster(
    spark: SparkSession, data_dir: str, period: Period = defaults.FAILURE_PERIOD
) -> DataFrame:
    """Aggregate task failures by cluster name and security mode."""
    model = CostModel.open(spark, data_dir, period)
    return reliability.failures_by_cluster(
        model.attempts(), model.clusters_latest, period
    )


def run_failure_risk(
    spark: SparkSession,
    data_dir: str,
    first_scored_day: date = defaults.FAILURE_PERIOD.first,
) -> DataFrame:
    """Estimate each recent run's failure probability using only data available when it started."""
    return failure_risk.run_failure_risk(
        CostModel.open(spark, data_dir).runs(), first_scored_day
    )


def active_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count jobs that ran at least one task: overall, per workspace name and per day."""
    return reliability.active_jobs(CostModel.open(spark, data_dir).run_duration)


def active_job_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count jobs that ran at least one task."""
    return reliability.active_job_count(CostModel.open(spark, data_dir).run_duration)


def jobs_per_workspace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count jobs that ran at least one task, grouped by workspace name."""
    return reliability.jobs_per_workspace(CostModel.open(spark, data_dir).run_duration)


def jobs_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count jobs that ran at least one task, grouped by day."""
    return reliability.jobs_per_day(CostModel.open(spark, data_dir).run_duration)


def job_status_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count jobs per day and result state, with daily totals."""
    return reliability.job_status_by_day(CostModel.open(spark, data_dir).runs())


def job_outcomes_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report distinct (job, result state) pairs per day."""
    return reliability.job_outcomes_per_day(CostModel.open(spark, data_dir).runs())


def job_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date, result state and job name of every run, newest first."""
    return reliability.job_run_log(CostModel.open(spark, data_dir).runs())


def job_result_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct result states of each job in the run log."""
    return reliability.job_result_pairs(job_run_log(spark, data_dir))


def retries_by_attempt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count retries by attempt number, including retries of unknown jobs."""
    return reliability.retries_by_attempt(
        CostModel.open(spark, data_dir).current_attempts()
    )


def retried_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retried tasks with their maximum attempt counts and durations."""
    return reliability.retried_tasks(CostModel.open(spark, data_dir).attempts())


def job_task_history(
    spark: SparkSession, data_dir: str, job: JobKey | None = None
) -> DataFrame:
    """Return task attempts for all runs of a job, defaulting to the job with the most retries."""
    model = CostModel.open(spark, data_dir)
    attempts = model.attempts("task_index", "task_key", "state_message")
    return reliability.job_task_history(attempts, model.runs(), job)


def latest_attempt_detail(
    spark: SparkSession, data_dir: str, attempt: int = 1, job: JobKey | None = None
) -> DataFrame:
    """Return all task attempts of each job's latest run that reached the given attempt number."""
    attempts = CostModel.open(spark, data_dir).attempts(
        "task_index", "task_key", "result_state", "state_message", "execution_duration"
    )
    return reliability.latest_attempt_detail(attempts, attempt, job)


def shared_cluster_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of clusters, linking clusters that run the same job."""
    return cluster_groups.shared_cluster_groups(
        CostModel.open(spark, data_dir).attempts()
    )


def task_critical_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the critical path (longest chain of dependent tasks) of each run."""
    model = CostModel.open(spark, data_dir)
    return critical_path.task_critical_path(
        model.attempts(), model.table("job_runs_tasks")
    )
