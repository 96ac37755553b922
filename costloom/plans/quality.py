"""Data quality checks for the loaded tables."""

from pyspark.sql import DataFrame, SparkSession

from costloom.model import RUN_BASE_COLUMNS, CostModel
from costloom.operators import duplicates, incremental, quality
from costloom.operators.activity import get_latest_runs
from costloom.operators.frames import union_with_table_name
from costloom.sources.schemas import ATTEMPT_KEY, JOB_KEY, RUN_KEY
from costloom.sources.table import Outputs

NATURAL_KEYS = {
    "jobs": JOB_KEY,
    "job_runs": RUN_KEY,
    "job_runs_tasks": ATTEMPT_KEY,
    "cluster_history": ("cluster_id", "change_time"),
    "node_timeline": ("instance_id", "start_time"),
}

# Timestamp expression used for the high-water mark of each incrementally loaded table.
HIGH_WATER_MARK_COLUMNS = {
    "billing_usage": "usage_start_time",
    "node_timeline": "start_time",
    "query_history": "start_time",
    "job_runs": "timestamp_millis(start_time)",
}


def high_water_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the high-water marks of each incremental load, overall and per workspace."""
    model = CostModel.open(spark, data_dir)
    return union_with_table_name(
        {
            name: incremental.table_and_workspace_high_water_marks(
                model.table_or_empty(name), time_expr
            )
            for name, time_expr in HIGH_WATER_MARK_COLUMNS.items()
        }
    )


def count_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows by natural key in each loaded table."""
    model = CostModel.open(spark, data_dir)
    return union_with_table_name(
        {
            name: duplicates.count_duplicates(model.table(name), keys)
            for name, keys in NATURAL_KEYS.items()
        }
    )


def list_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate task attempt rows for review before they are removed."""
    raw_attempts = CostModel.open(spark, data_dir).table("job_runs_tasks")
    attempts = raw_attempts.select(
        "task_id", *RUN_KEY, "execution_duration", "result_state", "snapshot_time"
    )
    return duplicates.list_duplicates(attempts, ATTEMPT_KEY, "snapshot_time")


def referential_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check referential integrity: runs with no job, runs with no tasks and tasks with no run."""
    model = CostModel.open(spark, data_dir)
    return quality.referential_checks(
        model.jobs, model.table("job_runs"), model.table("job_runs_tasks")
    )


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts for comparison between loads."""
    model = CostModel.open(spark, data_dir)
    return quality.table_row_counts(
        model.creator_duration, model.jobs, model.job_runs_named
    )


def billed_resource_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact distinct count of billed resources per resource type."""
    return quality.billed_resource_counts(CostModel.open(spark, data_dir).priced_usage)


def approx_billed_resources(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write monthly sketches of billed resources and use them to estimate distinct counts."""
    sketch_table = Outputs.at(spark, output_dir).table("billed_resource_sketches")
    sketch_table.replace(
        quality.monthly_resource_sketches(CostModel.open(spark, data_dir).priced_usage)
    )
    return quality.approx_billed_resources(sketch_table.read())


def usage_metadata_sample(
    spark: SparkSession, data_dir: str, size: int = 100
) -> DataFrame:
    """Return the resource IDs of the first `size` priced usage rows as a repeatable spot check."""
    return quality.usage_metadata_sample(
        CostModel.open(spark, data_dir).priced_usage, size
    )


def stalled_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unfinished runs that incremental loads no longer pick up."""
    raw_runs = CostModel.open(spark, data_dir).table("job_runs")
    return incremental.stalled_runs(
        get_latest_runs(raw_runs.select(*RUN_BASE_COLUMNS, "result_state"))
    )
