"""Post-load data quality checks: referential integrity, cardinalities and spot checks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from costloom.operators.frames import aggregate, with_columns, union_all
from costloom.sources.schemas import JOB_KEY, RUN_KEY, USAGE_RESOURCES

# Resource type -> ID field in usage_metadata.
RESOURCE_IDS = {
    "job_runs": "job_run_id",
    "clusters": "cluster_id",
    "warehouses": "warehouse_id",
    "instance_pools": "instance_pool_id",
    "notebooks": "notebook_id",
    "managed_flows": "dlt_pipeline_id",
}
SKETCHED_RESOURCES = ("clusters", "job_runs", "notebooks")

# 2**15 registers: at most 32 kB per sketch, and a standard error of 0.6%.
SKETCH_LOG_SIZE = 15


def _combine_single_rows(dfs: Sequence[DataFrame]) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row without a join."""
    unioned = union_all(dfs)
    return aggregate(unioned, [], **{name: f"max({name})" for name in unioned.columns})


def _conditional_sum_expr(count_column: str, condition: str) -> str:
    return f"coalesce(sum({count_column}) FILTER (WHERE {condition}), 0)"


def _count_rows_per_key(keys: Sequence[str], **tables: DataFrame) -> DataFrame:
    """Count each table's rows per key (null if none), using a union to avoid join skew."""
    tagged = union_all(
        df.selectExpr(*keys, f"1 AS {name}") for name, df in tables.items()
    )
    return aggregate(tagged, keys, **{name: f"sum({name})" for name in tables})


def run_job_coverage(job_runs: DataFrame, jobs: DataFrame) -> DataFrame:
    """Count the stored run rows with and without a matching job."""
    return aggregate(
        _count_rows_per_key(JOB_KEY, runs=job_runs, jobs=jobs),
        [],
        runs_with_job=_conditional_sum_expr("runs", "jobs IS NOT NULL"),
        runs_without_job=_conditional_sum_expr("runs", "jobs IS NULL"),
    )


def run_task_coverage(job_runs: DataFrame, job_runs_tasks: DataFrame) -> DataFrame:
    """Count the stored run rows with no matching task and task rows with no matching run."""
    return aggregate(
        _count_rows_per_key(RUN_KEY, runs=job_runs, tasks=job_runs_tasks),
        [],
        runs_without_tasks=_conditional_sum_expr("runs", "tasks IS NULL"),
        tasks_without_runs=_conditional_sum_expr("tasks", "runs IS NULL"),
    )


def referential_checks(
    jobs: DataFrame, job_runs: DataFrame, job_runs_tasks: DataFrame
) -> DataFrame:
    """Return both coverage checks in one row. Pass the stored tables, since views drop orphans."""
    return _combine_single_rows(
        [run_job_coverage(job_runs, jobs), run_task_coverage(job_runs, job_runs_tasks)]
    )


def table_row_counts(
    creator_duration: DataFrame, jobs: DataFrame, named_runs: DataFrame
) -> DataFrame:
    """Count the `creator_duration` rows and the distinct job and run rows that have no nulls."""
    dfs_by_metric = {
        "creator_duration_rows": creator_duration,
        "distinct_job_rows": jobs.dropna().distinct(),
        "distinct_run_rows": named_runs.dropna(),
    }
    return _combine_single_rows(
        [aggregate(df, [], **{name: "count(*)"}) for name, df in dfs_by_metric.items()]
    )


def billed_resource_counts(cost: DataFrame) -> DataFrame:
    """Return the exact distinct count of billed resources of each type.

    Six distinct aggregates would expand each record six times; unpivoting keeps only non-null IDs.
    """
    resource_types = list(enumerate(RESOURCE_IDS.items()))
    stack_args = ", ".join(
        f"{index}, usage_metadata.{field}" for index, (_, field) in resource_types
    )
    ids = cost.selectExpr(
        f"stack({len(resource_types)}, {stack_args}) AS (kind, id)"
    ).where("id IS NOT NULL")
    count_exprs = {
        f"num_{name}": f"count_if(kind = {index})"
        for index, (name, _) in resource_types
    }
    return aggregate(ids.distinct(), [], **count_exprs)


def monthly_resource_sketches(cost: DataFrame) -> DataFrame:
    """Return each month's priced row count and a HyperLogLog sketch per resource type."""
    # Prefix every ID because the sketch ignores empty strings.
    sketch_exprs = {
        name: f"hll_sketch_agg('#' || usage_metadata.{RESOURCE_IDS[name]}, {SKETCH_LOG_SIZE})"
        for name in SKETCHED_RESOURCES
    }
    with_month = with_columns(cost, usage_month="trunc(usage_date, 'month')")
    return aggregate(
        with_month, ["usage_month"], record_count="count(*)", **sketch_exprs
    )


def approx_billed_resources(sketches: DataFrame) -> DataFrame:
    """Estimate distinct resources per month, and for the period 'all' by merging the sketches."""
    overall = aggregate(
        sketches,
        [],
        period="'all'",
        record_count="coalesce(sum(record_count), 0)",
        **{name: f"hll_union_agg({name})" for name in SKETCHED_RESOURCES},
    )
    monthly = with_columns(sketches, period="date_format(usage_month, 'yyyy-MM')")
    estimate_exprs = (
        f"hll_sketch_estimate({name}) AS approx_{name}" for name in SKETCHED_RESOURCES
    )
    return union_all([monthly, overall]).selectExpr(
        "period", "record_count", *estimate_exprs
    )


def usage_metadata_sample(cost: DataFrame, sample_size: int = 100) -> DataFrame:
    """Return a deterministic sample of resource IDs from the first priced rows by record ID."""
    sort_keys = ["record_id", "price_start_time"]
    fields = (f"usage_metadata.{field}" for field in USAGE_RESOURCES)
    return cost.select(*sort_keys, *fields).orderBy(*sort_keys).limit(sample_size)
