"""Standalone load jobs that each read an input directory and return the data they wrote.

Tables are written to `output_dir`, which defaults to a new directory under `spark.checkpoint.dir`.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager, nullcontext
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costloom.config import DEFAULT_RATES, Rates
from costloom.jobs import entities, lookups, refresh, runs, views
from costloom.jobs.page_batch import PageBatch, page_batch
from costloom.jobs.page_log import PageLog
from costloom.model import CostModel, RestatedModel
from costloom.operators import changes
from costloom.operators.frames import (
    cast_decimals_to_double,
    union_with_table_name,
    union_all,
)
from costloom.plans import defaults
from costloom.session import run_concurrently
from costloom.sources import entities as api
from costloom.sources.api_pages import ENTRY_SCHEMA
from costloom.sources.inputs import Inputs
from costloom.sources.schemas import INPUT_SCHEMAS, JOB_KEY, RUN_KEY
from costloom.sources.table import Outputs

ATTEMPT_COLUMNS = (
    *("task_id", *JOB_KEY, "run_id", "task_key", "task_index", "attempt_number"),
    *(
        "cluster_id",
        "start_time",
        "execution_duration",
        "result_state",
        "state_message",
    ),
)


def hourly_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rates: Rates = DEFAULT_RATES,
    crawl_cutoffs: Sequence[datetime] = defaults.FETCH_CUTOFFS,
) -> DataFrame:
    """Simulate recovery: interrupt and resume a refresh, run the next one and return row counts."""
    outputs = Outputs.at(spark, output_dir)
    now = datetime.now(UTC)
    run_refresh = partial(
        refresh.refresh,
        spark,
        data_dir,
        outputs.path,
        rates=rates,
        crawl_cutoffs=crawl_cutoffs,
    )
    run_refresh(now - timedelta(hours=1), stop_after="core")
    run_refresh(now - timedelta(hours=1))
    run_refresh(now)
    return refresh.count_table_rows(outputs)


def publish_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register all views in the session and return their row counts."""
    model = CostModel.open(spark, data_dir, roll_ups=True)
    failures = views.publish_views(model)
    with nullcontext() if failures else model.sharing_steps():
        return views.count_view_rows(spark, together=False)


def init_lookups(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rates: Rates = DEFAULT_RATES,
) -> DataFrame:
    """Write the workspace lookup and monthly rate tables, and return all their entries."""
    inputs = Inputs(spark, data_dir)
    outputs = Outputs.at(spark, output_dir)
    lookups.init_lookups(inputs.read("workspaces"), rates, outputs, datetime.now(UTC))
    columns = [
        "'workspaces' AS lookup_name",
        "workspace_id AS entry_key",
        "workspace_name",
    ]
    lookup_dfs = [outputs.table("workspaces").read().selectExpr(*columns)]
    for table, rate_column in lookups.RATE_COLUMNS.items():
        columns = [
            f"'{table}' AS lookup_name",
            "string(month_date) AS entry_key",
            f"double({rate_column}) AS rate",
        ]
        lookup_dfs.append(outputs.table(table).read().selectExpr(*columns))
    return union_all(lookup_dfs)


@contextmanager
def _open_page_batch(
    inputs: Inputs, output_dir: str | None, entity: api.Entity
) -> Iterator[PageBatch]:
    outputs = Outputs.at(inputs.spark, output_dir)
    with page_batch(
        inputs.read("api_pages"), [entity], outputs, datetime.now(UTC)
    ) as batch:
        yield batch


def _extract(inputs: Inputs, output_dir: str | None, entity: api.Entity) -> DataFrame:
    with _open_page_batch(inputs, output_dir, entity) as batch:
        entities.overwrite_snapshot(batch, entity)
    return batch.outputs.table(entity.table).read(
        {"workspace_id": "string", **entity.columns}
    )


def extract_jobs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the job table with a snapshot from the saved API pages."""
    return _extract(Inputs(spark, data_dir), output_dir, api.JOBS)


def extract_pinned_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the table of pinned and recent clusters with a snapshot from the saved API pages."""
    return _extract(Inputs(spark, data_dir), output_dir, api.PINNED_CLUSTERS)


def extract_managed_flows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the managed data flow table with a snapshot from the saved API pages."""
    return _extract(Inputs(spark, data_dir), output_dir, api.MANAGED_FLOWS)


def extract_instance_pools(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the instance pool table with a snapshot from the saved API pages."""
    return _extract(Inputs(spark, data_dir), output_dir, api.INSTANCE_POOLS)


def extract_dashboards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the dashboard table with a snapshot from the saved API pages."""
    return _extract(Inputs(spark, data_dir), output_dir, api.DASHBOARDS)


def extract_warehouses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the SQL warehouse table with a snapshot from the saved API pages."""
    return _extract(Inputs(spark, data_dir), output_dir, api.WAREHOUSES)


def _read_with_new_flag(
    batch: PageBatch, table: str, columns: Sequence[str]
) -> DataFrame:
    df = batch.outputs.table(table).read(INPUT_SCHEMAS[table])
    return df.select(
        *columns, (F.col("snapshot_time") == batch.snapshot_time).alias("is_new")
    )


def ingest_job_runs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert new runs from the saved API pages and return the run table with an `is_new` flag."""
    inputs = Inputs(spark, data_dir)
    with _open_page_batch(inputs, output_dir, api.RUNS) as batch:
        runs.adopt(inputs, batch.outputs, api.RUNS)
        runs.insert_runs(batch, runs.get_runs_since_watermark(batch))
    id_columns = [*RUN_KEY, "id", "job_id", "creator_user_name"]
    execution_columns = [
        "start_time",
        "execution_duration",
        "life_cycle_state",
        "result_state",
        "state_message",
    ]
    return _read_with_new_flag(batch, "job_runs", [*id_columns, *execution_columns])


def ingest_run_tasks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert new attempts of newly fetched runs and return the task table with an `is_new` flag."""
    inputs = Inputs(spark, data_dir)
    with _open_page_batch(inputs, output_dir, api.RUNS) as batch:
        runs.adopt(inputs, batch.outputs, api.RUNS, api.ATTEMPTS)
        runs.insert_attempts(batch, runs.get_runs_since_watermark(batch))
    return _read_with_new_flag(batch, "job_runs_tasks", ATTEMPT_COLUMNS)


def _read_with_change_type(
    batch: PageBatch, table: str, columns: Sequence[str]
) -> DataFrame:
    df = batch.outputs.table(table).read(
        {**INPUT_SCHEMAS[table], runs.CHANGE_TYPE: "string"}
    )
    change_type = F.when(
        F.col("snapshot_time") == batch.snapshot_time, F.col(runs.CHANGE_TYPE)
    )
    return df.select(*columns, change_type.otherwise("kept").alias("change_type"))


def upsert_job_runs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update runs ingested while in progress and insert those skipped by the watermarks."""
    inputs = Inputs(spark, data_dir)
    with _open_page_batch(inputs, output_dir, api.RUNS) as batch:
        runs.adopt(inputs, batch.outputs, api.RUNS)
        runs.upsert_runs(batch, runs.get_latest_runs(batch))
    execution_columns = [
        "start_time",
        "end_time",
        "execution_duration",
        "result_state",
        "state_message",
    ]
    return _read_with_change_type(
        batch, "job_runs", [*RUN_KEY, "job_id", *execution_columns]
    )


def upsert_run_tasks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update task attempts ingested while in progress and insert those skipped by the watermarks."""
    inputs = Inputs(spark, data_dir)
    with _open_page_batch(inputs, output_dir, api.RUNS) as batch:
        runs.adopt(inputs, batch.outputs, api.ATTEMPTS)
        runs.upsert_attempts(batch, runs.get_latest_runs(batch))
    return _read_with_change_type(batch, "job_runs_tasks", ATTEMPT_COLUMNS)


def close_load_gaps(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run both upserts with a simulated interruption, restart and rerun, then diff creator costs."""
    inputs = Inputs(spark, data_dir)
    outputs = Outputs.at(spark, output_dir)
    runs.adopt(inputs, outputs, api.RUNS, api.ATTEMPTS)
    page_log = PageLog(outputs)
    page_log.add(inputs.read("api_pages"))
    # Simulate a job interrupted after its first merge, before it records any progress.
    interrupted_batch = PageBatch(
        page_log.table.read(ENTRY_SCHEMA), outputs, datetime.now(UTC)
    )
    runs.upsert_attempts(interrupted_batch, runs.get_latest_runs(interrupted_batch))
    for _ in ("restart", "rerun"):
        page_log.add(inputs.read("api_pages"))
        page_log.catch_up("gaps", datetime.now(UTC), runs.close_gaps)
    models = CostModel(spark, data_dir), RestatedModel(data_dir, outputs)
    return cast_decimals_to_double(
        changes.compare_creator_costs(
            *(model.creator_weighted_cost for model in models)
        )
    )


def sync_current_snapshots(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the job and cluster tables with only the latest fetch and return the diff."""
    inputs = Inputs(spark, data_dir)
    outputs = Outputs.at(spark, output_dir)
    entity_types = api.JOBS, api.PINNED_CLUSTERS

    def sync_entity(
        batch: PageBatch, entity: api.Entity, name_column: str
    ) -> tuple[str, DataFrame]:
        table = outputs.table(entity.table)
        schema = INPUT_SCHEMAS[entity.table]
        if not table.exists():
            seed_df = inputs.read_whole(entity.table)
            table.replace(seed_df.dropDuplicates(["workspace_id", entity.id_column]))
        before_df = table.read(schema)
        entities.overwrite_with_latest_fetch(batch, entity)
        after_df = table.read(schema)
        return entity.table, changes.diff_snapshots(
            before_df, after_df, entity.id_column, name_column
        )

    with page_batch(
        inputs.read("api_pages"), entity_types, outputs, datetime.now(UTC)
    ) as batch:
        jobs = [
            partial(sync_entity, batch, *args)
            for args in zip(entity_types, ["name", "cluster_name"])
        ]
        return union_with_table_name(dict(run_concurrently(spark, jobs)))


def append_distinct_runs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_cutoffs: Sequence[datetime] = defaults.FETCH_CUTOFFS,
) -> DataFrame:
    """Append each batch of fetched runs to a log, dropping exact duplicates within the batch."""
    with _open_page_batch(Inputs(spark, data_dir), output_dir, api.RUNS) as batch:
        log_table = batch.outputs.table("job_runs_log")
        fetches = entities.split_by_fetch_time(batch.items(api.RUNS), batch_cutoffs)
        for batch_number, items in enumerate(fetches, start=1):
            batch_df = items.selectExpr(
                f"{batch_number} AS batch_number", "workspace_id", "document"
            )
            entities.append_distinct(batch_df, api.RUNS, log_table, batch.snapshot_time)
    schema = {"batch_number": "int", "workspace_id": "string", **api.RUNS.columns}
    return log_table.read(schema).drop("end_time")


def ingest_workspace_objects(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    crawl_cutoffs: Sequence[datetime] = defaults.FETCH_CUTOFFS,
) -> DataFrame:
    """Load notebook and file metadata from the saved directory listings, one crawl at a time."""
    entity = api.WORKSPACE_OBJECTS
    with _open_page_batch(Inputs(spark, data_dir), output_dir, entity) as batch:
        entities.ingest_workspace_objects(batch, crawl_cutoffs)
    schema = {
        "object_id": "bigint",
        "workspace_id": "string",
        **entity.columns,
        "load_number": "int",
    }
    return batch.outputs.table(entity.table).read(schema)
