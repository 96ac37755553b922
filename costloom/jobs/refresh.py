"""The scheduled refresh that builds tables and views from raw telemetry and saved API pages."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from costloom.config import DEFAULT_RATES, Rates
from costloom.jobs import (
    archive,
    entities,
    lookups,
    report_schema,
    runs,
    statements,
    views,
)
from costloom.jobs.page_batch import PageBatch
from costloom.jobs.page_log import PageLog
from costloom.model import RefreshedModel
from costloom.operators.frames import aggregate, union_with_table_name
from costloom.session import run_concurrently, temporary_steps
from costloom.sources import entities as api
from costloom.sources.api_pages import ENTRY_SCHEMA
from costloom.sources.folder import Folder
from costloom.sources.inputs import Inputs
from costloom.sources.schemas import INPUT_SCHEMAS
from costloom.sources.table import Outputs

log = logging.getLogger(__name__)

ARCHIVED_TABLES = (*archive.EVENT_TABLES, *archive.SNAPSHOT_TABLES)
INPUT_TABLES = (
    "workspaces",
    *ARCHIVED_TABLES,
    "api_pages",
    "job_runs",
    "job_runs_tasks",
    "query_history",
)
OUTPUT_TABLES = (
    "workspaces",
    *lookups.RATE_COLUMNS,
    *ARCHIVED_TABLES,
    *(entity.table for entity in (*api.LISTED_ENTITIES, api.ATTEMPTS)),
    statements.SQL_COLUMNS_TABLE,
)

CORE_SNAPSHOTS = (api.JOBS, api.PINNED_CLUSTERS)
EXTRA_SNAPSHOTS = (
    api.MANAGED_FLOWS,
    api.INSTANCE_POOLS,
    api.DASHBOARDS,
    api.WAREHOUSES,
)


@dataclass(frozen=True)
class RefreshJob:
    """A single refresh, identified by its snapshot time."""

    inputs: Inputs
    outputs: Outputs
    rates: Rates
    snapshot_time: datetime
    crawl_cutoffs: Sequence[datetime]
    event_tables: Mapping[str, str]
    close_gaps: bool
    latest_fetch_only: bool

    def write_lookups(self) -> None:
        workspaces_df = self.inputs.read("workspaces")
        lookups.init_lookups(
            workspaces_df, self.rates, self.outputs, self.snapshot_time
        )

    def write_archives(self) -> None:
        archive.archive_tables(self.inputs.read_whole, self.outputs, self.event_tables)

    def write_core(self) -> None:
        bootstrap_tables = partial(
            runs.adopt, self.inputs, self.outputs, api.RUNS, api.ATTEMPTS
        )
        parse_pages = partial(PageLog(self.outputs).add, self.inputs.read("api_pages"))
        run_concurrently(self.inputs.spark, [bootstrap_tables, parse_pages])
        load_runs = (
            runs.close_gaps if self.close_gaps else runs.ingest_runs_and_attempts
        )
        self._load_new_pages(
            "core" + "-gaps" * self.close_gaps, CORE_SNAPSHOTS, load_runs
        )

    def write_extras(self) -> None:
        load_objects = partial(
            entities.ingest_workspace_objects, crawl_cutoffs=self.crawl_cutoffs
        )
        self._load_new_pages("extras", EXTRA_SNAPSHOTS, load_objects)

    def write_statements(self) -> None:
        statements.load_column_usage(self.inputs.read("query_history"), self.outputs)

    def _load_new_pages(
        self,
        reader_name: str,
        snapshot_entities: Sequence[api.Entity],
        extra_loader: Callable[[PageBatch], object],
    ) -> None:
        """Run the snapshot loaders and `extra_loader` on this reader's unprocessed entries.

        The reader name encodes the options, so enabling one triggers a one-time replay of the log.
        """

        def process_batch(batch: PageBatch) -> None:
            loaders = [
                partial(self._load_snapshot, batch, entity)
                for entity in snapshot_entities
            ]
            run_concurrently(
                self.inputs.spark, [*loaders, partial(extra_loader, batch)]
            )

        reader_name += "-latest" * self.latest_fetch_only
        PageLog(self.outputs).catch_up(reader_name, self.snapshot_time, process_batch)

    def _load_snapshot(self, batch: PageBatch, entity: api.Entity) -> None:
        if not self.latest_fetch_only:
            entities.append_snapshot(batch, entity)
        elif not batch.items(entity).isEmpty():
            # An earlier refresh may have processed the first pages of the same fetch.
            all_entries_df = PageLog(self.outputs).table.read(ENTRY_SCHEMA)
            recent_df = entities.filter_since_stored_fetch(
                all_entries_df, entity, self.outputs.table(entity.table)
            )
            entities.overwrite_with_latest_fetch(
                replace(batch, entries=recent_df), entity
            )


WRITING_STAGES = {
    "lookups": RefreshJob.write_lookups,
    "archives": RefreshJob.write_archives,
    "core": RefreshJob.write_core,
    "extras": RefreshJob.write_extras,
    "statements": RefreshJob.write_statements,
}


def refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    snapshot_time: datetime,
    rates: Rates = DEFAULT_RATES,
    crawl_cutoffs: Sequence[datetime] = (),
    more_event_tables: Mapping[str, str] | None = None,
    stop_after: str | None = None,
    close_gaps: bool = False,
    latest_fetch_only: bool = False,
    publish_to: str | None = None,
) -> None:
    """Validate the inputs, run the `WRITING_STAGES` in order, and create the reporting views.

    A failed stage aborts the remaining stages. Rerunning with the same `snapshot_time` resumes
    after the last completed stage; a new one starts over. In both cases no rows are lost or
    duplicated, because every load is atomic and detects new rows by checking its target table.

    `more_event_tables` maps additional inputs to archive, such as audit logs, to their time columns.
    `close_gaps` upserts runs and attempts instead of only inserting those past the watermarks.
    `latest_fetch_only` keeps only the latest fetch in the six API snapshot tables.
    `publish_to` names a catalog schema to which the views are also published.
    """
    if stop_after not in (None, *WRITING_STAGES):
        raise ValueError(f"stop_after must be one of {', '.join(WRITING_STAGES)}")
    inputs = Inputs(spark, input_dir)
    outputs = Outputs(spark, output_dir)
    event_tables = {**archive.EVENT_TABLES, **(more_event_tables or {})}
    event_schemas = {
        name: {time_column: "timestamp"} for name, time_column in event_tables.items()
    }
    inputs.check(
        event_schemas | {name: INPUT_SCHEMAS[name] for name in INPUT_TABLES},
        whole=event_tables,
    )
    options = crawl_cutoffs, event_tables, close_gaps, latest_fetch_only
    job = RefreshJob(inputs, outputs, rates, snapshot_time, *options)
    refresh_id = f"{snapshot_time.astimezone(UTC):%Y%m%dT%H%M%S%f}"
    checkpoint_dir = Folder(spark, f"{output_dir}/_finished/{refresh_id}")
    for stage, run_stage in WRITING_STAGES.items():
        if not checkpoint_dir.has(stage):
            log.info("stage %s begins", stage)
            with temporary_steps(spark):
                run_stage(job)
            checkpoint_dir.write_text(stage, "")
        if stage == stop_after:
            return
    failures = views.publish_views(RefreshedModel(spark, output_dir))
    if publish_to:
        failures |= report_schema.publish_report_schema(outputs, publish_to)
    if failures:
        raise RuntimeError(f"these views could not be defined: {', '.join(failures)}")


def count_table_rows(outputs: Outputs) -> DataFrame:
    """Return the row count of each output table, or 0 if the table doesn't exist."""
    tables = {name: outputs.table(name).read() for name in OUTPUT_TABLES}
    return union_with_table_name(
        {name: aggregate(df, [], row_count="count(1)") for name, df in tables.items()}
    )
