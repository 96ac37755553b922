"""Load job runs and their task attempts from saved API pages.

Keys and timestamps are extracted first, so only new or changed items need to be flattened.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from costloom.jobs.entities import append_documents, flatten_entity
from costloom.jobs.page_batch import PageBatch
from costloom.operators import fetched_runs
from costloom.operators.duplicates import (
    get_latest_rows,
    get_latest_rows_minimal_shuffle,
)
from costloom.operators.frames import with_columns
from costloom.operators.incremental import (
    materialize_keys,
    filter_since_high_water_mark,
    filter_new_rows,
)
from costloom.session import checkpoint, run_concurrently
from costloom.sources.api_pages import FETCH_ORDER
from costloom.sources.entities import ATTEMPTS, RUNS, Entity
from costloom.sources.inputs import Inputs
from costloom.sources.schemas import ATTEMPT_KEY, INPUT_SCHEMAS, RUN_KEY
from costloom.sources.table import KeyedTable, Outputs

RUN_COLUMNS = ("id", "workspace_id", *fetched_runs.RUN_FIELDS, "document")
ATTEMPT_COLUMNS = (
    "task_id",
    *RUN_KEY,
    "job_id",
    "task_index",
    *fetched_runs.ATTEMPT_FIELDS,
    "document",
)

# Records whether an upsert inserted or updated a row. The name can't collide with a flattened field.
CHANGE_TYPE = "__change_type"


def adopt(inputs: Inputs, outputs: Outputs, *entities: Entity) -> None:
    """Bootstrap missing run or task tables with the latest row per key from historical loads."""

    def bootstrap_table(entity: Entity) -> None:
        table = outputs.table(entity.table)
        if not table.exists():
            history_df = inputs.read_whole(entity.table)
            keys = RUN_KEY if entity is RUNS else ATTEMPT_KEY
            table.replace(
                get_latest_rows_minimal_shuffle(history_df, keys, "snapshot_time")
            )

    run_concurrently(
        inputs.spark, [partial(bootstrap_table, entity) for entity in entities]
    )


def _deduplicate_runs(batch: PageBatch) -> DataFrame:
    valid_df = batch.usable(fetched_runs.with_run_fields(batch.items(RUNS)), *RUN_KEY)
    return get_latest_rows(valid_df, RUN_KEY, FETCH_ORDER)


def get_latest_runs(batch: PageBatch) -> DataFrame:
    """Return the most recently fetched record for each run in the batch."""
    return checkpoint(_deduplicate_runs(batch))


def get_runs_since_watermark(batch: PageBatch) -> DataFrame:
    """Return the deduplicated runs that start at or after their workspace's latest stored run."""
    existing_df = batch.outputs.table(RUNS.table).read(INPUT_SCHEMAS[RUNS.table])
    runs = _deduplicate_runs(batch)
    return checkpoint(
        filter_since_high_water_mark(
            runs, existing_df, "start_time", ["workspace_id"], inclusive=True
        )
    )


def insert_runs(batch: PageBatch, runs: DataFrame) -> int:
    """Insert the runs that are not already in the table. Existing runs are never updated."""
    table = batch.outputs.table(RUNS.table)
    new_df = filter_new_rows(
        runs.select(*RUN_COLUMNS), table.read(INPUT_SCHEMAS[RUNS.table]), RUN_KEY
    )
    return append_documents(
        flatten_entity(new_df, RUNS, batch.snapshot_time), RUNS, table
    )


def _get_valid_attempts(batch: PageBatch, runs: DataFrame) -> DataFrame:
    """Return the valid attempts of the given runs, keeping the first occurrence of duplicates."""
    attempts_df = checkpoint(fetched_runs.explode_attempts(runs))
    valid_df = batch.usable(attempts_df, "job_id", "task_key", "attempt_number")
    return get_latest_rows(
        valid_df.select(*ATTEMPT_COLUMNS), ATTEMPT_KEY, "-task_index"
    )


def insert_attempts(batch: PageBatch, runs: DataFrame) -> int:
    """Insert new attempts for the given runs, including runs that are already stored."""
    table = batch.outputs.table(ATTEMPTS.table)
    new_df = filter_new_rows(
        _get_valid_attempts(batch, runs),
        table.read(INPUT_SCHEMAS[ATTEMPTS.table]),
        ATTEMPT_KEY,
    )
    return append_documents(
        flatten_entity(new_df, ATTEMPTS, batch.snapshot_time), ATTEMPTS, table
    )


def ingest_runs_and_attempts(batch: PageBatch) -> None:
    """Incrementally load runs and their attempts.

    Attempts are written first. Only writing runs advances the watermarks, so a failure between
    the two writes loses no data.
    """
    runs = get_runs_since_watermark(batch)
    insert_attempts(batch, runs)
    insert_runs(batch, runs)


def _upsert(
    batch: PageBatch, entity: Entity, keys: Sequence[str], source_df: DataFrame
) -> int:
    """Insert rows with new keys, and update rows whose `result_state` was null and is now set."""
    table = KeyedTable(batch.outputs.table(entity.table), keys)
    existing_df = table.read(
        INPUT_SCHEMAS[entity.table], matching=materialize_keys(source_df, keys)
    )
    status_df = existing_df.selectExpr(
        *keys, "result_state IS NOT NULL AS was_finished"
    )
    change_type_expr = """CASE WHEN was_finished IS NULL THEN 'inserted'
                     WHEN NOT was_finished AND result_state IS NOT NULL THEN 'updated' END"""
    classified_df = with_columns(
        source_df.join(status_df, list(keys), "left"), **{CHANGE_TYPE: change_type_expr}
    )
    changes_df = classified_df.where(f"{CHANGE_TYPE} IS NOT NULL").drop("was_finished")
    flattened = flatten_entity(changes_df, entity, batch.snapshot_time)
    return append_documents(flattened, entity, table.table, replacing=keys)


def upsert_runs(batch: PageBatch, runs: DataFrame) -> int:
    """Insert missing runs regardless of the watermark, and update those that have since finished.

    Writes only the changed rows and returns their count.
    """
    return _upsert(batch, RUNS, RUN_KEY, runs.select(*RUN_COLUMNS))


def upsert_attempts(batch: PageBatch, runs: DataFrame) -> int:
    """Upsert the attempts of the given runs so their durations are included in the chargeback."""
    return _upsert(batch, ATTEMPTS, ATTEMPT_KEY, _get_valid_attempts(batch, runs))


def close_gaps(batch: PageBatch) -> None:
    """Upsert the attempts and runs in the batch.

    Each upsert compares against its own target table, so a failure between the two loses no data.
    """
    runs = get_latest_runs(batch)
    upsert_attempts(batch, runs)
    upsert_runs(batch, runs)
