"""Streaming job that tracks the latest state of every run from saved API pages."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from costloom.operators.fetched_runs import with_run_fields
from costloom.operators.frames import aggregate, with_columns
from costloom.session import cached, materialize, temporary_steps
from costloom.sources import api_pages
from costloom.sources.api_pages import FETCH_COLUMN_NAME, FETCH_ORDER
from costloom.sources.entities import RUNS
from costloom.sources.schemas import RUN_KEY
from costloom.sources.table import KeyedTable, Outputs
from costloom.streaming.source import LandingZone

RUN_STATES_TABLE = "run_states"
STATE_FIELDS = "job_id, life_cycle_state, result_state, execution_duration"


def run_state_table(outputs: Outputs) -> KeyedTable:
    return KeyedTable(outputs.table(RUN_STATES_TABLE), RUN_KEY)


def rejects_table(outputs: Outputs) -> KeyedTable:
    return KeyedTable(outputs.table(f"{RUN_STATES_TABLE}_rejected"), api_pages.ITEM_KEY)


def _merged(observations_df: DataFrame) -> DataFrame:
    """Aggregate to one row per run. The merge is associative, so it can be done incrementally."""
    return aggregate(
        observations_df,
        RUN_KEY,
        state=f"max_by(struct({STATE_FIELDS}), {FETCH_COLUMN_NAME})",
        times_seen="sum(times_seen)",
        first_seen="min(first_seen)",
        **{FETCH_COLUMN_NAME: f"max({FETCH_COLUMN_NAME})"},
    ).select(*RUN_KEY, "state.*", "times_seen", "first_seen", FETCH_COLUMN_NAME)


def update_run_states(pages: DataFrame, batch_id: int, outputs: Outputs) -> None:
    """Merge a batch with the stored state of the runs it contains. Replaying a batch is a no-op."""
    state_table = run_state_table(outputs)
    if state_table.has_applied(batch_id):
        return
    entries_df = api_pages.read_api_pages(pages, [RUNS])
    flagged_df = api_pages.flag_missing_values(
        with_run_fields(entries_df), *RUN_KEY
    ).drop("document")
    with cached(flagged_df), temporary_steps(outputs.spark):
        rejected_df = api_pages.get_rejected_entries(flagged_df).drop("task_index")
        rejects_table(outputs).upsert(rejected_df.hint("rebalance"))
        observations_df = flagged_df.where("problem IS NULL").selectExpr(
            "*",
            "1L AS times_seen",
            "fetched_at AS first_seen",
            f"{FETCH_ORDER} AS {FETCH_COLUMN_NAME}",
        )
        incoming_df, _ = materialize(_merged(observations_df))
        stored_df = state_table.read(
            dict(incoming_df.dtypes), matching=incoming_df.select(*RUN_KEY)
        )
        state_table.upsert(_merged(incoming_df.unionByName(stored_df)), batch_id)


def read_run_states(outputs: Outputs) -> DataFrame:
    """Return each run's latest known state, observation count, and first and last seen times."""
    return with_columns(
        run_state_table(outputs).read(), last_seen=f"{FETCH_COLUMN_NAME}.fetched_at"
    ).drop(FETCH_COLUMN_NAME)


def run_states(landing: LandingZone, outputs: Outputs) -> StreamingQuery:
    """Start the stream that upserts each batch's runs and records rejected pages and items.

    The most recently fetched item determines a run's state, so an out-of-order page can't overwrite
    newer data. All state is kept in the table, so nothing accumulates in Spark's state store.
    """
    writer = landing.read("api_pages").writeStream
    writer = writer.foreachBatch(partial(update_run_states, outputs=outputs))
    return landing.start(writer, outputs, RUN_STATES_TABLE)
