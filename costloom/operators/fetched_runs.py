"""The fields of runs and task attempts as the API lists them."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from costloom.functions import documents
from costloom.operators.frames import with_columns

# Each column, with its path in the item and its type.
RUN_FIELDS = {
    "job_id": ("job_id", "bigint"),
    "run_id": ("run_id", "bigint"),
    "creator_user_name": ("creator_user_name", "string"),
    "start_time": ("start_time", "bigint"),
    "end_time": ("end_time", "bigint"),
    "execution_duration": ("execution_duration", "bigint"),
    "life_cycle_state": ("state.life_cycle_state", "string"),
    "result_state": ("state.result_state", "string"),
    "state_message": ("state.state_message", "string"),
}
ATTEMPT_FIELDS = {
    "task_key": ("task_key", "string"),
    "attempt_number": ("attempt_number", "int"),
    "cluster_id": ("cluster_instance.cluster_id", "string"),
    "start_time": ("start_time", "bigint"),
    "execution_duration": ("execution_duration", "bigint"),
    "result_state": ("state.result_state", "string"),
    "state_message": ("state.state_message", "string"),
}


def _with_fields(items: DataFrame, fields: Mapping[str, tuple[str, str]]) -> DataFrame:
    members = {
        name: documents.extract_field("document", *field)
        for name, field in fields.items()
    }
    return with_columns(items, **members)


def with_run_fields(items: DataFrame) -> DataFrame:
    """Add `RUN_FIELDS`, and the `id` that is unique across workspaces, to run items."""
    return with_columns(
        _with_fields(items, RUN_FIELDS), id="concat(workspace_id, '_', run_id)"
    )


def explode_attempts(runs: DataFrame) -> DataFrame:
    """One row per object in a run's `tasks`, with its position there and its run's ids."""
    tasks = documents.as_documents("try_element_at(document, 'tasks')")
    listed = runs.selectExpr(
        "page_id",
        "items_key",
        "item_index",
        "problem",
        "workspace_id",
        "job_id",
        "run_id",
        f"posexplode({tasks}) AS (pos, document)",
    )
    return with_columns(
        _with_fields(listed.where("document IS NOT NULL"), ATTEMPT_FIELDS),
        task_index="pos + 1",
        task_id="concat_ws('_', workspace_id, string(run_id), task_key, string(attempt_number))",
    )
