"""High-water marks for resuming incremental loads."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from costloom.functions import utc
from costloom.operators.frames import aggregate, with_columns, union_all
from costloom.operators.skew import skew_join
from costloom.session import materialize


def high_water_mark(
    df: DataFrame, time_expr: str, group_keys: Sequence[str] = ()
) -> DataFrame:
    """Return the maximum of `time_expr` as `mark`, per group or overall if no keys are given."""
    return aggregate(df, group_keys, mark=f"max({time_expr})")


def table_and_workspace_high_water_marks(df: DataFrame, time_expr: str) -> DataFrame:
    """Return workspace- and table-level high-water marks. An empty table has a null mark."""
    workspace_marks = high_water_mark(df, time_expr, ["workspace_id"])
    marks_by_level = [
        with_columns(high_water_mark(workspace_marks, "mark"), mark_level="'table'"),
        with_columns(workspace_marks, mark_level="'workspace'"),
    ]
    return union_all(marks_by_level).select("mark_level", "workspace_id", "mark")


def archive_coverage(
    source: DataFrame, archive: DataFrame, time_column: str, new_column: str
) -> DataFrame:
    """Count, per UTC day, archived rows, late-arriving rows missed by the high-water mark, and
    archived rows with a non-null `new_column`, a column added to the source by schema evolution.
    """
    event_date_expr = f"{utc.date_of(time_column)} AS event_date"
    tagged_inputs = [
        source.selectExpr(event_date_expr, "false AS archived"),
        archive.selectExpr(
            event_date_expr, "true AS archived", f"{new_column} IS NOT NULL AS filled"
        ),
    ]
    return aggregate(
        union_all(tagged_inputs),
        ["event_date"],
        archived_rows="count_if(archived)",
        missed_rows="count_if(NOT archived) - count_if(archived)",
        rows_with_new_column="count_if(filled)",
    )


def filter_since_high_water_mark(
    incoming: DataFrame,
    existing: DataFrame,
    time_expr: str,
    group_keys: Sequence[str],
    inclusive: bool,
) -> DataFrame:
    """Keep incoming rows past their group's high-water mark in `existing`, or all if it has none."""
    with_marks = skew_join(
        incoming, high_water_mark(existing, time_expr, group_keys), group_keys, "left"
    )
    return with_marks.where(
        f"mark IS NULL OR {time_expr} {'>=' if inclusive else '>'} mark"
    ).drop("mark")


def materialize_keys(incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Materialize a batch's key columns so that Spark has size statistics for them.

    An hourly batch's keys are small enough to broadcast, so a table filtered by them is scanned
    without a shuffle. For a large backfill, Spark falls back to a regular shuffle join.
    """
    return materialize(incoming.select(*keys))[0]


def filter_new_rows(
    incoming: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return incoming rows whose key is not in `existing`, reading only its key columns."""
    matched_keys = existing.select(*keys).join(
        materialize_keys(incoming, keys), list(keys), "left_semi"
    )
    return incoming.join(matched_keys, list(keys), "left_anti")


def stalled_runs(runs: DataFrame) -> DataFrame:
    """Return stored runs with no result that started before their workspace's high-water mark.

    Incremental loads never fetch these runs again, so only an upsert can record their result.
    """
    workspace_marks = high_water_mark(runs, "start_time", ["workspace_id"])
    unfinished = skew_join(
        runs.where("result_state IS NULL"), workspace_marks, ["workspace_id"]
    )
    return unfinished.where("start_time < mark").selectExpr(
        "workspace_id",
        "run_id",
        "job_id",
        "timestamp_millis(start_time) AS start_time",
        "snapshot_time AS last_loaded",
        f"(mark - start_time) / {utc.MS_PER_HOUR} AS hours_behind_mark",
    )
