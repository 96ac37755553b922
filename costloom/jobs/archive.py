"""Archive platform telemetry beyond the platform's retention period."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame

from costloom.functions import utc
from costloom.functions.text import literals
from costloom.operators.frames import with_columns
from costloom.operators.incremental import high_water_mark
from costloom.session import run_concurrently
from costloom.sources.table import Outputs, Table

# Append-only tables mapped to their time columns, and snapshot tables that are copied in full.
EVENT_TABLES = {"billing_usage": "usage_start_time", "node_timeline": "start_time"}
SNAPSHOT_TABLES = ("list_prices", "cluster_history", "node_types")

# Archives are partitioned by the month of `usage_date`, which reports filter on, falling back to
# the time column. Loads cover successive time ranges, so Parquet statistics handle finer pruning.
EVENT_MONTH = "event_month"

# 1900-01-01 UTC, the initial watermark for an empty archive.
EARLIEST_MICROS = -2_208_988_800_000_000

Reader = Callable[[str], DataFrame]


def get_watermark_micros(
    table: Table, time_column: str, default: int, prune_by_month: bool = False
) -> int:
    """Return the watermark of a table loaded in time order, reading only its last load.

    Set `prune_by_month` if `EVENT_MONTH` is derived from `time_column`, in which case the latest
    partition contains the watermark.
    """
    if not table.exists():
        return default
    last_load_df = table.read_last_load({time_column: "timestamp", EVENT_MONTH: "date"})
    if prune_by_month and (months := table.last_load_partitions(EVENT_MONTH)):
        partition_dates = f"CAST(array({literals(months)}) AS array<date>)"
        last_load_df = last_load_df.where(
            f"{EVENT_MONTH} = array_max({partition_dates})"
        )
    watermark = (
        high_water_mark(last_load_df, f"unix_micros({time_column})").first().mark
    )
    return default if watermark is None else watermark


def archive_increment(source_df: DataFrame, archive: Table, time_column: str) -> int:
    """Append rows strictly after the archive's watermark and return the row count.

    Late-arriving rows are skipped; `streaming.usage.archive_usage` does capture them.
    """
    prune_by_month = "usage_date" not in map(str.lower, archive.manifest().schema.names)
    watermark = get_watermark_micros(
        archive, time_column, EARLIEST_MICROS, prune_by_month
    )
    new_df = source_df.where(f"{time_column} > timestamp_micros({watermark})")
    date_expr = (
        "usage_date" if "usage_date" in new_df.columns else utc.date_of(time_column)
    )
    return archive.append(
        with_columns(new_df, **{EVENT_MONTH: f"trunc({date_expr}, 'month')"})
    )


def archive_tables(
    read_table: Reader,
    outputs: Outputs,
    event_tables: Mapping[str, str] = EVENT_TABLES,
    snapshot_tables: Sequence[str] = SNAPSHOT_TABLES,
) -> dict[str, int]:
    """Append to event archives and overwrite snapshots. Return the written row count per table."""

    def archive_table(name: str) -> int:
        if name in event_tables:
            target = outputs.table(name, partition_by=EVENT_MONTH)
            return archive_increment(read_table(name), target, event_tables[name])
        return outputs.table(name).replace(read_table(name))

    names = [*event_tables, *snapshot_tables]
    return dict(
        zip(
            names,
            run_concurrently(
                outputs.spark, [partial(archive_table, name) for name in names]
            ),
        )
    )
