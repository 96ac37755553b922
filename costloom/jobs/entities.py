"""Ingest API entities: full snapshots, deduplicated logs and workspace objects."""

from collections.abc import Sequence
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costloom.functions.documents import extract_field
from costloom.functions.text import literal
from costloom.jobs.page_batch import PageBatch
from costloom.operators.documents import (
    CELL_MAP_EXPR,
    cell_value,
    flatten_documents,
    pivot_cells,
)
from costloom.operators.duplicates import key_not_null_expr, get_latest_rows
from costloom.operators.frames import aggregate, with_columns, with_snapshot_time
from costloom.operators.incremental import filter_since_high_water_mark, filter_new_rows
from costloom.session import cached, checkpoint
from costloom.sources.api_pages import (
    FETCH_COLUMN_NAME,
    FETCH_SCHEMA,
    FETCH_ORDER,
    flag_missing_values,
)
from costloom.sources.entities import WORKSPACE_OBJECTS, Entity
from costloom.sources.table import Table

# Ingestion depth limit: root-level objects, direct children of each top-level folder except
# /Users, and direct children of each user's home folder.
ROOT_PATH_PATTERN = r"\A/[^/]+\z"
TOP_FOLDER_OR_HOME_PATTERN = r"\A/(?:(?!Users/)[^/]+|Users/[^/]+)/[^/]+\z"

# All pages of a single fetch are saved within this interval.
FETCH_DURATION = "INTERVAL 1 HOUR"

OBJECT_FIELDS = {"object_id": "bigint", **WORKSPACE_OBJECTS.columns}


def flatten_entity(df: DataFrame, entity: Entity, snapshot_time: datetime) -> DataFrame:
    return flatten_documents(
        with_snapshot_time(df, snapshot_time), entity.promote, entity.exclude
    )


def append_documents(
    flat_df: DataFrame, entity: Entity, table: Table, replacing: Sequence[str] = ()
) -> int:
    """Append flattened documents with one column per field and return the row count.

    All-null fields are omitted so that they don't lock in a column's type.
    """
    flat_df = checkpoint(flat_df)
    if flat_df.isEmpty():
        return 0
    existing_columns = table.manifest().schema.names
    pivoted_df = pivot_cells(
        flat_df,
        entity.columns,
        drop_null_columns=True,
        existing_columns=existing_columns,
    )
    return table.append(pivoted_df, replacing)


def _select_snapshot_rows(items_df: DataFrame, payload_column: str) -> DataFrame:
    return items_df.selectExpr(
        "workspace_id", f"{FETCH_ORDER} AS {FETCH_COLUMN_NAME}", payload_column
    )


def _overwrite_table(flat_df: DataFrame, entity: Entity, table: Table) -> int:
    with cached(flat_df):
        return table.replace(pivot_cells(flat_df, entity.columns), unless_empty=True)


def overwrite_snapshot(batch: PageBatch, entity: Entity) -> int:
    """Overwrite the entity table's data and schema with the batch's items, if there are any."""
    items_df = _select_snapshot_rows(batch.items(entity), "document")
    flat_df = flatten_entity(items_df, entity, batch.snapshot_time)
    return _overwrite_table(flat_df, entity, batch.outputs.table(entity.table))


def append_snapshot(batch: PageBatch, entity: Entity) -> int:
    """Append items from pages not yet loaded into the entity's table."""
    table = batch.outputs.table(entity.table)
    if not table.exists():
        return overwrite_snapshot(batch, entity)
    loaded_pages_df = table.read(FETCH_SCHEMA).select(f"{FETCH_COLUMN_NAME}.page_id")
    items_df = _select_snapshot_rows(
        filter_new_rows(batch.items(entity), loaded_pages_df, ["page_id"]), "document"
    )
    return append_documents(
        flatten_entity(items_df, entity, batch.snapshot_time), entity, table
    )


def overwrite_with_latest_fetch(batch: PageBatch, entity: Entity) -> int:
    """Overwrite the entity's table with one row per object from the batch's latest fetch, if any.

    The latest fetch covers items fetched less than an hour before the newest item with an id.
    Objects missing from it are removed, even if they appear in older fetches.
    """
    keys = ["workspace_id", entity.id_column]
    flat_df = flatten_documents(batch.items(entity), entity.promote, entity.exclude)
    object_id = cell_value(
        entity.id_column, entity.columns[entity.id_column], CELL_MAP_EXPR
    )
    items_df = batch.usable(
        checkpoint(with_columns(flat_df, **{entity.id_column: object_id})), *keys
    )
    fetch_start = items_df.selectExpr(f"max(fetched_at) - {FETCH_DURATION}").scalar()
    latest_df = get_latest_rows(
        items_df.where(F.col("fetched_at") > fetch_start), keys, FETCH_ORDER
    )
    snapshot_df = with_snapshot_time(
        _select_snapshot_rows(latest_df, "cells"), batch.snapshot_time
    )
    return _overwrite_table(snapshot_df, entity, batch.outputs.table(entity.table))


def filter_since_stored_fetch(
    entries_df: DataFrame, entity: Entity, table: Table
) -> DataFrame:
    """Keep entries that could belong to the fetch stored in the entity's table or a later one."""
    key_schema = {"workspace_id": "string", entity.id_column: "string"}
    stored_df = table.read(key_schema | FETCH_SCHEMA).where(
        key_not_null_expr(list(key_schema))
    )
    start_micros = stored_df.selectExpr(
        f"unix_micros(max({FETCH_COLUMN_NAME}.fetched_at) - {FETCH_DURATION})"
    ).first()[0]
    return (
        entries_df
        if start_micros is None
        else entries_df.where(f"fetched_at > timestamp_micros({start_micros})")
    )


def append_distinct(
    items_df: DataFrame, entity: Entity, table: Table, snapshot_time: datetime
) -> int:
    """Append documents and their other columns, deduplicating the input after flattening."""
    flat_df = flatten_entity(items_df, entity, snapshot_time)
    metadata_columns = [name for name in flat_df.columns if name != "cells"]
    non_null_df = with_columns(
        flat_df, cells="filter(cells, cell -> cell.value IS NOT NULL)"
    )
    content_hash = "unhex(sha2(to_json(struct(cells.column_name, cells.value)), 256))"
    deduped_df = aggregate(
        with_columns(non_null_df, content=content_hash),
        ["content", *metadata_columns],
        cells="max(cells)",
    )
    return append_documents(deduped_df.drop("content"), entity, table)


def split_by_fetch_time(
    items_df: DataFrame, cutoffs: Sequence[datetime]
) -> list[DataFrame]:
    """Split items at the cutoffs into [start, end) ranges of `fetched_at`, with unbounded ends."""
    splits = []
    for start, end in pairwise([None, *sorted(cutoffs), None]):
        split_df = items_df.where(F.col("fetched_at") >= start) if start else items_df
        splits.append(split_df.where(F.col("fetched_at") < end) if end else split_df)
    return splits


def _get_objects_in_scope(batch: PageBatch) -> DataFrame:
    """Return the objects to load. The same pass finds invalid items to report, at any depth."""
    fields = {
        name: extract_field("document", name, data_type)
        for name, data_type in OBJECT_FIELDS.items()
    }
    required_columns = "workspace_id", "object_id", "path"
    items_df = flag_missing_values(
        with_columns(batch.items(WORKSPACE_OBJECTS), **fields), *required_columns
    ).where(
        f"""path RLIKE {literal(TOP_FOLDER_OR_HOME_PATTERN)}
            OR path RLIKE {literal(ROOT_PATH_PATTERN)} AND object_type IS DISTINCT FROM 'DIRECTORY'
            OR problem IS NOT NULL"""
    )
    return batch.usable(checkpoint(items_df), *required_columns)


def _get_new_objects(crawl_df: DataFrame, table: Table) -> DataFrame:
    if not table.exists():
        return get_latest_rows(crawl_df, ["object_id"], FETCH_ORDER)
    stored_df = table.read({"workspace_id": "string", **OBJECT_FIELDS})
    modified_df = filter_since_high_water_mark(
        crawl_df, stored_df, "modified_at", ["workspace_id"], inclusive=False
    )
    return filter_new_rows(
        get_latest_rows(modified_df, ["object_id"], FETCH_ORDER),
        stored_df,
        ["object_id"],
    )


def ingest_workspace_objects(
    batch: PageBatch, crawl_cutoffs: Sequence[datetime] = ()
) -> int:
    """Insert new objects modified after their workspace's `modified_at` watermark.

    A batch spanning several crawls is split at `crawl_cutoffs` and loaded sequentially, as if each
    crawl had arrived on schedule. `load_number` identifies the crawl a row came from.
    """
    table = batch.outputs.table(WORKSPACE_OBJECTS.table)
    crawls = split_by_fetch_time(_get_objects_in_scope(batch), crawl_cutoffs)
    inserted_count = 0
    for load_number, crawl_df in enumerate(crawls, start=1):
        new_df = _get_new_objects(crawl_df, table)
        objects_df = new_df.selectExpr(
            "object_id", "workspace_id", f"{load_number} AS load_number", "document"
        )
        flat_df = flatten_entity(objects_df, WORKSPACE_OBJECTS, batch.snapshot_time)
        inserted_count += append_documents(flat_df, WORKSPACE_OBJECTS, table)
    return inserted_count
