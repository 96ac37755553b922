"""Queries for inspecting saved API pages before they are loaded."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from costloom.jobs.page_batch import REJECTS_TABLE, write_rejects
from costloom.operators import documents
from costloom.operators.frames import ensure_parallelism
from costloom.session import checkpoint
from costloom.sources import api_pages
from costloom.sources.api_pages import ITEM_KEY
from costloom.sources.entities import LISTED_ENTITIES, Entity
from costloom.sources.inputs import Inputs
from costloom.sources.table import Outputs


def _read_flattened_items(
    spark: SparkSession, data_dir: str, entities: Sequence[Entity]
) -> DataFrame:
    entries = api_pages.read_api_pages(
        Inputs(spark, data_dir).read("api_pages"), entities
    )
    return api_pages.flatten_items(api_pages.filter_page_items(entries), entities)


def api_page_items(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return one row per item in valid pages. Invalid pages are quarantined with a reason."""
    entries = api_pages.read_api_pages(Inputs(spark, data_dir).read("api_pages"))
    outputs = Outputs.at(spark, output_dir)
    entries_table = outputs.table("api_page_entries")
    entries_table.replace(
        entries.selectExpr(
            *ITEM_KEY,
            "workspace_id",
            "size(document) AS member_count",
            "to_json(document) AS document",
            "problem",
        )
    )
    rejects_table = outputs.table(REJECTS_TABLE)
    write_rejects(
        api_pages.get_rejected_entries(entries_table.read()),
        rejects_table,
        datetime.now(UTC),
    )
    return api_pages.filter_page_items(entries_table.read())


def flatten_api_documents(
    spark: SparkSession, data_dir: str, entities: Sequence[Entity] = LISTED_ENTITIES
) -> DataFrame:
    """Return one row per item and column. `entities` defines the promoted and excluded keys."""
    return _read_flattened_items(spark, data_dir, entities).selectExpr(
        *ITEM_KEY, documents.EXPLODE_CELLS_EXPR
    )


def profile_api_columns(
    spark: SparkSession, data_dir: str, entities: Sequence[Entity] = LISTED_ENTITIES
) -> DataFrame:
    """Profile each entity's columns, reporting their widest types and fill rates."""
    return documents.profile_documents(
        _read_flattened_items(spark, data_dir, entities), by=["items_key"]
    )


def documents_to_table(
    spark: SparkSession, data_dir: str, entities: Sequence[Entity] = LISTED_ENTITIES
) -> DataFrame:
    """Pivot all items into one wide, typed table with the union of their keys as columns."""
    flattened = _read_flattened_items(spark, data_dir, entities).select(
        *ITEM_KEY, "workspace_id", "cells"
    )
    return documents.pivot_cells(checkpoint(flattened), keep_namesakes=True)


def payloads_to_table(
    spark: SparkSession, data_dir: str, promote: Sequence[str] = ("settings", "state")
) -> DataFrame:
    """Parse saved JSON payloads of any schema into one wide table with a column per object key."""
    payloads = ensure_parallelism(Inputs(spark, data_dir).read("json_payloads"))
    return documents.documents_to_table(payloads, "body", promote, index="item_index")
