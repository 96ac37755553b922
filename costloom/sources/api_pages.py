"""Parse saved REST API responses into documents."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from costloom.functions import documents
from costloom.functions.text import identifier, let, literal
from costloom.operators.documents import (
    allow_duplicate_json_keys,
    cell_value,
    cells_to_map,
    string_array_literal,
)
from costloom.operators.frames import (
    conform_to_schema,
    with_columns,
    ensure_parallelism,
)
from costloom.sources.entities import LISTED_ENTITIES, Entity

# The workspace ID is embedded in the endpoint's hostname.
WORKSPACE_URL_PATTERN = "adb-([0-9]+)"

# Ordering key for items that describe the same object: the greatest value is the latest.
FETCH_ORDER = "struct(fetched_at, page_id, item_index)"
ITEM_KEY = ("page_id", "items_key", "item_index")

# Snapshot tables store the ordering key in this column. It can't collide with a flattened field.
FETCH_COLUMN_NAME = "__fetch"
FETCH_SCHEMA = {
    FETCH_COLUMN_NAME: "struct<fetched_at: timestamp, page_id: bigint, item_index: int>"
}

ENTRY_SCHEMA = {
    "page_id": "bigint",
    "fetched_at": "timestamp",
    "workspace_id": "string",
    "problem": "string",
    "items_key": "string",
    "item_index": "int",
    "document": documents.DOCUMENT_TYPE,
}

# A rejected entry's location (page, plus item and task where applicable) and rejection reason.
PROBLEM_SCHEMA = {
    "page_id": "bigint",
    "items_key": "string",
    "item_index": "int",
    "task_index": "int",
    "reason": "string",
}


def with_workspace_id(pages: DataFrame, url_column: str = "endpoint_url") -> DataFrame:
    """Add a `workspace_id` column extracted from the URL, or null if there is no match."""
    extract_expr = f"regexp_extract({url_column}, {literal(WORKSPACE_URL_PATTERN)}, 1)"
    return with_columns(pages, workspace_id=f"nullif({extract_expr}, '')")


def _entry_expr(
    problem: str = "NULL",
    key: str = "NULL",
    index: str = "NULL",
    document: str = "NULL",
) -> str:
    return f"""struct(string({problem}) AS problem, string({key}) AS items_key,
                      int({index}) AS item_index,
                      CAST({document} AS {documents.DOCUMENT_TYPE}) AS document)"""


def _page_items_expr(page: str, items_key: str) -> str:
    documents_expr = documents.extract_variant_documents(
        f"{page}.{identifier(items_key)}"
    )
    item_expr = _entry_expr(
        key=literal(items_key), index="_index + 1", document="_document"
    )
    return f"transform({documents_expr}, (_document, _index) -> {item_expr})"


def read_api_pages(
    pages: DataFrame,
    entities: Sequence[Entity] = LISTED_ENTITIES,
    keep_empty: bool = False,
) -> DataFrame:
    """Return one row per item of `entities`, plus one row with a `problem` per invalid page.

    Each body is parsed once, skipping the arrays of other entities. `pages` may be a streaming
    DataFrame. With `keep_empty`, a valid page with no items yields a row with null item columns.
    """
    allow_duplicate_json_keys(pages)
    problem_expr = """CASE WHEN status_code IS NULL THEN 'no status'
                      WHEN status_code != 200 THEN 'status ' || status_code
                      WHEN coalesce(body, '') = '' THEN 'empty body'
                      ELSE 'body is not one complete JSON object' END"""
    fields = ", ".join(
        f"{identifier(entity.items_key)}: variant" for entity in entities
    )
    item_arrays = ", ".join(
        _page_items_expr("_page", entity.items_key) for entity in entities
    )
    entries_expr = let(
        "_page",
        f"IF(status_code = 200, {documents.parse_strict_json('body', f'struct<{fields}>')}, NULL)",
        f"IF(_page IS NULL, array({_entry_expr(problem_expr)}), concat({item_arrays}))",
    )
    return with_workspace_id(ensure_parallelism(pages)).selectExpr(
        "page_id",
        "fetched_at",
        "workspace_id",
        f"inline{'_outer' * keep_empty}({entries_expr})",
    )


def filter_page_items(entries: DataFrame) -> DataFrame:
    """Filter the output of `read_api_pages` to valid items."""
    return entries.where("problem IS NULL").drop("problem")


def get_rejected_entries(entries: DataFrame) -> DataFrame:
    """Return the pages, items and task attempts that can't be loaded, with the rejection reason."""
    rejected = entries.where("problem IS NOT NULL").withColumnRenamed(
        "problem", "reason"
    )
    return conform_to_schema(rejected, PROBLEM_SCHEMA)


def flag_missing_values(entries: DataFrame, *columns: str) -> DataFrame:
    """Set `problem` for items with a null in any of `columns`, unless it is already set."""
    null_checks = " ".join(
        f"WHEN {name} IS NULL THEN 'no usable {name}'" for name in columns
    )
    return with_columns(entries, problem=f"coalesce(problem, CASE {null_checks} END)")


def flatten_items(
    items: DataFrame, entities: Sequence[Entity] = LISTED_ENTITIES
) -> DataFrame:
    """Flatten each item's `document` into `cells` using its entity's promote and exclude rules."""

    def build_case_expr(keys_by_entity: dict[str, Sequence[str]]) -> str:
        when_clauses = " ".join(
            f"WHEN {literal(key)} THEN {string_array_literal(names)}"
            for key, names in keys_by_entity.items()
        )
        return f"CASE items_key {when_clauses} END"

    promote_expr = build_case_expr(
        {entity.items_key: entity.promote for entity in entities}
    )
    exclude_expr = build_case_expr(
        {entity.items_key: entity.exclude for entity in entities}
    )
    cells_expr = documents.flatten("document", "_keys.promote", "_keys.exclude")
    keys_expr = f"struct({promote_expr} AS promote, {exclude_expr} AS exclude)"
    return with_columns(items, cells=let("_keys", keys_expr, cells_expr)).drop(
        "document"
    )


def extract_entity_rows(pages: DataFrame, entity: Entity) -> DataFrame:
    """Extract only `workspace_id`, the entity's declared columns and `FETCH_COLUMN_NAME`."""
    flattened = flatten_items(
        filter_page_items(read_api_pages(pages, [entity])), [entity]
    )
    columns = (
        f"{cell_value(name, dtype)} AS {name}" for name, dtype in entity.columns.items()
    )
    return cells_to_map(flattened).selectExpr(
        "workspace_id", *columns, f"{FETCH_ORDER} AS {FETCH_COLUMN_NAME}"
    )
