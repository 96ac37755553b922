"""Convert semi-structured JSON documents to a wide, typed table without a predefined schema.

Documents are flattened without a shuffle. A single aggregation then infers the column names and
types, and only that schema is collected to the driver.
"""

import zlib
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from costloom.functions import documents
from costloom.functions.text import identifier, let, literal, literals
from costloom.operators.frames import aggregate, with_columns
from costloom.operators.skew import with_total
from costloom.session import checkpoint

# Value types, from narrowest to widest.
VALUE_TYPES = ("bigint", "double", "string")

# A double represents every integer up to this magnitude exactly.
LARGEST_EXACT_DOUBLE = 2**53

# Without array_compact, the optimizer would add a size filter that flattens each document again.
EXPLODE_CELLS_EXPR = "inline(array_compact(cells))"
CELL_MAP_EXPR = "map_from_arrays(cells.column_name, cells.value)"


def allow_duplicate_json_keys(rows: DataFrame) -> None:
    """Allow duplicate JSON keys, keeping the last value. Spark rejects them by default."""
    rows.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def string_array_literal(texts: Iterable[str]) -> str:
    return f"CAST(array({literals(texts)}) AS array<string>)"


def explode_documents(
    rows: DataFrame, json_column: str, index: str | None = None
) -> DataFrame:
    """Explode a JSON object, array or array of arrays into one row per `document`.

    If `index` is given, that column holds each document's 1-based position within its input row.
    """
    allow_duplicate_json_keys(rows)
    parsed_json = documents.parse_strict_json(identifier(json_column), "variant")
    elements = let(
        "_value",
        parsed_json,
        f"coalesce({documents.as_array('_value')}, array(_value))",
    )
    other_columns = (identifier(name) for name in rows.columns if name != json_column)
    explode_expr = (
        f"posexplode({documents.extract_documents(elements)}) AS (_place, document)"
    )
    index_column = {index: "_place + 1"} if index else {}
    return with_columns(
        rows.selectExpr(*other_columns, explode_expr), **index_column
    ).drop("_place")


def flatten_documents(
    rows: DataFrame, promote: Sequence[str] = (), exclude: Sequence[str] = ()
) -> DataFrame:
    """Flatten `document` into `cells`, with sanitized column names and normalized values.

    Objects under the keys in `promote` are replaced by their fields, one level deep.
    """
    cells = documents.flatten(
        "document", string_array_literal(promote), string_array_literal(exclude)
    )
    return with_columns(rows, cells=cells).drop("document")


def widen_types(cells: DataFrame, by: Sequence[str] = (), **measures: str) -> DataFrame:
    """Aggregate exploded cells into each column's widest type, counts and extra `measures`."""
    types = string_array_literal(VALUE_TYPES)
    return aggregate(
        cells,
        [*by, "column_name"],
        column_type=f"element_at({types}, int(max(array_position({types}, value_type))))",
        cell_count="count(*)",
        non_null_count="count(value_type)",
        **measures,
    )


def profile_documents(flattened: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each column's type and non-null count per group, with the group's document count."""
    # Append a null sentinel cell to count the documents in the same pass.
    cells = flattened.selectExpr(*by, "inline(array_append(cells, NULL))")
    columns = with_columns(
        widen_types(cells, by), documents="IF(column_name IS NULL, cell_count, 0)"
    )
    profile = with_total(columns, "documents", "document_count", by)
    return profile.where("column_name IS NOT NULL").selectExpr(
        *by,
        "column_name",
        "column_type",
        "document_count",
        "non_null_count",
        "non_null_count = 0 AS all_null",
    )


def _resolve_case_collisions(
    names: Iterable[str], existing: Iterable[str], reserved: Sequence[str]
) -> dict[str, str]:
    """Map names to unique column names, suffixing case variants as Spark is case-insensitive.

    The suffix depends only on the name, so a name maps to the same column in every batch.
    Names in `reserved` are also suffixed.
    """
    canonical_names = {name.lower(): name for name in existing} | {
        name.lower(): None for name in reserved
    }
    columns = {}
    for name in sorted(names, reverse=True):
        is_available = name and canonical_names.setdefault(name.lower(), name) == name
        columns[name] = (
            name if is_available else f"{name}__{zlib.crc32(name.encode()):08x}"
        )
    return columns


def cells_to_map(flattened: DataFrame) -> DataFrame:
    """Convert `cells` to a name-to-value map for use with `cell_value`."""
    return with_columns(flattened, cells=CELL_MAP_EXPR)


def cell_value(name: str, kind: str, cells: str = "cells") -> str:
    return f"try_cast(try_element_at({cells}, {literal(name)}) AS {kind})"


def _infer_column_types(
    flattened: DataFrame, drop_null_columns: bool
) -> dict[str, str]:
    """Infer each column's widest type, falling back to string if integers would lose precision."""
    # Failed casts incur exception overhead, and Spark evaluates this one before its outer guards.
    bigint_expr = "try_cast(IF(value_type = 'bigint', value, NULL) AS BIGINT)"
    fits_double = (
        f"{bigint_expr} BETWEEN -{LARGEST_EXACT_DOUBLE} AND {LARGEST_EXACT_DOUBLE}"
    )
    profile = widen_types(
        flattened.selectExpr(EXPLODE_CELLS_EXPR),
        beyond_bigint=f"bool_or(value_type = 'bigint' AND {bigint_expr} IS NULL)",
        beyond_double=f"bool_or(value_type = 'bigint' AND NOT {fits_double})",
    )
    if drop_null_columns:
        profile = profile.where("non_null_count > 0")
    loses_precision = "beyond_bigint OR beyond_double AND column_type = 'double'"
    type_expr = f"IF({loses_precision} OR column_type IS NULL, 'string', column_type)"
    return dict(profile.selectExpr("column_name", type_expr).collect())


def pivot_cells(
    flattened: DataFrame,
    type_overrides: Mapping[str, str] | None = None,
    drop_null_columns: bool = False,
    existing_columns: Sequence[str] = (),
    keep_namesakes: bool = False,
) -> DataFrame:
    """Pivot `cells` into one column per name, cast to the widest type among its values.

    `type_overrides` takes precedence over inferred types; values that can't be cast become null.
    The other columns of `flattened` are preserved. A cell whose name collides with one of them is
    dropped, unless `keep_namesakes` is set, which gives it a suffixed column. `existing_columns`
    are the target table's columns. Type inference scans `flattened` once; cache it if it is
    expensive to compute.
    """
    passthrough_columns = [name for name in flattened.columns if name != "cells"]
    column_types = _infer_column_types(flattened, drop_null_columns)
    for name, data_type in (type_overrides or {}).items():
        if name in column_types or not drop_null_columns:
            column_types[name] = data_type
    names = (
        column_types.keys()
        if keep_namesakes
        else column_types.keys() - set(passthrough_columns)
    )
    name_mapping = _resolve_case_collisions(
        names, [*existing_columns, *(type_overrides or {})], passthrough_columns
    )
    columns = [
        f"{cell_value(name, column_types[name])} AS {identifier(column)}"
        for name, column in sorted(name_mapping.items())
    ]
    return cells_to_map(flattened).selectExpr(
        *map(identifier, passthrough_columns), *columns
    )


def documents_to_table(
    rows: DataFrame,
    json_column: str,
    promote: Sequence[str] = (),
    exclude: Sequence[str] = (),
    index: str | None = None,
) -> DataFrame:
    """Return one row per document in `json_column`, with the union of their keys as columns."""
    flattened = flatten_documents(
        explode_documents(rows, json_column, index), promote, exclude
    )
    return pivot_cells(checkpoint(flattened), keep_namesakes=True)


def profile_columns(rows: DataFrame) -> DataFrame:
    """Return the type, row count and non-null count for each column of a DataFrame."""
    entries = ", ".join(
        f"""struct({literal(name)} AS column_name, {literal(data_type)} AS column_type,
                   count(*) AS row_count, count({identifier(name)}) AS non_null_count)"""
        for name, data_type in rows.dtypes
    )
    return aggregate(rows, [], columns=f"array({entries})").selectExpr(
        "inline(columns)"
    )
