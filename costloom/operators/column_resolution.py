"""Trace column lineage through CTEs, subqueries and star expansions to base tables.

Each statement text yields links from a SELECT to its sources, which are followed by iterative
joins, one hop at a time. A column catalogue resolves what the text alone cannot, such as which of
two tables has a column or what a star expands to. If no catalogue is given, one is inferred from
the query history, using every column that any text attributes to a table.
"""

from pyspark.sql import DataFrame

from costloom.operators.column_usage import TABLE_KEY, join_to_statements
from costloom.operators.frames import aggregate, with_columns, union_all
from costloom.operators.skew import hint_sort_merge_join, skew_join
from costloom.operators.statement_outline import (
    Outline,
    table_name_expr,
    with_text_id,
    range_join_extents,
)
from costloom.session import materialize

COLUMN_KEY = (*TABLE_KEY, "column_name")

# How a statement references a column, from highest to lowest confidence.
RESOLUTIONS = ("named", "star", "ambiguous")

# A trace holds the original column reference and the name currently being looked up in one or all
# sources of a SELECT. `guessed_in` is the first SELECT on the path where that name was ambiguous.
TRACE_COLUMNS = ("text_id", "used_as", "scope", "source", "name", "guessed_in")


def _get_source_outputs(outline: Outline, uses: DataFrame) -> DataFrame:
    """Return one row per output column (`offered`) of a source's body and input `use`, if any.

    Union branches are aligned by position and take the declared names, or else the first branch's.
    """
    bodies = outline.sources.where("body IS NOT NULL").selectExpr(
        "text_id", "scope", "pos AS offered_by", "body.*"
    )
    body_items = range_join_extents(
        outline.items.withColumnRenamed("scope", "branch"), bodies
    )
    body_partition = "PARTITION BY text_id, offered_by"
    top_level_items = with_columns(
        body_items, own_depth=f"min(depth) OVER ({body_partition})"
    ).where("depth = own_depth")
    numbered_items = with_columns(
        top_level_items,
        has_star=f"bool_or(name = '*') OVER ({body_partition})",
        place=f"row_number() OVER ({body_partition}, branch ORDER BY pos)",
    )
    output_name_expr = f"""CASE WHEN has_star THEN name
                       WHEN declared IS NOT NULL THEN try_element_at(declared, place)
                       ELSE first(name) OVER ({body_partition}, place ORDER BY pos) END"""
    extents = outline.items.selectExpr("text_id", "pos AS first", "item_end AS last")
    input_uses = range_join_extents(uses, extents).selectExpr(
        "text_id", "first AS pos", "struct(scope, source, name) AS use"
    )
    return with_columns(numbered_items, offered=output_name_expr).join(
        input_uses, ["text_id", "pos"], "left"
    )


def _build_lineage_links(outline: Outline, uses: DataFrame) -> DataFrame:
    """Link each source's output columns to their upstream inputs. A base table matches any name."""
    tables = with_columns(
        outline.sources.where("body IS NULL"),
        offered_by="pos",
        offered="'*'",
        table=table_name_expr("parts"),
    )
    links = union_all([tables, _get_source_outputs(outline, uses)])
    return links.select("text_id", "scope", "offered_by", "offered", "use", "table")


def _advance_traces(traces: DataFrame, links: DataFrame) -> DataFrame:
    """Advance each trace by one hop. Sources with an exact name match take precedence."""
    candidates = traces.join(hint_sort_merge_join(links), ["text_id", "scope"]).where(
        "offered_by = coalesce(source, offered_by) AND (offered IN (name, '*') OR name = '*')"
    )
    trace_window = f"OVER (PARTITION BY {', '.join(TRACE_COLUMNS)})"
    flagged = with_columns(
        candidates, by_name=f"bool_or(offered = name) {trace_window}"
    )
    matches = flagged.where("name = '*' OR offered = name OR NOT by_name")
    is_ambiguous = f"name != '*' AND min(offered_by) {trace_window} < max(offered_by) {trace_window}"
    return matches.selectExpr(
        "text_id",
        "used_as",
        "use.scope",
        "use.source",
        "IF(offered = '*', name, use.name) AS name",
        f"coalesce(guessed_in, IF({is_ambiguous}, scope, NULL)) AS guessed_in",
        "table",
    )


def _trace_column_lineage(outline: Outline) -> DataFrame:
    """Trace each column reference to its base tables.

    A nested star contributes only the columns that outer queries read from it.
    """
    uses, _ = materialize(outline.uses)
    links, _ = materialize(_build_lineage_links(outline, uses))
    min_depths = hint_sort_merge_join(
        aggregate(outline.items, ["text_id"], outermost="min(depth)")
    )
    initial_uses = uses.join(min_depths, "text_id").where(
        "name != '*' OR depth = outermost"
    )
    frontier = with_columns(initial_uses, used_as="name", guessed_in="int(NULL)")
    resolved, visited = [], []
    while not resolved or not frontier.isEmpty():
        traces = frontier.select(*TRACE_COLUMNS).distinct()
        if visited:
            # Skip visited traces so that traversal of a recursive CTE terminates.
            visited_traces = hint_sort_merge_join(union_all(visited))
            traces = skew_join(
                traces, visited_traces, TRACE_COLUMNS, "left_anti", nulls_match=True
            )
        visited.append(frontier.select(*TRACE_COLUMNS))
        next_traces, _ = materialize(_advance_traces(traces, links))
        resolved.append(
            with_columns(
                next_traces.where("table IS NOT NULL"), hops=str(len(resolved))
            )
        )
        frontier = next_traces.where("scope IS NOT NULL")
    return union_all(resolved).selectExpr(
        "text_id", "used_as", "table.*", "name AS column_name", "hops", "guessed_in"
    )


def normalize_catalogue(catalogue: DataFrame) -> DataFrame:
    """Lowercase the catalog, schema, table and column names, then deduplicate."""
    return catalogue.selectExpr(
        *(f"lower({name}) AS {name}" for name in COLUMN_KEY)
    ).distinct()


def _expand_partial_names(columns: DataFrame) -> DataFrame:
    """Emit each column with its fully qualified, schema-qualified and unqualified table name."""
    return with_columns(
        with_columns(columns, _given="explode(array(3, 2, 1))"),
        catalog_name="IF(_given > 2, catalog_name, NULL)",
        schema_name="IF(_given > 1, schema_name, NULL)",
    ).drop("_given")


def _resolve_ambiguous_columns(
    candidates: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Keep the candidate tables known to have the column, or all candidates if none match."""
    known_columns = with_columns(catalogue, is_known="true")
    with_match_counts = with_columns(
        skew_join(candidates, known_columns, COLUMN_KEY, "left", nulls_match=True),
        holders=f"""size(collect_set(IF(is_known, struct({", ".join(TABLE_KEY)}), NULL))
                         OVER (PARTITION BY text_id, used_as, guessed_in))""",
    )
    best_candidates = with_match_counts.where("is_known OR holders = 0")
    return with_columns(
        best_candidates, resolution="IF(holders = 1, 'named', 'ambiguous')"
    )


def _resolve_texts(statements: DataFrame, catalogue: DataFrame | None) -> DataFrame:
    traces = _trace_column_lineage(Outline.of(statements))
    named = traces.where("column_name != '*'")
    unambiguous = with_columns(named.where("guessed_in IS NULL"), resolution="'named'")
    known_columns = (
        unambiguous
        if catalogue is None
        else _expand_partial_names(normalize_catalogue(catalogue))
    )
    known_columns = hint_sort_merge_join(known_columns.select(*COLUMN_KEY).distinct())

    resolved = _resolve_ambiguous_columns(
        named.where("guessed_in IS NOT NULL"), known_columns
    )
    stars = traces.where("column_name = '*'").drop("column_name")
    expanded = skew_join(stars, known_columns, TABLE_KEY, "left", nulls_match=True)
    resolution_rank = f"find_in_set(resolution, '{','.join(RESOLUTIONS)}')"
    return aggregate(
        union_all([unambiguous, resolved, with_columns(expanded, resolution="'star'")]),
        ["text_id", "used_as", *COLUMN_KEY],
        hops="min(hops)",
        resolution=f"min_by(resolution, {resolution_rank})",
        by_catalogue="bool_and(guessed_in IS NOT NULL OR resolution = 'star')",
    )


def query_column_resolution(
    statements: DataFrame, catalogue: DataFrame | None = None
) -> DataFrame:
    """Return one row per statement, column reference (`used_as`) and base column it resolves to.

    `hops` counts the intermediate CTEs and subqueries. `resolution` is one of `RESOLUTIONS`, and
    `by_catalogue` is true if the text alone could not resolve the column. An ambiguous column has
    one row per candidate. A star over a table with no known columns has a null `column_name`.
    Tables keep the name used in the text; a partially qualified name matches every table it could
    refer to in `catalogue`.
    """
    return join_to_statements(
        _resolve_texts(statements, catalogue), statements, "statement_id"
    )


def unused_columns(statements: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return the catalogue columns that no statement definitely references by name.

    A reference is definite if the table name is fully qualified and the column is unambiguous.
    `usage_status` is 'star_only' for a definite reference through a star, 'uncertain' for any other
    reference, and 'unused' for none. `table_unused` is true if no column of the table is referenced.
    """
    last_runs = aggregate(
        with_text_id(statements), ["text_id"], last_run="max(start_time)"
    )
    predicate_prefix = "catalog_name IS NOT NULL AND resolution"
    usage = aggregate(
        skew_join(
            _resolve_texts(statements, catalogue),
            hint_sort_merge_join(last_runs),
            ["text_id"],
        ),
        COLUMN_KEY,
        sureness=f"max(CASE WHEN {predicate_prefix} = 'named' THEN 3 WHEN {predicate_prefix} = 'star' THEN 2"
        " ELSE 1 END)",
        last_touched="max(last_run)",
    )
    name_variants = _expand_partial_names(
        with_columns(normalize_catalogue(catalogue), listed="struct(*)")
    )
    joined = skew_join(
        name_variants, hint_sort_merge_join(usage), COLUMN_KEY, "left", nulls_match=True
    )
    columns = aggregate(
        joined.select("listed.*", "sureness", "last_touched"),
        COLUMN_KEY,
        sureness="coalesce(max(sureness), 0)",
        last_touched="max(last_touched)",
    )
    max_table_confidence = f"max(sureness) OVER (PARTITION BY {', '.join(TABLE_KEY)})"
    return (
        with_columns(columns, table_unused=f"{max_table_confidence} = 0")
        .where("sureness < 3")
        .selectExpr(
            *COLUMN_KEY,
            "array('unused', 'uncertain', 'star_only')[sureness] AS usage_status",
            "last_touched",
            "table_unused",
        )
    )
