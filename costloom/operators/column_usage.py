"""Extract the tables and columns referenced by statements in the query history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from costloom.operators.frames import aggregate, with_columns, union_all
from costloom.operators.skew import hint_sort_merge_join, skew_join
from costloom.operators.statement_outline import Outline, table_name_expr, with_text_id

STATEMENT_COLUMNS = ("statement_id", "executed_by", "start_time", "end_time")
TABLE_KEY = ("catalog_name", "schema_name", "table_name")


def filter_finished_selects(history: DataFrame, after_micros: int = 0) -> DataFrame:
    """Return finished SELECTs by known users that started after `after_micros` (epoch time)."""
    return history.where(
        "statement_type = 'SELECT' AND statement_text IS NOT NULL"
        " AND executed_by IS NOT NULL AND end_time IS NOT NULL"
        f" AND start_time > timestamp_micros({after_micros:d})"
    )


def join_to_statements(
    text_results: DataFrame, statements: DataFrame, *columns: str
) -> DataFrame:
    """Join the results for each distinct text back to every statement with that text."""
    executions = with_text_id(statements).select("text_id", *columns)
    return skew_join(executions, hint_sort_merge_join(text_results), ["text_id"]).drop(
        "text_id"
    )


def _extract_tables(outline: Outline) -> DataFrame:
    return outline.sources.where("is_table").selectExpr(
        "text_id", f"{table_name_expr('parts')} AS table"
    )


def _union_uses_sources_and_aliases(outline: Outline) -> DataFrame:
    """Union column references, sources and aliases so one shuffle on `text_id` co-locates them.

    A reference is looked up in one `place`: the source that qualifies it, or else all sources of
    its SELECT.
    """
    uses = outline.uses.where("name != '*'").selectExpr(
        "text_id",
        "name",
        "source",
        "coalesce(source, scope) AS place",
        "true AS is_use",
    )
    sources = outline.sources.selectExpr(
        "text_id",
        "is_table",
        f"IF(is_table, {table_name_expr('parts')}, NULL) AS table",
        "body.last AS reads_up_to",
        "explode(array_compact(array(pos, scope))) AS place",
    )
    aliases = outline.aliases.where("role != 'parameter'").selectExpr(
        "text_id", "name", "IF(role = 'declared', pos, bracket_end) AS alias_from"
    )
    # Rows are small but expensive to compare, so the partition count must not depend on data size.
    return union_all([uses, sources, aliases]).repartition(outline.tasks, "text_id")


def query_column_usage(statements: DataFrame) -> DataFrame:
    """Return one row per statement and distinct column named in its text.

    The analysis is lexical. A column is attributed to the table that qualifies it, or else to the
    statement's only table; if there are several, its table is null. A name read from a subquery or
    CTE is excluded if that one, or an earlier one, defined it as an alias. Stars are not expanded:
    use `query_column_resolution` to expand them and follow nested scopes.
    """
    text_window, place_window, name_window = (
        f"OVER (PARTITION BY {keys})"
        for keys in ("text_id", "text_id, place", "text_id, name")
    )

    def single_table_expr(window: str) -> str:
        return (
            f"IF(min(table) {window} = max(table) {window}, min(table) {window}, NULL)"
        )

    annotated = with_columns(
        _union_uses_sources_and_aliases(Outline.of(statements)),
        text_has_table=f"bool_or(is_table) {text_window}",
        is_passed_on=f"min(alias_from) {name_window} <= max(reads_up_to) {place_window}",
        owner=f"""IF(source IS NOT NULL AND bool_or(is_table) {place_window},
                     {single_table_expr(place_window)}, {single_table_expr(text_window)})""",
    )
    columns = annotated.where("is_use AND text_has_table AND is_passed_on IS NOT TRUE")
    text_columns = columns.selectExpr(
        "text_id", "owner.*", "name AS column_name"
    ).distinct()
    return join_to_statements(text_columns, statements, *STATEMENT_COLUMNS)


def _aggregate_popularity(usage: DataFrame, keys: Sequence[str]) -> DataFrame:
    return aggregate(
        usage,
        keys,
        statement_count="count(*)",
        user_count="count(DISTINCT executed_by)",
        last_used="max(start_time)",
    )


def column_popularity(usage: DataFrame) -> DataFrame:
    """Return the statement count, user count and last use of each column with a known table."""
    return _aggregate_popularity(
        usage.where("table_name IS NOT NULL"), [*TABLE_KEY, "column_name"]
    )


def table_popularity(statements: DataFrame) -> DataFrame:
    """Return the statement count, user count and last use of each table.

    Includes statements that name no columns, such as `SELECT *`.
    """
    tables = (
        _extract_tables(Outline.of(statements)).select("text_id", "table.*").distinct()
    )
    return _aggregate_popularity(
        join_to_statements(tables, statements, "executed_by", "start_time"), TABLE_KEY
    )
