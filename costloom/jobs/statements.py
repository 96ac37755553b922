"""Incrementally load the table of columns used by each SQL statement."""

from pyspark.sql import DataFrame

from costloom.jobs.archive import get_watermark_micros
from costloom.operators.column_usage import filter_finished_selects, query_column_usage
from costloom.sources.table import Outputs

SQL_COLUMNS_TABLE = "sql_columns"


def load_column_usage(history_df: DataFrame, outputs: Outputs) -> int:
    """Append column usage for finished SELECTs that started after the table's watermark."""
    table = outputs.table(SQL_COLUMNS_TABLE)
    statements_df = filter_finished_selects(
        history_df, after_micros=get_watermark_micros(table, "start_time", 0)
    )
    if table.exists() and statements_df.isEmpty():
        return 0
    return table.append(query_column_usage(statements_df))
