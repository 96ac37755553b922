"""Queries for table and column usage based on SQL query history."""

from pyspark.sql import DataFrame, SparkSession

from costloom.jobs.statements import SQL_COLUMNS_TABLE, load_column_usage
from costloom.operators import column_resolution, column_usage
from costloom.sources.inputs import Inputs
from costloom.sources.table import Outputs


def _read_statements_with_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        Inputs(spark, data_dir)
        .read("query_history")
        .where("statement_text IS NOT NULL")
    )


def _read_select_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_statements_with_text(spark, data_dir).where(
        "statement_type = 'SELECT'"
    )


def query_column_usage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Populate and return the table of columns referenced by each SELECT statement."""
    outputs = Outputs.at(spark, output_dir)
    load_column_usage(Inputs(spark, data_dir).read("query_history"), outputs)
    return outputs.table(SQL_COLUMNS_TABLE).read()


def column_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the query count, user count and most recent access for each column."""
    usage_table = Outputs(spark, data_dir).table(SQL_COLUMNS_TABLE)
    if usage_table.exists():
        return column_usage.column_popularity(usage_table.read())
    finished_selects = column_usage.filter_finished_selects(
        _read_select_statements(spark, data_dir)
    )
    return column_usage.column_popularity(
        column_usage.query_column_usage(finished_selects)
    )


def query_column_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each column referenced by a SELECT statement to its base table."""
    inputs = Inputs(spark, data_dir)
    catalog = inputs.read("column_catalog") if inputs.has("column_catalog") else None
    return column_resolution.query_column_resolution(
        _read_select_statements(spark, data_dir), catalog
    )


def unused_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return catalog columns and tables with no known references in SELECT statements."""
    catalog = Inputs(spark, data_dir).read("column_catalog")
    return column_resolution.unused_columns(
        _read_select_statements(spark, data_dir), catalog
    )


def table_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's read count, user count and most recent read across all statement types."""
    return column_usage.table_popularity(_read_statements_with_text(spark, data_dir))
