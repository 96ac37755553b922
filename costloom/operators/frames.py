"""DataFrame helpers that take columns as SQL expressions.

The library uses the DataFrame API to join, group and filter, and SQL strings to define columns.
The plan is the same as with a tree of Column objects, but takes one JVM call, not one per node.
"""

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costloom.functions.text import ddl, identifier, literal


def aggregate(rows: DataFrame, keys: Sequence[str], /, **measures: str) -> DataFrame:
    """Group by `keys` and compute a column for each named aggregate expression."""
    return rows.groupBy(*map(identifier, keys)).agg(
        *(F.expr(f"{sql} AS {identifier(name)}") for name, sql in measures.items())
    )


def with_columns(rows: DataFrame, /, **columns: str) -> DataFrame:
    """Add or replace a column for each named expression."""
    return rows.withColumns({name: F.expr(sql) for name, sql in columns.items()})


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def ensure_parallelism(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan with too few partitions to use all cores for expensive per-row work."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or df.rdd.getNumPartitions() * 2 > parallelism:
        return df
    return df.repartition(parallelism, *keys)


def union_with_table_name(results: Mapping[str, DataFrame]) -> DataFrame:
    """Union per-table results, adding a `table_name` column to identify the source table."""
    return union_all(
        rows.selectExpr(f"{literal(name)} AS table_name", "*")
        for name, rows in results.items()
    )


def conform_to_schema(rows: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Select and cast to the given schema. Missing columns and failed casts become null."""
    existing_columns = {name.lower() for name in rows.columns}
    return rows.selectExpr(
        *(
            f"try_cast({identifier(name) if name.lower() in existing_columns else 'NULL'} AS {dtype})"
            f" AS {identifier(name)}"
            for name, dtype in columns.items()
        )
    )


def cast_decimals_to_double(rows: DataFrame) -> DataFrame:
    """Cast decimal columns to double. Use as a report's last step, after all exact arithmetic."""
    decimal_columns = [
        name for name, dtype in rows.dtypes if dtype.startswith("decimal")
    ]
    return with_columns(
        rows,
        **{name: f"CAST({identifier(name)} AS DOUBLE)" for name in decimal_columns},
    )


def with_snapshot_time(rows: DataFrame, snapshot_time: datetime) -> DataFrame:
    """Add the load timestamp as a `snapshot_time` column."""
    return rows.withColumn("snapshot_time", F.lit(snapshot_time))


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[tuple], columns: Mapping[str, str]
) -> DataFrame:
    """Create a small DataFrame from tuples, using Arrow to avoid starting Python workers."""
    column_values = {
        name: [row[index] for row in rows] for index, name in enumerate(columns)
    }
    return spark.createDataFrame(pa.table(column_values), ddl(columns))
