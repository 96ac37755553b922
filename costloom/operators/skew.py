"""Joins, totals and running sums that handle heavily skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from costloom.functions.text import identifier, identifiers
from costloom.operators.frames import aggregate, with_columns, union_all


def hint_sort_merge_join(df: DataFrame) -> DataFrame:
    """Hint sort-merge for the next join of `df`. Use when both sides grow with the data.

    Spark estimates a join side's size from its files. Names and positions compress so well that
    broadcasting a few megabytes of them can exhaust driver memory when the hash table is built.
    """
    return df.hint("merge")


def skew_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can always split hot keys across tasks.

    Spark splits a skewed join only if both inputs come directly from a shuffle and no later step
    relies on the join's partitioning. Grouping by the join keys, either on the lookup just before
    the join or afterwards, silently disables this. Adding the keys' hash as a join key forces
    dedicated shuffles. A lookup under the broadcast threshold is still broadcast.
    """
    if mismatched_keys := [
        key for key in keys if facts.schema[key].dataType != lookup.schema[key].dataType
    ]:
        raise TypeError(
            f"keys of different types would hash differently: {', '.join(mismatched_keys)}"
        )
    synthetic_keys = {"_key_hash": f"xxhash64({identifiers(keys)})"}
    if nulls_match:
        synthetic_keys["_key"] = f"struct({identifiers(keys)})"
    facts, lookup = with_columns(facts, **synthetic_keys), with_columns(
        lookup, **synthetic_keys
    )
    if nulls_match:
        return facts.join(lookup.drop(*keys), list(synthetic_keys), how).drop(
            *synthetic_keys
        )
    return facts.join(lookup, [*synthetic_keys, *keys], how).drop(*synthetic_keys)


def with_total(
    subtotals: DataFrame, measure: str, output_column: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add the total of `measure` within each `by` group, or over all rows, as `output_column`.

    A window would move each group into one task. Aggregating the totals instead reuses the shuffle
    of `subtotals`, so the input is still computed only once.
    """
    totals = aggregate(subtotals, by, **{output_column: f"sum({identifier(measure)})"})
    if by:
        return skew_join(subtotals, totals, by, nulls_match=True)
    return subtotals.withColumn(output_column, totals.scalar())


def with_running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    block_expr: str,
    measure: str,
    output_column: str,
) -> DataFrame:
    """Add the running sum of `measure` per key, ordered by `order_by`, as `output_column`.

    `block_expr` must be non-decreasing in that order. Each block is summed in its own window
    partition, offset by the total of the preceding blocks, so no task has to process an entire key.
    """
    with_blocks = with_columns(df, _block=block_expr, _step=measure, _is_row="true")
    partition_clause = f"PARTITION BY {identifiers(keys)}" if keys else ""
    block_offsets = with_columns(
        aggregate(with_blocks, [*keys, "_block"], _step="sum(_step)"),
        _step=f"sum(_step) OVER ({partition_clause} ORDER BY _block"
        " ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)",
        _is_row="false",
    )
    window_spec = f"""PARTITION BY {identifiers([*keys, "_block"])}
                 ORDER BY _is_row, {order_by} ROWS UNBOUNDED PRECEDING"""
    running_sums = with_columns(
        union_all([with_blocks, block_offsets]),
        **{output_column: f"sum(_step) OVER ({window_spec})"},
    )
    return running_sums.where("_is_row").drop("_block", "_step", "_is_row")
