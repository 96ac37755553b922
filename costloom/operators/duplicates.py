"""Detect and deduplicate rows that share a key.

These operators aggregate rather than window over the key, so partial aggregation collapses
duplicates before the shuffle, however many there are.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame

from costloom.functions.text import identifier, identifiers
from costloom.operators.frames import aggregate, with_columns
from costloom.session import materialize

KeepPolicy = Literal["first", "none"]

COPIES_PER_CHUNK = 10_000

MAX_BROADCAST_HASHES = 2**20


def get_latest_rows(
    rows: DataFrame, keys: Sequence[str], order_by: str, prunable: bool = False
) -> DataFrame:
    """Return the row with the greatest `order_by` for each key. The expression must be non-null.

    Columns are packed into one struct, so all branches of a plan share one scan and one shuffle.
    With `prunable`, they are aggregated separately so that Spark can prune unused columns.
    """
    value_columns = [name for name in rows.columns if name not in keys]
    # Ids have long common prefixes; leading with their hash lets the sort compare just eight bytes.
    hashed = with_columns(rows, _key_hash=f"xxhash64({identifiers(keys)})")
    group_keys = ["_key_hash", *keys]
    if prunable:
        latest_exprs = {
            name: f"max_by({identifier(name)}, {order_by})" for name in value_columns
        }
        return aggregate(hashed, group_keys, **latest_exprs).drop("_key_hash")
    packed = aggregate(
        hashed,
        group_keys,
        _row=f"max_by(struct({identifiers(value_columns)}), {order_by})",
    )
    return packed.select(*keys, "_row.*")


def get_latest_rows_minimal_shuffle(
    rows: DataFrame, keys: Sequence[str], order_by: str
) -> DataFrame:
    """Return the same rows as `get_latest_rows`, shuffling only those with duplicate keys.

    Other rows keep their locality, so they compress well on write and benefit from partial
    aggregation downstream. Finding the duplicate keys triggers a Spark job; if there are too many
    to broadcast, all rows are shuffled.
    """
    hashed = with_columns(rows, __hash=f"xxhash64({identifiers(keys)})")
    hash_status = aggregate(
        hashed, ["__hash"], is_settled=f"count(*) = 1 AND count({order_by}) = 1"
    )
    duplicate_hashes, hash_count = materialize(
        hash_status.where("NOT is_settled").select("__hash")
    )
    if hash_count > MAX_BROADCAST_HASHES:
        return get_latest_rows(rows, keys, order_by)
    duplicate_rows, unique_rows = (
        hashed.join(duplicate_hashes.hint("broadcast"), "__hash", how).drop("__hash")
        for how in ("left_semi", "left_anti")
    )
    return get_latest_rows(duplicate_rows, keys, order_by).unionByName(unique_rows)


def count_duplicates(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row with counts of all rows, duplicate keys and rows beyond the first per key."""
    return aggregate(
        aggregate(rows, keys, _copies="count(*)"),
        [],
        row_count="coalesce(sum(_copies), 0)",
        repeated_keys="count_if(_copies > 1)",
        surplus_rows="coalesce(sum(_copies - 1), 0)",
    )


def list_duplicates(rows: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Return all but the first row per key, numbered in `copy_number` by `order_by` descending.

    Identical rows are aggregated first, so only a key's distinct versions are sorted. Each version
    is then exploded back into its copies, in chunks distributed across the cluster.
    """
    window = f"PARTITION BY {identifiers(keys)} ORDER BY {order_by} DESC ROWS UNBOUNDED PRECEDING"
    versions = with_columns(
        aggregate(rows, rows.columns, _copies="count(*)"),
        _last=f"sum(_copies) OVER ({window})",
    )
    chunks = with_columns(
        versions.where("_last > 1"),
        _first=f"explode(sequence(greatest(_last - _copies + 1, 2), _last, {COPIES_PER_CHUNK}))",
    )
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    numbered = with_columns(
        chunks.repartition(parallelism, *keys, "_first"),
        _number=f"explode(sequence(_first, least(_first + {COPIES_PER_CHUNK - 1}, _last)))",
    )
    value_columns = [identifier(name) for name in rows.columns if name not in keys]
    return numbered.selectExpr(
        *keys, "CAST(_number AS INT) AS copy_number", *value_columns
    )


def key_not_null_expr(keys: Sequence[str]) -> str:
    """Build a SQL predicate that requires every key column to be non-null."""
    return " AND ".join(f"{identifier(key)} IS NOT NULL" for key in keys)


def remove_duplicates(
    rows: DataFrame, keys: Sequence[str], order_by: str, keep: KeepPolicy = "first"
) -> DataFrame:
    """Deduplicate rows by key. Rows with a null in any key column are always kept.

    "first" keeps each key's row with the greatest `order_by`; "none" drops all rows that have a
    duplicate key.
    """
    if keep not in ("first", "none"):
        raise ValueError(f"keep must be 'first' or 'none', not {keep!r}")
    deduplicated = aggregate(
        rows.where(key_not_null_expr(keys)),
        keys,
        _row=f"max_by(struct({identifiers(rows.columns)}), struct({order_by}))",
        _copies="count(*)",
    )
    if keep == "none":
        deduplicated = deduplicated.where("_copies = 1")
    return deduplicated.select("_row.*").unionByName(
        rows.where(f"NOT ({key_not_null_expr(keys)})")
    )
