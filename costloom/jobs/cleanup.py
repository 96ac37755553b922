"""Deduplicate an existing table by key."""

from collections.abc import Sequence

from costloom.operators.duplicates import (
    KeepPolicy,
    count_duplicates,
    key_not_null_expr,
    remove_duplicates,
)
from costloom.sources.table import Table


def deduplicate_table(
    table: Table,
    keys: Sequence[str],
    order_by: str = "snapshot_time",
    keep: KeepPolicy = "first",
) -> bool:
    """Rewrite the table using `remove_duplicates`. Return False if it has no duplicate keys."""
    df = table.read()
    if (
        not count_duplicates(df.where(key_not_null_expr(keys)), keys)
        .first()
        .repeated_keys
    ):
        return False
    table.replace(remove_duplicates(df, keys, order_by, keep))
    return True
