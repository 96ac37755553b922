"""A batch of saved API pages, parsed once and shared by all downstream loads."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame

from costloom.operators.frames import with_snapshot_time, union_all
from costloom.operators.skew import skew_join
from costloom.session import cached
from costloom.sources import api_pages
from costloom.sources.entities import Entity
from costloom.sources.table import Outputs, Table

REJECTS_TABLE = "rejected_api_items"


@dataclass
class PageBatch:
    entries: DataFrame
    outputs: Outputs
    snapshot_time: datetime
    skipped: list[DataFrame] = field(default_factory=list)

    def items(self, entity: Entity) -> DataFrame:
        return self.entries.where(self.entries.items_key == entity.items_key)

    def usable(self, items_df: DataFrame, *required_columns: str) -> DataFrame:
        """Return the items with a value in every required column and record the rest as rejects."""
        flagged_df = api_pages.flag_missing_values(items_df, *required_columns)
        self.skipped.append(api_pages.get_rejected_entries(flagged_df))
        return flagged_df.where("problem IS NULL")


def write_rejects(rejects_df: DataFrame, table: Table, snapshot_time: datetime) -> int:
    """Append the rejects that are not already in the table and return the number appended."""
    if table.exists():
        existing_df = table.read(api_pages.PROBLEM_SCHEMA)
        rejects_df = skew_join(
            rejects_df, existing_df, existing_df.columns, "left_anti", nulls_match=True
        )
    return table.append(with_snapshot_time(rejects_df, snapshot_time).hint("rebalance"))


@contextmanager
def entry_batch(
    entries: DataFrame, outputs: Outputs, snapshot_time: datetime
) -> Iterator[PageBatch]:
    """Yield a batch and, on successful exit, write its rejects to `rejected_api_items`."""
    batch = PageBatch(entries, outputs, snapshot_time)
    yield batch
    rejects_df = union_all([api_pages.get_rejected_entries(entries), *batch.skipped])
    write_rejects(rejects_df, outputs.table(REJECTS_TABLE), snapshot_time)


@contextmanager
def page_batch(
    pages: DataFrame,
    entities: Sequence[Entity],
    outputs: Outputs,
    snapshot_time: datetime,
) -> Iterator[PageBatch]:
    """Parse saved pages, cache the entries and open an `entry_batch` over them."""
    with cached(api_pages.read_api_pages(pages, entities)) as entries:
        with entry_batch(entries, outputs, snapshot_time) as batch:
            yield batch
