"""An append-only log of items from saved API pages. Each page is parsed once across refreshes."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame

from costloom.jobs.page_batch import PageBatch, entry_batch
from costloom.operators.incremental import materialize_keys
from costloom.sources import api_pages
from costloom.sources.table import Outputs

ITEMS_TABLE = "api_items"


class PageLog:
    """A table of parsed pages, with a per-reader checkpoint of the last processed load."""

    def __init__(self, outputs: Outputs):
        self.outputs = outputs
        self.table = outputs.table(ITEMS_TABLE, partition_by="items_key")

    def add(self, pages_df: DataFrame) -> int:
        """Parse and append pages with new IDs, including late arrivals, and return their count."""
        existing_ids_df = self.table.read({"page_id": "bigint"}).distinct()
        new_ids_df = materialize_keys(
            pages_df.select("page_id").join(existing_ids_df, "page_id", "left_anti"),
            ["page_id"],
        )
        page_count, min_id, max_id = new_ids_df.selectExpr(
            "count(*)", "min(page_id)", "max(page_id)"
        ).first()
        if page_count:
            # The range predicate lets the scan skip page bodies in files that hold only old pages.
            new_pages_df = pages_df.where(
                pages_df.page_id.between(min_id, max_id)
            ).join(new_ids_df, "page_id", "left_semi")
            self.table.append(api_pages.read_api_pages(new_pages_df, keep_empty=True))
        return page_count

    def catch_up(
        self,
        reader_name: str,
        snapshot_time: datetime,
        process_batch: Callable[[PageBatch], object],
    ):
        """Call `process_batch` with the entries added since this reader's last checkpoint, if any.

        Entries are replayed after an interruption, so `process_batch` must be idempotent.
        """
        checkpoint_dir = self.table.folder.subfolder(f"_readers/{reader_name}")
        last_load_id = max(
            map(int, filter(str.isdigit, checkpoint_dir.names())), default=0
        )
        if pending_loads := [
            load_id for load_id in self.table.manifest().loads if load_id > last_load_id
        ]:
            entries_df = self.table.read_loads(pending_loads, api_pages.ENTRY_SCHEMA)
            with entry_batch(entries_df, self.outputs, snapshot_time) as batch:
                process_batch(batch)
            checkpoint_dir.write_text(f"{pending_loads[-1]:08d}", "")
