"""Helpers for reading a landing directory as a stream and running streaming queries on it."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from costloom.functions.text import ddl
from costloom.session import cached
from costloom.sources.schemas import INPUT_SCHEMAS
from costloom.sources.table import Outputs

ROWS_PER_FILE = 1_000_000


@dataclass(frozen=True)
class LandingZone:
    """A directory that receives the Parquet files of one table.

    A job processes the available files and stops, unless `poll_every` (such as "1 minute") sets a
    processing-time trigger. Either way it resumes from its checkpoint in the output directory.
    """

    spark: SparkSession
    path: str
    files_per_batch: int = 1_000
    poll_every: str | None = None

    def read(self, table_name: str) -> DataFrame:
        reader = self.spark.readStream.schema(ddl(INPUT_SCHEMAS[table_name]))
        return reader.option("maxFilesPerTrigger", self.files_per_batch).parquet(
            self.path
        )

    def start(
        self, writer: DataStreamWriter, outputs: Outputs, checkpoint_name: str
    ) -> StreamingQuery:
        writer = writer.option(
            "checkpointLocation", f"{outputs.path}/_checkpoints/{checkpoint_name}"
        )
        if self.poll_every:
            return writer.trigger(processingTime=self.poll_every).start()
        return writer.trigger(availableNow=True).start()


def write_updated_rows(
    aggregated_df: DataFrame, write_fn: Callable[[DataFrame], object]
) -> DataStreamWriter:
    """Build a writer that passes each batch's updated rows of a streaming aggregate to `write_fn`.

    Stateful streams run without adaptive query execution, so the output is coalesced by row count
    here; otherwise every state partition would write a small file.
    """

    def write_batch(updated_df: DataFrame, _: int) -> None:
        with cached(updated_df):
            write_fn(updated_df.coalesce(1 + updated_df.count() // ROWS_PER_FILE))

    return aggregated_df.writeStream.outputMode("update").foreachBatch(write_batch)
