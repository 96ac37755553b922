"""Streaming jobs that archive and aggregate billing usage records.

Corrections arrive weeks late and must still be included, so these jobs set no watermark.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from costloom.functions.text import ddl
from costloom.model import CostModel
from costloom.operators.frames import aggregate, with_columns
from costloom.sources.schemas import INPUT_SCHEMAS
from costloom.sources.table import KeyedTable, Outputs
from costloom.streaming.source import LandingZone, write_updated_rows

USAGE_ARCHIVE = "billing_usage_stream"
DAILY_COST_TABLE = "workspace_daily_cost"


def archive_usage(landing: LandingZone, outputs: Outputs) -> StreamingQuery:
    """Archive every record exactly once. Progress is tracked by file, so late records are kept."""
    usage_df = with_columns(
        landing.read("billing_usage"), usage_month="trunc(usage_date, 'month')"
    )
    writer = usage_df.writeStream.format("parquet").partitionBy("usage_month")
    return landing.start(
        writer.option("path", f"{outputs.path}/{USAGE_ARCHIVE}"), outputs, USAGE_ARCHIVE
    )


def read_usage_archive(outputs: Outputs) -> DataFrame:
    reader = outputs.spark.read.schema(
        ddl({**INPUT_SCHEMAS["billing_usage"], "usage_month": "date"})
    )
    return reader.parquet(f"{outputs.path}/{USAGE_ARCHIVE}")


def daily_cost_table(outputs: Outputs) -> KeyedTable:
    return KeyedTable(outputs.table(DAILY_COST_TABLE), ["workspace_id", "usage_date"])


def workspace_daily_cost(
    landing: LandingZone, outputs: Outputs, model: CostModel
) -> StreamingQuery:
    """Start the stream that maintains daily cost per workspace in `model`, at its prices and rates.

    The state holds one row per workspace and day, regardless of the number of records.
    """
    totals_df = aggregate(
        model.price(landing.read("billing_usage")),
        ["workspace_id", "usage_date"],
        record_count="count(*)",
        est_dbu_cost="sum(est_dbu_cost)",
        est_total_cost="sum(est_total_cost)",
    )
    enriched_df = totals_df.join(model.workspaces, "workspace_id").select(
        "workspace_id",
        "usage_date",
        "workspace_name",
        "record_count",
        "est_dbu_cost",
        "est_total_cost",
    )
    return landing.start(
        write_updated_rows(enriched_df, daily_cost_table(outputs).upsert),
        outputs,
        DAILY_COST_TABLE,
    )
