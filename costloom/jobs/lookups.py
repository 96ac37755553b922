"""Build the lookup tables derived from configuration. Rerun whenever the configuration changes."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame

from costloom.config import Rates
from costloom.operators.frames import with_snapshot_time
from costloom.operators.pricing import densify_monthly_rates
from costloom.session import run_concurrently
from costloom.sources.table import Outputs, Table

# Maps each rate table to its rate column.
RATE_COLUMNS = {"dbu_discounts": "discount", "infra_markups": "amount"}


def write_rates(
    outputs: Outputs,
    table_name: str,
    schedule: Mapping[str, str],
    snapshot_time: datetime,
) -> Table:
    """Overwrite a rate table with the schedule expanded to one row per month.

    Rates are applied at read time, so this restates costs without rewriting any usage data.
    """
    table = outputs.table(table_name)
    monthly_rates_df = densify_monthly_rates(
        outputs.spark, schedule, RATE_COLUMNS[table_name]
    )
    table.replace(with_snapshot_time(monthly_rates_df, snapshot_time).coalesce(1))
    return table


def init_lookups(
    workspaces_df: DataFrame, rates: Rates, outputs: Outputs, snapshot_time: datetime
) -> None:
    """Overwrite the `workspaces`, `dbu_discounts` and `infra_markups` tables."""
    run_concurrently(
        outputs.spark,
        [
            lambda: outputs.table("workspaces").replace(workspaces_df),
            lambda: write_rates(
                outputs, "dbu_discounts", rates.discounts, snapshot_time
            ),
            lambda: write_rates(outputs, "infra_markups", rates.markups, snapshot_time),
        ],
    )
