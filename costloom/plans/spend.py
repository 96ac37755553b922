"""Queries for spend reporting, attribution and forecasting."""

from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from costloom.config import DEFAULT_SCOPE, INFRA_MARKUPS, OWNER_TAG, Period, Scope
from costloom.jobs.lookups import write_rates
from costloom.model import CostModel, RefreshedModel
from costloom.operators import forecast, pricing, resources, spend, spend_watch
from costloom.operators.duplicates import get_latest_rows
from costloom.operators.frames import cast_decimals_to_double
from costloom.plans import defaults, loads
from costloom.sources import entities as api
from costloom.sources.api_pages import FETCH_COLUMN_NAME
from costloom.sources.table import Outputs

# Markup rates by month after the true-up against the infrastructure bill.
CORRECTED_MARKUPS = {
    "01-2020": "0.65",
    "03-2024": "0.55",
    "05-2024": "0.75",
    "01-2030": "0.75",
}


def usage_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each usage record at its list price, with the monthly discount and markup."""
    return cast_decimals_to_double(CostModel.open(spark, data_dir).usage_cost)


def unpriced_usage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much usage is dropped or duplicated during pricing, by reason."""
    model = CostModel.open(spark, data_dir)
    usage = model.table("billing_usage")
    prices = model.table("list_prices")
    return cast_decimals_to_double(
        pricing.unpriced_usage_audit(
            usage, prices, model.discount_schedule, model.markup_schedule
        )
    )


def markup_true_up(
    spark: SparkSession,
    data_dir: str,
    old_markups: Mapping[str, str] = INFRA_MARKUPS,
    new_markups: Mapping[str, str] = CORRECTED_MARKUPS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write corrected markups and return the change in each workspace's infrastructure cost."""
    model = CostModel.open(spark, data_dir)
    old_rates = pricing.densify_monthly_rates(spark, old_markups, "amount")
    new_rates_table = write_rates(
        Outputs.at(spark, output_dir), "infra_markups", new_markups, datetime.now(UTC)
    )
    usage = model.table("billing_usage")
    prices = model.table("list_prices")
    estimated_costs = pricing.usage_cost(
        usage, prices, model.discount_schedule, old_rates
    )
    return cast_decimals_to_double(
        pricing.markup_true_up(estimated_costs, new_rates_table.read())
    )


def tag_daily_share(
    spark: SparkSession, data_dir: str, tag: str = OWNER_TAG
) -> DataFrame:
    """Return daily cost and share of the daily total per tag value (business unit by default)."""
    return cast_decimals_to_double(
        spend.tag_daily_share(CostModel.open(spark, data_dir).priced_usage, tag)
    )


def cost_by_workspace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cost per workspace, day and SKU."""
    return cast_decimals_to_double(CostModel.open(spark, data_dir).cost_by_workspace)


def cost_by_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cost per workspace, cluster, day and SKU."""
    return cast_decimals_to_double(CostModel.open(spark, data_dir).cost_by_cluster)


def cost_by_resource(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly cost, name and owner per SQL warehouse, pool, managed flow and notebook."""
    model = CostModel.open(spark, data_dir)
    api_entities = {
        "warehouse": api.WAREHOUSES,
        "pool": api.INSTANCE_POOLS,
        "flow": api.MANAGED_FLOWS,
    }
    resource_lookups = {
        resource_type: get_latest_rows(
            model.entity(entity), [entity.id_column], FETCH_COLUMN_NAME, prunable=True
        )
        for resource_type, entity in api_entities.items()
    }
    if isinstance(model, RefreshedModel):
        resource_lookups["notebook"] = model.entity(api.WORKSPACE_OBJECTS)
    else:
        resource_lookups["notebook"] = loads.ingest_workspace_objects(spark, data_dir)
    return cast_decimals_to_double(
        resources.cost_by_resource(model.priced_usage, resource_lookups)
    )


def cost_by_cluster_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cost per cluster configuration version."""
    model = CostModel.open(spark, data_dir)
    return cast_decimals_to_double(
        spend.cost_by_cluster_version(
            model.priced_usage, model.table("cluster_history")
        )
    )


def workspace_monthly_cost(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return monthly cost and overall rank per workspace name."""
    daily_costs = CostModel.open(spark, data_dir, scope.period).cost_by_workspace
    return cast_decimals_to_double(spend.workspace_monthly_cost(daily_costs, scope))


def workspace_cost_ranking(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Rank workspace names by total DBU cost across all months in scope."""
    daily_costs = CostModel.open(spark, data_dir, scope.period).cost_by_workspace
    return cast_decimals_to_double(spend.workspace_cost_ranking(daily_costs, scope))


def cluster_monthly_cost(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return monthly and total cost per cluster name."""
    daily_costs = CostModel.open(spark, data_dir, scope.period).cost_by_cluster
    return cast_decimals_to_double(spend.cluster_monthly_cost(daily_costs, scope))


def cluster_cost_total(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Rank cluster names by total DBU cost across all months in scope."""
    daily_costs = CostModel.open(spark, data_dir, scope.period).cost_by_cluster
    return cast_decimals_to_double(spend.cluster_cost_total(daily_costs, scope))


def commit_burn_down(
    spark: SparkSession, data_dir: str, period: Period = defaults.COMMITMENT_PERIOD
) -> DataFrame:
    """Return monthly spend with running totals for tracking against a spend commitment."""
    model = CostModel.open(spark, data_dir)
    return cast_decimals_to_double(
        spend.commit_burn_down(model.priced_usage, model.workspaces, period)
    )


def workspace_spend_forecast(
    spark: SparkSession,
    data_dir: str,
    period: Period = defaults.FORECAST_HISTORY,
    horizon_days: int = 30,
) -> DataFrame:
    """Forecast each workspace's daily spend by extrapolating its trend during `period`."""
    daily_costs = CostModel.open(spark, data_dir, period).cost_by_workspace
    return forecast.workspace_spend_forecast(daily_costs, period, horizon_days)


def spend_anomalies(
    spark: SparkSession, data_dir: str, trailing_days: int = 28
) -> DataFrame:
    """Return the days on which a workspace's spend far exceeded its trailing baseline."""
    daily_costs = CostModel.open(spark, data_dir).cost_by_workspace
    return spend_watch.spend_anomalies(daily_costs, trailing_days)


def usage_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily cost impact and lag of late-arriving records and corrections."""
    return cast_decimals_to_double(
        spend_watch.usage_restatements(CostModel.open(spark, data_dir).priced_usage)
    )
