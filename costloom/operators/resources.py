"""Cost of resources other than job clusters: SQL warehouses, pools, managed flows and notebooks."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from costloom.functions import money, utc
from costloom.operators.frames import aggregate, with_columns, union_all
from costloom.operators.skew import skew_join, with_total

# Resource type -> its usage_metadata field, followed by the ID, name and owner columns in its
# listing.
RESOURCES = {
    "warehouse": ("warehouse_id", "id", "name", "creator_name"),
    "pool": ("instance_pool_id", "instance_pool_id", "instance_pool_name", "NULL"),
    "flow": ("dlt_pipeline_id", "pipeline_id", "name", "creator_user_name"),
    "notebook": ("notebook_id", "object_id", "path", "NULL"),
}
RESOURCE_KEY = ("resource_type", "resource_id")
WORKSPACE_DAY_KEY = ("workspace_id", "usage_date")


def cost_by_resource(cost: DataFrame, listings: Mapping[str, DataFrame]) -> DataFrame:
    """Return monthly cost per resource, with the name and owner from its listing where available.

    A record is attributed to every resource it references. IDs must be unique within each listing.
    """
    stack_args = ", ".join(
        f"'{resource_type}', usage_metadata.{key}"
        for resource_type, (key, *_) in RESOURCES.items()
    )
    unpivoted = cost.selectExpr(
        "*",
        "trunc(usage_date, 'month') AS usage_month",
        f"stack({len(RESOURCES)}, {stack_args}) AS (resource_type, resource_id)",
    )
    sum_exprs = {
        name: f"sum({name})"
        for name in ("usage_quantity", "est_dbu_cost", "est_total_cost")
    }
    monthly_cost = aggregate(
        unpivoted.where("resource_id IS NOT NULL"),
        [*RESOURCE_KEY, "usage_month"],
        record_count="count(*)",
        **sum_exprs,
    )
    resource_lookup = union_all(
        listings[resource_type].selectExpr(
            f"'{resource_type}' AS resource_type",
            f"string({key}) AS resource_id",
            f"{name} AS resource_name",
            f"string({owner}) AS resource_owner",
            "true AS is_listed",
        )
        for resource_type, (_, key, name, owner) in RESOURCES.items()
    )
    return skew_join(monthly_cost, resource_lookup, RESOURCE_KEY, "left").selectExpr(
        *RESOURCE_KEY,
        "usage_month",
        "resource_name",
        "resource_owner",
        "is_listed IS NOT NULL AS is_listed",
        "record_count",
        *sum_exprs,
    )


def warehouse_chargeback(cost: DataFrame, query_history: DataFrame) -> DataFrame:
    """Allocate each workspace's daily warehouse cost to users in proportion to statement duration.

    Statements have no warehouse ID, so costs are pooled per workspace. Each statement is attributed
    entirely to its start date. A day with no statements reports its full cost under a null user.
    """
    daily_cost = aggregate(
        cost.where("usage_metadata.warehouse_id IS NOT NULL"),
        WORKSPACE_DAY_KEY,
        warehouse_cost="coalesce(sum(est_total_cost), 0)",
    )
    user_usage = aggregate(
        with_columns(
            query_history.where("end_time > start_time"),
            usage_date=utc.date_of("start_time"),
        ),
        [*WORKSPACE_DAY_KEY, "executed_by"],
        statement_count="count(*)",
        micros="sum(unix_micros(end_time) - unix_micros(start_time))",
    )
    weights = with_total(user_usage, "micros", "day_micros", WORKSPACE_DAY_KEY)
    user_cost_expr = money.prorate(
        "warehouse_cost", "coalesce(micros, 1)", "coalesce(day_micros, 1)"
    )
    return skew_join(daily_cost, weights, WORKSPACE_DAY_KEY, "left").selectExpr(
        *WORKSPACE_DAY_KEY,
        "executed_by",
        "coalesce(statement_count, 0) AS statement_count",
        "coalesce(micros, 0) AS statement_micros",
        "warehouse_cost",
        f"{user_cost_expr} AS user_cost",
    )
