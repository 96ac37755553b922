"""Reports over priced usage: spend by business unit, workspace, cluster and month."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costloom.config import (
    ALL,
    DEFAULT_SCOPE,
    OWNER_TAG,
    Period,
    Scope,
    filter_by_period,
)
from costloom.functions import money, utc
from costloom.functions.text import literal
from costloom.operators.frames import aggregate, with_columns, union_all
from costloom.operators.skew import skew_join, with_total

COST_SUMS = {
    "est_tot_dbu_cost": "sum(est_dbu_cost)",
    "est_tot_infra_cost": "sum(est_infra_cost)",
    "est_total_cost": "sum(est_total_cost)",
}


def daily_usage(cost: DataFrame) -> DataFrame:
    """Aggregate priced usage by workspace, cluster, day, SKU and owner tag, dropping other tags.

    The sums are exact, so a report grouped by any of these keys matches one built from raw records.
    """
    owner_tag = literal(OWNER_TAG)
    daily = aggregate(
        with_columns(cost, owner=f"try_element_at(custom_tags, {owner_tag})"),
        ["workspace_id", "cluster_id", "usage_date", "sku_name", "owner"],
        **{
            name: f"sum({name})"
            for name in ("est_dbu_cost", "est_infra_cost", "est_total_cost")
        },
    )
    return with_columns(daily, custom_tags=f"map({owner_tag}, owner)").drop("owner")


def tag_daily_share(cost: DataFrame, tag: str = OWNER_TAG) -> DataFrame:
    """Return DBU cost per tag value and day, with its share of the daily total.

    Untagged usage has a null `business_unit`.
    """
    tagged = cost.withColumn(
        "business_unit", F.try_element_at("custom_tags", F.lit(tag))
    )
    daily = aggregate(
        tagged, ["business_unit", "usage_date"], bu_cost="sum(est_dbu_cost)"
    )
    return with_total(daily, "bu_cost", "total_cost", by=["usage_date"]).selectExpr(
        *daily.columns,
        "total_cost",
        f"{money.share('bu_cost', 'total_cost', 4)} AS period_pct_cost",
    )


def cost_by_workspace(cost: DataFrame, workspaces: DataFrame) -> DataFrame:
    """Aggregate cost by workspace, day and SKU, dropping workspaces not in `workspaces`."""
    keys = ["workspace_id", "usage_date", "sku_name"]
    workspace_cost = aggregate(cost, keys, **COST_SUMS).join(workspaces, "workspace_id")
    return workspace_cost.select(*keys, "workspace_name", *COST_SUMS)


def cost_by_cluster(
    cost: DataFrame, workspaces: DataFrame, cluster_names: DataFrame
) -> DataFrame:
    """Aggregate cost by workspace, cluster, day and SKU, for known workspaces and clusters only."""
    keys = ["workspace_id", "cluster_id", "usage_date", "sku_name"]
    with_workspace = aggregate(cost, keys, **COST_SUMS).join(workspaces, "workspace_id")
    cluster_cost = skew_join(with_workspace, cluster_names, ["cluster_id"])
    return cluster_cost.select(*keys, "workspace_name", "cluster_name", *COST_SUMS)


def _monthly_cost(daily_cost: DataFrame, name_col: str) -> DataFrame:
    """Aggregate cost by `name_col` and month. Each window partition holds one row per month."""
    monthly = aggregate(
        with_columns(daily_cost, usage_month="trunc(usage_date, 'month')"),
        [name_col, "usage_month"],
        est_dbu_cost="sum(est_tot_dbu_cost)",
        est_total_cost="sum(est_total_cost)",
    )
    return with_columns(
        monthly, all_months_dbu_cost=f"sum(est_dbu_cost) OVER (PARTITION BY {name_col})"
    )


def _filter_workspaces_by_scope(workspace_cost: DataFrame, scope: Scope) -> DataFrame:
    return replace(scope, cluster_prefix=ALL).narrow(workspace_cost)


def workspace_monthly_cost(
    workspace_cost: DataFrame, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return cost per workspace name and month, with its rank by DBU cost across all months.

    The scope's cluster prefix doesn't apply here.
    """
    monthly = _monthly_cost(
        _filter_workspaces_by_scope(workspace_cost, scope), "workspace_name"
    )
    # Collect months into an array so the rank window has one row per configured workspace name.
    per_workspace = aggregate(
        monthly,
        ["workspace_name", "all_months_dbu_cost"],
        months="""collect_list(struct(
            date_format(usage_month, 'MMM yyyy') AS usage_month, est_dbu_cost, est_total_cost))""",
    )
    ranked = with_columns(
        per_workspace,
        cost_rank="rank() OVER (ORDER BY all_months_dbu_cost DESC NULLS LAST)",
    )
    return ranked.orderBy("workspace_name").selectExpr(
        "workspace_name", "inline(months)", "all_months_dbu_cost", "cost_rank"
    )


def cluster_monthly_cost(
    cluster_cost: DataFrame, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return cost per cluster name and month, with its total DBU cost across all months."""
    return _monthly_cost(scope.narrow(cluster_cost), "cluster_name").orderBy(
        "cluster_name"
    )


def _total_dbu_cost(daily_cost: DataFrame, name_col: str) -> DataFrame:
    totals = aggregate(daily_cost, [name_col], est_dbu_cost="sum(est_tot_dbu_cost)")
    return totals.orderBy(F.desc("est_dbu_cost"), name_col)


def workspace_cost_ranking(
    workspace_cost: DataFrame, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return total DBU cost per workspace name, in descending order."""
    return _total_dbu_cost(
        _filter_workspaces_by_scope(workspace_cost, scope), "workspace_name"
    )


def cluster_cost_total(
    cluster_cost: DataFrame, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return total DBU cost per cluster name, in descending order."""
    return _total_dbu_cost(scope.narrow(cluster_cost), "cluster_name")


def commit_burn_down(
    cost: DataFrame, workspaces: DataFrame, period: Period
) -> DataFrame:
    """Return monthly list and discounted spend for the given workspaces, with running totals."""
    period_cost = filter_by_period(cost, period).join(
        workspaces, "workspace_id", "left_semi"
    )
    monthly = aggregate(
        with_columns(period_cost, usage_month="trunc(usage_date, 'month')"),
        ["usage_month"],
        list_dbu_cost="sum(list_dbu_cost)",
        est_dbu_cost="sum(est_dbu_cost)",
    )
    # The unpartitioned window holds only one row per month of the period.
    running_window = "OVER (ORDER BY usage_month ROWS UNBOUNDED PRECEDING)"
    return monthly.selectExpr(
        "usage_month",
        "list_dbu_cost",
        f"sum(list_dbu_cost) {running_window} AS list_dbu_cost_running_total",
        "est_dbu_cost",
        f"sum(est_dbu_cost) {running_window} AS est_dbu_cost_running_total",
    )


def cost_by_cluster_version(cost: DataFrame, history: DataFrame) -> DataFrame:
    """Aggregate cost by the cluster configuration version in effect at the usage start time.

    This as-of join unions usage and changes into one timeline, which avoids both a range join and
    processing a whole cluster in one task. A window per cluster and day forward-fills the version
    within the day. A second window fills it across days, using at most two rows per day.
    """
    usage_starts = cost.where("cluster_id IS NOT NULL").selectExpr(
        "cluster_id",
        "usage_start_time AS time",
        "1 AS records",
        "est_total_cost AS cost",
    )
    changes = history.selectExpr("cluster_id", "change_time AS time", "change_time")
    timeline = aggregate(
        union_all([usage_starts, changes]),
        ["cluster_id", "time"],
        records="sum(records)",
        cost="sum(cost)",
        change_time="max(change_time)",
    )
    day_window = "PARTITION BY cluster_id, day ORDER BY time ROWS BETWEEN UNBOUNDED PRECEDING AND"
    filled_within_days = with_columns(
        with_columns(timeline, day=utc.date_of("time")),
        in_force=f"max(change_time) OVER ({day_window} CURRENT ROW)",
        closing=f"max(change_time) OVER ({day_window} UNBOUNDED FOLLOWING)",
    )
    daily_versions = aggregate(
        filled_within_days,
        ["cluster_id", "day", "in_force", "closing"],
        records="sum(records)",
        cost="sum(cost)",
    )
    # A version that starts and ends on the same day needs no fill, so it gets its own partition.
    filled_across_days = with_columns(
        daily_versions,
        change_time="""max(in_force) OVER (
            PARTITION BY cluster_id, nullif(in_force, closing)
            ORDER BY day, in_force NULLS FIRST ROWS UNBOUNDED PRECEDING)""",
    )
    version_key = ["cluster_id", "change_time"]
    costs = aggregate(
        filled_across_days.where("records > 0"),
        version_key,
        record_count="sum(records)",
        est_total_cost="sum(cost)",
    )
    versions = aggregate(
        history,
        version_key,
        settings="max(struct(cluster_name, worker_node_type, worker_count))",
    )
    return costs.join(versions, version_key, "left").select(
        *version_key, "settings.*", "record_count", "est_total_cost"
    )
