"""Compare entity snapshots and creator costs before and after a load."""

from pyspark.sql import DataFrame

from costloom.operators.apportion import WEIGHTED_COST
from costloom.operators.chargeback import CREATOR_DAY_KEY
from costloom.operators.frames import aggregate, with_columns, union_all


def _union_before_after(before: DataFrame, after: DataFrame) -> DataFrame:
    return union_all(
        [with_columns(before, is_after="false"), with_columns(after, is_after="true")]
    )


def diff_snapshots(
    before: DataFrame, after: DataFrame, id_column: str, name_column: str
) -> DataFrame:
    """Classify each entity in either snapshot as added, removed, renamed or kept."""
    diff = aggregate(
        with_columns(
            _union_before_after(before, after), entity_id=f"string({id_column})"
        ),
        ["workspace_id", "entity_id"],
        old_name=f"max({name_column}) FILTER (WHERE NOT is_after)",
        new_name=f"max({name_column}) FILTER (WHERE is_after)",
        change_type="IF(every(is_after), 'added', IF(any(is_after), NULL, 'removed'))",
    )
    matched_change_expr = "IF(old_name <=> new_name, 'kept', 'renamed')"
    return with_columns(
        diff, change_type=f"coalesce(change_type, {matched_change_expr})"
    )


def compare_creator_costs(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare daily task time and cost per creator in two versions of `creator_weighted_cost`."""
    version_filters = {"before": "NOT is_after", "after": "is_after"}
    measures = {"duration": "job_creator_exec_duration", "cost": WEIGHTED_COST}
    aggregations = {
        f"{name}_{version}": f"coalesce(sum({measure}) FILTER (WHERE {condition}), 0)"
        for name, measure in measures.items()
        for version, condition in version_filters.items()
    }
    comparison = aggregate(
        _union_before_after(before, after), CREATOR_DAY_KEY, **aggregations
    )
    return with_columns(comparison, cost_change="cost_after - cost_before")
