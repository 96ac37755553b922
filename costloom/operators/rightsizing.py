"""Recommend the smallest node type that can handle each cluster's measured load."""

from pyspark.sql import DataFrame

from costloom.operators.frames import aggregate, with_columns
from costloom.operators.utilization import ROLE_EXPR

# Nodes are sized for their 95th percentile (p95) utilization.
BUSY_QUANTILE = 0.95


def cluster_rightsizing(
    timeline: DataFrame, node_types: DataFrame, target_percent: int = 80
) -> DataFrame:
    """Return p95 utilization and a recommended node type per cluster, role and current node type.

    The recommended type has the fewest cores, then the least memory, among those that keep p95
    utilization at or below `target_percent`. It is null if no type is large enough. Samples are
    bucketed by whole percent, so the exact quantile processes at most 101 values per group.
    """
    keys = ["cluster_id", "worker_driver", "node_type"]
    samples = with_columns(
        timeline, worker_driver=ROLE_EXPR, cpu="cpu_user_percent + cpu_system_percent"
    )
    valid_samples = samples.where(
        "cpu >= 0 AND mem_used_percent >= 0 AND NOT isnan(cpu + mem_used_percent)"
    )
    bucketed = valid_samples.selectExpr(
        *keys,
        """stack(2, ceil(least(cpu, 100)), NULL,
                    NULL, ceil(least(mem_used_percent, 100))) AS (cpu, mem)""",
    )

    def quantile_expr(column: str) -> str:
        return f"int(ceil(round(percentile({column}, {BUSY_QUANTILE}, samples), 6)))"

    utilization = aggregate(
        aggregate(bucketed, [*keys, "cpu", "mem"], samples="count(*)"),
        keys,
        sample_count="sum(samples) FILTER (WHERE cpu IS NOT NULL)",
        busy_cpu_percent=quantile_expr("cpu"),
        busy_mem_percent=quantile_expr("mem"),
    )
    # The vendor's node type catalog is small enough to collect into one array.
    sorted_types = node_types.selectExpr(
        "sort_array(collect_list(struct(core_count, memory_mb, node_type)))"
    )
    with_candidates = utilization.join(node_types, "node_type").withColumn(
        "types", sorted_types.scalar()
    )
    eligible_types_expr = f"""filter(types, type ->
        busy_cpu_percent * core_count <= {target_percent:d} * type.core_count
        AND busy_mem_percent * memory_mb <= {target_percent:d} * type.memory_mb)"""
    return with_columns(
        with_candidates, best=f"get({eligible_types_expr}, 0)"
    ).selectExpr(
        *utilization.columns,
        "best.node_type AS recommended_node_type",
        "core_count - best.core_count AS cores_saved_per_machine",
    )
