"""Queries for cluster inventory and node utilization."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from costloom.model import CostModel
from costloom.operators import clusters, load_profiles, rightsizing, utilization
from costloom.operators.frames import cast_decimals_to_double


def clusters_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cluster's current and historical names with its pinned attributes."""
    return CostModel.open(spark, data_dir).clusters_all


def cluster_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per cluster with its latest name and pinned settings."""
    return clusters.cluster_inventory(CostModel.open(spark, data_dir).clusters_latest)


def cluster_node_events(
    spark: SparkSession, data_dir: str, prefix: str = "Shared"
) -> DataFrame:
    """Return node samples for clusters with a current or historical name starting with `prefix`."""
    model = CostModel.open(spark, data_dir)
    cluster_history = model.table("cluster_history")
    node_samples = model.samples()
    return utilization.cluster_node_events(cluster_history, node_samples, prefix)


def nodes_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active nodes per hour and role."""
    return utilization.nodes_per_hour(CostModel.open(spark, data_dir).samples())


def peak_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the role and node type with the most active nodes in each hour."""
    return utilization.peak_usage(CostModel.open(spark, data_dir).samples())


def minute_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a continuous minute-level time spine spanning each workspace's node samples."""
    return utilization.minute_spine(CostModel.open(spark, data_dir).samples())


def minute_spine_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return node sample coverage and the longest gap per workspace and day."""
    return utilization.minute_spine_coverage(CostModel.open(spark, data_dir).samples())


def usage_minute_matrix(
    spark: SparkSession, data_dir: str, day: date | None = None, keep_gaps: bool = False
) -> DataFrame:
    """Return CPU, memory and network usage against capacity per node and minute."""
    return CostModel.open(spark, data_dir).usage_minute_matrix(day, keep_gaps)


def fleet_per_minute(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Return fleet-wide node count, CPU wait, memory usage and network traffic per minute."""
    model = CostModel.open(spark, data_dir)
    return utilization.fleet_per_minute(model.samples(day), model.table("node_types"))


def instances_per_minute(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Count active instances per minute."""
    model = CostModel.open(spark, data_dir)
    return utilization.instances_per_minute(
        model.samples(day), model.table("node_types")
    )


def cpu_wait_per_minute(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Return the mean CPU wait across nodes per minute."""
    return utilization.cpu_wait_per_minute(usage_minute_matrix(spark, data_dir, day))


def memory_used_per_minute(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Return the fleet-wide memory utilization percentage per minute."""
    return utilization.memory_used_per_minute(usage_minute_matrix(spark, data_dir, day))


def network_per_minute(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Return fleet-wide bytes sent and received per minute."""
    model = CostModel.open(spark, data_dir)
    return utilization.network_per_minute(model.samples(day), model.table("node_types"))


def idle_cluster_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cost, utilization and idle node cost per cluster and day."""
    model = CostModel.open(spark, data_dir)
    return cast_decimals_to_double(
        utilization.idle_cluster_cost(model.priced_usage, model.samples())
    )


def cluster_task_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return busy time and peak task concurrency per cluster and day to measure sharing."""
    return utilization.cluster_task_concurrency(
        CostModel.open(spark, data_dir).attempts()
    )


def cluster_load_profiles(
    spark: SparkSession, data_dir: str, profiles: int = 4
) -> DataFrame:
    """Group clusters into load profiles by mean CPU usage, CPU wait and memory usage."""
    node_samples = CostModel.open(spark, data_dir).samples()
    return load_profiles.cluster_load_profiles(node_samples, profiles)


def cluster_rightsizing(
    spark: SparkSession, data_dir: str, target_percent: int = 80
) -> DataFrame:
    """Recommend the smallest node type that can handle each cluster's load in busy periods."""
    model = CostModel.open(spark, data_dir)
    return rightsizing.cluster_rightsizing(
        model.samples(), model.table("node_types"), target_percent
    )
