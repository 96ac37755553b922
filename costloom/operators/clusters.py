"""Join cluster names from the version history to the snapshot of pinned clusters."""

from pyspark.sql import DataFrame

from costloom.functions import utc
from costloom.functions.text import identifiers
from costloom.operators.frames import aggregate, with_columns
from costloom.operators.skew import skew_join

NON_SETTING_COLUMNS = (
    "cluster_id",
    "cluster_name",
    "workspace_id",
    "last_activity_time",
    "snapshot_time",
)


def _join_pinned_clusters(names: DataFrame, pinned: DataFrame) -> DataFrame:
    """Left join pinned cluster attributes, keeping the cluster names from the history.

    `pinned` is deduplicated to the most recently active row per cluster. A null security mode
    defaults to the empty string.
    """
    setting_columns = [
        name for name in pinned.columns if name not in NON_SETTING_COLUMNS
    ]
    latest_row_expr = f"max(struct(last_activity_time, {identifiers(setting_columns)}))"
    attributes = aggregate(pinned, ["cluster_id"], row=latest_row_expr).select(
        "cluster_id", "row.*"
    )
    joined = skew_join(names, attributes, ["cluster_id"], "left")
    return with_columns(joined, data_security_mode="coalesce(data_security_mode, '')")


def clusters_all(history: DataFrame, pinned: DataFrame) -> DataFrame:
    """Return every name each cluster has had, with the last time it was set."""
    names = aggregate(
        history, ["cluster_id", "cluster_name"], last_change_time="max(change_time)"
    )
    return _join_pinned_clusters(names, pinned).select(
        *names.columns,
        "data_security_mode",
        "cluster_source",
        "spark_version",
        "state",
        "last_activity_time",
    )


def get_latest_names(history: DataFrame) -> DataFrame:
    """Return each cluster's latest name, breaking ties by taking the greatest name."""
    latest_name_expr = "max(struct(change_time, cluster_name)).cluster_name"
    return aggregate(history, ["cluster_id"], cluster_name=latest_name_expr)


def clusters_latest(history: DataFrame, pinned: DataFrame) -> DataFrame:
    """Return one row per cluster with its latest name and all its pinned attributes."""
    return _join_pinned_clusters(get_latest_names(history), pinned)


def cluster_inventory(clusters: DataFrame) -> DataFrame:
    """Select the settings from `clusters_latest` that administrators review."""
    return clusters.selectExpr(
        "cluster_id",
        "cluster_name",
        "kind",
        "data_security_mode",
        "cluster_source",
        "autoscale",
        "spark_version",
        "state",
        "state_message",
        f"{utc.millis_to_timestamp('start_time')} AS start_time",
        "init_scripts",
    )
