"""The reporting layer as views that SQL and dashboards can query by name."""

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import suppress
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from costloom.functions.text import literal
from costloom.model import CostModel
from costloom.operators import chargeback, clusters, spend, utilization
from costloom.operators.frames import cast_decimals_to_double, create_local_dataframe
from costloom.session import setting, run_concurrently
from costloom.sources.api_pages import FETCH_COLUMN_NAME
from costloom.sources.entities import DASHBOARDS, MANAGED_FLOWS

log = logging.getLogger(__name__)

# Deletes a query's shuffle files when it finishes instead of waiting for garbage collection.
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Views are listed in dependency order.
VIEWS: Mapping[str, Callable[[CostModel], DataFrame]] = {
    "v_jobs": lambda model: model.jobs,
    "v_workspaces": lambda model: model.workspaces,
    "v_managed_flows": lambda model: model.entity(MANAGED_FLOWS).drop(
        FETCH_COLUMN_NAME
    ),
    "v_dashboards": lambda model: model.entity(DASHBOARDS).drop(FETCH_COLUMN_NAME),
    "v_job_runs_named": lambda model: model.job_runs_named,
    "v_run_tasks_named": lambda model: model.run_tasks_named,
    "v_clusters_all": lambda model: model.clusters_all,
    "v_cluster_inventory": lambda model: clusters.cluster_inventory(
        model.clusters_latest
    ),
    "v_usage_cost": lambda model: model.usage_cost,
    "v_run_duration": lambda model: model.run_duration,
    "v_job_duration": lambda model: model.job_duration,
    "v_creator_duration": lambda model: model.creator_duration,
    "v_cluster_day_cost": lambda model: model.cluster_day_cost,
    "v_run_weighted_cost": lambda model: model.run_weighted_cost,
    "v_job_weighted_cost": lambda model: model.job_weighted_cost,
    "v_creator_weighted_cost": lambda model: model.creator_weighted_cost,
    "v_creator_daily_share": lambda model: chargeback.creator_daily_share(
        model.creator_weighted_cost
    ),
    "v_tag_daily_share": lambda model: spend.tag_daily_share(model.usage_to_sum),
    "v_cost_by_workspace": lambda model: model.cost_by_workspace,
    "v_cost_by_cluster": lambda model: model.cost_by_cluster,
    "v_nodes_per_hour": lambda model: utilization.nodes_per_hour(
        model.machines_to_count
    ),
    "v_peak_usage": lambda model: utilization.peak_usage(model.machines_to_count),
    "v_usage_minute_matrix": lambda model: model.usage_minute_matrix(),
}


def publish_views(model: CostModel) -> dict[str, str]:
    """Create or replace all temporary views and return the error message for each failed view.

    A failure affects only that view and its dependents. Their previous definitions are dropped so
    that queries can't return stale data.
    """
    failures = {}
    for name, build_view in VIEWS.items():
        try:
            cast_decimals_to_double(build_view(model)).createOrReplaceTempView(name)
        except (PySparkException, Py4JJavaError) as error:
            log.error("view %s could not be defined: %s", name, error)
            model.spark.catalog.dropTempView(name)
            failures[name] = str(error)
    return failures


def count_view_rows(
    spark: SparkSession, view_names: Iterable[str] = VIEWS, together: bool = True
) -> DataFrame:
    """Return the row count of each view. Views that fail are logged and get a null `row_count`.

    `together` counts all views in one query so Spark can reuse shared scans, broadcasts and
    shuffles, falling back to one query per view on failure. Views whose shared steps are cached
    don't benefit from this and are faster to plan individually.
    """
    view_names, counts = list(view_names), {}

    def count_rows(names: Sequence[str]) -> dict[str, int]:
        queries = (f"SELECT {literal(name)}, count(*) FROM {name}" for name in names)
        # Spark applies SHUFFLE_CLEANUP_CONF to derived DataFrames, not the direct result of `sql`.
        return dict(
            spark.sql(" UNION ALL ".join(queries))
            .toDF("view_name", "row_count")
            .collect()
        )

    def count_single_view(name: str) -> tuple[str, int | None]:
        try:
            return name, count_rows([name])[name]
        except (PySparkException, Py4JJavaError) as error:
            log.error("view %s doesn't answer: %s", name, error)
            return name, None

    if together and view_names:
        with suppress(PySparkException, Py4JJavaError), setting(
            spark, SHUFFLE_CLEANUP_CONF, "true"
        ):
            counts = count_rows(view_names)
    if not counts:
        counts = dict(
            run_concurrently(
                spark, [partial(count_single_view, name) for name in view_names]
            )
        )
    rows = [(name, counts[name]) for name in view_names]
    return create_local_dataframe(
        spark, rows, {"view_name": "string", "row_count": "bigint"}
    )
