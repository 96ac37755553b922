"""Entity types returned by the platform's REST API and their target tables."""

from collections.abc import Mapping
from dataclasses import dataclass


@dataclass(frozen=True)
class Entity:
    """Mapping from an API entity type to its target table.

    `items_key` names the response array that contains the objects. `promote` lists the nested
    objects whose fields become top-level columns, and `exclude` lists the fields to drop.
    `columns` declares the types of the fields that readers rely on. All other fields become
    columns with inferred types. `id_column` uniquely identifies an object within a snapshot and
    workspace.
    """

    table: str
    items_key: str
    columns: Mapping[str, str]
    promote: tuple[str, ...] = ()
    exclude: tuple[str, ...] = ()
    id_column: str | None = None


JOBS = Entity(
    table="jobs",
    items_key="jobs",
    id_column="job_id",
    promote=("settings", "schedule", "deployment", "email_notifications"),
    columns={
        "job_id": "bigint",
        "name": "string",
        "creator_user_name": "string",
        "created_time": "bigint",
        "max_concurrent_runs": "bigint",
        "timeout_seconds": "string",
        "tags": "string",
        "schedule": "string",
        "pause_status": "string",
        "on_failure": "string",
        "kind": "string",
    },
)

RUNS = Entity(
    table="job_runs",
    items_key="runs",
    promote=("settings", "state", "schedule"),
    exclude=("tasks",),
    columns={
        "run_id": "bigint",
        "job_id": "bigint",
        "start_time": "bigint",
        "end_time": "bigint",
        "execution_duration": "bigint",
        "queue_duration": "bigint",
        "life_cycle_state": "string",
        "result_state": "string",
    },
)

# Task attempts are nested in their parent run rather than listed on separate pages.
ATTEMPTS = Entity(
    table="job_runs_tasks",
    items_key="tasks",
    promote=("cluster_instance", "state"),
    columns={
        "depends_on": "string",
        "setup_duration": "bigint",
        "cleanup_duration": "bigint",
    },
)

PINNED_CLUSTERS = Entity(
    table="clusters_pinned",
    items_key="clusters",
    id_column="cluster_id",
    promote=("azure_attributes",),
    columns={
        "cluster_id": "string",
        "cluster_name": "string",
        "data_security_mode": "string",
        "cluster_source": "string",
        "kind": "string",
        "spark_version": "string",
        "state": "string",
        "state_message": "string",
        "autoscale": "string",
        "init_scripts": "string",
        "start_time": "bigint",
        "last_activity_time": "bigint",
        "availability": "string",
        "first_on_demand": "bigint",
        "spot_bid_max_price": "double",
    },
)

MANAGED_FLOWS = Entity(
    table="managed_flows",
    items_key="statuses",
    id_column="pipeline_id",
    columns={
        "pipeline_id": "string",
        "name": "string",
        "state": "string",
        "creator_user_name": "string",
        "latest_updates": "string",
    },
)

INSTANCE_POOLS = Entity(
    table="instance_pools",
    items_key="instance_pools",
    id_column="instance_pool_id",
    columns={
        "instance_pool_id": "string",
        "instance_pool_name": "string",
        "node_type_id": "string",
        "min_idle_instances": "bigint",
        "max_capacity": "bigint",
        "enable_elastic_disk": "string",
        "stats": "string",
    },
)

DASHBOARDS = Entity(
    table="dashboards",
    items_key="results",
    id_column="id",
    promote=("options",),
    columns={
        "id": "string",
        "name": "string",
        "is_draft": "string",
        "parent": "string",
        "tags": "string",
        "description": "string",
        "run_as_role": "string",
        "refresh_hours": "double",
    },
)

WAREHOUSES = Entity(
    table="warehouses",
    items_key="warehouses",
    id_column="id",
    columns={
        "id": "string",
        "name": "string",
        "cluster_size": "string",
        "max_num_clusters": "bigint",
        "auto_stop_mins": "bigint",
        "enable_serverless_compute": "string",
        "creator_name": "string",
        "state": "string",
        "tags": "string",
    },
)

WORKSPACE_OBJECTS = Entity(
    table="workspace_objects",
    items_key="objects",
    columns={
        "object_type": "string",
        "path": "string",
        "language": "string",
        "modified_at": "bigint",
    },
)

LISTED_ENTITIES = (
    JOBS,
    RUNS,
    PINNED_CLUSTERS,
    MANAGED_FLOWS,
    INSTANCE_POOLS,
    DASHBOARDS,
    WAREHOUSES,
    WORKSPACE_OBJECTS,
)
