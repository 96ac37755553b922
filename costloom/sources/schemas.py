"""Required columns for each input table. Extra columns are allowed."""

from collections.abc import Mapping

from pyspark.sql.types import DataType, StructType

USAGE_RESOURCES = (
    "cluster_id",
    "job_run_id",
    "warehouse_id",
    "instance_pool_id",
    "notebook_id",
    "dlt_pipeline_id",
)

# Timestamps and durations stored as bigint are in milliseconds.
INPUT_SCHEMAS: Mapping[str, Mapping[str, str]] = {
    "billing_usage": {
        "record_id": "bigint",
        "workspace_id": "string",
        "cloud": "string",
        "sku_name": "string",
        "usage_start_time": "timestamp",
        "usage_end_time": "timestamp",
        "usage_date": "date",
        "usage_quantity": "decimal(14,4)",
        "custom_tags": "map<string,string>",
        "usage_metadata": f"struct<{','.join(f'{name}:string' for name in USAGE_RESOURCES)}>",
        "record_type": "string",
        "ingestion_date": "date",
    },
    "list_prices": {
        "sku_name": "string",
        "cloud": "string",
        "price_start_time": "timestamp",
        "price_end_time": "timestamp",
        "pricing": "struct<default:decimal(8,4)>",
    },
    "workspaces": {"workspace_id": "string", "workspace_name": "string"},
    "node_types": {"node_type": "string", "core_count": "int", "memory_mb": "bigint"},
    "node_timeline": {
        "cluster_id": "string",
        "workspace_id": "string",
        "instance_id": "string",
        "node_type": "string",
        "driver": "boolean",
        "start_time": "timestamp",
        "end_time": "timestamp",
        "cpu_user_percent": "double",
        "cpu_system_percent": "double",
        "cpu_wait_percent": "double",
        "mem_used_percent": "double",
        "mem_swap_percent": "double",
        "network_sent_bytes": "bigint",
        "network_received_bytes": "bigint",
        "disk_free_bytes": "bigint",
    },
    "jobs": {
        "job_id": "bigint",
        "workspace_id": "string",
        "name": "string",
        "creator_user_name": "string",
        "created_time": "bigint",
        "snapshot_time": "timestamp",
    },
    "job_runs": {
        "id": "string",
        "workspace_id": "string",
        "job_id": "bigint",
        "run_id": "bigint",
        "creator_user_name": "string",
        "start_time": "bigint",
        "end_time": "bigint",
        "execution_duration": "bigint",
        "life_cycle_state": "string",
        "result_state": "string",
        "state_message": "string",
        "snapshot_time": "timestamp",
    },
    "job_runs_tasks": {
        "task_id": "string",
        "workspace_id": "string",
        "job_id": "bigint",
        "run_id": "bigint",
        "task_key": "string",
        "task_index": "int",
        "attempt_number": "int",
        "depends_on": "string",
        "cluster_id": "string",
        "start_time": "bigint",
        "execution_duration": "bigint",
        "setup_duration": "bigint",
        "cleanup_duration": "bigint",
        "result_state": "string",
        "state_message": "string",
        "snapshot_time": "timestamp",
    },
    "cluster_history": {
        "cluster_id": "string",
        "workspace_id": "string",
        "cluster_name": "string",
        "owned_by": "string",
        "worker_node_type": "string",
        "worker_count": "int",
        "change_time": "timestamp",
    },
    "clusters_pinned": {
        "cluster_id": "string",
        "workspace_id": "string",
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
        "snapshot_time": "timestamp",
    },
    "query_history": {
        "statement_id": "string",
        "workspace_id": "string",
        "executed_by": "string",
        "start_time": "timestamp",
        "end_time": "timestamp",
        "statement_type": "string",
        "statement_text": "string",
    },
    "api_pages": {
        "page_id": "bigint",
        "endpoint_url": "string",
        "fetched_at": "timestamp",
        "status_code": "int",
        "body": "string",
    },
    "column_catalog": {
        "catalog_name": "string",
        "schema_name": "string",
        "table_name": "string",
        "column_name": "string",
        "ordinal_position": "int",
        "data_type": "string",
    },
    "json_payloads": {"payload_id": "bigint", "body": "string"},
}

# Job and run IDs are unique only within a workspace. Cluster IDs are globally unique.
JOB_KEY = ("workspace_id", "job_id")
RUN_KEY = ("workspace_id", "run_id")
ATTEMPT_KEY = ("task_id",)


class SchemaError(ValueError):
    """Raised when a required input column is missing or has the wrong type."""


def find_schema_mismatches(
    name: str, expected: DataType, actual: DataType
) -> list[str]:
    """Return a message per missing or mistyped field in `actual`. Extra fields are allowed."""
    if not (isinstance(expected, StructType) and isinstance(actual, StructType)):
        expected_ddl = expected.simpleString()
        actual_ddl = actual.simpleString()
        return (
            []
            if expected_ddl == actual_ddl
            else [f"{name} is {actual_ddl}, not {expected_ddl}"]
        )
    mismatches = []
    for field in expected:
        path = f"{name}.{field.name}"
        if field.name in actual.names:
            mismatches += find_schema_mismatches(
                path, field.dataType, actual[field.name].dataType
            )
        else:
            mismatches.append(f"{path} is missing")
    return mismatches
