"""Publish the reporting views to a catalog schema so later sessions can query them by name."""

import logging
import re
from collections.abc import Mapping
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from costloom.functions.text import identifier
from costloom.jobs.lookups import RATE_COLUMNS
from costloom.jobs.report_sql import RELATIONS, VIEWS
from costloom.operators.pricing import RATE_TYPE
from costloom.session import run_concurrently
from costloom.sources.api_pages import FETCH_SCHEMA
from costloom.sources.entities import DASHBOARDS, MANAGED_FLOWS
from costloom.sources.schemas import ATTEMPT_KEY, INPUT_SCHEMAS, RUN_KEY
from costloom.sources.table import Outputs
from costloom.sources.table_sql import current_rows_sql

log = logging.getLogger(__name__)

UPSERT_KEYS = {"job_runs": RUN_KEY, "job_runs_tasks": ATTEMPT_KEY}
COPIED_TABLES = "billing_usage cluster_history list_prices node_timeline node_types workspaces".split()

# Schemas of the output tables that the views read.
TABLES = {
    **{name: INPUT_SCHEMAS[name] for name in [*COPIED_TABLES, *UPSERT_KEYS]},
    **{
        name: INPUT_SCHEMAS[name] | FETCH_SCHEMA for name in ("jobs", "clusters_pinned")
    },
    **{
        entity.table: {"workspace_id": "string", **entity.columns}
        for entity in (DASHBOARDS, MANAGED_FLOWS)
    },
    **{
        name: {"month_date": "date", rate_column: RATE_TYPE}
        for name, rate_column in RATE_COLUMNS.items()
    },
}


def _build_view_query(view_name: str, relations: Mapping[str, str]) -> str:
    """Build a self-contained query for a view, with all of its dependencies inlined as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(name: str) -> None:
        for dependency in re.findall(r"\b(?:FROM|JOIN) (\w+)", relations[name]):
            if dependency in relations and dependency not in ctes:
                add_cte(dependency)
        ctes[name] = f"{name} AS ({relations[name]})"

    add_cte(view_name)
    return f"WITH {', '.join(ctes.values())} SELECT * FROM {view_name}"


def publish_report_schema(outputs: Outputs, schema: str) -> dict[str, str]:
    """Create `schema` if needed, then create or replace all reporting views in it.

    Views reference table directories rather than files, so they pick up later loads without being
    republished. Views don't depend on each other. Returns the error message for each failed view.
    """
    spark, schema = outputs.spark, ".".join(map(identifier, schema.split(".")))
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")
    relations = RELATIONS | {
        name: current_rows_sql(outputs.table(name), columns, UPSERT_KEYS.get(name, ()))
        for name, columns in TABLES.items()
    }

    def create_view(view_name: str) -> str | None:
        try:
            spark.sql(
                f"CREATE OR REPLACE VIEW {schema}.{view_name} AS {_build_view_query(view_name, relations)}"
            )
        except (PySparkException, Py4JJavaError) as error:
            log.error("view %s could not be published: %s", view_name, error)
            return str(error)
        return None

    errors = run_concurrently(
        spark, [partial(create_view, view_name) for view_name in VIEWS]
    )
    return {view_name: error for view_name, error in zip(VIEWS, errors) if error}
