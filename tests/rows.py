"""Helpers for building small test input tables. All IDs, names and addresses are synthetic."""

import json
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from costloom import CostModel, Rates
from costloom.functions.text import ddl
from costloom.sources.schemas import INPUT_SCHEMAS

_ids = count(1)

# No discount and no markup, so that a record's total cost is its quantity times its price.
ZERO_RATES = Rates({"01-2024": "0", "12-2024": "0"}, {"01-2024": "0", "12-2024": "0"})


def at(iso_timestamp):
    return datetime.fromisoformat(iso_timestamp).replace(tzinfo=UTC)


def epoch_millis(iso_timestamp):
    return round(at(iso_timestamp).timestamp() * 1000)


LOAD_TIME = at("2024-06-01")
NOON = "2024-03-01 12:00"


def make_arrow_table(schema_ddl, rows):
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    return pa.Table.from_pylist(
        [
            row if isinstance(row, dict) else dict(zip(schema.names, row))
            for row in rows
        ],
        schema,
    )


def make_df(spark, schema_ddl, rows):
    return spark.createDataFrame(make_arrow_table(schema_ddl, rows), schema_ddl)


def table(spark, name, rows):
    """Create a DataFrame with the named input table's schema. Omitted columns are null."""
    return make_df(spark, ddl(INPUT_SCHEMAS[name]), rows)


def write_input_file(path, name, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(ddl(INPUT_SCHEMAS[name]), rows), path)


def values(df, *columns):
    """Collect rows as tuples in DataFrame order, with timestamps in UTC."""
    rows = (df.select(*columns) if columns else df).toArrow().to_pylist()
    return [tuple(row.values()) for row in rows]


def collect_sorted(df, *columns):
    """Collect rows as tuples, sorted ascending with nulls first."""
    return sort_rows(values(df, *columns))


def sort_rows(rows):
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


class SmallModel(CostModel):
    """A CostModel backed by in-memory rows. Defaults to workspace 1, job 1, cluster c and price 1."""

    def __init__(self, spark, rates=ZERO_RATES, **tables):
        super().__init__(spark, "", rates)
        self.tables = {
            "workspaces": [("1", "Main")],
            "jobs": [make_job(1)],
            "cluster_history": [make_cluster_version("c", "Shared")],
            "list_prices": [price("1")],
            **tables,
        }

    def table(self, name):
        return table(self.spark, name, self.tables.get(name, []))


def price(amount, start="2020-01-01", end=None, **others):
    return {
        "sku_name": "SKU",
        "cloud": "A",
        "price_start_time": at(start),
        "price_end_time": end and at(end),
        "pricing": {"default": Decimal(amount)},
        **others,
    }


def make_usage(quantity, start=NOON, cluster="c", **others):
    return {
        "record_id": next(_ids),
        "workspace_id": "1",
        "cloud": "A",
        "sku_name": "SKU",
        "usage_start_time": at(start),
        "usage_end_time": at(start) + timedelta(hours=1),
        "usage_date": at(start).date(),
        "usage_quantity": None if quantity is None else Decimal(quantity),
        "usage_metadata": {"cluster_id": cluster},
        "record_type": "ORIGINAL",
        "ingestion_date": LOAD_TIME.date(),
        **others,
    }


def make_job(job_id, **others):
    return {
        "workspace_id": "1",
        "job_id": job_id,
        "name": f"job {job_id}",
        "snapshot_time": LOAD_TIME,
        **others,
    }


def run(run_id, **others):
    return {
        "id": f"{others.get('workspace_id', '1')}_{run_id}",
        "workspace_id": "1",
        "job_id": 1,
        "run_id": run_id,
        "creator_user_name": "ann",
        "start_time": epoch_millis(NOON),
        "result_state": "SUCCESS",
        "snapshot_time": LOAD_TIME,
        **others,
    }


def make_attempt(run_id, duration_ms, key="load", number=0, **others):
    return {
        "task_id": f"{others.get('workspace_id', '1')}_{run_id}_{key}_{number}",
        "workspace_id": "1",
        "job_id": 1,
        "run_id": run_id,
        "task_key": key,
        "task_index": 1,
        "attempt_number": number,
        "cluster_id": "c",
        "start_time": epoch_millis(NOON),
        "execution_duration": duration_ms,
        "snapshot_time": LOAD_TIME,
        **others,
    }


def make_cluster_version(cluster, name, changed_at="2024-01-01", **others):
    return {
        "cluster_id": cluster,
        "workspace_id": "1",
        "cluster_name": name,
        "change_time": at(changed_at),
        **others,
    }


def sample(start=NOON, instance="i", **others):
    start = at(start) if isinstance(start, str) else start
    return {
        "cluster_id": "c",
        "workspace_id": "1",
        "instance_id": instance,
        "node_type": "small",
        "start_time": start,
        "end_time": start + timedelta(minutes=1),
        **others,
    }


def make_page(body, fetched_at="2024-05-21", workspace="1", status=200, page_id=None):
    host = f"adb-{workspace}.7" if workspace else "gateway"
    return {
        "page_id": next(_ids) if page_id is None else page_id,
        "endpoint_url": f"https://{host}.example.invalid/api",
        "fetched_at": at(fetched_at),
        "status_code": status,
        "body": json.dumps(body) if isinstance(body, dict) else body,
    }


def select(statement_id, text, start=NOON, **others):
    return {
        "statement_id": str(statement_id),
        "workspace_id": "1",
        "executed_by": "ann",
        "start_time": at(start),
        "end_time": at(start),
        "statement_type": "SELECT",
        "statement_text": text,
        **others,
    }
