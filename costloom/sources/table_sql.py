"""Generate SQL for catalog views that always read a table's latest snapshot."""

import io
from collections.abc import Mapping, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.types import StructType

from costloom.functions.text import ddl, identifier, identifiers
from costloom.sources.table import LOAD_ID_COLUMN, Manifest, Table

# The Parquet summary file for a directory's schema, and the metadata key of Spark's schema in it.
SCHEMA_FILE = "_common_metadata"
SCHEMA_KEY = "org.apache.spark.sql.parquet.row.metadata"

# Number of hash buckets for upserted keys. Bounds the broadcast size without affecting results.
KEY_BUCKETS = 2**20


def _write_schema_file(table: Table, columns: Mapping[str, str]) -> None:
    """Write a sidecar schema file for all loads, since SQL file queries can't specify a schema."""
    if not table.manifests.has(""):
        table.commit(Manifest())
    if not table.folder.has(SCHEMA_FILE):
        schema = StructType.fromDDL(ddl({**columns, LOAD_ID_COLUMN: "int"}))
        footer = io.BytesIO()
        pq.write_metadata(
            pa.schema([(LOAD_ID_COLUMN, pa.int32())], {SCHEMA_KEY: schema.json()}),
            footer,
        )
        table.folder.write_bytes(SCHEMA_FILE, footer.getvalue())


def current_rows_sql(
    table: Table, columns: Mapping[str, str], keys: Sequence[str] = ()
) -> str:
    """Build a query that resolves the latest manifest on each run and reads only its loads.

    The types of `columns` must not change. With `keys`, rows superseded by an upsert are excluded.
    Only rows that share a hash bucket with an upserted key are shuffled to find them.
    """
    _write_schema_file(table, columns)
    entries_expr = """from_json(max_by(value, _metadata.file_name),
                           'entries array<struct<number: int, is_upsert: boolean>>').entries"""

    def build_scan_sql(loads_expr: str) -> str:
        load_ids_sql = (
            f"(SELECT {loads_expr}.number FROM text.{identifier(table.manifests.path)})"
        )
        source = f"parquet.{identifier(table.folder.path)}"
        return f"(SELECT * FROM {source} WHERE array_contains({load_ids_sql}, {LOAD_ID_COLUMN}))"

    if not keys:
        return (
            f"SELECT {identifiers(columns)} FROM {build_scan_sql(entries_expr)} stored"
        )
    upserts_sql = build_scan_sql(f"filter({entries_expr}, entry -> entry.is_upsert)")
    join_condition = " AND ".join(
        f"stored.{key} <=> newer.{key}" for key in map(identifier, keys)
    )
    bucket_expr = f"pmod(xxhash64({identifiers(keys)}), {KEY_BUCKETS})"

    def build_bucket_join_sql(join_type: str) -> str:
        return f"""SELECT /*+ BROADCAST(touched) */ {identifiers(columns)}
                   FROM stored {join_type} JOIN touched ON {bucket_expr} = __bucket"""

    return f"""
        WITH stored AS {build_scan_sql(entries_expr)}, newer AS {upserts_sql},
             touched AS (SELECT DISTINCT {bucket_expr} AS __bucket FROM newer)
        {build_bucket_join_sql("ANTI")}
        UNION ALL
        {build_bucket_join_sql("SEMI")} ANTI JOIN newer ON {join_condition} AND stored.{LOAD_ID_COLUMN} < newer.{LOAD_ID_COLUMN}"""
