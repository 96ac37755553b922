"""Parquet tables with atomic, manifest-based commits.

Spark's built-in append can leave a partial batch, and its overwrite deletes the old rows before
the new ones exist. Each load is therefore written to a new subdirectory and only then committed
to a small manifest:

    jobs/__load=00000001/part-....parquet
    jobs/__load=00000002/part-....parquet
    jobs/_manifests/00000002.json         the current loads and their merged schema

Readers use the latest manifest, so a failed load has no effect. Files are never modified or
deleted; `superseded` lists what a retention policy may remove. Concurrent writers are unsupported.
"""

import json
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    AtomicType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from costloom.functions.text import identifier, identifiers
from costloom.operators.frames import conform_to_schema, with_columns, union_all
from costloom.session import new_shared_path, write_new_parquet
from costloom.sources.folder import Folder
from costloom.sources.schemas import SchemaError

# Can't collide with flattened JSON field names, which never contain consecutive underscores.
LOAD_ID_COLUMN = "__load"
MANIFESTS_DIR = "_manifests"
NUMERIC_TYPES = [IntegerType(), LongType(), DoubleType()]

# Compaction stops at a load with more than this many times the rows of all later loads combined.
MERGE_RATIO = 4

DataFrameFilter = Callable[[DataFrame], DataFrame]


def evolve_schema(
    stored: StructType, incoming: StructType, nested: bool = False
) -> StructType:
    """Merge two schemas, widening stored columns where needed and appending new columns."""
    fields = {column.name.lower(): column for column in stored}
    for column in incoming:
        existing = fields.get(column.name.lower(), column)
        widened_type = _wider_type(
            existing.name, existing.dataType, column.dataType, nested
        )
        fields[column.name.lower()] = StructField(existing.name, widened_type)
    return StructType(list(fields.values()))


def _wider_type(
    name: str, stored: DataType, incoming: DataType, nested: bool
) -> DataType:
    if stored.simpleString() == incoming.simpleString():
        return stored
    if isinstance(stored, StructType) and isinstance(incoming, StructType):
        return evolve_schema(stored, incoming, nested=True)
    if (
        not nested
        and isinstance(stored, AtomicType)
        and isinstance(incoming, AtomicType)
    ):
        if stored in NUMERIC_TYPES and incoming in NUMERIC_TYPES:
            narrower, wider = sorted([stored, incoming], key=NUMERIC_TYPES.index)
            # Casting a large bigint to double would lose precision.
            return wider if narrower == IntegerType() else StringType()
        if StringType() in (stored, incoming):
            return StringType()
    raise SchemaError(
        f"{name} is stored as {stored.simpleString()}, not {incoming.simpleString()}"
    )


def _find_narrower_columns(source: StructType, target: StructType) -> dict[str, str]:
    """Return the names and types of the atomic `source` columns whose type differs in `target`."""
    types = {column.name.lower(): column.dataType for column in target}
    return {
        column.name: column.dataType.simpleString()
        for column in source
        if isinstance(dtype := types[column.name.lower()], AtomicType)
        and dtype != column.dataType
    }


def _cast_to_schema(
    rows: DataFrame, names: Iterable[str], schema: StructType
) -> DataFrame:
    types = {column.name.lower(): column.dataType.simpleString() for column in schema}
    casts = {
        name: f"CAST({identifier(name)} AS {types[name.lower()]})" for name in names
    }
    return with_columns(rows, **casts) if casts else rows


@dataclass(frozen=True)
class Load:
    """Metadata for one load. `stored_types` holds the on-disk types of columns widened later."""

    number: int
    rows: int
    is_upsert: bool = False
    stored_types: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class Manifest:
    """A table snapshot. `keys` are the upsert keys; `batch_id` is the last applied micro-batch."""

    entries: list[Load] = field(default_factory=list)
    schema: StructType = field(default_factory=StructType)
    keys: Sequence[str] = ()
    batch_id: int | None = None

    @property
    def loads(self) -> list[int]:
        return [load.number for load in self.entries]

    @property
    def file_name(self) -> str:
        return f"{max(self.loads, default=0):08d}.json"

    def to_json(self) -> str:
        entries = [asdict(load) for load in self.entries]
        return json.dumps(
            {**vars(self), "entries": entries, "schema": self.schema.jsonValue()}
        )

    @classmethod
    def from_json(cls, text: str) -> "Manifest":
        content = json.loads(text)
        entries = [Load(**load) for load in content.pop("entries")]
        return cls(entries, StructType.fromJson(content.pop("schema")), **content)


class Table:
    """A Parquet table stored at `path`, created by its first load."""

    def __init__(self, spark: SparkSession, path: str, partition_by: str | None = None):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.manifests = self.folder.subfolder(MANIFESTS_DIR)
        self.partition_by = partition_by

    def manifest(self) -> Manifest:
        names = self._manifest_names()
        return (
            Manifest.from_json(self.manifests.read_text(names[-1]))
            if names
            else Manifest()
        )

    def exists(self) -> bool:
        return bool(self.manifest().loads)

    def read(
        self,
        columns: Mapping[str, str] | None = None,
        row_filter: DataFrameFilter | None = None,
    ) -> DataFrame:
        """Read the current snapshot. Later loads don't affect the returned DataFrame.

        `columns` sets the exact output names and types, and also works before the first load.
        `row_filter` is applied before rows superseded by upserts are removed, so if it keeps one
        version of a key it must also keep all later versions.
        """
        return self._rows(self.manifest(), columns, row_filter)

    def read_loads(
        self, load_ids: Sequence[int], columns: Mapping[str, str]
    ) -> DataFrame:
        """Read a subset of the current loads without scanning the other load directories."""
        manifest = self.manifest()
        requested_ids = set(load_ids)
        entries = [load for load in manifest.entries if load.number in requested_ids]
        return self._rows(replace(manifest, entries=entries), columns)

    def read_last_load(self, columns: Mapping[str, str]) -> DataFrame:
        return self.read_loads(self.manifest().loads[-1:], columns)

    def last_load_partitions(self, column: str) -> list[str]:
        """Return the last load's partition values for `column`, as encoded in directory names."""
        load_ids = self.manifest().loads
        names = (
            Folder(self.spark, self._load_path(load_ids[-1])).names()
            if load_ids
            else []
        )
        return [
            name.partition("=")[2] for name in names if name.startswith(f"{column}=")
        ]

    def append(
        self,
        rows: DataFrame,
        upsert_keys: Sequence[str] = (),
        batch_id: int | None = None,
    ) -> int:
        """Append `rows`, replacing rows that match on `upsert_keys`, and return the row count.

        Existing files are never modified. New columns are added to the schema and read as null
        for older rows. When a column's type is widened, older rows are cast on read.
        """
        previous = self.manifest()
        schema = evolve_schema(previous.schema, rows.schema)
        load = self._write(
            _cast_to_schema(rows, _find_narrower_columns(rows.schema, schema), schema),
            bool(upsert_keys),
        )
        old_types = _find_narrower_columns(previous.schema, schema)
        older = [
            replace(old, stored_types=old_types | old.stored_types)
            for old in previous.entries
        ]
        if load.rows or not older:
            self.commit(
                Manifest([*older, load], schema, upsert_keys or previous.keys, batch_id)
            )
        return load.rows

    def replace(self, rows: DataFrame, unless_empty: bool = False) -> int:
        """Overwrite the data and schema, and return the row count. `rows` may read this table."""
        load = self._write(rows)
        if load.rows or not unless_empty:
            self.commit(Manifest([load], rows.schema))
        return load.rows

    def merge_recent_loads(self) -> None:
        """Compact recent loads into one, stopping at a load far larger than their combined size.

        This limits write amplification: each row is rewritten only a few times as the table grows.
        """
        manifest = self.manifest()
        older = manifest.entries[:-2]
        recent = manifest.entries[-2:]
        while older and older[-1].rows <= MERGE_RATIO * sum(
            load.rows for load in recent
        ):
            recent.insert(0, older.pop())
        is_upsert = any(load.is_upsert for load in recent)
        compacted = self._write(
            self._rows(replace(manifest, entries=recent)), is_upsert
        )
        self.commit(replace(manifest, entries=[*older, compacted]))

    def commit(self, manifest: Manifest) -> None:
        self.manifests.write_text(manifest.file_name, manifest.to_json())

    def superseded(self) -> list[str]:
        """List paths of old manifests and of replaced, empty or failed loads before the latest."""
        manifest = self.manifest()
        latest_id = max(manifest.loads, default=0)
        unreferenced_ids = {
            load_id for load_id in self._started_loads() if load_id < latest_id
        }.difference(manifest.loads)
        old_manifests = [
            name for name in self._manifest_names() if name < manifest.file_name
        ]
        load_paths = [self._load_path(load_id) for load_id in sorted(unreferenced_ids)]
        return load_paths + [f"{self.manifests.path}/{name}" for name in old_manifests]

    def _manifest_names(self) -> list[str]:
        return [name for name in self.manifests.names() if name.endswith(".json")]

    def _rows(
        self,
        manifest: Manifest,
        columns: Mapping[str, str] | None = None,
        row_filter: DataFrameFilter | None = None,
    ) -> DataFrame:
        rows = self._scan(manifest)
        if row_filter and manifest.entries:
            rows = row_filter(rows)
        if upsert_load_ids := [
            load.number for load in manifest.entries[1:] if load.is_upsert
        ]:
            # Upserts are usually small enough to broadcast, which avoids shuffling the table.
            key_expr = f"struct({identifiers(manifest.keys)})"
            upserted_rows = rows.where(F.col(LOAD_ID_COLUMN).isin(upsert_load_ids))
            upserted_keys = upserted_rows.selectExpr(
                f"{key_expr} AS __key", f"{LOAD_ID_COLUMN} AS __upsert"
            )
            rows = rows.join(
                upserted_keys,
                F.expr(f"{key_expr} = __key AND {LOAD_ID_COLUMN} < __upsert"),
                "left_anti",
            )
        if columns is not None:
            return conform_to_schema(rows, columns)
        return rows.selectExpr(*map(identifier, manifest.schema.names))

    def _scan(self, manifest: Manifest) -> DataFrame:
        """Read all stored rows with `LOAD_ID_COLUMN`. Loads with the same types share one scan."""
        paths_by_types = defaultdict(list)
        for load in manifest.entries:
            paths_by_types[frozenset(load.stored_types.items())].append(
                self._load_path(load.number)
            )
        current_types = {column.name: column.dataType for column in manifest.schema}
        scans = []
        for stored_types, paths in paths_by_types.items():
            old_types = {name: DataType.fromDDL(dtype) for name, dtype in stored_types}
            types = current_types | old_types | {LOAD_ID_COLUMN: IntegerType()}
            reader = self.spark.read.schema(
                StructType([StructField(*x) for x in types.items()])
            )
            stored_rows = reader.option("basePath", self.folder.path).parquet(*paths)
            scans.append(_cast_to_schema(stored_rows, old_types, manifest.schema))
        return union_all(scans) if scans else self.spark.range(0).select().limit(0)

    def _load_path(self, load_id: int) -> str:
        return f"{self.folder.path}/{LOAD_ID_COLUMN}={load_id:08d}"

    def _started_loads(self) -> list[int]:
        entries = (name.partition("=") for name in self.folder.names())
        return [
            int(load_id) for prefix, _, load_id in entries if prefix == LOAD_ID_COLUMN
        ]

    def _write(self, rows: DataFrame, is_upsert: bool = False) -> Load:
        load_id = max(self._started_loads(), default=0) + 1
        return Load(
            load_id,
            write_new_parquet(rows, self._load_path(load_id), self.partition_by),
            is_upsert,
        )


class KeyedTable:
    """A merge-on-read table with one row per key. Upserts don't rewrite unaffected rows.

    Upserts are idempotent. Recent loads are compacted once the load count exceeds `max_loads`.
    """

    def __init__(self, table: Table, keys: Sequence[str], max_loads: int = 48):
        self.table = table
        self.keys = list(keys)
        self.max_loads = max_loads

    def read(
        self,
        columns: Mapping[str, str] | None = None,
        matching: DataFrame | None = None,
        where: str = "true",
    ) -> DataFrame:
        """Read the current rows whose keys appear in `matching` and that satisfy `where`.

        Both filters are pushed down to the scan. Once `where` is true for a key, it must remain
        true after every later upsert.
        """

        def apply_filters(rows: DataFrame) -> DataFrame:
            rows = rows.where(where)
            return (
                rows
                if matching is None
                else rows.join(matching, matching.columns, "left_semi")
            )

        return self.table.read(columns, apply_filters)

    def has_applied(self, batch_id: int) -> bool:
        """Return whether the last upsert came from this micro-batch, which indicates a replay."""
        return self.table.manifest().batch_id == batch_id

    def upsert(self, rows: DataFrame, batch_id: int | None = None) -> int:
        """Upsert `rows`, which must be unique by key, and return the row count."""
        row_count = self.table.append(rows, self.keys, batch_id)
        if len(self.table.manifest().loads) > self.max_loads:
            self.table.merge_recent_loads()
        return row_count


@dataclass(frozen=True)
class Outputs:
    """The root directory for job output, with one subdirectory per table."""

    spark: SparkSession
    path: str

    @classmethod
    def at(cls, spark: SparkSession, path: str | None) -> "Outputs":
        """Use `path` as the output root, defaulting to a new directory in shared storage."""
        return cls(spark, path or new_shared_path(spark, "tables"))

    def table(self, name: str, partition_by: str | None = None) -> Table:
        return Table(self.spark, f"{self.path}/{name}", partition_by)

    def superseded(self) -> list[str]:
        """List the superseded load and manifest paths across all tables."""
        names = Folder(self.spark, self.path).names()
        return [path for name in names for path in self.table(name).superseded()]
