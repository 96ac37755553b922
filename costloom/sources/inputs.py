"""Read and validate input tables, each a Parquet file or directory named `<table>.parquet`."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from costloom.functions.text import ddl
from costloom.operators.frames import conform_to_schema
from costloom.session import run_concurrently
from costloom.sources import schemas
from costloom.sources.folder import Folder


@dataclass(frozen=True)
class Inputs:
    spark: SparkSession
    path: str
    _whole: dict[str, DataFrame] = field(
        default_factory=dict, init=False, compare=False
    )

    def read(self, table: str) -> DataFrame:
        """Read the table with its declared schema. No file is opened until an action runs."""
        reader = self.spark.read.schema(ddl(schemas.INPUT_SCHEMAS[table]))
        return reader.parquet(f"{self.path}/{table}.parquet")

    def read_whole(self, table: str) -> DataFrame:
        """Read all columns, including undeclared ones. The merged schema is inferred only once."""
        if table not in self._whole:
            self._whole[table] = self._inferred(table, every_file=True)
        return self._whole[table]

    def _inferred(self, table: str, every_file: bool) -> DataFrame:
        return self.spark.read.parquet(
            f"{self.path}/{table}.parquet", mergeSchema=every_file
        )

    def read_or_empty(self, table: str) -> DataFrame:
        if self.has(table):
            return self.read(table)
        return conform_to_schema(self.spark.range(0), schemas.INPUT_SCHEMAS[table])

    def has(self, table: str) -> bool:
        return Folder(self.spark, self.path).has(f"{table}.parquet")

    def check(
        self, tables: Mapping[str, Mapping[str, str]], whole: Collection[str] = ()
    ) -> None:
        """Validate the tables' schemas and raise a single SchemaError listing all mismatches.

        Each schema is inferred from one file, except for the tables in `whole`, which will be
        read with schema merging anyway.
        """
        checks = [
            partial(self._mismatches, table, columns, table in whole)
            for table, columns in tables.items()
        ]
        errors = [
            error for result in run_concurrently(self.spark, checks) for error in result
        ]
        if errors:
            raise schemas.SchemaError("; ".join(errors))

    def _mismatches(
        self, table: str, columns: Mapping[str, str], whole: bool
    ) -> list[str]:
        if not self.has(table):
            return [f"{table} is missing"]
        expected_schema = StructType.fromDDL(ddl(columns))
        df = (
            self.read_whole(table) if whole else self._inferred(table, every_file=False)
        )
        return schemas.find_schema_mismatches(table, expected_schema, df.schema)
