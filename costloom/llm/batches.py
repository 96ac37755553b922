"""Utilities for passing a corpus to Python tasks in size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from costloom.llm.arrays import run_offsets

Columns = Mapping[str, pa.Array | np.ndarray | list]

BATCH_BYTES = 1 << 20

# Both the JVM and Python hold several off-heap copies of a batch during transfer.
TRANSFER_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
TRANSFER_BYTES = 7 << 20

DOC_ID_EXPR = "CAST(doc_id AS BIGINT) AS doc_id"
TEXT = "make_valid_utf8(coalesce(CAST(text AS STRING), '')) AS text"


def prepare_corpus(docs: DataFrame, with_rows: bool = False) -> DataFrame:
    """Select `doc_id` and non-null, valid UTF-8 `text`, optionally with the input as struct `row`."""
    return docs.selectExpr(
        DOC_ID_EXPR, TEXT, *(["struct(*) AS row"] if with_rows else [])
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield slices with at most `max_bytes` of text. An oversized row gets its own slice."""
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64
        )
        start = 0
        while start < len(batch):
            limit = max_bytes + (end_offsets[start - 1] if start else 0)
            end = max(start + 1, int(np.searchsorted(end_offsets, limit, "right")))
            yield batch.slice(start, end - start)
            start = end


def group_sorted_batches(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per value of the integer column `key`. The input must be sorted by `key`."""
    slices, current_key = [], None
    for batch in batches:
        keys = batch[key].to_numpy()
        offsets = run_offsets(keys).tolist()
        for start, end in zip(offsets, offsets[1:]):
            if slices and keys[start] != current_key:
                yield pa.concat_batches(slices)
                slices = []
            slices.append(batch.slice(start, end - start))
            current_key = keys[start]
    if slices:
        yield pa.concat_batches(slices)


def to_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from `columns`, ordered and cast to match `schema`."""

    def cast_column(column, data_type: pa.DataType) -> pa.Array:
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        return (
            column.cast(data_type)
            if isinstance(column, pa.Array)
            else pa.array(column, data_type)
        )

    return pa.record_batch(
        [cast_column(columns[field.name], field.type) for field in schema], schema
    )


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Apply `func` to each partition's Arrow batches. `func` must yield name-to-column mappings.

    Also sets the session's Arrow batch size limit if it is not already configured.
    """
    if df.sparkSession.conf.get(TRANSFER_SETTING, None) is None:
        df.sparkSession.conf.set(TRANSFER_SETTING, str(TRANSFER_BYTES))
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)
    return df.mapInArrow(
        lambda batches: (to_batch(columns, arrow_schema) for columns in func(batches)),
        schema,
    )


def map_texts(
    df: DataFrame,
    func: Callable[[pa.Array], Columns],
    result_schema: str,
    max_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Replace `text` with the columns `func` computes from it, one output row per input row."""
    passthrough_fields = [field for field in df.schema if field.name != "text"]
    passthrough_names = [field.name for field in passthrough_fields]

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in split_batches(batches, max_bytes):
            yield {
                **{name: batch[name] for name in passthrough_names},
                **func(batch["text"]),
            }

    return map_partitions(
        df,
        process_partition,
        StructType([*passthrough_fields, *StructType.fromDDL(result_schema)]),
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within this context, delete shuffle files when a query ends instead of waiting for GC."""
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    previous_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "true")
    try:
        yield
    finally:
        spark.conf.set(conf_key, previous_value)


class WorkerSingleton:
    """An object that is lazily initialized once per Python worker and reused across tasks."""

    def __init__(self, spark: SparkSession, factory: Callable[[], object]):
        self._slot = spark.sparkContext.broadcast(
            {"recipe": cloudpickle.dumps(factory)}
        )

    def get(self):
        cache = self._slot.value
        if "built" not in cache:
            cache["built"] = cloudpickle.loads(cache["recipe"])()
        return cache["built"]
