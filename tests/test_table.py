from pathlib import Path

import pytest

from costloom.jobs.cleanup import deduplicate_table
from costloom.operators import duplicates
from costloom.sources.schemas import SchemaError
from costloom.sources.table import KeyedTable, Outputs
from tests.rows import collect_sorted, make_df, values


def data_files(table):
    return set(Path(table.folder.path).rglob("*.parquet"))


def test_table_without_loads_is_empty(outputs):
    table = outputs.table("t")
    assert not table.exists()
    assert (table.read().count(), table.read({"k": "int"}).dtypes) == (
        0,
        [("k", "int")],
    )


def test_schema_evolution_adds_columns_and_fields_without_rewriting_files(
    spark, tmp_path
):
    table = Outputs(spark, f"{tmp_path}/odd, name").table("t")
    assert table.append(make_df(spark, "k int, s struct<a:int>", [(1, {"a": 1})])) == 1
    original_files = data_files(table)
    table.append(
        make_df(
            spark,
            "new string, s struct<b:int,a:int>, k int",
            [("x", {"a": 2, "b": 3}, 2)],
        )
    )
    assert collect_sorted(table.read(), "k", "s.a", "s.b", "new") == [
        (1, 1, None, None),
        (2, 2, 3, "x"),
    ]
    assert original_files < data_files(table)
    assert [Path(path).name for path in table.superseded()] == ["00000001.json"]


def test_append_widens_column_type_when_needed(spark, outputs):
    table = outputs.table("t")
    for data_type, value in [("bigint", 1), ("string", "T-2"), ("bigint", 3)]:
        assert table.append(make_df(spark, f"ticket {data_type}", [(value,)])) == 1
    assert collect_sorted(table.read()) == [("1",), ("3",), ("T-2",)]
    with pytest.raises(SchemaError):
        table.append(make_df(spark, "ticket array<int>", [([4],)]))


def test_type_widening_preserves_existing_files_and_precision(spark, outputs):
    table = outputs.table("t")
    table.append(make_df(spark, "trace bigint, n int", [(9007199254740993, 1)]))
    original_files = set(table.read().inputFiles())
    table.append(make_df(spark, "trace double, n bigint", [(1.5, 2**40)]))
    table.append(make_df(spark, "n string", [("x",)]))
    assert collect_sorted(table.read()) == [
        (None, "x"),
        ("1.5", str(2**40)),
        ("9007199254740993", "1"),
    ]
    assert original_files < set(table.read().inputFiles())


def test_compacting_recent_upserts_does_not_rewrite_large_load(spark, outputs):
    keyed_table = KeyedTable(outputs.table("t"), ["id"], max_loads=3)
    keyed_table.upsert(spark.range(1_000).selectExpr("id", "0 AS v"))
    for version in range(1, 5):
        keyed_table.upsert(
            spark.range(version, 5).selectExpr("id", f"{version} AS v"),
            batch_id=version,
        )
    assert keyed_table.table.manifest().loads == [1, 5, 6] and keyed_table.has_applied(
        4
    )
    assert keyed_table.table.read().count() == 1_000
    assert collect_sorted(keyed_table.table.read().where("v > 0")) == [
        (1, 1),
        (2, 2),
        (3, 3),
        (4, 4),
    ]


@pytest.mark.parametrize("write", ["append", "replace"])
def test_failed_load_leaves_table_unchanged(spark, outputs, write):
    table = outputs.table("t")
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="made-up failure"):
        getattr(table, write)(
            spark.range(8).selectExpr(
                "IF(id < 7, id, raise_error('made-up failure')) AS id"
            )
        )
    assert collect_sorted(table.read()) == [(0,), (1,)]
    table.append(spark.range(5, 6))
    assert collect_sorted(table.read()) == [(0,), (1,), (5,)]


def test_replace_overwrites_rows_and_schema_without_affecting_existing_readers(
    spark, outputs
):
    table = outputs.table("t")
    table.replace(make_df(spark, "old int", [(1,)]))
    snapshot_df = table.read()
    table.replace(make_df(spark, "new string", [("x",)]))
    table.replace(make_df(spark, "other int", []), unless_empty=True)
    assert (table.read().columns, values(table.read()), values(snapshot_df)) == (
        ["new"],
        [("x",)],
        [(1,)],
    )
    superseded = [Path(path).name for path in outputs.superseded()]
    assert superseded == ["__load=00000001", "00000001.json"]


def test_upserts_keep_one_row_per_key_through_compaction(spark, outputs):
    keyed_table = KeyedTable(outputs.table("t"), ["k"], max_loads=2)
    for rows in [
        [(1, "a"), (None, "n")],
        [(1, None), (2, "b")],
        [(None, "m")],
        [(2, "c")],
    ]:
        keyed_table.upsert(make_df(spark, "k int, v string", rows))
    assert collect_sorted(keyed_table.read()) == [(None, "m"), (1, None), (2, "c")]
    assert len(keyed_table.table.manifest().loads) == 2


ROWS_WITH_DUPLICATES = [
    (1, 1, "old"),
    (1, 2, "new"),
    (1, 2, "new"),
    (2, None, "only"),
    (None, 1, "x"),
    (None, 2, "y"),
]


def test_counts_and_lists_duplicates(spark):
    df = make_df(spark, "k int, time int, v string", ROWS_WITH_DUPLICATES)
    assert values(duplicates.count_duplicates(df, ["k"])) == [(6, 2, 3)]
    assert values(duplicates.count_duplicates(df.limit(0), ["k"])) == [(0, 0, 0)]
    assert collect_sorted(duplicates.list_duplicates(df, ["k"], "time")) == [
        (None, 2, 1, "x"),
        (1, 2, 2, "new"),
        (1, 3, 1, "old"),
    ]


def test_duplicates_are_numbered_consecutively_across_chunks(spark):
    num_copies = 2 * duplicates.COPIES_PER_CHUNK + 5
    df = spark.range(num_copies).selectExpr("1 AS k", "int(id = 0) AS time")
    copy_numbers = collect_sorted(
        duplicates.list_duplicates(df, ["k"], "time"), "copy_number"
    )
    assert copy_numbers == [(number,) for number in range(2, num_copies + 1)]


@pytest.mark.parametrize(
    ("keep", "left"),
    [("first", ["new", "only", "x", "y"]), ("none", ["only", "x", "y"])],
)
def test_deduplicate_table_rewrites_only_once(spark, outputs, keep, left):
    table = outputs.table("t")
    table.replace(make_df(spark, "k int, time int, v string", ROWS_WITH_DUPLICATES))
    assert deduplicate_table(table, ["k"], "time", keep)
    files = data_files(table)
    assert not deduplicate_table(table, ["k"], "time", keep)
    assert ([v for (v,) in collect_sorted(table.read(), "v")], data_files(table)) == (
        left,
        files,
    )
