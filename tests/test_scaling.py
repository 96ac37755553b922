"""Tests for the physical plan properties needed to scale to large inputs."""

import re
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from costloom import Scope
from costloom.jobs import runs
from costloom.jobs.statements import load_column_usage
from costloom.operators import (
    column_resolution,
    column_usage,
    duplicates,
    statement_outline,
)
from costloom.operators.frames import aggregate
from costloom.operators.incremental import filter_new_rows
from costloom.operators.skew import skew_join
from costloom.plans import api, chargeback, fleet, spend, statements, workload
from costloom.session import (
    materialize,
    get_shared_root,
    run_concurrently,
    temporary_steps,
)
from costloom.sources.entities import ATTEMPTS
from costloom.sources.inputs import Inputs
from costloom.sources.table_sql import current_rows_sql
from tests.reads import measure_rows_read
from tests.rows import (
    make_attempt,
    collect_sorted,
    make_df,
    select,
    table,
    values,
    write_input_file,
)

FIRST_LOAD_SCHEMA = "struct<start_time:bigint,snapshot_time:timestamp>"


def final_plan(df):
    """Execute the query and return only the final physical plan chosen by AQE."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().finalPhysicalPlan().toString()


def shuffle_row_counts(df):
    """Execute the query and return the number of rows written by each shuffle."""

    def collect_counts(node):
        if node.nodeName().endswith("QueryStage"):
            return collect_counts(node.plan())
        is_shuffle = node.nodeName() == "Exchange"
        children = node.children()
        counts = (
            [node.metrics().apply("shuffleRecordsWritten").value()]
            if is_shuffle
            else []
        )
        return counts + [
            n for i in range(children.size()) for n in collect_counts(children.apply(i))
        ]

    df.collect()
    return collect_counts(df._jdf.queryExecution().executedPlan().finalPhysicalPlan())


def find_table_scans(plan, table_name):
    """Return a table's scans, excluding the two-column lookup of a period's first load."""
    scans = [line for line in plan.splitlines() if f"/{table_name}.parquet" in line]
    return [line for line in scans if not line.endswith(FIRST_LOAD_SCHEMA)]


@pytest.fixture(autouse=True)
def unabridged_plans(set_conf):
    set_conf({"spark.sql.maxMetadataStringLength": "2000"})


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(spark, set_conf):
    set_conf(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.shuffle.partitions": "64",
        }
    )
    facts_df = spark.range(0, 90_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id % 999) AS k", "hash(id) AS v"
    )
    lookup_df = aggregate(
        spark.range(999).selectExpr("id % 999 AS k"), ["k"], n="count(*)"
    )
    plain_join_df = facts_df.join(lookup_df, "k")
    skew_join_df = skew_join(facts_df, lookup_df, ["k"])
    assert "skew=true" not in final_plan(
        aggregate(plain_join_df, ["k"], total="sum(v * n)")
    )
    assert "skew=true" in final_plan(aggregate(skew_join_df, ["k"], total="sum(v * n)"))


def test_skew_join_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError, match="id"):
        skew_join(spark.range(1), spark.range(1).selectExpr("int(id) AS id"), ["id"])


@pytest.mark.parametrize(
    ("query", "tables"),
    [
        (
            chargeback.creator_daily_share,
            ["job_runs_tasks", "job_runs", "billing_usage"],
        ),
        (chargeback.retry_cost, ["job_runs_tasks", "job_runs", "billing_usage"]),
        (chargeback.cost_reconciliation, ["job_runs_tasks", "billing_usage"]),
        (spend.tag_daily_share, ["billing_usage"]),
        (spend.cost_by_cluster_version, ["billing_usage"]),
        (workload.duration_variance, ["job_runs"]),
        (workload.latest_attempt_detail, ["job_runs_tasks"]),
        (api.profile_api_columns, ["api_pages"]),
        (statements.column_popularity, []),
        (fleet.fleet_per_minute, ["node_timeline"]),
    ],
)
def test_large_tables_are_scanned_once_without_nested_loop_joins_or_python_udfs(
    spark, small_dir, query, tables
):
    plan = final_plan(query(spark, small_dir))
    assert [len(find_table_scans(plan, table)) for table in tables] == [1] * len(tables)
    assert not re.search("Cartesian|NestedLoop|EvalPython", plan)


def test_usage_scan_pushes_down_period_filter_and_prunes_columns(spark, small_dir):
    (scan,) = find_table_scans(
        final_plan(chargeback.run_costs(spark, small_dir)), "billing_usage"
    )
    assert "GreaterThanOrEqual(usage_date,2024-04-01)" in scan
    assert (
        "usage_metadata:struct<cluster_id:string>" in scan and "custom_tags" not in scan
    )


def test_month_scope_filters_usage_tasks_and_runs_before_shuffle(spark, small_dir):
    result_df = chargeback.shared_cluster_cost(
        spark, small_dir, Scope(month=date(2024, 4, 9))
    )
    plan = final_plan(result_df)
    assert (
        "GreaterThanOrEqual(usage_date,2024-04-01)"
        in find_table_scans(plan, "billing_usage")[0]
    )
    assert (
        "GreaterThanOrEqual(snapshot_time"
        in find_table_scans(plan, "job_runs_tasks")[0]
    )
    runs_stage_plan = plan[
        : plan.index(find_table_scans(plan, "job_runs")[0])
    ].rpartition("Exchange")[2]
    assert re.search("BroadcastHashJoin .*LeftSemi", runs_stage_plan)


def test_minute_spine_coverage_scans_samples_once(spark, small_dir):
    """The single scan is checkpointed, so it does not appear in the final plan."""
    assert not find_table_scans(
        final_plan(fleet.minute_spine_coverage(spark, small_dir)), "node_timeline"
    )


def test_token_labeling_codegen_stays_under_jit_method_size_limit(
    spark, small_dir, set_conf, monkeypatch, capsys
):
    set_conf({"spark.sql.adaptive.enabled": "false"})
    monkeypatch.setattr(statement_outline, "materialize", lambda df: (df, None))
    history_df = spark.read.parquet(f"{small_dir}/query_history.parquet")
    statement_outline.Outline.of(history_df).tokens.explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < 8_000


def test_column_to_table_matching_shuffles_once_by_text_id(spark, small_dir):
    history_df = spark.read.parquet(f"{small_dir}/query_history.parquet")
    plan = final_plan(
        column_usage.query_column_usage(
            column_usage.filter_finished_selects(history_df)
        )
    )
    post_union_plan = plan[plan.index("HashAggregate") : plan.index("Union")]
    assert re.findall(
        r"Exchange hashpartitioning\((\w+)#\d+, \d+\)", post_union_plan
    ) == ["text_id"]
    assert post_union_plan.count("Exchange") == 1


def test_sample_scan_pushes_down_day_filter(spark, large_dir):
    (scan,) = find_table_scans(
        final_plan(fleet.network_per_minute(spark, large_dir, date(2024, 3, 1))),
        "node_timeline",
    )
    assert "GreaterThanOrEqual(start_time" in scan and "cpu_user_percent" not in scan


def test_small_batch_is_filtered_without_shuffling_existing_keys(spark):
    existing_df = spark.range(5_000_000).selectExpr("string(id) AS k")
    incoming_df = aggregate(
        spark.range(5_000_000).selectExpr("string(id % 3 - 1) AS k"), ["k"], n="1"
    )
    new_df = filter_new_rows(incoming_df, existing_df, ["k"])
    assert re.search(
        "BroadcastHashJoin .*LeftSemi",
        new_df._jdf.queryExecution().sparkPlan().toString(),
    )
    assert [row.k for row in new_df.collect()] == ["-1"]


def test_shared_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    assert (
        get_shared_root(
            SimpleNamespace(
                sparkContext=context, conf={"spark.checkpoint.dir": "/shared"}
            )
        )
        == "/shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(sparkContext=context, conf={}))


def test_temporary_steps_removes_only_files_materialized_in_its_block(spark):
    def materialize_file():
        return Path(urlparse(materialize(spark.range(1))[0].inputFiles()[0]).path)

    retained_file = materialize_file()
    with temporary_steps(spark):
        files = [
            retained_file,
            materialize_file(),
            *run_concurrently(spark, [materialize_file]),
        ]
        assert all(file.exists() for file in files)
    assert [file.exists() for file in files] == [True, False, False]


def test_column_resolution_does_not_broadcast_catalog_or_intermediate_results(
    spark, small_dir, monkeypatch
):
    plans = []

    def materialize_spy(df):
        plans.append(df._jdf.queryExecution().sparkPlan().toString())
        return materialize(df)

    monkeypatch.setattr(column_resolution, "materialize", materialize_spy)
    plans.append(final_plan(statements.query_column_resolution(spark, small_dir)))
    assert len(plans) > 3 and not any("Broadcast" in plan for plan in plans)


def test_unused_columns_does_not_broadcast_catalog_or_query_history(spark, small_dir):
    assert "Broadcast" not in final_plan(statements.unused_columns(spark, small_dir))


def create_upserted_view(spark, outputs):
    """Return a view and its expected rows: 5,000 keys plus null, with 1 and null upserted."""
    target_table = outputs.table("t")
    target_table.append(
        spark.range(5_001).selectExpr("nullif(id, 0) AS k", "'old' AS v")
    )
    query = current_rows_sql(target_table, {"k": "bigint", "v": "string"}, ["k"])
    target_table.append(
        make_df(spark, "k bigint, v string", [(1, "new"), (None, "new")]), ["k"]
    )
    expected = [(None, "new"), (1, "new"), *((k, "old") for k in range(2, 5_001))]
    return spark.sql(query), expected


def test_view_shuffles_only_upsert_candidate_rows(spark, outputs, set_conf):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    view_df, expected = create_upserted_view(spark, outputs)
    assert 0 < sum(shuffle_row_counts(view_df)) < 20
    assert collect_sorted(view_df) == expected


def test_upsert_preserves_other_keys_in_same_bucket(spark, outputs, monkeypatch):
    monkeypatch.setattr("costloom.sources.table_sql.KEY_BUCKETS", 4)
    view_df, expected = create_upserted_view(spark, outputs)
    assert collect_sorted(view_df) == expected


def test_adopt_keeps_attempts_clustered_by_run(spark, outputs, tmp_path):
    attempts = [make_attempt(run_id, 1, key) for run_id in range(50) for key in "abc"]
    write_input_file(tmp_path / "job_runs_tasks.parquet", "job_runs_tasks", attempts)
    runs.adopt(Inputs(spark, str(tmp_path)), outputs, ATTEMPTS)
    stored_df = outputs.table(ATTEMPTS.table).read()
    assert values(stored_df, "task_id") == [(row["task_id"],) for row in attempts]


@pytest.mark.parametrize("most_hashes", [0, 100])
def test_minimal_shuffle_dedup_matches_standard_dedup_regardless_of_broadcast_limit(
    spark, monkeypatch, most_hashes
):
    monkeypatch.setattr(duplicates, "MAX_BROADCAST_HASHES", most_hashes)
    records = [(1, 1, "a"), (2, 1, "b"), (2, 1, "b"), (1, 2, "c"), (None, 3, "d")]
    df = make_df(
        spark, "t int, k int, v string", [*records, (1, None, "e"), (2, None, "f")]
    )
    latest_df = duplicates.get_latest_rows_minimal_shuffle(df, ["k"], "t")
    assert collect_sorted(latest_df) == collect_sorted(
        duplicates.get_latest_rows(df, ["k"], "t")
    )


@pytest.fixture
def text_for_100_tasks(spark, monkeypatch):
    monkeypatch.setattr(statement_outline, "CHARS_PER_TASK", 54, raising=False)
    queries = [select(n, f"SELECT c{n} FROM t") for n in range(100, 400)]
    return table(spark, "query_history", queries)


def test_tokenization_partitions_scale_with_text_size(text_for_100_tasks, monkeypatch):
    monkeypatch.setattr(statement_outline, "materialize", lambda df: (df, None))
    assert (
        statement_outline.Outline.of(text_for_100_tasks).tokens.rdd.getNumPartitions()
        >= 100
    )


def test_column_to_table_matching_partitions_scale_with_text_size(text_for_100_tasks):
    usage_df = column_usage.query_column_usage(text_for_100_tasks)
    popularity_df = column_usage.column_popularity(usage_df)
    num_partitions = re.search(
        r"\(text_id#\d+, (\d+)\), REPARTITION_BY_NUM", final_plan(popularity_df)
    )[1]
    assert int(num_partitions) >= 100
    assert sorted(row.column_name for row in popularity_df.collect()) == [
        f"c{n}" for n in range(100, 400)
    ]


def test_load_column_usage_limits_texts_per_token_file(
    text_for_100_tasks, outputs, monkeypatch
):
    materialized = []

    def materialize_spy(df):
        materialized.append(materialize(df))
        return materialized[-1]

    monkeypatch.setattr(statement_outline, "materialize", materialize_spy)
    assert load_column_usage(text_for_100_tasks, outputs) == 300
    tokens_df = materialized[-1][0].selectExpr("text_id", "input_file_name() AS file")
    per_file_df = aggregate(tokens_df, ["file"], texts="count(DISTINCT text_id)")
    assert max(row.texts for row in per_file_df.collect()) < 15


def test_outline_reads_only_tokens_with_required_roles(spark):
    texts = [
        "SELECT a, b AS c FROM t",
        "SELECT a, b AS c FROM t",
        "SELECT d FROM u",
        "",
        None,
    ]
    history_df = table(spark, "query_history", [select(1, text) for text in texts])
    outline = statement_outline.Outline.of(history_df)
    assert measure_rows_read(
        spark, lambda: collect_sorted(outline.sources, "parts")
    ) == ([(["t"],), (["u"],)], 2)
    assert measure_rows_read(
        spark, lambda: collect_sorted(outline.aliases, "name")
    ) == ([("c",)], 1)
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


@pytest.mark.parametrize("texts", [[], ["", None]])
def test_empty_statements_produce_no_column_usage(spark, texts):
    history_df = table(spark, "query_history", [select(1, text) for text in texts])
    assert collect_sorted(column_usage.query_column_usage(history_df)) == []


def test_load_without_new_statements_skips_sql_parsing(spark, outputs, monkeypatch):
    queries = [select(1, "SELECT a FROM t"), select(2, None, "2024-03-02")] * 2
    assert load_column_usage(table(spark, "query_history", []), outputs) == 0
    assert "column_name" in outputs.table("sql_columns").read().columns
    assert load_column_usage(table(spark, "query_history", queries), outputs) == 2
    monkeypatch.setattr(
        statement_outline.Outline, "of", lambda _: pytest.fail("SQL was read")
    )
    assert load_column_usage(table(spark, "query_history", queries), outputs) == 0
