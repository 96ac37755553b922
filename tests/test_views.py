"""Tests that querying multiple views together returns the same rows with fewer table scans."""

import pytest

from costloom import CostModel
from costloom.jobs import views
from costloom.plans import loads
from costloom.sources.schemas import INPUT_SCHEMAS
from tests import rows
from tests.reads import measure_rows_read
from tests.rows import (
    collect_sorted,
    make_df,
    sample,
    make_usage,
    values,
    write_input_file,
)


@pytest.fixture
def views_of_one_step(spark, tmp_path):
    """Create three views that share one aggregation of five rows with duplicate and null keys."""
    keys_df = make_df(spark, "k int", [(1,), (1,), (2,), (None,), (None,)])
    keys_df.write.parquet(f"{tmp_path}/keys")
    counts_df = spark.read.parquet(f"{tmp_path}/keys").groupBy("k").count()
    for name, row_count in {"once": 1, "twice": 2, "thrice": 3}.items():
        counts_df.where(f"count = {row_count}").createOrReplaceTempView(name)
    return ["twice", "thrice", "once"]


def test_views_with_shared_subplan_are_counted_in_one_scan(spark, views_of_one_step):
    counts_df, rows_read = measure_rows_read(
        spark, lambda: views.count_view_rows(spark, views_of_one_step)
    )
    assert values(counts_df) == [("twice", 2), ("thrice", 0), ("once", 1)]
    assert rows_read == 5


def test_view_runtime_failure_does_not_affect_other_counts(
    spark, views_of_one_step, caplog
):
    failing_df = spark.range(1).where("raise_error('made-up failure ' || id) IS NULL")
    failing_df.createOrReplaceTempView("failing")
    counts_df = views.count_view_rows(spark, iter(["once", "failing", "once"]))
    assert values(counts_df) == [("once", 1), ("failing", None), ("once", 1)]
    assert "view failing doesn't answer" in caplog.text


def test_combined_count_query_cleans_up_shuffle_files(
    spark, views_of_one_step, monkeypatch
):
    df_class = type(spark.range(0))
    collected_dfs = []
    original_collect = df_class.collect
    original_conf = spark.conf.get(views.SHUFFLE_CLEANUP_CONF)

    def collect_spy(df):
        collected_dfs.append(df)
        return original_collect(df)

    monkeypatch.setattr(df_class, "collect", collect_spy)
    views.count_view_rows(spark, views_of_one_step)
    (df,) = collected_dfs
    assert (
        df._jdf.queryExecution().shuffleCleanupMode().toString() == "RemoveShuffleFiles"
    )
    assert spark.conf.get(views.SHUFFLE_CLEANUP_CONF) == original_conf


def test_empty_view_list_returns_no_counts(spark):
    assert values(views.count_view_rows(spark, [])) == []


def write_input_tables(input_dir, **tables):
    tables |= {
        "workspaces": [("1", "Main"), ("2", "Side"), ("2", "Side")],
        "list_prices": [rows.price("0.3333")],
        "cluster_history": [
            rows.make_cluster_version("c", "Shared"),
            rows.make_cluster_version("d", None),
        ]
        * 2,
        "jobs": [rows.make_job(1)],
        "job_runs": [rows.run(1), rows.run(1), rows.run(2, creator_user_name=None)],
        "job_runs_tasks": [
            rows.make_attempt(1, 1_000),
            rows.make_attempt(2, 2_000),
            rows.make_attempt(3, None),
        ],
        "node_types": [("small", 4, 1_024)],
    }
    for name in INPUT_SCHEMAS:
        write_input_file(input_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(input_dir)


def test_publish_views_scans_usage_and_samples_twice_each(spark, tmp_path):
    input_dir = write_input_tables(
        tmp_path,
        billing_usage=[make_usage("1")] * 1_000,
        node_timeline=[sample()] * 1_000,
    )
    counts_df, rows_read = measure_rows_read(
        spark, lambda: loads.publish_views(spark, input_dir)
    )
    assert dict(values(counts_df))["v_usage_cost"] == 1_000
    assert 4_000 < rows_read < 5_000


EDGE_CASE_USAGE = [
    *[make_usage("0.0001", custom_tags=[("x_Owner", "sales")])] * 2,
    make_usage(
        "7", custom_tags=[("x_Owner", "labs"), ("other", "x")], workspace_id="2"
    ),
    make_usage("-3", custom_tags=[("x_Owner", None)]),
    make_usage("5", custom_tags=[], workspace_id=None),
    make_usage("11", cluster=None),
    make_usage("13", usage_date=None),
    make_usage(None, cluster="d"),
    make_usage(None, "2024-03-02"),
]
EDGE_CASE_SAMPLES = [
    *[sample()] * 2,
    sample("2024-03-01 12:59", driver=False),
    sample("2024-03-01 13:00", driver=True),
    sample(node_type=None),
    sample("2024-03-01 14:00", instance=None),
    sample(start_time=None),
]


@pytest.mark.parametrize(
    ("records", "samples"), [(EDGE_CASE_USAGE, EDGE_CASE_SAMPLES), ([], [])]
)
def test_rollups_do_not_change_view_results(spark, tmp_path, records, samples):
    input_dir = write_input_tables(
        tmp_path, billing_usage=records, node_timeline=samples
    )
    base_model = CostModel(spark, input_dir)
    rollup_model = CostModel(spark, input_dir, roll_ups=True)
    names = """v_cluster_day_cost v_run_weighted_cost v_creator_daily_share v_tag_daily_share
               v_cost_by_workspace v_cost_by_cluster v_nodes_per_hour v_peak_usage""".split()

    def collect_views(model):
        view_dfs = {name: views.VIEWS[name](model) for name in names}
        return {name: (df.dtypes, collect_sorted(df)) for name, df in view_dfs.items()}

    expected = collect_views(base_model)
    assert all(bool(view_rows) == bool(records) for _, view_rows in expected.values())
    with rollup_model.sharing_steps():
        assert collect_views(rollup_model) == expected
