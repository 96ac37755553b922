import re
import shutil
from datetime import date
from functools import partial

import pyarrow.parquet as pq
import pytest

from costloom import CostModel, cli
from costloom.jobs import archive, refresh, report_schema, views
from costloom.operators.duplicates import count_duplicates
from costloom.plans import chargeback, defaults, fleet, loads, sql, statements
from costloom.session import run_concurrently
from costloom.sources.schemas import INPUT_SCHEMAS, SchemaError
from costloom.sources.table import Outputs
from tests.compare import assert_matches_sql, assert_same_rows, run_sql
from tests.rows import LOAD_TIME, values

# Maps each table derived by a refresh to its reference SQL statement.
STATEMENTS = {
    "jobs": "extract_jobs",
    "job_runs": "ingest_job_runs",
    "job_runs_tasks": "ingest_run_tasks",
    "clusters_pinned": "extract_pinned_clusters",
    "managed_flows": "extract_managed_flows",
    "instance_pools": "extract_instance_pools",
    "dashboards": "extract_dashboards",
    "warehouses": "extract_warehouses",
    "workspace_objects": "ingest_workspace_objects",
}


@pytest.fixture(scope="module")
def refreshed(spark, small_dir, tmp_path_factory):
    """Return the output directory and row counts after a stop, a restart and another refresh."""
    output_dir = str(tmp_path_factory.mktemp("refreshed"))
    return output_dir, dict(values(loads.hourly_refresh(spark, small_dir, output_dir)))


@pytest.fixture
def copied_inputs(small_dir, tmp_path):
    for name in INPUT_SCHEMAS.keys() - {"node_types"}:
        shutil.copyfile(f"{small_dir}/{name}.parquet", tmp_path / f"{name}.parquet")
    return tmp_path


def test_restart_and_rerun_do_not_drop_or_duplicate_rows(spark, small_dir, refreshed):
    expected = {
        table: run_sql(sql.statement(name), small_dir).num_rows
        for table, name in STATEMENTS.items()
    }
    for table in ("workspaces", *refresh.ARCHIVED_TABLES):
        expected[table] = run_sql(f"FROM {table}", small_dir).num_rows
    expected["sql_columns"] = statements.query_column_usage(spark, small_dir).count()
    assert refreshed[1] == {**expected, "dbu_discounts": 121, "infra_markups": 121}


def test_reports_and_views_read_output_tables(spark, small_dir, refreshed, tmp_path):
    output_dir, _ = refreshed
    model = CostModel.open(spark, output_dir)
    for name, columns in INPUT_SCHEMAS.items():
        pq.write_table(
            model.table(name).select(*columns).toArrow(), tmp_path / f"{name}.parquet"
        )
    assert assert_matches_sql(
        spark.table("v_job_weighted_cost"), sql.statement("job_weighted_cost"), tmp_path
    )
    chargeback_df = chargeback.chargeback_by_creator(spark, output_dir)
    assert assert_matches_sql(
        chargeback_df, sql.statement("chargeback_by_creator"), tmp_path
    )

    day = run_sql("SELECT min(start_time)::DATE FROM node_timeline", small_dir)[0][
        0
    ].as_py()
    for query, args in [
        (fleet.fleet_per_minute, [day]),
        (statements.column_popularity, []),
    ]:
        from_output, from_input = (
            query(spark, data_dir, *args).toArrow()
            for data_dir in (output_dir, small_dir)
        )
        assert from_input.num_rows
        assert_same_rows(from_output, from_input)


def test_catalog_views_in_new_session_match_session_views(spark, refreshed):
    assert not views.publish_views(CostModel.open(spark, refreshed[0]))
    assert not report_schema.publish_report_schema(
        Outputs(spark, refreshed[0]), "compared"
    )
    new_session = spark.newSession()
    assert {view.name for view in new_session.catalog.listTables("compared")} == {
        *views.VIEWS,
        "priced_usage",
    }

    def assert_view_matches(view):
        assert_same_rows(
            new_session.table(f"compared.{view}").toArrow(), spark.table(view).toArrow()
        )

    run_concurrently(
        spark, [partial(assert_view_matches, view) for view in views.VIEWS]
    )
    assert {
        *INPUT_SCHEMAS["billing_usage"],
        *spark.table("v_usage_cost").columns,
    } == set(new_session.table("compared.priced_usage").columns)


def test_stored_attempts_are_read_without_shuffle(spark, refreshed, set_conf):
    set_conf({"spark.sql.maxMetadataStringLength": "2000"})
    model = CostModel.open(spark, refreshed[0], defaults.RETRY_PERIOD)
    assert (
        count_duplicates(model.table("job_runs_tasks"), ["task_id"])
        .first()
        .surplus_rows
        == 0
    )
    plan = model.current_attempts()._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(start_time" in plan and "Exchange" not in plan


def test_period_filter_prunes_usage_archive_partitions(spark, refreshed, set_conf):
    set_conf({"spark.sql.maxMetadataStringLength": "2000"})
    usage_df = CostModel.open(spark, refreshed[0], defaults.RETRY_PERIOD).usage_cost
    plan = usage_df._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: [^]]*event_month#\d+ >= 2024-05-01", plan)


def test_reports_all_schema_errors_before_writing(spark, copied_inputs):
    workspaces = pq.read_table(copied_inputs / "workspaces.parquet")
    pq.write_table(
        workspaces.select([]).append_column("workspace_id", [range(len(workspaces))]),
        copied_inputs / "workspaces.parquet",
    )
    dirs = str(copied_inputs), str(copied_inputs / "output")
    with pytest.raises(SchemaError) as error:
        refresh.refresh(
            spark, *dirs, LOAD_TIME, more_event_tables={"jobs": "created_time"}
        )
    assert str(error.value).split("; ") == [
        "jobs.created_time is bigint, not timestamp",
        "workspaces.workspace_id is bigint, not string",
        "workspaces.workspace_name is missing",
        "node_types is missing",
    ]
    assert not (copied_inputs / "output").exists()


def test_refresh_stops_at_failed_stage_and_resumes_from_it(
    spark, small_dir, outputs, monkeypatch
):
    def fail(*_):
        raise OSError("made-up failure")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(archive, "archive_increment", fail)
        refresh.refresh(spark, small_dir, outputs.path, LOAD_TIME)
    assert not outputs.table("jobs").exists()
    refresh.refresh(spark, small_dir, outputs.path, LOAD_TIME, stop_after="archives")
    assert (
        outputs.table("workspaces").manifest().loads
        == outputs.table("billing_usage").manifest().loads
        == [1]
    )


def test_failed_view_does_not_block_other_views(spark, copied_inputs):
    spark.range(1).createOrReplaceTempView("v_usage_minute_matrix")
    assert list(views.publish_views(CostModel(spark, str(copied_inputs)))) == [
        "v_usage_minute_matrix",
    ]
    counts = dict(
        values(views.count_view_rows(spark, ["v_usage_minute_matrix", "v_peak_usage"]))
    )
    assert counts["v_usage_minute_matrix"] is None and counts["v_peak_usage"] > 0


def test_cli_passes_options_to_query(spark, small_dir, tmp_path):
    period = f"2024-04-01..{defaults.REPORT_DAY}"
    cli.main(
        [
            "query",
            "commit_burn_down",
            small_dir,
            "--period",
            period,
            "--write",
            f"{tmp_path}/result",
        ]
    )
    months = pq.read_table(tmp_path / "result")["usage_month"].to_pylist()
    assert sorted(months) == [date(2024, 4, 1), date(2024, 5, 1)]
    with pytest.raises(SystemExit, match="takes no period"):
        cli.main(["query", "usage_cost", small_dir, "--period", period])
