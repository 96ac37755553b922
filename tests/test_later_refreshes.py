"""Test incremental refreshes on a small, hand-written dataset as new API pages arrive."""

from datetime import date, timedelta
from itertools import count

import pytest

from costloom import CostModel
from costloom.jobs import refresh
from costloom.jobs.page_log import PageLog
from costloom.plans import loads
from costloom.sources.schemas import INPUT_SCHEMAS
from tests import rows
from tests.rows import (
    LOAD_TIME,
    NOON,
    ZERO_RATES,
    collect_sorted,
    epoch_millis,
    make_page,
    table,
    write_input_file,
)

FINISHED_RUN = {
    "job_id": 1,
    "run_id": 1,
    "creator_user_name": "ann",
    "start_time": epoch_millis(NOON) - 1,
    "state": {"result_state": "SUCCESS"},
    "tasks": [
        {
            "task_key": "load",
            "attempt_number": 0,
            "start_time": epoch_millis(NOON),
            "execution_duration": 3_000,
            "cluster_instance": {"cluster_id": "c"},
            "state": {"result_state": "SUCCESS"},
        }
    ],
}


def make_jobs_page(fetched_at, **job_ids_by_name):
    jobs = [
        {"job_id": job_id, "settings": {"name": name}}
        for name, job_id in job_ids_by_name.items()
    ]
    return make_page({"jobs": jobs}, fetched_at)


@pytest.fixture
def platform(tmp_path):
    """Write inputs where Ann's run is unfinished and Bob's has advanced the high-water mark past it."""
    tables = {
        "workspaces": [("1", "Main")],
        "list_prices": [rows.price("1")],
        "billing_usage": [rows.make_usage("100")],
        "cluster_history": [rows.make_cluster_version("c", "Shared")],
        "jobs": [
            rows.make_job(1),
            rows.make_job(1),
            rows.make_job(2),
            rows.make_job(4, name="same"),
        ],
        "clusters_pinned": [
            {"cluster_id": "c", "workspace_id": "1", "snapshot_time": LOAD_TIME}
        ],
        "job_runs": [
            rows.run(1, result_state=None),
            rows.run(2, creator_user_name="bob"),
        ],
        "job_runs_tasks": [
            rows.make_attempt(1, 0),
            rows.make_attempt(2, 1_000, result_state="SUCCESS"),
        ],
        "api_pages": [
            make_jobs_page("2024-05-21", zeta=1, deleted=2),
            make_page({"runs": [FINISHED_RUN]}),
        ],
    }
    for name in INPUT_SCHEMAS:
        write_input_file(
            tmp_path / "in" / f"{name}.parquet" / "0.parquet",
            name,
            tables.get(name, []),
        )
    return tmp_path / "in"


@pytest.fixture
def land(platform):
    file_numbers = count(1)
    return lambda *pages: write_input_file(
        platform / "api_pages.parquet" / f"{next(file_numbers)}.parquet",
        "api_pages",
        pages,
    )


@pytest.fixture
def run_refresh(spark, platform, outputs):
    load_times = (LOAD_TIME + timedelta(hours=hours) for hours in count(1))
    return lambda **options: refresh.refresh(
        spark, str(platform), outputs.path, next(load_times), ZERO_RATES, **options
    )


def test_page_log_parses_and_delivers_each_page_once(spark, outputs):
    log, delivered = PageLog(outputs), []
    pages = [
        make_page({"jobs": [{}]}, page_id=5),
        make_page({}, page_id=6),
        make_page(None, page_id=7),
    ]
    late_page = make_page({"jobs": [{}, {}]}, "2024-01-01", page_id=1)
    for saved_pages, expected_added in [
        (pages, 3),
        (pages, 0),
        ([*pages, late_page], 1),
    ]:
        assert log.add(table(spark, "api_pages", saved_pages)) == expected_added
        log.catch_up(
            "reader",
            LOAD_TIME,
            lambda batch: delivered.append(collect_sorted(batch.entries, "page_id")),
        )
    assert delivered == [[(5,), (6,), (7,)], [(1,), (1,)]]


def test_refresh_uses_latest_job_name_and_ingests_late_arriving_pages(
    spark, outputs, land, run_refresh
):
    run_refresh(stop_after="core")
    land(
        make_jobs_page("2024-05-26", alpha=1),
        make_jobs_page("2024-05-01", zzz=1, late=3),
    )
    run_refresh(stop_after="core")
    model = CostModel.open(spark, outputs.path)
    assert model.jobs.count() == 5
    assert collect_sorted(model.job_runs_named, "job_name") == [("alpha",)] * 2


def test_refresh_options_close_gaps_drop_deleted_jobs_and_update_published_views(
    spark, outputs, land, run_refresh
):
    reader_session = spark.newSession()

    def collect_run_costs():
        view_df = reader_session.table("hourly.v_run_weighted_cost")
        return collect_sorted(
            view_df, "run_id", "job_name", "result_state", "total_cost"
        )

    run_refresh(publish_to="hourly")
    assert collect_run_costs() == [(1, "zeta", None, 0), (2, "zeta", "SUCCESS", 100)]
    for page in [
        make_jobs_page("2024-05-26 10:00", alpha=1),
        make_jobs_page("2024-05-26 10:05", added=3),
    ]:
        land(page)
        run_refresh(close_gaps=True, latest_fetch_only=True, stop_after="core")
    assert collect_run_costs() == [
        (1, "alpha", "SUCCESS", 75),
        (2, "alpha", "SUCCESS", 25),
    ]
    assert collect_sorted(reader_session.table("hourly.v_jobs"), "job_id") == [
        (1,),
        (3,),
    ]
    assert [
        outputs.table(name).read().count() for name in ("job_runs", "job_runs_tasks")
    ] == [2, 2]


def test_closing_gaps_reallocates_cost_to_the_correct_user(spark, platform):
    """100 DBUs at a unit price of 1 cost 118.575 after a 23.5% discount and a 55% markup."""
    assert collect_sorted(loads.close_load_gaps(spark, str(platform))) == [
        ("ann", date(2024, 3, 1), 0, 3_000, 0, 88.9313, 88.9313),
        ("bob", date(2024, 3, 1), 1_000, 1_000, 118.575, 29.6438, -88.9312),
    ]


def test_current_snapshot_uses_only_the_last_hour_of_fetches(spark, platform, land):
    land(
        make_jobs_page("2024-05-26 09:00", too_early=2),
        make_jobs_page("2024-05-26 09:01", outdated=1, added=3),
        make_jobs_page("2024-05-26 10:00", renamed=1, same=4),
        make_jobs_page("2024-05-27", without_id=None),
    )
    assert collect_sorted(loads.sync_current_snapshots(spark, str(platform))) == [
        ("clusters_pinned", "1", "c", None, None, "kept"),
        ("jobs", "1", "1", "job 1", "renamed", "renamed"),
        ("jobs", "1", "2", "job 2", None, "removed"),
        ("jobs", "1", "3", None, "added", "added"),
        ("jobs", "1", "4", "same", "same", "kept"),
    ]
