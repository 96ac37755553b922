from datetime import date

import pytest

from costloom import Rates
from costloom.jobs import archive, entities, lookups, runs
from costloom.jobs.page_batch import REJECTS_TABLE, page_batch
from costloom.operators.incremental import archive_coverage
from costloom.plans.quality import high_water_marks
from costloom.sources.entities import ATTEMPTS, JOBS, RUNS, WORKSPACE_OBJECTS
from costloom.sources.inputs import Inputs
from tests.reads import measure_rows_read
from tests.rows import (
    LOAD_TIME,
    at,
    make_attempt,
    collect_sorted,
    make_page,
    run,
    sample,
    table,
    values,
    write_input_file,
)

NEXT_LOAD_TIME = at("2024-06-02")


def make_batch(outputs, entity, pages):
    return page_batch(
        table(outputs.spark, "api_pages", pages), [entity], outputs, NEXT_LOAD_TIME
    )


def test_archive_appends_only_rows_after_high_water_mark_and_evolves_schema(
    spark, outputs
):
    def archive_samples(source_df):
        return archive.archive_tables(
            lambda _: source_df, outputs, {"samples": "start_time"}, ()
        )["samples"]

    initial_samples = [sample("2024-02-29 10:00")] * 2 + [sample("1900-01-01")]
    new_samples = [
        sample(start, disk_free_bytes=1)
        for start in ("2024-02-29 09:59", "2024-02-29 10:00", "2024-03-01")
    ]
    source_df = table(spark, "node_timeline", initial_samples + new_samples)
    assert archive_samples(source_df.limit(0)) == 0
    assert (
        archive_samples(
            table(spark, "node_timeline", initial_samples).drop("disk_free_bytes")
        )
        == 2
    )
    assert [
        archive_samples(source_df),
        archive_samples(source_df),
        archive_samples(source_df),
    ] == [1, 0, 0]
    assert collect_sorted(
        archive_coverage(
            source_df, outputs.table("samples").read(), "start_time", "disk_free_bytes"
        )
    ) == [
        (date(1900, 1, 1), 0, 1, 0),
        (date(2024, 2, 29), 2, 2, 0),
        (date(2024, 3, 1), 1, 0, 1),
    ]


def test_high_water_mark_is_null_for_missing_or_empty_table(spark, tmp_path):
    write_input_file(tmp_path / "node_timeline.parquet", "node_timeline", [])
    write_input_file(
        tmp_path / "job_runs.parquet",
        "job_runs",
        [run(1, start_time=1), run(2, start_time=None)],
    )
    high_water_mark = at("1970-01-01 00:00:00.001")
    assert collect_sorted(high_water_marks(spark, str(tmp_path))) == [
        ("billing_usage", "table", None, None),
        ("job_runs", "table", None, high_water_mark),
        ("job_runs", "workspace", "1", high_water_mark),
        ("node_timeline", "table", None, None),
        ("query_history", "table", None, None),
    ]


def test_init_lookups_overwrites_existing_rates(spark, outputs):
    workspaces_df = table(spark, "workspaces", [("1", "Main ")])
    lookups.init_lookups(workspaces_df, Rates(), outputs, LOAD_TIME)
    lookups.init_lookups(
        workspaces_df, Rates(markups={"05-2024": "0.75"}), outputs, NEXT_LOAD_TIME
    )
    assert values(outputs.table("infra_markups").read()) == [
        (date(2024, 5, 1), 0.75, NEXT_LOAD_TIME)
    ]
    assert values(outputs.table("workspaces").read()) == [("1", "Main ")]


def test_snapshot_overwrites_rows_and_schema_unless_empty(outputs):
    failed_page = make_page("", status=500, page_id=0)
    for api_jobs in (
        [{"job_id": 1, "old": 1}],
        [{"job_id": "x", "name": "a", "settings": {"name": "b", "new": 1}}],
        [],
    ):
        with make_batch(
            outputs, JOBS, [make_page({"jobs": api_jobs}), failed_page]
        ) as batch:
            entities.overwrite_snapshot(batch, JOBS)
    jobs_df = outputs.table("jobs").read()
    assert "old" not in jobs_df.columns
    assert values(jobs_df, "job_id", "name", "new", "snapshot_time") == [
        (None, "b", 1, NEXT_LOAD_TIME)
    ]
    assert values(outputs.table(REJECTS_TABLE).read(), "page_id", "reason") == [
        (0, "status 500")
    ]


def make_api_run(run_id, start_time, result_state=None, **overrides):
    return {
        "job_id": 1,
        "run_id": run_id,
        "start_time": start_time,
        "state": {"result_state": result_state},
        **overrides,
    }


def make_api_task(task_key, **overrides):
    return {"task_key": task_key, "attempt_number": 0, "run_id": 999, **overrides}


@pytest.fixture
def run_pages(spark, outputs, tmp_path):
    """Seed the run tables and return API pages to ingest.

    Stored run 1 is unfinished and sets workspace 1's high-water mark to 100.
    """
    stored_runs = [
        run(1, start_time=100, result_state=None),
        run(2, start_time=50, result_state="FAILED"),
    ]
    for entity, rows in [(RUNS, stored_runs), (ATTEMPTS, [make_attempt(1, 5, "old")])]:
        write_input_file(tmp_path / f"{entity.table}.parquet", entity.table, rows)
        runs.adopt(Inputs(spark, str(tmp_path)), outputs, entity)
    tasks = [
        make_api_task("old"),
        0,
        make_api_task("new", extra=1),
        make_api_task("new"),
        make_api_task(" "),
    ]
    return [
        make_page(
            {
                "runs": [
                    make_api_run(3, 100, "STALE"),
                    make_api_run(4, 99),
                    make_api_run(5, None),
                ]
            },
            page_id=9,
        ),
        make_page(
            {
                "runs": [
                    make_api_run(3, 100, "FIRST"),
                    make_api_run(3, 100, "LAST", run_type="JOB"),
                ]
            },
            "2024-05-22",
            page_id=1,
        ),
        make_page(
            {
                "runs": [
                    make_api_run(1, 100, "SUCCESS", tasks=tasks),
                    make_api_run(2, 50, "SUCCESS"),
                    make_api_run(6, 500),
                ],
            }
        ),
        make_page(
            {"runs": [make_api_run(1, None, " nan "), make_api_run(1.5, 1)]},
            workspace="2",
            page_id=2,
        ),
        make_page({"runs": [make_api_run(7, 500)]}, workspace=None, page_id=3),
    ]


def test_run_and_attempt_ingestion_is_idempotent_after_interruption(
    outputs, run_pages, monkeypatch
):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(runs, "insert_runs", raise_interrupt)
        with make_batch(outputs, RUNS, run_pages) as batch:
            runs.ingest_runs_and_attempts(batch)
    for _ in range(2):
        with make_batch(outputs, RUNS, run_pages) as batch:
            runs.ingest_runs_and_attempts(batch)

    stored_df = outputs.table("job_runs").read()
    assert "tasks" not in stored_df.columns
    assert collect_sorted(
        stored_df, "id", "result_state", "run_type", "snapshot_time"
    ) == [
        ("1_1", None, None, LOAD_TIME),
        ("1_2", "FAILED", None, LOAD_TIME),
        ("1_3", "LAST", "JOB", NEXT_LOAD_TIME),
        ("1_6", None, None, NEXT_LOAD_TIME),
        ("2_1", None, None, NEXT_LOAD_TIME),
    ]
    assert collect_sorted(
        outputs.table("job_runs_tasks").read(),
        "task_id",
        "run_id",
        "task_index",
        "execution_duration",
        "extra",
    ) == [
        ("1_1_new_0", 1, 3, None, 1),
        ("1_1_old_0", 1, 1, 5, None),
    ]
    assert collect_sorted(
        outputs.table(REJECTS_TABLE).read(), "reason", "item_index", "task_index"
    ) == [
        ("no usable run_id", 2, None),
        ("no usable task_key", 1, 5),
        ("no usable workspace_id", 1, None),
    ]


def test_upsert_updates_unfinished_runs_and_preserves_finished_runs(outputs, run_pages):
    for expected_changes in (6, 0):
        with make_batch(outputs, RUNS, run_pages) as batch:
            assert (
                runs.upsert_runs(batch, runs.get_latest_runs(batch)) == expected_changes
            )
    assert collect_sorted(
        outputs.table("job_runs").read(), "id", "result_state", runs.CHANGE_TYPE
    ) == [
        ("1_1", "SUCCESS", "updated"),
        ("1_2", "FAILED", None),
        ("1_3", "LAST", "inserted"),
        *((run_id, None, "inserted") for run_id in ("1_4", "1_5", "1_6", "2_1")),
    ]


def test_append_distinct_deduplicates_only_within_a_batch(outputs):
    api_runs = [
        {"run_id": 1},
        {"run_id": 1, "remark": "", "tasks": [{}]},
        {"run_id": 1, "unlisted": "x"},
    ]
    log = outputs.table("log")
    with make_batch(outputs, RUNS, [make_page({"runs": api_runs})]) as batch:
        items_df = batch.items(RUNS).select("workspace_id", "document")
        assert [
            entities.append_distinct(df, RUNS, log, NEXT_LOAD_TIME)
            for df in (items_df, items_df.limit(0), items_df)
        ] == [2, 0, 2]
    assert log.read().columns == ["workspace_id", "snapshot_time", "run_id", "unlisted"]


def test_objects_load_to_max_depth_then_incrementally_by_modification_time(outputs):
    included_paths = ["/file", "/Shared/x", "/Users/ann/x", "/users/x", "/UsersX/x"]
    excluded_paths = [
        "/Users/ann",
        "/Shared/x/y",
        "/Users/ann/x/y",
        "//x",
        "/Shared/",
        "relative/x",
        "/",
    ]
    first_load = [
        {"object_id": n, "path": path, "modified_at": 10}
        for n, path in enumerate(included_paths + excluded_paths)
    ]
    first_load.append({"object_id": 20, "path": "/folder", "object_type": "DIRECTORY"})
    second_load = [
        {"object_id": 0, "path": "/renamed", "modified_at": 11},
        {"object_id": 21, "path": "/at the mark", "modified_at": 10},
        {
            "object_id": 22,
            "path": "/after the mark",
            "modified_at": 11,
            "language": None,
        },
    ]
    pages = [
        make_page({"objects": first_load}),
        make_page({"objects": second_load}, "2024-05-26"),
    ]
    pages.append(
        make_page(
            {"objects": [{"object_id": 23, "path": "/no mark"}]},
            "2024-05-26",
            workspace="2",
        )
    )
    for expected_inserts in (7, 0):
        with make_batch(outputs, WORKSPACE_OBJECTS, pages) as batch:
            assert (
                entities.ingest_workspace_objects(batch, [at("2024-05-26")])
                == expected_inserts
            )
    stored_df = outputs.table("workspace_objects").read()
    assert "language" not in stored_df.columns
    assert dict(values(stored_df, "path", "load_number")) == {
        **dict.fromkeys(included_paths, 1),
        "/after the mark": 2,
        "/no mark": 2,
    }


def test_every_field_of_a_wide_document_becomes_a_typed_column(outputs):
    fields = {f"k{n}": n for n in range(1_500)}
    with make_batch(
        outputs, JOBS, [make_page({"jobs": [{**fields, "% load": 77}]})]
    ) as batch:
        entities.overwrite_snapshot(batch, JOBS)
    stored_row = outputs.table("jobs").read().first().asDict()
    assert stored_row.items() >= (fields | {"_load": 77}).items()

    log = outputs.table("log")
    for field_names in (list(fields)[:1_100], list(fields)[400:]):
        with make_batch(
            outputs, RUNS, [make_page({"runs": [{k: fields[k] for k in field_names}]})]
        ) as batch:
            entities.append_distinct(
                batch.items(RUNS).select("document"), RUNS, log, NEXT_LOAD_TIME
            )
    assert dict(log.read().dtypes).items() >= dict.fromkeys(fields, "bigint").items()
    assert collect_sorted(log.read(), "k0", "k1004", "k1499") == [
        (None, 1004, 1499),
        (0, 1004, None),
    ]


def test_invalid_objects_at_any_depth_are_reported_without_rescanning_items(
    spark, outputs
):
    api_objects = [
        *[{"object_id": 1, "path": "/a"}] * 2,
        {"object_id": 2, "path": "/too/deep/to/load"},
        {"path": "/too/deep/to/load"},
        {"object_id": 3},
    ]
    with make_batch(
        outputs, WORKSPACE_OBJECTS, [make_page({"objects": api_objects})]
    ) as batch:
        assert entities.ingest_workspace_objects(batch) == 1
        (skipped_df,) = batch.skipped
        rejects, rows_read = measure_rows_read(
            spark, lambda: collect_sorted(skipped_df, "item_index", "reason")
        )
    assert (
        rejects == [(4, "no usable object_id"), (5, "no usable path")]
        and rows_read == 0
    )
