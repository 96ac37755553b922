import random
from datetime import date, timedelta
from itertools import count, groupby
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from costloom.sources.table import KeyedTable
from costloom.streaming import nodes, runs, usage
from costloom.streaming.source import LandingZone
from tests import rows
from tests.rows import (
    SmallModel,
    at,
    collect_sorted,
    sort_rows,
    make_page,
    sample,
    write_input_file,
)


@pytest.fixture
def deliver(spark, outputs, tmp_path):
    """Write one landing file per list of rows, then run a job with one micro-batch per file."""
    landing_zone = LandingZone(spark, str(tmp_path / "landing"), files_per_batch=1)
    file_ids = count()

    def write_and_run(job, table_name, *batches):
        for batch in batches:
            write_input_file(
                Path(landing_zone.path) / f"{next(file_ids)}.parquet", table_name, batch
            )
        job(landing_zone, outputs).awaitTermination()

    return write_and_run


@pytest.fixture
def crash_after_writing(deliver, monkeypatch):
    """Like `deliver`, but fail after the upsert and before Spark commits the micro-batch."""
    original_upsert = KeyedTable.upsert

    def upsert_then_fail(keyed_table, *args):
        original_upsert(keyed_table, *args)
        if not keyed_table.table.folder.path.endswith("_rejected"):
            raise OSError("made-up crash")

    def write_and_crash(*args):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="made-up crash"
        ):
            patch.setattr(KeyedTable, "upsert", upsert_then_fail)
            deliver(*args)

    return write_and_crash


def test_archive_ingests_late_records_exactly_once(deliver, outputs):
    deliver(usage.archive_usage, "billing_usage", [rows.make_usage("1")])
    deliver(
        usage.archive_usage,
        "billing_usage",
        [rows.make_usage(None, "2019-01-01", usage_metadata=None)],
        [],
    )
    deliver(usage.archive_usage, "billing_usage")
    assert collect_sorted(usage.read_usage_archive(outputs), "usage_quantity") == [
        (None,),
        (1,),
    ]


def test_late_corrections_apply_to_original_usage_date_after_crash(
    spark, deliver, crash_after_writing, outputs
):
    def start_job(*args):
        return usage.workspace_daily_cost(*args, SmallModel(spark))

    deliver(
        start_job,
        "billing_usage",
        [
            rows.make_usage("10"),
            rows.make_usage(None, "2024-05-01"),
            rows.make_usage("1", workspace_id="9"),
        ],
    )
    crash_after_writing(
        start_job, "billing_usage", [rows.make_usage("-10"), rows.make_usage("7")]
    )
    deliver(start_job, "billing_usage")
    assert collect_sorted(
        usage.daily_cost_table(outputs).read(),
        "usage_date",
        "record_count",
        "est_total_cost",
    ) == [
        (date(2024, 3, 1), 3, 7),
        (date(2024, 5, 1), 1, None),
    ]


def test_redelivered_samples_are_deduplicated(deliver, crash_after_writing, outputs):
    with_metrics = sample(cpu_user_percent=10, network_sent_bytes=1)
    no_metrics = sample("2024-01-01 00:59")
    deliver(
        nodes.cluster_hourly_load,
        "node_timeline",
        [with_metrics, with_metrics, no_metrics],
    )
    crash_after_writing(
        nodes.cluster_hourly_load,
        "node_timeline",
        [with_metrics, no_metrics, {**with_metrics, "cpu_user_percent": 30}],
    )
    deliver(nodes.cluster_hourly_load, "node_timeline", [])
    assert collect_sorted(nodes.hourly_load_table(outputs).read()) == [
        ("c", at("2024-01-01 00:00"), 1, None, None, None),
        ("c", at("2024-03-01 12:00"), 2, 20, None, 2),
    ]


def test_batch_reads_only_affected_day_partitions(spark, outputs):
    def load_samples(*start_times):
        nodes.update_hourly_load(
            rows.table(spark, "node_timeline", map(sample, start_times)), outputs
        )

    load_samples("2024-03-01 10:00", "2024-03-02 10:00")
    load_samples("2024-03-02 10:01", "2024-03-03 10:00")
    _, middle_partition, _ = sorted(Path(outputs.path).glob("*_samples/day_number=*"))
    for file in middle_partition.glob("*.parquet"):
        file.write_text("made-up damage, which fails any reader")
    load_samples("2024-03-01 10:30", "2024-03-03 10:30")
    assert (
        collect_sorted(nodes.hourly_load_table(outputs).read(), "sample_count")
        == [(2,)] * 3
    )


def reference_sessions(samples):
    sorted_samples = sorted(
        samples, key=lambda row: (row["cluster_id"], row["start_time"])
    )
    for cluster_id, cluster_samples in groupby(
        sorted_samples, lambda row: row["cluster_id"]
    ):
        sessions = []
        for row in cluster_samples:
            if not sessions or row["start_time"] - sessions[-1][-1][
                "start_time"
            ] > timedelta(minutes=10):
                sessions.append([])
            sessions[-1].append(row)
        for session in sessions:
            end_time = max(row["end_time"] for row in session)
            driver_sample_count = sum(bool(row["driver"]) for row in session)
            yield cluster_id, session[0]["start_time"], end_time, len(
                session
            ), driver_sample_count


def test_late_samples_extend_and_merge_sessions(deliver, crash_after_writing, outputs):
    rng = random.Random(9)
    samples = [
        sample(
            at("2024-03-01 20:00")
            + timedelta(minutes=5 * rng.randrange(200), microseconds=rng.randrange(2)),
            cluster_id=rng.choice("ab"),
            driver=rng.choice([True, False, None]),
        )
        for _ in range(400)
    ]
    deliver(nodes.cluster_sessions, "node_timeline", samples[:100])
    crash_after_writing(nodes.cluster_sessions, "node_timeline", samples[100:200])
    deliver(nodes.cluster_sessions, "node_timeline", samples[200:300], samples[300:])
    assert collect_sorted(nodes.read_sessions(outputs)) == sort_rows(
        reference_sessions(samples)
    )


def test_stale_page_does_not_overwrite_newer_run_state(
    deliver, crash_after_writing, outputs
):
    def make_run(state):
        return {"run_id": 7, "job_id": 1, "state": {"life_cycle_state": state}}

    deliver(
        runs.run_states,
        "api_pages",
        [
            make_page(
                {"runs": [make_run("RUNNING"), make_run("TERMINATED")]}, "2024-05-26"
            )
        ],
    )
    stale_pages = [
        make_page({"runs": [make_run("PENDING"), {"job_id": 1}]}, "2024-05-21"),
        make_page(None, status=503),
    ]
    crash_after_writing(runs.run_states, "api_pages", stale_pages)
    deliver(runs.run_states, "api_pages")
    assert collect_sorted(runs.read_run_states(outputs)) == [
        ("1", 7, 1, "TERMINATED", None, None, 3, at("2024-05-21"), at("2024-05-26"))
    ]
    assert collect_sorted(runs.rejects_table(outputs).read(), "reason") == [
        ("no usable run_id",),
        ("status 503",),
    ]
