"""Tests for the high-water marks used in incremental archiving."""

from datetime import date

from costloom.jobs import archive
from tests.reads import measure_rows_read
from tests.rows import sample, table, make_usage


def archive_rows(outputs, table_name, rows):
    """Archive the rows and return the counts of rows appended and rows read from the archive."""
    source = table(outputs.spark, table_name, rows)
    target = outputs.table(table_name, archive.EVENT_MONTH)
    return measure_rows_read(
        outputs.spark,
        lambda: archive.archive_increment(
            source, target, archive.EVENT_TABLES[table_name]
        ),
    )


def test_node_timeline_watermark_reads_only_latest_month_partition(outputs):
    samples = [
        sample("2023-12-31 23:59"),
        sample("2024-02-01"),
        sample(start_time=None),
    ] * 2
    assert archive_rows(outputs, "node_timeline", []) == (0, 0)
    assert archive_rows(outputs, "node_timeline", samples) == (4, 0)
    next_batch = [*samples, sample("2024-01-15"), sample("2024-02-01 00:01")]
    assert archive_rows(outputs, "node_timeline", next_batch) == (1, 2)


def test_usage_watermark_considers_all_month_partitions(outputs):
    records = [
        make_usage("1", "2024-03-01", usage_date=date(2024, 5, 1)),
        make_usage("1", "2024-04-01", usage_date=None),
    ]
    assert [archive_rows(outputs, "billing_usage", records)[0] for _ in range(2)] == [
        2,
        0,
    ]
