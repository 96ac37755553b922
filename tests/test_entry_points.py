"""Check input key coverage for built-in queries that have no full reference SQL statement."""

import pytest

from costloom.plans import api, chargeback, sql, statements, workload
from tests.compare import run_sql

PAYLOADS_SQL = """FROM json_payloads WHERE json_valid(body) AND regexp_matches(body, '^[\\s\\[]*[{]')"""


def statement_query(name):
    return f"FROM ({sql.statement(name)})"


@pytest.mark.parametrize(
    ("query", "keys", "expected"),
    [
        (
            api.documents_to_table,
            "page_id, items_key, item_index",
            statement_query("api_page_items"),
        ),
        (api.payloads_to_table, "payload_id", PAYLOADS_SQL),
        (
            statements.query_column_resolution,
            "statement_id",
            r"""FROM query_history WHERE statement_type = 'SELECT' AND regexp_matches(
                    statement_text, '(?is)^\s*select\s+[a-z_.]+\s*(,.*\bfrom\b|\sfrom\b)')""",
        ),
        (
            workload.task_critical_path,
            "workspace_id, run_id",
            statement_query("run_duration"),
        ),
        (
            workload.approx_duration_quartiles,
            "job_name",
            f"""{statement_query("job_runs_named")}
                WHERE result_state = 'SUCCESS' AND execution_duration IS NOT NULL""",
        ),
        (
            chargeback.run_cost_by_day_worked,
            "workspace_id, run_id, cluster_id, usage_date",
            statement_query("run_weighted_cost"),
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_query_returns_a_row_for_every_input_key(
    spark, medium_dir, query, keys, expected
):
    actual_keys = set(
        map(tuple, query(spark, medium_dir).select(keys.split(", ")).collect())
    )
    expected_keys = set(
        zip(*run_sql(f"SELECT {keys} {expected}", medium_dir).to_pydict().values())
    )
    assert expected_keys and expected_keys <= actual_keys
