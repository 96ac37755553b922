"""Reference implementations of the queries in `plans`, in DuckDB SQL over the input tables.

The statements favour clarity and correctness over performance, and the tests compare the Spark
results against them. A SQL file can reference another file's result by name.
"""

import re
from pathlib import Path

FOLDER = Path(__file__).parent


def statement(name: str, sql_dir: Path = FOLDER) -> str:
    """Build a self-contained statement for the SQL file `name`, with its dependencies as CTEs."""
    sql_files = {
        path.stem: path
        for directory in (FOLDER, sql_dir)
        for path in directory.glob("*.sql")
    }
    ctes: dict[str, str] = {}

    def add_cte(relation: str) -> None:
        sql = sql_files[relation].read_text(encoding="utf-8")
        for dependency in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if dependency in sql_files and dependency not in ctes:
                add_cte(dependency)
        ctes[relation] = sql

    add_cte(name)
    clauses = ",\n".join(f"{relation} AS (\n{sql})" for relation, sql in ctes.items())
    return f"WITH {clauses}\nSELECT * FROM {name}"
