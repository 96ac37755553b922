import random
import re
from collections import defaultdict

import pytest

from costloom.jobs.statements import SQL_COLUMNS_TABLE, load_column_usage
from costloom.operators.column_resolution import query_column_resolution
from costloom.operators.column_usage import (
    column_popularity,
    query_column_usage,
    table_popularity,
)
from costloom.plans import statements
from tests.compare import run_sql
from tests.rows import (
    at,
    collect_sorted,
    make_df,
    sort_rows,
    select,
    table,
    values,
    write_input_file,
)

# Expected columns per statement, as [[catalog.]schema.]table:column. The table is blank if unknown.
USAGE_CASES = {
    "SELECT a, b FROM c.s.t WHERE d > 1 ORDER BY e DESC LIMIT 5": "c.s.t:a c.s.t:b c.s.t:d c.s.t:e",
    "SELECT p.a, q.b, c FROM s.t p LEFT JOIN u AS q ON P.k = Q.k": "s.t:a u:b :c s.t:k u:k",
    "SELECT t.a, s.t.b, c.s.t.d, u.e FROM c.s.t, u": "c.s.t:a c.s.t:b c.s.t:d u:e",
    "SELECT x.t.a, y.t.b FROM x.t JOIN y.t USING (k)": "x.t:a y.t:b :k",
    "SELECT a FROM t p JOIN t q ON p.k = q.k": "t:a t:k",
    "SELECT p.a FROM t p UNION ALL SELECT p.b FROM u p": "t:a u:b",
    "SELECT p.a FROM t p WHERE EXISTS (SELECT 1 FROM u p WHERE p.b = 1) AND (p.c > 0)": (
        "t:a u:b t:c"
    ),
    "SELECT p.a FROM t p WHERE p.b IN (SELECT q.c FROM u q WHERE q.d = p.e)": "t:a t:b u:c u:d t:e",
    "SELECT p.a, q.b FROM (t p JOIN u q ON p.k = q.k)": "t:a u:b t:k u:k",
    "WITH w AS (SELECT a, b FROM t) SELECT w.a, max(b) AS top FROM w ORDER BY top": "t:a t:b",
    "WITH v (x) AS (SELECT a FROM t), w (y, z) AS (SELECT x, 1 FROM v) SELECT y, z FROM w": "t:a",
    "WITH t AS (SELECT * FROM s.t) SELECT a FROM t": "s.t:a",
    "SELECT total, d.k FROM (SELECT k, sum(a) total FROM t GROUP BY k) AS d": "t:a t:k",
    "SELECT x FROM (SELECT a FROM t) d (x)": "t:a",
    "SELECT sum(a) AS a, b AS b FROM t": "t:a t:b",
    "SELECT *, p.*, count(*), a * b FROM t p": "t:a t:b",
    "SELECT `from`, `a``b`, `Größe`, `x.y` FROM `s`.`my-t`": (
        "s.my-t:from s.my-t:a`b s.my-t:größe s.my-t:x.y"
    ),
    "SELECT a FROM t WHERE b = 'it\\'s--c' AND d = \"e\" AND f LIKE '/*' AND g = 'x''y'": (
        "t:a t:b t:d t:f t:g"
    ),
    "SELECT CASE WHEN a IS NOT NULL THEN b ELSE NULL END flag FROM t WHERE c BETWEEN 1 AND 2": (
        "t:a t:b t:c"
    ),
    "SELECT CAST(a AS date), b::string, CAST(c AS decimal(9, 2)), date FROM t": (
        "t:a t:b t:c t:date"
    ),
    "SELECT extract(year FROM a), trim(BOTH 'x' FROM b), dateadd(day, 1, c) FROM t": "t:a t:b t:c",
    "SELECT a + INTERVAL 1 day, day FROM t WHERE b > DATE '2024-01-01'": "t:a t:day t:b",
    "SELECT a FROM t WHERE b IS NOT DISTINCT FROM c ORDER BY d DESC NULLS LAST, last": (
        "t:a t:b t:c t:d t:last"
    ),
    "SELECT sum(a) OVER (PARTITION BY b ORDER BY c"
    " ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) FROM t": ("t:a t:b t:c"),
    "SELECT count(a) FILTER (WHERE b), left(c, 2), current_date FROM t GROUP BY ALL": "t:a t:b t:c",
    "SELECT meta.cluster, p.tags.owner, list[0].x FROM t p": "t:meta t:tags t:list",
    "SELECT transform(a, x -> x + b), zip_with(a, c, (y, z) -> y + z) FROM t": "t:a t:b t:c",
    "SELECT item FROM t LATERAL VIEW explode(a) e AS item": "t:a",
    "SELECT 1e5, .5, 10L, 2024_total FROM t;": "t:2024_total",
    "SELECT CAST(a AS map<string,int>), CAST(b AS struct<x: array<int>, y: char(2)>) FROM t": (
        "t:a t:b"
    ),
    "SELECT a FROM t WHERE map < b AND c > 1": "t:a t:map t:b t:c",
    "SELECT a FROM t WHERE d > now() + INTERVAL -1 DAY": "t:a t:d",
    "SELECT interval - 1 FROM t": "t:interval",
    "SELECT a FROM t TABLESAMPLE (10 PERCENT) s WHERE s.b = 1": "t:a t:b",
    "SELECT a FROM t VERSION AS OF 3 v WHERE v.b = 1": "t:a t:b",
    "SELECT v.a FROM t FOR TIMESTAMP AS OF date_sub(now(), 1) AS v, u": "t:a",
    "SELECT x AS name FROM t UNION ALL SELECT name FROM t": "t:x t:name",
    "SELECT x AS name FROM t UNION ALL SELECT y FROM t ORDER BY name": "t:x t:y",
    "SELECT upper(x) AS region FROM t WHERE (lower(region) = 'EU')": "t:x t:region",
    "SELECT upper(x) AS region FROM t GROUP BY region HAVING (max(region) > '')": "t:x",
    "SELECT amount FROM t WHERE b > (SELECT avg(c) AS amount FROM t)": "t:amount t:b t:c",
    "SELECT sum(a) AS a FROM (SELECT * FROM t)": "t:a",
    "SELECT filter(a, x -> x > 1), x FROM t": "t:a t:x",
    "SELECT a FROM t /*1/*2/*3*/x*/,y*/ WHERE b = '/*' /*/*/*/*'*/,c*/,d*/,e*/ OR f": "t:a t:b t:f",
    "SELECT a FROM t WHERE b = r'\\' AND c = 1": "t:a t:b t:c",
    "SELECT a": "",
    "SELECT count(*) FROM t": "",
    "<hidden>": "",
    "": "",
}

# Expected lineage per statement, as used_as>table:base_column/hops. A suffix marks columns that
# cannot be resolved from the SQL text alone.
RESOLUTION_CASES = {
    "SELECT a FROM t": "a>t:a/0",
    "WITH w AS (SELECT * FROM t) SELECT w.a, u.b FROM w JOIN u": "a>t:a/1 b>u:b/0",
    "WITH v AS (SELECT * FROM t), w AS (SELECT v.* FROM v) SELECT a FROM (SELECT * FROM w)": (
        "a>t:a/3"
    ),
    "WITH w AS (SELECT a + c AS s FROM t) SELECT s FROM w, u": "a>t:a/0 c>t:c/0 s>t:a/1 s>t:c/1",
    "WITH w (x) AS (SELECT a FROM t UNION SELECT b FROM u) SELECT x FROM w": (
        "a>t:a/0 b>u:b/0 x>t:a/1 x>u:b/1"
    ),
    "SELECT n, a FROM (SELECT *, count(*) OVER () AS n FROM t) d ORDER BY n": "a>t:a/1",
    "SELECT max(a) AS top FROM t ORDER BY top": "a>t:a/0",
    "SELECT a FROM t p WHERE c IN (SELECT b FROM u WHERE b = p.a)": "a>t:a/0 c>t:c/0 b>u:b/0",
    "WITH t AS (SELECT * FROM t) SELECT a FROM t": "a>t:a/1",
    "WITH RECURSIVE r AS (SELECT a FROM t UNION ALL SELECT a FROM r) SELECT 1 FROM r": "a>t:a/0",
    "SELECT b FROM t JOIN u": "b>u:b/0(catalogue)",
    "SELECT new FROM t JOIN u": "new>t:new/0(ambiguous) new>u:new/0(ambiguous)",
    "SELECT * FROM t": "*>t:a/0(star) *>t:c/0(star)",
    "SELECT q.* FROM t, (SELECT b FROM u) q": "b>u:b/0 *>u:b/1",
    "SELECT * FROM unheard": "*>unheard:None/0(star)",
}


def collect_column_usage(spark, texts):
    history = table(
        spark,
        "query_history",
        [select(statement_id, text) for statement_id, text in enumerate(texts)],
    )
    columns_by_statement = defaultdict(list)
    for statement_id, _, _, _, *table_parts, column in values(
        query_column_usage(history)
    ):
        columns_by_statement[texts[int(statement_id)]].append(
            f"{'.'.join(filter(None, table_parts))}:{column}"
        )
    return columns_by_statement


def respaced(text):
    """Return an equivalent statement with swapped case and comments or newlines between tokens."""
    rng = random.Random(text)
    separators = [
        "\n\t",
        " /* FROM x, 'y */ ",
        " -- don't JOIN z\n",
        "/* a /* nested */ one */",
    ]
    spaced = re.sub(r"\b([pq])\.", r"\1 . ", text)
    case_swapped = "".join(
        char.swapcase() if char.isascii() else char for char in spaced
    )
    return re.sub(" ", lambda _: rng.choice(separators), case_swapped) + " "


@pytest.fixture(scope="module")
def usage(spark):
    return collect_column_usage(spark, [*USAGE_CASES, *map(respaced, USAGE_CASES)])


@pytest.mark.parametrize("text", USAGE_CASES)
def test_column_extraction_ignores_case_whitespace_and_comments(usage, text):
    assert (
        sorted(usage[text])
        == sorted(usage[respaced(text)])
        == sorted(USAGE_CASES[text].split())
    )


def test_parses_long_statements_and_tolerates_malformed_sql(spark):
    rng = random.Random(8)
    numbers = ", ".join(map(str, range(50_000)))
    literal = "x\\'" * 100_000
    long_sql = f"SELECT a FROM t /* {'*' * 100_000} */ WHERE b IN ({numbers}) AND c = '{literal}' AND z"
    # Fuzz the parser with synthetic statements built from random tokens.
    tokens = " ".join(USAGE_CASES).split() + list("()`'\".*,;") * 9
    fuzzed_statements = [
        " ".join(rng.choices(tokens, k=rng.randint(1, 30))) for _ in range(2_000)
    ]
    assert sorted(
        collect_column_usage(spark, [long_sql, *fuzzed_statements])[long_sql]
    ) == ["t:a", "t:b", "t:c", "t:z"]
    history = table(
        spark,
        "query_history",
        [
            select(statement_id, text)
            for statement_id, text in enumerate(fuzzed_statements)
        ],
    )
    assert (
        query_column_resolution(history)
        .where("used_as IS NULL OR table_name IS NULL")
        .isEmpty()
    )


def reference_column_usage(text):
    """Extract column usage with regexes, as a reference implementation for common SQL forms."""
    text = re.sub(r"""'[^']*'|"[^"]*"|--.*|/\*.*?\*/""", " 0 ", text.lower())
    identifier_pattern = r"(?:`[^`]+`|\b[a-z_]\w*+|\*)"
    name_pattern = rf"{identifier_pattern}(?:\.{identifier_pattern})*+"
    words = """all and as between by case desc distinct else end from group in is join left like
               limit not null on"""
    keywords = {
        *words.split(),
        "order",
        "select",
        "then",
        "union",
        "when",
        "where",
        "with",
        "*",
    }
    cte_names = re.findall(r"(\w+) as \(", text)
    aliases = re.findall(r"\bas (\w+)", text)

    not_keyword_pattern = rf"(?!(?:{'|'.join(keywords - {'*'})})\b)"
    source_pattern = rf"\b(?:from|join)\s+({name_pattern})(?:\s+(?:as\s+)?{not_keyword_pattern}(\w+))?"
    tables_by_alias = {}
    for reference, alias in re.findall(source_pattern, text):
        if reference not in cte_names:
            full_name = tuple([None, None, *reference.replace("`", "").split(".")][-3:])
            tables_by_alias[alias or full_name[-1]] = full_name
    tables = set(tables_by_alias.values())
    default_table = tables.pop() if len(tables) == 1 else (None, None, None)
    for reference in (
        re.findall(rf"{name_pattern}(?!\()", re.sub(source_pattern, " ", text))
        if tables_by_alias
        else []
    ):
        *qualifier, column = reference.replace("`", "").split(".")
        if column not in {*keywords, *cte_names, *aliases}:
            yield (*tables_by_alias.get(".".join(qualifier), default_table), column)


def test_column_usage_and_popularity_match_regex_reference(spark, medium_dir):
    history = run_sql(
        """SELECT statement_id, executed_by, start_time, end_time, statement_text FROM query_history
           WHERE statement_type = 'SELECT' AND COLUMNS(*) IS NOT NULL""",
        medium_dir,
    )
    expected = {
        (*statement, *column)
        for *statement, text in (row.values() for row in history.to_pylist())
        for column in reference_column_usage(text)
    }
    assert collect_sorted(
        statements.query_column_usage(spark, medium_dir)
    ) == sort_rows(expected)

    usages_by_column = defaultdict(list)
    for _, user, start, _, *column in expected:
        if column[2] is not None:
            usages_by_column[tuple(column)].append((start, user))
    expected_popularity = [
        (*column, len(usages), len({user for _, user in usages}), max(usages)[0])
        for column, usages in usages_by_column.items()
    ]
    assert collect_sorted(statements.column_popularity(spark, medium_dir)) == sort_rows(
        expected_popularity
    )


def test_incremental_load_includes_only_newer_completed_selects(spark, outputs):
    text = "SELECT a, A FROM t"
    first_batch = [select(1, text), select(2, text, executed_by="bob"), select(3, None)]
    first_batch += [
        select(4, text, statement_type="INSERT"),
        select(5, text, executed_by=None),
    ]
    first_batch += [select(6, text, end_time=None), select(7, text, start="1970-01-01")]
    second_batch = [
        *first_batch,
        select(8, text),
        select(9, text, start="2024-03-02"),
        select(10, "SELECT b FROM t, u", "2024-03-02"),
    ]
    loaded_counts = [
        load_column_usage(table(spark, "query_history", rows), outputs)
        for rows in (first_batch, second_batch, second_batch)
    ]
    assert loaded_counts == [2, 2, 0]
    popularity_df = column_popularity(outputs.table(SQL_COLUMNS_TABLE).read())
    assert values(popularity_df) == [(None, None, "t", "a", 3, 2, at("2024-03-02"))]


def test_table_is_counted_once_per_statement_even_without_columns(spark):
    texts = [
        "SELECT count(*) FROM s.t",
        "WITH w AS (SELECT * FROM S.T) SELECT * FROM w, s.t, (SELECT 1 FROM t)",
    ]
    history = [
        select(1, texts[0]),
        select(2, texts[0], executed_by="bob"),
        select(3, texts[1], "2024-04-01"),
    ]
    assert collect_sorted(
        table_popularity(
            table(spark, "query_history", [*history, select(4, "SELECT 1")])
        )
    ) == [
        (None, None, "t", 1, 1, at("2024-04-01")),
        (None, "s", "t", 3, 2, at("2024-04-01")),
    ]


@pytest.fixture(scope="module")
def resolution(spark):
    lineage_by_statement = defaultdict(list)
    history = table(
        spark, "query_history", [select(text, text) for text in RESOLUTION_CASES]
    )
    for row in query_column_resolution(history).collect():
        resolution_type = row.resolution.replace("named", "catalogue")
        lineage_by_statement[row.statement_id].append(
            f"{row.used_as}>{row.table_name}:{row.column_name}/{row.hops}"
            + (f"({resolution_type})" if row.by_catalogue else "")
        )
    return lineage_by_statement


@pytest.mark.parametrize("text", RESOLUTION_CASES)
def test_columns_resolve_to_base_tables(resolution, text):
    assert sorted(resolution[text]) == sorted(RESOLUTION_CASES[text].split())


def test_select_star_is_expanded_from_supplied_catalog(spark):
    catalog_df = make_df(
        spark,
        "catalog_name string, schema_name string, table_name string, column_name string",
        [(None, "s", "t", "x"), (None, "s", "t", "y"), (None, "other", "t", "z")],
    )
    history = table(spark, "query_history", [select(1, "SELECT * FROM s.t")])
    assert collect_sorted(
        query_column_resolution(history, catalog_df), "column_name"
    ) == [("x",), ("y",)]


def test_parses_large_unions_and_deeply_nested_comments(spark):
    union_sql = " UNION ALL ".join(
        f"SELECT p.a, p.c{n} AS x FROM t{n} p" for n in range(2_000)
    )
    nested_comment_sql = f"SELECT a FROM t {'/* b ' * 300}{'*/ , c ' * 299}*/ WHERE d"
    columns_by_statement = collect_column_usage(spark, [union_sql, nested_comment_sql])
    assert set(columns_by_statement[union_sql]) == {
        f"t{n}:{name}" for n in range(2_000) for name in ("a", f"c{n}")
    }
    assert sorted(columns_by_statement[nested_comment_sql]) == ["t:a", "t:d"]


def test_queries_include_all_statements_that_read_tables(spark, tmp_path):
    history = [
        select(1, "SELECT a FROM c.s.t", executed_by=None, end_time=None),
        select(2, "INSERT INTO w SELECT b FROM c.s.t", statement_type="INSERT"),
        select(3, "SELECT * FROM c.s.starred", "2024-04-01"),
        select(4, "SELECT short FROM t", "2024-04-02"),
        select(5, "SELECT k, own FROM c.s.t JOIN c.s.u", "2024-04-03"),
    ]
    columns_by_table = {"t": "a A b short k", "starred": "x", "u": "k own", "idle": "x"}
    catalog_rows = [
        ("C", "s", name, column)
        for name, columns in columns_by_table.items()
        for column in columns.split()
    ]
    write_input_file(tmp_path / "query_history.parquet", "query_history", history)
    write_input_file(
        tmp_path / "column_catalog.parquet", "column_catalog", catalog_rows
    )

    resolved_df = statements.query_column_resolution(spark, str(tmp_path))
    assert ("1", "t", "a") in collect_sorted(
        resolved_df, "statement_id", "table_name", "column_name"
    )
    popularity_df = statements.table_popularity(spark, str(tmp_path))
    assert ("s", "t", 3) in collect_sorted(
        popularity_df, "schema_name", "table_name", "statement_count"
    )
    assert [
        row[2:]
        for row in collect_sorted(statements.unused_columns(spark, str(tmp_path)))
    ] == [
        ("idle", "x", "unused", None, True),
        ("starred", "x", "star_only", at("2024-04-01"), False),
        ("t", "b", "unused", None, False),
        ("t", "k", "uncertain", at("2024-04-03"), False),
        ("t", "short", "uncertain", at("2024-04-02"), False),
        ("u", "k", "uncertain", at("2024-04-03"), False),
    ]
