"""Classify the identifiers in each distinct SQL text as tables, aliases or columns.

No grammar is used, so a malformed statement cannot fail a job. Each text is exploded into tokens,
window functions find each token's bracket depth and clause, and adjacent tokens determine its role.
Distinct texts are repartitioned up front, with the partition count based on their total length.
The windows reuse that partitioning, so tokens are never shuffled.

Positions are token offsets, and a `scope` is the position of a SELECT keyword. Elements are kept
as separate rows and related through joins, so the work scales linearly with text length.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costloom.functions import sql_text
from costloom.functions.sql_text import is_identifier, is_one_of
from costloom.operators.frames import aggregate, with_columns
from costloom.operators.skew import hint_sort_merge_join
from costloom.session import materialize, partitioned_steps

# Bucket size for the range join between token positions and extents.
TOKENS_PER_BUCKET = 256

# Amount of text whose tokens one task sorts. Token rows are about 100 times the size of the text.
CHARS_PER_TASK = 2_000_000

# The clauses that can reference an alias from the select list of their own SELECT.
ALIAS_CLAUSES = ["by", "having", "order", "qualify", "select"]


def with_text_id(statements: DataFrame) -> DataFrame:
    return with_columns(
        statements, text_id="unhex(left(sha2(statement_text, 256), 32))"
    )


def _deduplicate_texts(statements: DataFrame) -> tuple[DataFrame, int]:
    """Return the distinct SQL texts, repartitioned for tokenization, and the partition count."""
    hashed = with_text_id(statements)
    texts, _ = materialize(
        aggregate(hashed, ["text_id"], text="lower(first(statement_text))")
    )
    total_chars = texts.selectExpr("coalesce(sum(length(text)), 0)").first()[0]
    parallelism = statements.sparkSession.sparkContext.defaultParallelism
    num_partitions = parallelism * (total_chars // (parallelism * CHARS_PER_TASK) + 1)
    # Presorting the texts makes the later token sorts cheaper.
    return (
        texts.repartition(num_partitions, "text_id").sortWithinPartitions("text_id"),
        num_partitions,
    )


def _tokenize_with_neighbours(texts: DataFrame) -> DataFrame:
    """Return each bracket, comma, star and word token with its neighbours, padded with ';'."""
    offsets = {"prev2": -2, "prev": -1, "next": 1, "next2": 2}
    neighbours = (
        f"coalesce(get(tokens, pos + {offset}), ';') AS {name}"
        for name, offset in offsets.items()
    )
    structural_tokens = ["(", ")", ",", "*", *sql_text.CLAUSES]
    return (
        texts.selectExpr("text_id", f"{sql_text.tokens('text')} AS tokens")
        .selectExpr("*", "posexplode_outer(tokens) AS (pos, token)")
        .selectExpr("text_id", "pos", "token", "size(tokens) AS text_end", *neighbours)
        .where(
            f"{is_one_of('token', structural_tokens)} OR token LIKE '(%' OR {is_identifier('token')}"
        )
    )


def _with_context(tokens: DataFrame) -> DataFrame:
    """Add each token's bracket depth, and its preceding and following context at that depth.

    An opening bracket belongs to the inner level and resets its context. A closing bracket belongs
    to the outer level and adds an empty sentinel token to end the inner one. `scope` is -1 inside
    brackets without a SELECT.
    """
    depth_expr = """sum(CASE token WHEN '(' THEN 1 WHEN ')' THEN -1 ELSE 0 END)
               OVER (PARTITION BY text_id ORDER BY pos ROWS UNBOUNDED PRECEDING)"""
    clause_start_expr = f"""CASE
        WHEN token = 'from' AND prev = 'distinct' THEN NULL
        WHEN token = 'by' AND prev IN ('order', 'sort') THEN 'order'
        WHEN {is_one_of('token', sql_text.CLAUSES)} THEN token
        WHEN token != '(' THEN NULL
        WHEN prev = 'join' OR prev = 'from'
             AND NOT {is_one_of('prev2', ['distinct', *sql_text.TIME_UNITS])} THEN 'join'
        WHEN prev2 IN (')', 'as') AND {is_identifier('prev')}
             AND NOT {is_one_of('prev', sql_text.BRACKET_SUFFIXES)} THEN 'aliases'
        ELSE 'expression' END"""
    depth_window = "PARTITION BY text_id, depth ORDER BY pos"

    def last_non_null(expr: str) -> str:
        return f"last({expr}, true) OVER ({depth_window} ROWS UNBOUNDED PRECEDING)"

    def next_non_null(expr: str) -> str:
        return f"lead({expr}) IGNORE NULLS OVER ({depth_window})"

    item_end_expr = (
        "IF(token IN (',', '') OR opens IS NOT NULL, struct(pos, prev), NULL)"
    )
    exploded = with_columns(
        with_columns(tokens, depth=depth_expr),
        inner="explode(sequence(0, int(token = ')')))",
    )
    with_sentinels = with_columns(
        exploded, depth="depth + inner", token="IF(inner = 1, '', token)"
    )
    return with_columns(
        with_columns(with_sentinels, opens=clause_start_expr),
        clause=last_non_null("opens"),
        scope=last_non_null("CASE token WHEN 'select' THEN pos WHEN '(' THEN -1 END"),
        bracket=f"""coalesce({last_non_null("IF(token = '(', pos, NULL)")}, -1)""",
        bracket_end=f"""coalesce({next_non_null("IF(token = '', pos, NULL)")}, text_end)""",
        scope_end=f"""coalesce({next_non_null("IF(token IN ('select', ''), pos, NULL)")}, text_end)""",
        item_end=next_non_null(item_end_expr),
        before=f"lag(struct(pos, token)) OVER ({depth_window})",
        follows=f"lag(IF(token IN ('select', '('), token, NULL)) IGNORE NULLS OVER ({depth_window})",
    )


def _with_enclosing_clause(tokens: DataFrame) -> DataFrame:
    """Add a `home` struct with each token's enclosing SELECT and clause, at any bracket depth.

    `nesting` counts the enclosing SELECTs, so each subquery has its own level.
    """
    nesting_delta = """CASE WHEN token = 'select' AND follows IS DISTINCT FROM 'select' THEN 1
                   WHEN token = '' AND scope >= 0 THEN -1 ELSE 0 END"""
    running_frame = "ORDER BY pos, token ROWS UNBOUNDED PRECEDING"
    nested = with_columns(
        tokens,
        nesting=f"sum({nesting_delta}) OVER (PARTITION BY text_id {running_frame})",
    )
    select_context = (
        "IF(scope >= 0, struct(scope, scope_end, clause, bracket, bracket_end), NULL)"
    )
    enclosing_context = f"last({select_context}, true) OVER (PARTITION BY text_id, nesting {running_frame})"
    return with_columns(nested.where("token != ''"), home=enclosing_context)


def _token_role_expr() -> str:
    """Build the SQL expression for a token's role, null if irrelevant. Rules apply in order."""
    in_table_list = (
        "(clause IN ('from', 'on', 'using') AND scope >= 0 OR clause = 'join')"
    )
    ends_item = is_one_of("next", [",", ")", ";", *sql_text.CLAUSES])
    return f"""CASE
        WHEN token = ')' THEN
             IF({in_table_list} AND before.token IN ('from', 'join', ',', '(')
                OR before.token = 'lateral', 'subquery', NULL)
        -- The (a, b) of WITH w (a, b) AS, or of a lambda function.
        WHEN token LIKE '(_%' THEN IF(next = '->', 'parameter', 'declared')
        -- A star that doesn't begin an item multiplies, or belongs to count(*).
        WHEN endswith(token, '*') THEN
             IF(clause = 'select' AND prev IN ('select', 'distinct', 'all', ','), 'star', NULL)
        WHEN NOT {is_identifier("token")} THEN NULL
        WHEN clause = 'with' AND prev IN ('with', 'recursive', ',') THEN 'with_name'
        -- A function, or a named window.
        WHEN next = '(' OR next = 'as' AND next2 = '(' THEN NULL
        WHEN {in_table_list} AND prev IN ('from', 'join', ',', '(') AND prev2 != 'distinct'
             THEN 'table'
        WHEN next = '->' THEN 'parameter'
        WHEN clause IN ('aliases', 'lateral') THEN 'source_alias'
        -- No column follows an operand: this is an alias, a type, or a word such as NULLS or LEFT.
        WHEN {is_one_of("prev", ["as", *sql_text.OPERAND_ENDS])} OR {is_identifier("prev")} THEN
             IF(clause = 'select' AND {ends_item} AND prev2 != 'interval', 'alias', NULL)
        -- The first word of INTERVAL 1, PARTITION BY, CURRENT ROW and their like.
        WHEN next IN ('', 'by') OR prev = '(' AND prev2 = 'over'
             OR {is_one_of("token || ' ' || next", sql_text.PHRASES)} THEN NULL
        -- The unit in extract(YEAR FROM day).
        WHEN prev = '(' AND {is_one_of("prev2", sql_text.UNIT_FUNCTIONS)}
             AND {is_one_of("token", sql_text.TIME_UNITS)} THEN NULL
        ELSE 'column' END"""


def range_join_extents(
    points: DataFrame, extents: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Range join each point to the extents in the same text where `first < pos < last`.

    Positions are bucketed, so only rows in the same bucket are compared.
    """
    buckets = f"sequence(first div {TOKENS_PER_BUCKET}, last div {TOKENS_PER_BUCKET})"
    return (
        with_columns(
            hint_sort_merge_join(points), _stretch=f"pos div {TOKENS_PER_BUCKET}"
        )
        .join(
            with_columns(extents, _stretch=f"explode({buckets})"),
            ["text_id", "_stretch", *keys],
        )
        .where("pos > first AND pos < last")
        .drop("_stretch")
    )


def table_name_expr(parts: str) -> str:
    """Build a catalog, schema and table struct from identifier parts. Missing parts are null."""
    return f"""struct(try_element_at({parts}, -3) AS catalog_name,
                      try_element_at({parts}, -2) AS schema_name,
                      try_element_at({parts}, -1) AS table_name)"""


@dataclass(frozen=True)
class Outline:
    """The relevant tokens per `text_id`, classified by `role`. `tasks` is the partition count."""

    tokens: DataFrame
    tasks: int

    @classmethod
    def of(cls, statements: DataFrame) -> "Outline":
        texts, num_partitions = _deduplicate_texts(statements)
        tokens = _with_context(_tokenize_with_neighbours(texts))
        role_expr = f"IF(clause = 'select' AND token IN ('select', ','), 'item', {_token_role_expr()})"
        # A plain column would be inlined into the filter below, generating too much code to JIT.
        classified = with_columns(tokens, role=f"explode(array({role_expr}))")
        is_clause_boundary = "scope >= 0 AND (token = '' OR opens IS NOT NULL)"
        scoped = _with_enclosing_clause(
            classified.where(f"role IS NOT NULL OR {is_clause_boundary}")
        )
        label_expr = f"""CASE
            WHEN role = 'item' THEN
                 IF(item_end.prev = '*' OR {is_identifier("item_end.prev")}, item_end.prev, NULL)
            WHEN role = 'with_name' THEN IF(next LIKE '(_%', next, NULL)
            WHEN role IN ('table', 'subquery') THEN
                 CASE WHEN next = 'as' THEN next2 WHEN {is_identifier("next")} THEN next END END"""
        outline_tokens = with_columns(
            scoped.where("role IS NOT NULL"), label=label_expr
        ).selectExpr(
            "text_id",
            "role",
            "pos",
            "depth",
            "home.*",
            "bracket_end AS own_bracket_end",
            "coalesce(item_end.pos, text_end) AS item_end",
            "before.pos AS before",
            "prev = 'recursive' AS is_recursive",
            f"IF(role = 'item', NULL, {sql_text.split_identifier('token')}) AS parts",
            f"{sql_text.split_identifier('label')} AS label",
        )
        # Partition by role, since each downstream step reads only a few roles.
        with partitioned_steps(statements.sparkSession, "role"):
            return cls(materialize(outline_tokens)[0], num_partitions)

    def _with_role(self, *roles: str) -> DataFrame:
        return self.tokens.where(is_one_of("role", list(roles)))

    @property
    def items(self) -> DataFrame:
        """Each select list item, with its `scope`, extent and trailing identifier as `name`."""
        return self._with_role("item").selectExpr(
            "text_id",
            "scope",
            "depth",
            "pos",
            "item_end",
            "try_element_at(label, -1) AS name",
        )

    @cached_property
    def sources(self) -> DataFrame:
        """The relations each SELECT reads: a table or CTE named by `parts`, or a subquery.

        `body` is null for a base table. Otherwise it holds the extent of the subquery or of the
        CTE in scope, and the column names `declared` there.
        """
        ctes = aggregate(
            self._with_role("with_name"),
            ["text_id", "parts"],
            bodies="collect_list(struct(pos AS first, item_end AS last, label AS declared))",
            may_recur="bool_or(is_recursive)",
        )
        body_expr = """IF(
            role = 'subquery', struct(before AS first, pos AS last, NULL AS declared),
            array_max(filter(bodies, body -> IF(may_recur, body.first, body.last) < pos)))"""
        relations = self._with_role("table", "subquery")
        resolved = relations.join(
            hint_sort_merge_join(ctes), ["text_id", "parts"], "left"
        )
        return resolved.selectExpr(
            "text_id",
            "scope",
            "pos",
            "parts",
            "role = 'table' AND bodies IS NULL AS is_table",
            f"{body_expr} AS body",
        )

    @property
    def aliases(self) -> DataFrame:
        """Each alias `name` defined in a text, with its defining token."""
        alias_tokens = self._with_role("alias", "source_alias", "declared", "parameter")
        return with_columns(alias_tokens, name="explode(parts)")

    def _qualified(self, references: DataFrame) -> DataFrame:
        """Resolve each qualified reference to its source, by alias or by table name suffix.

        If several sources match, the innermost enclosing SELECT takes precedence.
        """
        sources = self._with_role("table", "subquery").selectExpr(
            "text_id",
            "scope AS first",
            "scope_end AS last",
            "pos AS source",
            "parts AS source_parts",
            "get(label, 0) AS alias",
            "posexplode(array(try_element_at(parts, -1), get(label, 0))) AS (by_alias, qualifier)",
        )
        qualifiers = references.where("size(parts) > 1").selectExpr(
            "text_id",
            "pos",
            "parts",
            "posexplode(slice(parts, 1, size(parts) - 1)) AS (n, qualifier)",
        )
        matches_suffix = "alias IS NULL AND slice(parts, 1, n + 1) = slice(source_parts, -n - 1, n + 1)"
        return aggregate(
            range_join_extents(qualifiers, sources, ["qualifier"]).where(
                "by_alias = 0 OR n = 0"
            ),
            ["text_id", "pos"],
            bound=f"max(struct(first AS scope, by_alias = 1 OR {matches_suffix} AS exact, n, source))",
        )

    @cached_property
    def uses(self) -> DataFrame:
        """Each column or star reference, with its `name`, `scope` and, if qualified, its `source`.

        Identifier parts after the column are nested fields. References to in-scope aliases of the
        same SELECT are excluded; ORDER BY also sees aliases from the other branches of a union.
        """
        references = self._with_role("column", "star")
        qualified = hint_sort_merge_join(self._qualified(references))
        resolved = references.join(qualified, ["text_id", "pos"], "left").selectExpr(
            "text_id",
            "pos",
            "depth",
            "clause",
            "get(parts, coalesce(bound.n + 1, 0)) AS name",
            "coalesce(bound.scope, scope) AS scope",
            "bound.source",
            "IF(clause = 'order', bracket, scope) AS owner",
        )
        local_aliases = self.aliases.where("role != 'declared'").selectExpr(
            "struct(text_id, name, role, pos, own_bracket_end) AS alias",
            "explode(array(scope, bracket)) AS alias_owner",
        )
        is_shadowed = f"""text_id = alias.text_id AND name = alias.name AND owner = alias_owner
            AND source IS NULL AND CASE alias.role
                WHEN 'alias' THEN pos > alias.pos AND {is_one_of("clause", ALIAS_CLAUSES)}
                WHEN 'parameter' THEN pos BETWEEN alias.pos AND alias.own_bracket_end
                ELSE true END"""
        return resolved.join(
            hint_sort_merge_join(local_aliases), F.expr(is_shadowed), "left_anti"
        ).drop("clause", "owner")
