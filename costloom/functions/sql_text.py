"""Regex-based SQL tokenizer.

All repetition is possessive or lazy to avoid stack overflows on very long statements.
"""

from costloom.functions.text import literal, literals

# Reserved words, treated as identifiers only when quoted with backticks.
KEYWORDS = """
    all and as asc between both by case current_date current_timestamp current_user desc distinct
    div else end except exists false for from having ilike in intersect is join lateral leading like
    limit minus not null on or qualify recursive regexp rlike select then trailing true union using
    values when where with
""".split()

# Keywords that begin a clause.
CLAUSES = """
    by except from having intersect join lateral limit minus on qualify select union using values
    where with
""".split()

# Non-identifier tokens that end an operand, so the next word is not a column reference. The empty
# token represents a constant.
OPERAND_ENDS = ["", ")", "]", ".", ":", "asc", "desc", "end", "false", "null", "true"]
OPERAND_ENDS += ["current_date", "current_timestamp", "current_user"]

# Two-word keywords whose first word could otherwise be a column name.
PHRASES = ["current row", "grouping sets", "unbounded following", "unbounded preceding"]

# Words between a closing and an opening parenthesis that are not table aliases.
BRACKET_SUFFIXES = ["filter", "over", "pivot", "tablesample", "unpivot"]

# Functions whose first argument is an unquoted time unit, and those units.
UNIT_FUNCTIONS = (
    "date_add date_diff dateadd datediff extract timestampadd timestampdiff".split()
)
TIME_UNITS = """
    microsecond millisecond second minute hour day dayofweek dayofyear dow doy week month quarter
    year
""".split()

_QUOTED_NAME = r"`(?:[^`]++|``)*+`"
_PART = rf"(?:\w++|{_QUOTED_NAME})"
_COMMENT_BODY = r"(?:[^*/]++|\*(?!/)|/(?!\*))*+"
_PLAIN_COMMENT = rf"/\*{_COMMENT_BODY}\*/"
_SHALLOW_COMMENT = rf"/\*{_COMMENT_BODY}(?:{_PLAIN_COMMENT}{_COMMENT_BODY})*+\*/"
_UNBALANCED_COMMENT = r"/\*.*?(?:\*/|\z)"
_LINE_COMMENT = r"--[^\n\r]*+"
_RAW_STRING_LITERAL = r"""(?<!\w)r(?:'[^']*+'?|"[^"]*+"?)"""
_STRING_LITERAL = (
    rf"""'(?:[^'\\]++|\\.|'')*+'?|"(?:[^"\\]++|\\.|"")*+"?|{_RAW_STRING_LITERAL}"""
)

# Group 1 preserves a quoted identifier. Group 2 keeps one quote as a string literal placeholder.
_QUOTED_OR_COMMENT = (
    rf"""(?s)({_QUOTED_NAME})|(?=r?(['"]))(?:{_STRING_LITERAL})"""
    rf"|{_LINE_COMMENT}|{_SHALLOW_COMMENT}|{_UNBALANCED_COMMENT}"
)

# Group 1 captures everything before an innermost comment within the first deeply nested comment.
_DEEP_COMMENT = (
    rf"(?s)\A((?:{_QUOTED_NAME}|{_STRING_LITERAL}|{_LINE_COMMENT}|{_SHALLOW_COMMENT}|[^/]|/(?!\*))*+"
    rf"(?:/\*{_COMMENT_BODY}(?=/\*))++){_PLAIN_COMMENT}"
)

_CONSTANT = r"""(?:['"]|(?:\d++\.?+\d*+|\.\d++)(?:e[+-]?\d++)?(?:bd|[dflsy])?(?!\w))"""
_CONSTANT_LIST = rf"(?<=\()\s*+{_CONSTANT}(?:\s*+,\s*+{_CONSTANT})*+"
_SIGNED_INTERVAL = rf"interval\s*+[+-]\s*+{_CONSTANT}\s*+(?:{'|'.join(TIME_UNITS)})s?\b"
_TYPE_ARGUMENTS = (
    rf"(?:(?!(?:and|from|or|then|where)\b){_PART}|[\s<:,']|\([\d\s,]*+\))*+>"
)
_NESTED_TYPE = rf"(?:array|map|struct)\s*+<(?!>){_TYPE_ARGUMENTS}(?:\s*+(?:>|,{_TYPE_ARGUMENTS}))*+"
_NAME = rf"{_PART}(?:\s*+\.\s*+(?!\d++\b)(?:{_PART}|\*))*+"
_DECLARED_NAMES = rf"\(\s*+{_PART}(?:\s*+,\s*+{_PART})*+\s*+\)(?=\s*+(?:as\s*+\(|->))"

# Clauses allowed between a table and its alias: sampling and time travel.
_BRACKETED = r"\((?:[^()]++|\([^()]*+\))*+\)"
_TABLE_SUFFIX = (
    rf"\s++(?:(?:tablesample|repeatable)\s*+{_BRACKETED}"
    r"|(?:for\s++)?(?:version|timestamp|system_version|system_time)\s++as\s++of\s*+"
    rf"(?:(?:date|timestamp)?\s*+{_CONSTANT}|\w*+\s*+{_BRACKETED}|\w++))"
)
_TOKEN = (
    rf"(?U){_CONSTANT_LIST}|(?=\S)(?:{_CONSTANT}|{_SIGNED_INTERVAL}|{_NESTED_TYPE}"
    rf"|({_NAME}|{_DECLARED_NAMES}|->|\S)(?:{_TABLE_SUFFIX})*+)"
)


def _flatten_nested_comments(text: str) -> str:
    """Remove inner comments from `text` one at a time until the nesting depth is at most two."""
    nested_pattern = literal(rf"/\*{_COMMENT_BODY}/\*")
    deep_pattern = literal(_DEEP_COMMENT)
    flattened = f"""aggregate(
        sequence(1, regexp_count({text}, '/[*]')),
        struct({text} AS text, true AS is_deep),
        (_sql, _) -> IF(_sql.is_deep,
                        struct(regexp_replace(_sql.text, {deep_pattern}, '$1 ') AS text,
                               _sql.text RLIKE {deep_pattern} AS is_deep),
                        _sql)).text"""
    return f"IF({text} RLIKE {nested_pattern}, {flattened}, {text})"


def tokens(text: str) -> str:
    """Tokenize a lowercase SQL statement, discarding comments.

    A qualified name is one token, as is the parenthesized name list declared by a CTE or lambda.
    Constants, constant lists and parameterized types each yield the empty token.
    """
    flattened = _flatten_nested_comments(text)
    stripped = f"regexp_replace({flattened}, {literal(_QUOTED_OR_COMMENT)}, '$1$2 ')"
    return f"regexp_extract_all({stripped}, {literal(_TOKEN)}, 1)"


def is_one_of(token: str, words: list[str]) -> str:
    return f"({token} IN ({literals(words)}))"


def is_identifier(token: str) -> str:
    """Check that a token is not a keyword and starts with a letter, digit, '_' or backtick."""
    has_identifier_start = f"""{token} >= '_' AND ({token} < '{{' OR {token} > '~')
                         OR {token} >= '0' AND {token} < ':'"""
    return f"(({has_identifier_start}) AND NOT {is_one_of(token, ['`', *KEYWORDS])})"


def split_identifier(token: str) -> str:
    """Split a qualified identifier into unquoted parts. A `*` wildcard counts as a part."""
    raw_parts = f"regexp_extract_all({token}, {literal(f'(?U){_PART}|[*]')}, 0)"
    unquoted = "replace(substring(_part, 2, length(_part) - 2), '``', '`')"
    parts = f"transform({raw_parts}, _part -> IF(startswith(_part, '`'), {unquoted}, _part))"
    return f"IF({token} RLIKE '[^a-z0-9_.]', {parts}, split({token}, '\\\\.'))"
