"""Helpers for quoting identifiers and literals in SQL expressions."""

from collections.abc import Iterable, Mapping


def identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def identifiers(names: Iterable[str]) -> str:
    return ", ".join(map(identifier, names))


def ddl(columns: Mapping[str, str]) -> str:
    """Build a DDL schema string from column names and types."""
    return ", ".join(
        f"{identifier(name)} {data_type}" for name, data_type in columns.items()
    )


def literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def literals(values: Iterable[str]) -> str:
    return ", ".join(map(literal, values))


def let(name: str, value: str, body: str) -> str:
    """Bind `name` to `value` within `body`, so that `value` is evaluated only once.

    Spark doesn't eliminate common subexpressions inside lambda functions, so an expensive value is
    passed in as a single-element array.
    """
    return f"transform(array({value}), {name} -> {body})[0]"
