"""SQL fragment builders for expressions that are generated from a list or persisted as text."""

import re
from collections.abc import Iterable, Mapping

_SAFE_LITERAL_PATTERN = re.compile(r"[\w .,/#<>()&+-]*", re.ASCII)


def sql_string(text: str) -> str:
    """Build a SQL string literal, hex-encoding text that could break parsing or placeholder substitution."""
    if _SAFE_LITERAL_PATTERN.fullmatch(text) and "__" not in text:
        return f"'{text}'"
    return f"CAST(X'{text.encode().hex()}' AS STRING)"


def sql_list(values: Iterable[str]) -> str:
    """Build a parenthesized list of string literals for an ``IN`` clause."""
    return f"({', '.join(map(sql_string, values))})"


def sql_double(number: float | None) -> str:
    """Build a SQL double literal that round-trips exactly."""
    return "double(NULL)" if number is None else f"double('{float(number)!r}')"


def sql_explode_rows(rows: Iterable[Mapping[str, object]]) -> str:
    """Build a ``stack`` expression that expands each row into one row per mapping of column name to SQL expression."""
    rows = list(rows)
    columns = list(rows[0])
    values = ", ".join(str(row[column]) for row in rows for column in columns)
    return f"stack({len(rows)}, {values}) AS ({', '.join(columns)})"
