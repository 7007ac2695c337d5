"""Inline small rule tables as column expressions to avoid a join."""

import json
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit, when


def first_match(cases: Iterable[tuple[Column, object]]) -> Column:
    """Build a CASE WHEN expression from (condition, value) pairs. Chain ``otherwise`` for a non-null default."""
    case_expr = None
    for condition, value in cases:
        case_expr = (
            when(condition, value)
            if case_expr is None
            else case_expr.when(condition, value)
        )
    return when(lit(False), None) if case_expr is None else case_expr


def struct_array_literal(rows: Iterable[NamedTuple], fields_ddl: str) -> Column:
    """Convert named tuples to a literal array of structs with the schema given by ``fields_ddl``."""
    rows_json = json.dumps([row._asdict() for row in rows])
    return from_json(lit(rows_json), f"array<struct<{fields_ddl}>>")
