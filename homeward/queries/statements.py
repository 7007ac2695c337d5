"""Reference implementations of the queries in plain DuckDB SQL over the input tables.

The statements favor clarity over speed and share no code with the Spark plans, so comparing their results
tests both. In a ``.sql`` file, ``{{name}}`` expands to the statement in ``name.sql`` as a subquery.
"""

import re
from pathlib import Path

_SQL_FOLDER = Path(__file__).parent / "sql"
_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


class SqlStatementRegistry:
    """SQL statements indexed by name, loaded from the bundled SQL folder and any ``extra_folders``."""

    def __init__(self, *extra_folders: Path):
        self._files = {
            file.stem: file
            for folder in (_SQL_FOLDER, *extra_folders)
            for file in folder.rglob("*.sql")
        }

    def __contains__(self, name: str) -> bool:
        return name in self._files

    def __getitem__(self, name: str) -> str:
        return _INCLUDE_PATTERN.sub(
            lambda match: f"(\n{self[match[1]]})",
            self._files[name].read_text(encoding="utf-8"),
        )
