"""Reference SQL definitions for verifying job results with DuckDB.

Each ``<name>.sql`` is stored next to the code it describes and is a single SELECT over the source tables that
returns the expected result under the default settings. A ``-- uses: a, b`` line declares other definitions as
dependencies that can be queried as tables. A ``{a}`` placeholder inlines a definition's full statement, so that
an enclosing WITH clause can override a source table.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_PLACEHOLDER_PATTERN = re.compile(r"\{([a-z]+(?:_[a-z]+)+)\}")


def _files(extra_folders: Iterable[Path]) -> dict[str, Path]:
    return {
        path.stem: path
        for folder in (Path(__file__).parent, *extra_folders)
        for path in folder.rglob("*.sql")
    }


def list_definition_names(extra_folders: Iterable[Path] = ()) -> set[str]:
    return set(_files(extra_folders))


def load_sql_definition(name: str, extra_folders: Iterable[Path] = ()) -> str:
    """Return the named definition as a single SQL statement, with its dependencies as CTEs."""
    files = _files(extra_folders)
    sql_by_name: dict[str, str] = {}

    def add_definition(definition: str) -> None:
        sql = files[definition].read_text(encoding="utf-8")
        for line in _USES_PATTERN.findall(sql):
            for dependency in line.split(", "):
                add_definition(dependency)
        sql_by_name.setdefault(
            definition,
            _PLACEHOLDER_PATTERN.sub(
                lambda match: f"({load_sql_definition(match[1], extra_folders)})", sql
            ),
        )

    add_definition(name)
    ctes = ",\n".join(
        f"{definition} AS (\n{sql})" for definition, sql in sql_by_name.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
