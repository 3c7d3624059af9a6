"""Reference DuckDB SQL that the tests compare query results against.

``sql/<name>.sql`` implements the query of that name as simply as possible, without optimizing for
scale. A statement can reference another statement by name, as if it were a table.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_FOLDER = Path(__file__).with_name("sql")


def load_statements(*extra_folders: Path) -> dict[str, str]:
    """Load all SQL statements, keyed by name, with their dependencies prepended as CTEs."""
    sql_by_name = {
        file.stem: file.read_text(encoding="utf-8")
        for folder in (SQL_FOLDER, *extra_folders)
        for file in sorted(folder.glob("*.sql"))
    }

    def resolve_dependencies(name: str) -> list[str]:
        direct_deps = (
            set(re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql_by_name[name]))
            & sql_by_name.keys()
        )
        return [
            *(cte for dep in sorted(direct_deps) for cte in resolve_dependencies(dep)),
            name,
        ]

    def build_query(name: str) -> str:
        ctes = (
            f"{cte} AS (\n{sql_by_name[cte]})"
            for cte in dict.fromkeys(resolve_dependencies(name))
        )
        return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"

    return {name: build_query(name) for name in sql_by_name}
