"""DuckDB SQL reference implementations of the named queries, for independent result validation.

``sql/<query>.sql`` references tables in the data directory by name. It may also use the views in
``sql/shared/`` and the single-argument macros in ``sql/macros/``. This module inlines both so that
every query is a single statement.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def query_names() -> list[str]:
    """Return the sorted names of the queries that have a SQL implementation."""
    return sorted(_load_sql_definitions("."))


def query_sql(name: str) -> str:
    """Return a query's self-contained SQL, with shared views as CTEs and macros expanded."""
    statement = _load_sql_definitions(".")[name]
    if views := _resolve_view_dependencies(statement, _load_sql_definitions("shared")):
        ctes = ", ".join(f"{view} AS (\n{body})" for view, body in views.items())
        statement = f"WITH {ctes}\nSELECT * FROM (\n{statement})"
    macros = _load_sql_definitions("macros")
    macro_re = re.compile(rf"\b({'|'.join(macros)})\((\w+)\)")
    return macro_re.sub(
        lambda match: macros[match[1]].strip().replace("$1", match[2]), statement
    )


def _load_sql_definitions(subdir: str) -> dict[str, str]:
    return {
        path.stem: path.read_text("utf-8") for path in (_SQL_DIR / subdir).glob("*.sql")
    }


def _resolve_view_dependencies(statement: str, views: dict[str, str]) -> dict[str, str]:
    """Return a statement's transitive view dependencies in topological order."""
    dependencies: dict[str, str] = {}
    for view in re.findall(r"\b(?:FROM|JOIN) (\w+)", statement):
        if view in views:
            dependencies |= {
                **_resolve_view_dependencies(views[view], views),
                view: views[view],
            }
    return dependencies
