"""Reference DuckDB SQL that defines each query's expected result independently of the Spark code.

A query's SQL is stored in ``sql/<function name>.sql`` next to its module. Definitions shared by
several statements, such as the set of active orders, live in ``sql/shared``. A file declares its
dependencies in a ``-- uses:`` line, and they are prepended as common table expressions (CTEs).
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_PACKAGE = Path(__file__).parent
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def _resolve_dependencies(statement: str) -> dict[str, str]:
    """Return the SQL of a statement's transitive dependencies by name, in topological order."""
    dependencies: dict[str, str] = {}
    for name in re.findall(r"\w+", " ".join(_USES_PATTERN.findall(statement))):
        (path,) = _PACKAGE.rglob(f"{name}.sql")
        sql = path.read_text(encoding="utf-8")
        dependencies |= _resolve_dependencies(sql) | {name: sql}
    return dependencies


def get_equivalent_sql(query: Callable) -> str | None:
    """Return self-contained SQL equivalent to ``query``, or None if it has no SQL equivalent."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    if not path.exists():
        return None
    statement = path.read_text(encoding="utf-8")
    ctes = ",\n".join(
        f"{name} AS (\n{sql})" for name, sql in _resolve_dependencies(statement).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})" if ctes else statement
