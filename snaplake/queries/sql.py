"""DuckDB reference SQL that defines each query's expected result independently of Spark."""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_VIEWS_DIR = Path(__file__).with_name("views")


def load_expected_sql(query: Callable) -> str | None:
    """Load ``<query name>.sql`` from the query's directory, adding its shared views as CTEs."""
    path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    if not path.exists():
        return None
    statement = path.read_text(encoding="utf-8")
    ctes = ",\n".join(
        f"{name} AS (\n{body})"
        for name, body in _resolve_view_dependencies(statement).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})" if ctes else statement


def _resolve_view_dependencies(statement: str) -> dict[str, str]:
    """Recursively resolve the shared views a statement references, in dependency order."""
    views = {}
    for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", statement):
        path = _VIEWS_DIR / f"{name}.sql"
        if path.exists():
            body = path.read_text(encoding="utf-8")
            views |= _resolve_view_dependencies(body) | {name: body}
    return views
