"""Reference DuckDB SQL for the queries. The tests compare each query's output with that of its reference SQL.

``sql/<query>.sql`` may start with ``-- uses: a, b`` to include the views ``sql/shared/a.sql`` and ``b.sql``, and with
``-- set: name=value`` to override the ``$name`` parameters of those views.
"""

import re
from functools import cache
from pathlib import Path
from string import Template

_SQL_DIR = Path(__file__).parent / "sql"
_DEFAULT_PARAMS = {"version": "3", "size": "900", "period": "300", "counted": "true"}


def load_statements(*extra_folders: Path) -> dict[str, str]:
    """Load each query's reference SQL, including the shared views it depends on."""
    paths = sorted(
        path for folder in (_SQL_DIR, *extra_folders) for path in folder.glob("*.sql")
    )
    return {
        path.stem: complete(path.read_text("utf-8"), *extra_folders) for path in paths
    }


@cache
def _load_shared_views(*folders: Path) -> dict[str, str]:
    return {
        path.stem: path.read_text("utf-8")
        for folder in folders
        for path in folder.glob("shared/*.sql")
    }


def complete(statement: str, *extra_folders: Path) -> str:
    """Prepend the shared views that ``statement`` uses as CTEs and substitute the template parameters."""
    views = _load_shared_views(_SQL_DIR, *extra_folders)
    ctes = [
        f"{name} AS (\n{views[name]})"
        for name in dict.fromkeys(_resolve_view_dependencies(statement, views))
    ]
    sql = (
        "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{statement})"
        if ctes
        else statement
    )
    overrides = dict(re.findall(r"^-- set: (\w+)=(.*)$", statement, re.MULTILINE))
    return Template(sql).safe_substitute(_DEFAULT_PARAMS | overrides)


def _resolve_view_dependencies(statement: str, views: dict[str, str]) -> list[str]:
    """Return a statement's transitive view dependencies, each listed after the views it depends on."""
    header = re.search(r"^-- uses: (.*)$", statement, re.MULTILINE)
    names = header[1].split(", ") if header else []
    return [
        dependency
        for name in names
        for dependency in (*_resolve_view_dependencies(views[name], views), name)
    ]
