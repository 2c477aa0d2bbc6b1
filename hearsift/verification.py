"""DuckDB reference SQL for independently verifying query results.

A package's `sql` folder has one file per query, named after the query function, plus files for
shared fragments. `{{name}}` includes a file from the same folder, `{{package/name}}` one from a
package in this library, and `{{../package/name}}` one from a sibling of the statement's package.

DuckDB uses floating-point division, where a rounding tie is only reliably exact if the fractional
part is .5. The statements therefore scale a quotient up, round it to an integer and scale it back.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_LIBRARY = Path(__file__).parent
_INCLUDE = re.compile(r"\{\{(\.\./)?(?:(\w+)/)?(\w+)\}\}")


def expand_includes(sql: str, folder: Path = _LIBRARY) -> str:
    """Recursively expand the include directives in a SQL statement located in `folder`."""

    def resolve_include(match: re.Match) -> str:
        is_sibling, package, name = match.groups()
        root = folder.parents[1] if is_sibling else _LIBRARY
        sql_dir = root / package / "sql" if package else folder
        return "\n" + expand_includes(
            (sql_dir / f"{name}.sql").read_text("utf-8"), sql_dir
        )

    return _INCLUDE.sub(resolve_include, sql)


def equivalent_sql(query: Callable) -> str | None:
    """Return the reference SQL for a query function, or None if it has none."""
    folder = Path(inspect.getfile(query)).parent / "sql"
    file = folder / f"{query.__name__}.sql"
    return expand_includes(file.read_text("utf-8"), folder) if file.exists() else None
