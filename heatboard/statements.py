"""DuckDB reference queries used to validate job output.

Each query is stored next to its job as `<job>.sql`. `${name}` expands to the contents of `name.sql`.
"""

from functools import cache
from pathlib import Path
from string import Template


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_statement(name: str) -> bool:
    """Return whether a reference query exists for this job."""
    return name in _find_sql_files()


def load_statement(name: str) -> str:
    """Return the fully expanded SQL for `name`. It expects views named after the input tables."""
    template = Template(_find_sql_files()[name].read_text(encoding="utf-8"))
    return template.substitute(
        {include: load_statement(include) for include in template.get_identifiers()}
    )
