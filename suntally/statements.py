"""Reference implementations of the jobs in plain DuckDB SQL, used by tests to cross-check results.

The files are in the ``sql`` folders next to the jobs. Each is named after what it computes and references the input
tables by name. ``{{name}}`` includes another file as a subquery and ``[[name]]`` includes a column list from one. The
files in ``steps`` are fragments that are shared by several jobs or that need input SQL cannot provide.
"""

import re
from pathlib import Path

_SQL_FILES = {
    path.relative_to(folder).with_suffix("").as_posix(): path
    for folder in Path(__file__).parent.glob("*/sql")
    for path in folder.rglob("*.sql")
}


def names() -> list[str]:
    """Return the sorted names of the jobs that have a SQL statement."""
    return sorted(name for name in _SQL_FILES if not name.startswith("steps/"))


def load_statement(name: str) -> str:
    """Load a SQL file and recursively expand its includes into a self-contained query."""
    sql = re.sub(
        r"\{\{([\w/]+)\}\}", r"(\n[[\1]])", _SQL_FILES[name].read_text(encoding="utf-8")
    )
    return re.sub(r"\[\[([\w/]+)\]\]", lambda match: load_statement(match[1]), sql)
