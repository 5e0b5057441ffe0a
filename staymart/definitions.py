"""Reference implementations of the jobs, written in DuckDB SQL over the input tables.

The queries live in the ``sql`` folders next to the jobs. Tests compare the Spark jobs against these simple,
single-node versions. A ``{{name}}`` placeholder in a query expands to the named query as a subquery.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("**/sql/*.sql")}


def names() -> list[str]:
    """Return the sorted names of all queries."""
    return sorted(_SQL_FILES)


def render_sql(name: str) -> str:
    """Return the named query with its subquery placeholders expanded recursively."""
    template = _SQL_FILES[name].read_text(encoding="utf-8").strip()
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{render_sql(match[1])}\n)", template
    )
