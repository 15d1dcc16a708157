"""Reference implementations of the queries in DuckDB SQL, written for clarity rather than scale.

Each is stored in the ``sql`` folder of its query's package. A ``${name}`` placeholder expands to
the parenthesized contents of that file. The SQL reads the source tables by name, and the report
settings from a single-row ``settings`` table; a file may shadow either with a CTE.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path
from string import Template


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def _expand_template(name: str) -> str:
    template = Template(_files()[name].read_text(encoding="utf-8"))
    subqueries = {
        identifier: _expand_template(identifier)
        for identifier in template.get_identifiers()
    }
    return f"(\n{template.substitute(subqueries).strip()}\n)"


def has_plain_sql(name: str) -> bool:
    """Return whether the query has a reference SQL implementation."""
    return name in _files()


def plain_sql(name: str) -> str:
    """Build a self-contained SQL statement for a query, using its default settings."""
    return f"WITH settings AS {_expand_template('pinned_settings')}\nSELECT * FROM {_expand_template(name)}"
