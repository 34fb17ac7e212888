"""Reference implementations of the queries in DuckDB SQL, over views of the input tables.

The statements favour clarity over performance, and the tests compare each query with its
reference SQL. A file declares its dependencies in a ``-- uses:`` directive and can make them read
``<table>`` in place of ``<other>`` with a ``-- reads: <table> as <other>`` directive.
"""

from __future__ import annotations

import re
from importlib.resources import files


def _collect_ctes(name: str, text: str | None, ctes: dict[str, str]) -> dict[str, str]:
    if name not in ctes:
        text = text or files(__name__).joinpath(f"{name}.sql").read_text(
            encoding="utf-8"
        )
        for table, alias in re.findall(
            r"^-- reads: (\w+) as (\w+)$", text, re.MULTILINE
        ):
            ctes[alias] = f"FROM {table}"
        for line in re.findall(r"^-- uses:(.*)$", text, re.MULTILINE):
            for dependency in re.findall(r"\w+", line):
                _collect_ctes(dependency, None, ctes)
        ctes[name] = text
    return ctes


def build_statement(name: str, text: str | None = None) -> str:
    """Build a statement from the named SQL file, or from ``text``, with dependencies as CTEs."""
    ctes = _collect_ctes(name, text, {})
    cte_sql = ",\n".join(f"{cte_name} AS (\n{body})" for cte_name, body in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM {name}"
