"""Reference queries in DuckDB SQL that define the expected output of the jobs with exact results.

The statements favour clarity over speed and share no code with the jobs, so each is an independent check.
They are stored in ``sql`` directories next to the jobs and read the raw tables by name. A ``-- uses: a, b`` line
declares dependencies on other statements, which can be read as tables; ``a(b)`` binds ``b`` to ``$input`` in ``a``.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text("utf-8")
        for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def names() -> list[str]:
    return list(_load_sql_files())


def _collect_with_dependencies(
    name: str, ctes: dict[str, str], input_name: str = ""
) -> None:
    """Add a statement and its transitive dependencies to ``ctes`` in topological order."""
    if name in ctes:
        return
    if input_name:
        _collect_with_dependencies(input_name, ctes)
    for directive in re.findall(
        r"^-- uses: (.+)$", _load_sql_files()[name], re.MULTILINE
    ):
        for dependency, dependency_input in re.findall(
            r"(\w+)(?:\((\w+)\))?", directive
        ):
            _collect_with_dependencies(dependency, ctes, dependency_input)
    ctes[name] = _load_sql_files()[name].replace("$input", input_name)


def load(name: str) -> str:
    """Return a statement as a self-contained query, with its dependencies included as CTEs."""
    ctes: dict[str, str] = {}
    _collect_with_dependencies(name, ctes)
    cte_definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
