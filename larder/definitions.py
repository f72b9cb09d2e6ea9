"""Reference SQL definitions of the queries, used as documentation and for cross-checking in DuckDB.

Each is stored in a ``sql`` directory next to the code that it describes. They favor clarity over
performance, and no job runs them. A first line ``-- uses: a, b`` declares the other definitions that a
statement reads as tables.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path

_USES_PATTERN = re.compile(r"-- uses: (.+)")


def get_definition_names() -> set[str]:
    return set(_load_sql_statements())


def definition(name: str) -> str:
    """Return a self-contained query over the input tables, with its dependencies inlined as CTEs."""
    statements = _load_sql_statements()
    dependencies, pending = {}, [name]
    while pending:
        current = pending.pop()
        uses_match = _USES_PATTERN.match(statements[current])
        dependencies[current] = uses_match[1].split(", ") if uses_match else []
        pending += dependencies[current]
    ctes = ",\n".join(
        f"{cte} AS (\n{statements[cte]})"
        for cte in TopologicalSorter(dependencies).static_order()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


@cache
def _load_sql_statements() -> dict[str, str]:
    return {
        file.stem: file.read_text(encoding="utf-8")
        for file in Path(__file__).parent.glob("*/sql/*.sql")
    }
