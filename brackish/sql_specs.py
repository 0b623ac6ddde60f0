"""Reference SQL queries that the tests use to verify job output.

Each is a DuckDB query over the input tables, stored in a `.sql` file next to its job and named
after it. The queries favour readability over scalability and share no code with the jobs. A query
can reference another by name.
"""

from __future__ import annotations

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path


@cache
def spec_texts() -> dict[str, str]:
    """Return the contents of every `.sql` file in the package, keyed by file stem."""
    files = sorted(Path(__file__).parent.rglob("*.sql"))
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def load_sql_spec(name: str) -> str:
    """Return the named query as a single statement, with its dependencies as CTEs."""
    queries = spec_texts()
    dependencies, pending = {}, [name]
    while pending:
        current = pending.pop()
        referenced_tables = re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", queries[current])
        dependencies[current] = [
            table for table in referenced_tables if table in queries
        ]
        pending += [
            table for table in dependencies[current] if table not in dependencies
        ]
    ctes = (
        f"{cte_name} AS (\n{queries[cte_name]})"
        for cte_name in TopologicalSorter(dependencies).static_order()
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
