"""DuckDB SQL reference implementations for validating the results of the Spark jobs.

Each package's ``sql`` directory holds one SELECT per file. A query reads the tables of a Parquet
export and may reference any other query's result by its file name. The SQL favors readability over
performance, and no job runs it.
"""

from __future__ import annotations

import re
from graphlib import TopologicalSorter
from pathlib import Path


def build_query(name: str, *extra_dirs: Path) -> str:
    """Build a self-contained query for the named result, with its dependencies as CTEs."""
    search_dirs = (Path(__file__).parent, *extra_dirs)
    sql_files = {
        file.stem: file
        for directory in search_dirs
        for file in directory.rglob("*.sql")
    }

    queries: dict[str, str] = {}
    dependencies: dict[str, list[str]] = {}
    pending = [name]
    while pending:
        cte = pending.pop()
        queries[cte] = sql_files[cte].read_text(encoding="utf-8")
        relations = re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", queries[cte])
        dependencies[cte] = [
            relation for relation in relations if relation in sql_files
        ]
        pending.extend(
            relation for relation in dependencies[cte] if relation not in queries
        )

    ctes = (
        f"{cte} AS (\n{queries[cte]})"
        for cte in TopologicalSorter(dependencies).static_order()
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
