"""Load the DuckDB SQL files stored alongside the queries.

Each file defines the relation with the same name. Its ``-- uses:`` line lists the relations from
other files that it depends on.
"""

from __future__ import annotations

import re
from graphlib import TopologicalSorter
from pathlib import Path


def build_statement(name: str, *extra_dirs: Path) -> str:
    """Build a self-contained SQL statement for a relation, with its dependencies as CTEs.

    The statement expects a view named after each input table.
    """
    search_dirs = (Path(__file__).parent, *extra_dirs)
    sql_files = {
        file.stem: file
        for directory in search_dirs
        for file in directory.rglob("*.sql")
    }
    queries, dependencies, pending = {}, {}, [name]
    while pending:
        relation = pending.pop()
        queries[relation] = sql_files[relation].read_text("utf-8")
        dependencies[relation] = " ".join(
            re.findall(r"^-- uses: (.*)", queries[relation], re.M)
        ).split()
        pending += [dep for dep in dependencies[relation] if dep not in queries]
    cte_names = TopologicalSorter(dependencies).static_order()
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{queries[cte_name]})" for cte_name in cte_names
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
