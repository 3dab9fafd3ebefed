"""Reference implementations of the jobs in plain SQL, used to verify results in tests and not meant to scale.

Each statement is written in DuckDB's dialect and lives in the `sql` folder next to the code it mirrors. It
references the tables of a data directory by table name, and other statements by file name. A `${name}`
placeholder inlines that statement's full query instead, so that it can be applied to different input.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path


@cache
def _load_statements() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {path.stem: path.read_text(encoding="utf-8") for path in files}


def has_plain_sql(name: str) -> bool:
    """Return whether the job has a reference SQL statement. Approximate and ML-based jobs have none."""
    return name in _load_statements()


def build_plain_sql(name: str) -> str:
    """Build a single query for the named statement, with its transitive dependencies as CTEs."""
    statements = _load_statements()
    dependencies: dict[str, list[str]] = {}
    pending = [name]
    while pending:
        current = pending.pop()
        referenced = re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", statements[current])
        dependencies[current] = [
            source for source in referenced if source in statements
        ]
        pending += [
            source for source in dependencies[current] if source not in dependencies
        ]
    ctes = [
        f"{cte_name} AS (\n{statements[cte_name]})"
        for cte_name in TopologicalSorter(dependencies).static_order()
    ]
    query = "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
    return re.sub(
        r"\$\{(\w+)\}", lambda placeholder: build_plain_sql(placeholder[1]), query
    )
