"""Reference SQL definitions of the job outputs, in the DuckDB dialect.

Each ``.sql`` file sits next to its Spark implementation and specifies the expected result without
regard to scalability. A definition may reference raw tables and other definitions by name. Tests
run the definitions on small datasets and compare the results with the Spark jobs.
"""

from __future__ import annotations

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path


@cache
def _load_definitions(*folders: Path) -> dict[str, str]:
    files = [file for folder in folders for file in folder.rglob("*.sql")]
    return {file.stem: file.read_text(encoding="utf-8").strip() for file in files}


def list_definition_names() -> set[str]:
    """Return the names of the built-in definitions, covering jobs and their shared steps."""
    return set(_load_definitions(Path(__file__).parent))


def definition(name: str, *extra_folders: Path) -> str:
    """Build a self-contained query over the raw tables for ``name``, with dependencies as CTEs.

    Definitions in ``extra_folders`` may reference the built-in ones.
    """
    sql_by_name = _load_definitions(Path(__file__).parent, *extra_folders)
    deps: dict[str, list[str]] = {}
    pending = [name]
    while pending:
        current = pending.pop()
        table_refs = re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql_by_name[current])
        deps[current] = sorted(set(table_refs) & set(sql_by_name))
        pending += [dep for dep in deps[current] if dep not in deps]
    ctes = [
        f"{cte} AS (\n{sql_by_name[cte]}\n)"
        for cte in TopologicalSorter(deps).static_order()
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
