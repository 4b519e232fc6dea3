"""Reference implementations of the queries in DuckDB SQL, over views named after the feeds.

Each file in ``sql`` contains one ``SELECT`` and may reference other files by name.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from importlib.resources import files

_TABLE_NAME_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


@cache
def _load_definitions() -> dict[str, str]:
    sql_dir = files("fleetsift.queries") / "sql"
    return {
        file.name.removesuffix(".sql"): file.read_text("utf-8")
        for file in sql_dir.iterdir()
    }


def list_definition_names() -> list[str]:
    return sorted(_load_definitions())


def build_standalone_sql(select_sql: str) -> str:
    """Return ``select_sql`` as a standalone statement, with its dependencies prepended as CTEs."""
    definitions = _load_definitions() | {"result": select_sql}
    dependencies: dict[str, list[str]] = {}
    pending = ["result"]
    while pending:
        name = pending.pop()
        dependencies[name] = sorted(
            set(_TABLE_NAME_PATTERN.findall(definitions[name])) & definitions.keys()
        )
        pending += [dep for dep in dependencies[name] if dep not in dependencies]
    ordered_names = TopologicalSorter(dependencies).static_order()
    ctes = (f"{name} AS (\n{definitions[name]})" for name in ordered_names)
    return "WITH " + ",\n".join(ctes) + "\nSELECT * FROM result"


def get_query_sql(query_name: str) -> str:
    return build_standalone_sql(f"SELECT * FROM {query_name}")
