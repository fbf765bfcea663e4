"""Reference implementations of the plans in plain DuckDB SQL over the input tables.

No job runs these queries. They are an executable specification that the tests compare plan output against. Each file
is named after its plan, and may reference the common table expressions (CTEs) in ``views`` by file name.
"""

import re
from graphlib import TopologicalSorter
from importlib.resources import files
from importlib.resources.abc import Traversable


def _load_sql_files(folder: Traversable) -> dict[str, str]:
    sql_files = sorted(
        (file for file in folder.iterdir() if file.name.endswith(".sql")),
        key=lambda file: file.name,
    )
    return {
        file.name.removesuffix(".sql"): file.read_text("utf-8") for file in sql_files
    }


def prepend_views(query: str) -> str:
    """Prefix ``query`` with the views it depends on, as CTEs in dependency order."""
    views = _load_sql_files(files(__name__) / "views")

    def find_dependencies(sql: str) -> list[str]:
        direct_deps = set(re.findall(r"\b(?:FROM|JOIN) (\w+)", sql)) & views.keys()
        return sorted(
            direct_deps.union(*(find_dependencies(views[name]) for name in direct_deps))
        )

    ordered_views = TopologicalSorter(
        {name: find_dependencies(views[name]) for name in find_dependencies(query)}
    ).static_order()
    ctes = ",\n".join(f"{name} AS (\n{views[name]})" for name in ordered_views)
    return f"WITH {ctes}\nSELECT * FROM (\n{query})" if ctes else query


def load_statements() -> dict[str, str]:
    """Return a self-contained SQL statement for each plan that has one, keyed by plan name."""
    return {
        name: prepend_views(sql)
        for name, sql in _load_sql_files(files(__name__)).items()
    }
