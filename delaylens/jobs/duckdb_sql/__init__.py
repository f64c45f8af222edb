"""Reference implementations of the jobs in DuckDB SQL, used by the tests to verify job results.

Each file contains one query over the input tables and may reference another file's result as a table
named after that file.
"""

import re
from importlib import resources


def load_standalone_sql(name: str) -> str:
    """Return the query in ``name.sql`` as a standalone statement that includes its dependencies."""
    return prepend_dependencies(f"SELECT * FROM {name}")


def prepend_dependencies(query: str) -> str:
    """Prepend a CTE for each SQL file in this package that ``query`` transitively depends on."""
    files = (
        file
        for file in resources.files(__name__).iterdir()
        if file.name.endswith(".sql")
    )
    sql_by_name = {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in files
    }
    ctes: dict[str, str] = {}

    def resolve_dependencies(sql: str) -> None:
        for name in re.findall(r"(?:FROM|JOIN) (\w+)", sql):
            if name in sql_by_name and name not in ctes:
                resolve_dependencies(sql_by_name[name])
                ctes[name] = f"{name} AS MATERIALIZED (\n{sql_by_name[name]})"

    resolve_dependencies(query)
    return (
        "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM ({query})"
        if ctes
        else query
    )
