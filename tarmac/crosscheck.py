"""Reference SQL queries for validating job results against another engine.

Each package stores its queries in an `sql` folder. They run on the feed tables in DuckDB and favor
readability over performance. A query can reference another query by name.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _read_sql_files() -> dict[str, str]:
    paths = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    return {path.stem: path.read_text(encoding="utf-8").strip() for path in paths}


def names() -> list[str]:
    return list(_read_sql_files())


def statement(name: str) -> str:
    """Build the SQL for query `name`, including its transitive dependencies as CTEs."""
    sql_by_name = _read_sql_files()
    cte_names: list[str] = []

    def resolve_dependencies(query_name: str) -> None:
        for table in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql_by_name[query_name]):
            if table in sql_by_name and table not in cte_names:
                resolve_dependencies(table)
        cte_names.append(query_name)

    resolve_dependencies(name)
    ctes = ",\n".join(f"{table} AS (\n{sql_by_name[table]}\n)" for table in cte_names)
    return f"WITH {ctes}\nSELECT * FROM {name}"
