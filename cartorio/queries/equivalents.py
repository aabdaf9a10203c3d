"""DuckDB SQL equivalents of the queries, written independently of the Spark code so that tests can compare the two.

``sql/<query>.sql`` is a complete query, and ``sql/parts`` holds shared CTEs. To reference another file as a table,
declare it as a dependency on the first line, e.g. ``-- uses: parsed_records``.
"""

import re
from pathlib import Path

_SQL_FOLDER = Path(__file__).parent / "sql"


def queries_with_sql() -> list[str]:
    """Return the names of the queries that have a SQL equivalent."""
    return sorted(path.stem for path in _SQL_FOLDER.glob("*.sql"))


def equivalent_sql(query_name: str) -> str:
    """Build one SQL statement with its dependencies as CTEs. Each input table must exist as a view of the same name."""
    ctes: dict[str, str] = {}

    def add_cte(name: str) -> None:
        if name not in ctes:
            sql = next(_SQL_FOLDER.rglob(f"{name}.sql")).read_text(encoding="utf-8")
            for dependency in re.findall(
                r"\w+", "".join(re.findall(r"\A-- uses: (.*)", sql))
            ):
                add_cte(dependency)
            ctes[name] = sql

    add_cte(query_name)
    return (
        "WITH "
        + ",\n".join(f"{name} AS (\n{sql})" for name, sql in ctes.items())
        + f"\nSELECT * FROM {query_name}"
    )
