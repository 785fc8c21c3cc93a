"""DuckDB reference queries that compute job outputs from the input tables at default settings.

The queries use brute force for clarity and are independent of the Spark code; the tests compare
the two. A query declares the queries it depends on after ``uses:`` on its first line.
A ``replacing: a by b`` directive makes all of those dependencies read ``b`` instead of ``a``.
"""

import re
from pathlib import Path

SQL_DIR = Path(__file__).parent
USES_PATTERN = re.compile(r"\A-- uses: (.*)")
REPLACING_PATTERN = re.compile(r"^-- replacing: (\w+) by (\w+)", re.MULTILINE)


def build_statement(name: str, sql_dir: Path = SQL_DIR) -> str:
    """Build a self-contained query from ``<sql_dir>/<name>.sql``, with its dependencies as CTEs."""
    queries: dict[str, str] = {}
    replacements = dict(
        REPLACING_PATTERN.findall((sql_dir / f"{name}.sql").read_text())
    )

    def add_cte(cte_name: str, directory: Path) -> None:
        sql = (directory / f"{cte_name}.sql").read_text()
        if replacement := replacements.get(cte_name):
            sql = f"-- uses: {replacement}\nSELECT * FROM {replacement}\n"
        for dependencies in USES_PATTERN.findall(sql):
            for dependency in dependencies.split(", "):
                if dependency not in queries:
                    add_cte(dependency, SQL_DIR)
        queries[cte_name] = sql

    add_cte(name, sql_dir)
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in queries.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
