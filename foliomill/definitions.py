"""Reference SQL definitions of the job outputs, in DuckDB's dialect.

Each ``<name>.sql`` next to a job's code defines its output as simply as possible, without regard
for scalability. The tests compare the Spark output against these queries, which are also the
quickest way to look up a formula. A file lists its dependencies in a ``-- uses:`` comment.
"""

from functools import cache
from pathlib import Path

DEPENDENCY_PREFIX = "-- uses:"


def build_sql_definition(name: str) -> str:
    """Build a single SQL statement that computes ``name`` from the input tables."""
    ctes: dict[str, str] = {}
    _collect_dependencies(name, ctes)
    cte_sql = ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM {name}"


def _collect_dependencies(name: str, ctes: dict[str, str]) -> None:
    if name in ctes:
        return
    sql = _find_sql_files()[name].read_text(encoding="utf-8")
    for line in sql.splitlines():
        if line.startswith(DEPENDENCY_PREFIX):
            for dependency in line.removeprefix(DEPENDENCY_PREFIX).split(","):
                _collect_dependencies(dependency.strip(), ctes)
    ctes[name] = sql


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}
