"""Reference SQL definitions of the reports, in DuckDB's dialect.

Each ``.sql`` file next to a job specifies the job's output without regard to scale, so the two
can be checked against each other. A file that starts with ``-- uses: a, b`` may select from the
definitions named ``a`` and ``b`` as well as from the input tables; ``a over c`` evaluates ``a``
with the definition ``c`` substituted for the ``league_matches`` table.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_DEPENDENCY_PREFIX = "-- uses:"


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def list_definition_names() -> set[str]:
    """Return the names of all SQL definitions."""
    return set(_files())


def load_sql_definition(name: str) -> str:
    """Return the definition ``name`` as one statement, with its dependencies inlined as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        cte_name, _, matches_source = cte_name.strip().partition(" over ")
        if matches_source:
            add_cte(matches_source)
            ctes[cte_name] = (
                f"WITH league_matches AS (FROM {matches_source})\nFROM ({load_sql_definition(cte_name)})"
            )
            return
        sql = _files()[cte_name].read_text(encoding="utf-8")
        if sql.startswith(_DEPENDENCY_PREFIX):
            for dependency in (
                sql.splitlines()[0].removeprefix(_DEPENDENCY_PREFIX).split(",")
            ):
                add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    clauses = ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
    return f"WITH {clauses}\nSELECT * FROM {name}"
