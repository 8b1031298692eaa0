"""Load the DuckDB reference SQL that defines each query's expected result independently of Spark."""

import inspect
from collections.abc import Callable
from pathlib import Path

_SHARED_SQL_DIR = Path(__file__).parent / "shared"
_USES_DIRECTIVE = "-- uses:"


def load_sql_statement(query: Callable) -> str | None:
    """Load ``<query name>.sql`` from the query's directory with its shared CTEs, or return None if it doesn't exist."""
    path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return (
        prepend_shared_ctes(path.read_text(encoding="utf-8")) if path.exists() else None
    )


def prepend_shared_ctes(sql: str) -> str:
    """Prepend the shared CTEs listed in a first-line ``-- uses: a, b`` directive, including their dependencies."""
    ctes: dict[str, str] = {}

    def collect_ctes(statement: str) -> None:
        header = statement.partition("\n")[0]
        for name in (
            header.removeprefix(_USES_DIRECTIVE).replace(",", " ").split()
            if header.startswith(_USES_DIRECTIVE)
            else ()
        ):
            if name not in ctes:
                definition = (_SHARED_SQL_DIR / f"{name}.sql").read_text(
                    encoding="utf-8"
                )
                collect_ctes(definition)
                ctes[name] = definition

    collect_ctes(sql)
    if not ctes:
        return sql
    definitions = ",\n".join(
        f"{name} AS (\n{definition})" for name, definition in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM (\n{sql}\n)"
