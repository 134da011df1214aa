"""Reference DuckDB SQL queries that define the jobs' expected output. Tests validate the jobs against them."""

import re
from importlib import resources

_SQL_DIR = resources.files("tabmill.plans") / "sql"


def load_sql_definition(job_name: str) -> str:
    """Load a job's reference query, expanding each ``{{name}}`` include into a subquery.

    The query reads from views named after the input tables.
    """
    query = (_SQL_DIR / f"{job_name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"({load_sql_definition(match[1])})", query
    )


def load_sql_definitions() -> dict[str, str]:
    """Load all reference queries, keyed by job name. Files prefixed with ``_`` are shared fragments, not jobs."""
    names = sorted(
        file.name.removesuffix(".sql")
        for file in _SQL_DIR.iterdir()
        if file.name.endswith(".sql")
    )
    return {
        name: load_sql_definition(name) for name in names if not name.startswith("_")
    }
