"""Reference DuckDB SQL for job results, used as documentation and for independent validation.

The statements are stored in the `sql` directories next to the jobs and reference the input tables by name.
A `${name}` placeholder expands to the statement in `name.sql`.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_sql_definition(name: str) -> bool:
    """Return whether the job has reference SQL. Estimates, samples and trained models have no single correct result."""
    return name in _SQL_FILES


def load_sql_definition(name: str) -> str:
    """Load the SQL for a job or shared subquery, expanding placeholders recursively."""
    statement = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{load_sql_definition(match[1])})", statement
    )
