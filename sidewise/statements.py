"""Reference SQL for the built-in queries, used to test their results against DuckDB.

Each package keeps its statements in its ``sql`` folder. They read from views named after the files in a data folder
and return timezone-naive UTC timestamps. A ``{{name}}`` placeholder expands to the statement with that name.
"""

from __future__ import annotations

import re
from pathlib import Path


def list_statement_files() -> dict[str, Path]:
    """Return the path of each SQL file, keyed by statement name."""
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def load_statement(name: str) -> str:
    """Load a SQL statement by name, recursively inlining referenced statements as subqueries."""
    sql = list_statement_files()[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_statement(match[1])})", sql
    )
