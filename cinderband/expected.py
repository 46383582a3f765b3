"""Brute-force DuckDB reference queries that compute a job's expected output without its code.

Each query is stored in a ``sql`` folder next to its job and reads the raw inputs as views. A
``{{name}}`` placeholder expands to the query of that name, in parentheses.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def expected_sql(name: str) -> str:
    """Return a job's reference query with all placeholders expanded."""
    template = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{expected_sql(match[1])})", template
    )
