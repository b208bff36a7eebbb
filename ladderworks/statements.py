"""Reference implementations of the jobs in plain DuckDB SQL.

Each ``.sql`` file is located next to the corresponding job, and reads the feeds and tables as views of the same
name. A ``{{name}}`` placeholder expands to the contents of ``name.sql`` as a subquery.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_statement(name: str) -> bool:
    return name in _SQL_FILES


def load_statement(name: str) -> str:
    """Load ``<name>.sql`` and recursively expand its placeholders."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_statement(match[1])})", sql
    )
