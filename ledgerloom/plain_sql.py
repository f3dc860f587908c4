"""Reference DuckDB SQL for the queries, stored in each package's ``sql`` folder.

The statements favor clarity over speed and share no logic with the Spark jobs, so tests can
compare the two. For random, approximate or ML-based results, a statement covers only the exact part.
A ``${name}`` placeholder expands to the statement with that name.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_sql_statement(name: str) -> bool:
    return name in _SQL_FILES


def render_sql_statement(name: str) -> str:
    template = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{render_sql_statement(match[1])})", template
    )
