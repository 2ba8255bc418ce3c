"""Reference SQL implementations of the jobs, in the DuckDB dialect.

Each file defines the expected output of the job with the same name, using views named after the
fleet tables. The queries favor simplicity over scalability, and tests compare job output against
them. A ``{{name}}`` placeholder references the result of another file.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}
_PLACEHOLDER_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def load_statement(name: str) -> str:
    """Load the named job's SQL statement with all placeholders expanded."""
    return expand_placeholders(_SQL_FILES[name].read_text(encoding="utf-8"))


def expand_placeholders(sql: str) -> str:
    """Replace each ``{{name}}`` placeholder with that job's statement as a subquery."""
    return _PLACEHOLDER_PATTERN.sub(
        lambda match: f"(\n{load_statement(match[1])})", sql
    )


def has_statement(name: str) -> bool:
    """Return whether the named job has reference SQL. Estimation and modeling jobs do not."""
    return name in _SQL_FILES
