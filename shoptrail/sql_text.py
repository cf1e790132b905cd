"""Loader for each job's reference SQL query.

Most jobs have a ``.sql`` file next to their module that computes the same result in DuckDB's
dialect, written for clarity rather than scale. The tests compare the two.
"""

import re
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def load_sql(name: str) -> str:
    """Return the text of ``name.sql``, with each ``{{other}}`` replaced by that file's text."""
    (path,) = Path(__file__).parent.rglob(f"{name}.sql")
    text = path.read_text(encoding="utf-8").strip()
    return _INCLUDE_PATTERN.sub(lambda match: load_sql(match.group(1)), text)
