"""Load the reference SQL statements from each package's `sql` folder.

Each statement defines a query's expected result as directly as possible in DuckDB SQL. Tests compare
the Spark results against them; no job runs them.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE = Path(__file__).parent


def load_sql(name: str) -> str:
    """Load `<name>.sql`, recursively replacing each `{{other}}` placeholder with that statement as a subquery."""
    (path,) = _PACKAGE.glob(f"**/sql/{name}.sql")
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: f"(\n{load_sql(match[1])})",
        path.read_text(encoding="utf-8"),
    )
