"""DuckDB reference queries that the tests compare job output against.

The queries live in the `sql` folders next to the jobs and read the input tables by name. A query
can include another as a subquery with a `{{name}}` placeholder.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE = Path(__file__).parent


def reference_sql(*extra_folders: Path) -> dict[str, str]:
    """Return all reference queries by name, with placeholders expanded."""
    folders = [
        _PACKAGE / "plans" / "sql",
        _PACKAGE / "streaming" / "sql",
        *extra_folders,
    ]
    templates = {
        file.stem: file.read_text()
        for folder in folders
        for file in folder.glob("*.sql")
    }

    def render(name: str) -> str:
        return re.sub(
            r"\{\{(\w+)\}\}", lambda match: f"(\n{render(match[1])})", templates[name]
        )

    return {name: render(name) for name in sorted(templates)}
