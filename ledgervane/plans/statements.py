"""Load the DuckDB reference queries from the `.sql` files next to the jobs.

The queries favour obvious correctness over performance. They reference input tables by name and
other queries as `{{name}}`. The tests compare every job's output with its reference query.
"""

from __future__ import annotations

import functools
import re
from pathlib import Path


@functools.cache
def _files() -> dict[str, Path]:
    return {
        path.stem: path for path in sorted(Path(__file__).parents[1].rglob("*.sql"))
    }


def list_statement_names() -> list[str]:
    return list(_files())


def render_statement(name: str) -> str:
    """Render the statement `name` as a single query, recursively inlining its dependencies as subqueries."""
    template = _files()[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{render_statement(match[1])})", template
    )
