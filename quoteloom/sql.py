"""Reference SQL definitions of the jobs' results, in DuckDB's dialect.

Each package keeps them in its ``sql`` folder. They favour clarity over scalability, and the tests
compare the Spark jobs' output against them. A ``{{name}}`` placeholder expands to the contents of
``name.sql``.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_definition(name: str) -> bool:
    return name in _SQL_FILES


def load_definition(name: str) -> str:
    """Return the SQL statement for ``name``, with placeholders expanded recursively."""
    template = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda match: load_definition(match[1]), template)
