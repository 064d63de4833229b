"""Reference SQL queries, in DuckDB's dialect, that define each job's expected output.

Each package keeps its queries in a ``sql`` directory. They favor clarity over scalability, and the
tests compare job output against them. A ``-- uses: a, b`` line declares a query's dependencies.
"""

import re
from pathlib import Path

_PACKAGE = Path(__file__).parent
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def definition(name: str) -> str:
    """Load the named SQL definition as a self-contained query over the input tables."""
    (path,) = _PACKAGE.glob(f"*/sql/{name}.sql")
    return with_dependency_ctes(path.read_text(encoding="utf-8"))


def with_dependency_ctes(query: str) -> str:
    """Prepend a query's dependencies as common table expressions."""
    dependencies = [
        name for line in _USES_PATTERN.findall(query) for name in line.split(", ")
    ]
    if not dependencies:
        return query
    ctes = ",\n".join(f"{name} AS (\n{definition(name)})" for name in dependencies)
    return f"WITH {ctes}\nSELECT * FROM (\n{query})\n"
