"""DuckDB reference queries that the tests use to validate job output.

Each query lives in the ``sql`` directory next to its job and reads the input tables by name. A
``-- uses: a, b`` line declares dependencies on other query files.
"""

import re
from pathlib import Path

_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def has_statement(name: str) -> bool:
    """Return whether the named reference query exists. Approximate and model-based results have none."""
    return name in _FILES


def load_statement(name: str) -> str:
    """Load the named reference query, including its dependencies."""
    return prepend_ctes(_FILES[name].read_text(encoding="utf-8"))


def prepend_ctes(sql: str) -> str:
    """Prepend a query's transitive dependencies as common table expressions."""
    ctes: dict[str, str] = {}

    def collect_dependencies(query: str) -> None:
        for name in (
            name for names in _USES_PATTERN.findall(query) for name in names.split(", ")
        ):
            dependency_sql = _FILES[name].read_text(encoding="utf-8")
            collect_dependencies(dependency_sql)
            ctes.setdefault(name, dependency_sql)

    collect_dependencies(sql)
    definitions = ",\n".join(
        f"{name} AS MATERIALIZED (\n{query})" for name, query in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM (\n{sql})" if ctes else sql
