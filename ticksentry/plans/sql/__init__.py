"""Reference implementations of the named queries in plain DuckDB SQL, not optimized for scale.

Each file contains one ``SELECT`` over the input tables. A ``-- uses: a, b`` directive makes ``a.sql`` and
``b.sql`` available to it as CTEs named ``a`` and ``b``.
"""

import re
from importlib import resources

_FILES = resources.files(__name__)


def has_sql_statement(name: str) -> bool:
    """Return whether a SQL file exists for the query ``name``."""
    return (_FILES / f"{name}.sql").is_file()


def load_sql_statement(name: str) -> str:
    """Load the SQL statement for the query ``name``, including its dependencies."""
    return prepend_dependencies((_FILES / f"{name}.sql").read_text(encoding="utf-8"))


def prepend_dependencies(query: str) -> str:
    """Prepend the direct and transitive ``uses`` dependencies of ``query`` as CTEs."""
    ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for directive in re.findall(r"^-- uses: (.+)$", sql, flags=re.MULTILINE):
            for name in directive.split(", "):
                if name not in ctes:
                    body = (_FILES / f"{name}.sql").read_text(encoding="utf-8")
                    collect_dependencies(body)
                    ctes[name] = body

    collect_dependencies(query)
    if not ctes:
        return query
    cte_sql = ",\n".join(f"{name} AS (\n{body})" for name, body in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM (\n{query})"
