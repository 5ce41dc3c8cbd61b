"""Reference implementations of the queries in plain DuckDB SQL, used by tests to verify results.

The statements favour clarity and correctness over performance. A file declares its dependencies on
other files in a ``-- uses:`` line and then references them as tables.

DuckDB uses floating-point division, so quotients are cast to a high-precision decimal before
rounding. This removes floating-point error so that exact ties round correctly.
"""

import re
from importlib.resources import files

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def names() -> list[str]:
    entries = (entry.name for entry in files(__name__).iterdir())
    return sorted(
        entry.removesuffix(".sql") for entry in entries if entry.endswith(".sql")
    )


def text(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def resolve_dependencies(query: str) -> list[str]:
    """Return the direct and transitive dependencies of ``query`` in topological order."""
    direct_deps = [
        name for line in _USES_PATTERN.findall(query) for name in line.split(", ")
    ]
    ordered_deps = (
        dep for name in direct_deps for dep in (*resolve_dependencies(text(name)), name)
    )
    return list(dict.fromkeys(ordered_deps))


def inline_dependencies(query: str) -> str:
    """Inline the dependencies of ``query`` as CTEs, so it needs only the input tables."""
    ctes = ",\n".join(
        f"{name} AS (\n{text(name)})" for name in resolve_dependencies(query)
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query})" if ctes else query


def load_statement(name: str) -> str:
    return inline_dependencies(text(name))
