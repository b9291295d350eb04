"""Reference implementations of the plans in DuckDB SQL, used by the tests to verify results.

These statements favour readability over performance and never run on Spark. A first line of
``-- uses: a, b`` makes the files ``a.sql`` and ``b.sql`` available as CTEs with those names.
"""

from importlib.resources import files

_USES_PREFIX = "-- uses:"


def has_statement(name: str) -> bool:
    """Return whether ``<name>.sql`` exists."""
    return (files(__name__) / f"{name}.sql").is_file()


def load_statement(name: str) -> str:
    """Load ``<name>.sql`` as a self-contained statement."""
    return inline_dependencies(_read_sql(name))


def inline_dependencies(sql: str) -> str:
    """Prepend the statement's direct and transitive dependencies as common table expressions."""
    dependencies = _collect_dependencies(sql, {})
    ctes = ",\n".join(f"{name} AS (\n{body})" for name, body in dependencies.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if dependencies else sql


def _collect_dependencies(sql: str, dependencies: dict[str, str]) -> dict[str, str]:
    header = sql.partition("\n")[0]
    names = (
        header.removeprefix(_USES_PREFIX).replace(",", " ").split()
        if header.startswith(_USES_PREFIX)
        else []
    )
    for name in names:
        if name not in dependencies:
            _collect_dependencies(_read_sql(name), dependencies)[name] = _read_sql(name)
    return dependencies


def _read_sql(name: str) -> str:
    return (files(__name__) / f"{name}.sql").read_text(encoding="utf-8")
