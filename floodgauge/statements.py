"""Reference SQL that defines each job's expected output, for validating results in DuckDB.

Each statement is a `.sql` file next to the job's code. Its `-- uses:` directive lists the
statements it reads as tables, and a `{name}` placeholder expands to the contents of another file.
"""

import re
from functools import cache
from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


@cache
def _load_sql_files() -> dict[str, str]:
    files = Path(__file__).parent.rglob("*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def _resolve_dependencies(name: str) -> list[str]:
    """Return the transitive dependencies of statement `name` in topological order."""
    dependencies = []
    for line in _load_sql_files()[name].splitlines():
        if line.startswith(_USES_DIRECTIVE):
            for dependency in (
                line.removeprefix(_USES_DIRECTIVE).replace(",", " ").split()
            ):
                dependencies += [*_resolve_dependencies(dependency), dependency]
    return list(dict.fromkeys(dependencies))


def _expand_placeholders(name: str) -> str:
    return re.sub(
        r"\{(\w+)\}",
        lambda match: _expand_placeholders(match[1]),
        _load_sql_files()[name],
    )


def has_statement(name: str) -> bool:
    return name in _load_sql_files()


def build_statement(name: str) -> str:
    """Build statement `name` as one query over the four input tables, with dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte} AS (\n{_expand_placeholders(cte)})"
        for cte in [*_resolve_dependencies(name), name]
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
