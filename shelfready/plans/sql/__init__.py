"""Reference implementations of the jobs in DuckDB SQL, which the tests compare each job against.

Each file defines the relation it is named after and may select from the input tables or from other
files' relations. A relation referenced as ``${name}`` is inlined as a subquery, so it uses any
input tables that the referencing file redefines. The SQL favors readability over performance.
"""

import re
from pathlib import Path

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")
_PLACEHOLDER_PATTERN = re.compile(r"\$\{(\w+)}")


def build_statements(*extra_folders: Path) -> dict[str, str]:
    """Build a self-contained query for each relation defined here or in ``extra_folders``."""
    sql_by_name = {
        file.stem: file.read_text(encoding="utf-8")
        for folder in (Path(__file__).parent, *extra_folders)
        for file in folder.glob("*.sql")
    }

    def resolve_dependencies(name: str) -> list[str]:
        refs = [
            ref
            for ref in _TABLE_REFERENCE_PATTERN.findall(sql_by_name[name])
            if ref in sql_by_name
        ]
        return list(
            dict.fromkeys(
                [*(dep for ref in refs for dep in resolve_dependencies(ref)), name]
            )
        )

    def build_statement(name: str) -> str:
        ctes = ",\n".join(
            f"{dep} AS (\n{sql_by_name[dep]})" for dep in resolve_dependencies(name)
        )
        ctes = _PLACEHOLDER_PATTERN.sub(
            lambda match: f"({build_statement(match[1])})", ctes
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    return {name: build_statement(name) for name in sorted(sql_by_name)}
