"""Reference SQL for the job results, in DuckDB's dialect.

The statements live in ``sql`` directories next to the code, one file per result. They favor clarity over
speed and serve as an independent specification that the Spark jobs are tested against.

A statement can reference the raw tables by name, as well as any statements listed in its ``-- uses:`` line.
``{{name}}`` inlines another statement, which can then reference the tables defined in the enclosing query.
"""

from __future__ import annotations

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


class StatementCatalog:
    """Catalog of the SQL statements in this package and any ``extra_dirs``."""

    def __init__(self, *extra_dirs: Path) -> None:
        roots = (Path(__file__).parent, *extra_dirs)
        self._files = {
            file.stem: file for root in roots for file in root.rglob("*.sql")
        }

    def __contains__(self, name: str) -> bool:
        return name in self._files

    def sql(self, name: str) -> str:
        """Return the statement as a self-contained query, with its dependencies as CTEs."""
        ctes: dict[str, str] = {}
        self._gather(name, ctes)
        cte_sql = ",\n".join(
            f"{cte_name} AS MATERIALIZED (\n{text})" for cte_name, text in ctes.items()
        )
        return f"WITH {cte_sql}\nSELECT * FROM {name}"

    def _gather(self, name: str, ctes: dict[str, str]) -> None:
        text = self._text(name)
        for dependency in (
            dependency
            for line in _USES_PATTERN.findall(text)
            for dependency in line.split(", ")
        ):
            if dependency not in ctes:
                self._gather(dependency, ctes)
        ctes[name] = text

    def _text(self, name: str) -> str:
        text = self._files[name].read_text(encoding="utf-8")
        return _INCLUDE_PATTERN.sub(lambda match: self._text(match[1]), text)
