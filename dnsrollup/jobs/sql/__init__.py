"""Reference queries that define each job's expected output in DuckDB SQL over the input tables.

The queries are written for clarity rather than scale, and the tests compare job output to them.
A file's ``-- uses:`` line lists its dependencies, which it reads like tables; ``a as b``
substitutes file ``a`` for ``b`` in all subsequent references.
"""

from __future__ import annotations

import re
from importlib.resources import files

_USES = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def statement_names() -> list[str]:
    file_names = (file.name for file in files(__name__).iterdir())
    return sorted(
        name.removesuffix(".sql") for name in file_names if name.endswith(".sql")
    )


def statement(name: str) -> str:
    """Build a self-contained query with all its dependencies as common table expressions."""
    ctes: dict[str, str] = {}

    def add_cte(reference: str) -> None:
        file_stem, _, alias = reference.partition(" as ")
        sql = (files(__name__) / f"{file_stem}.sql").read_text(encoding="utf-8")
        for dependencies in _USES.findall(sql):
            for dependency in dependencies.split(", "):
                add_cte(dependency)
        ctes.setdefault(alias or file_stem, sql)

    add_cte(name)
    cte_sql = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM {name}"
