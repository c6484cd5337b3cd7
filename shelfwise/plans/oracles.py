"""Reference SQL for the registered queries, as DuckDB statements.

Each ``sql/{query}.sql`` states, in the plain join-everything shape, what a
query returns; the tests run it with DuckDB over the raw tables (one view per
table, under the table's name) and compare the rows with the Spark result.
A statement may embed another query's SQL as a common table expression with
``{name}``.
"""

from __future__ import annotations

from importlib import resources


def _raw() -> dict[str, str]:
    folder = resources.files("shelfwise.plans").joinpath("sql")
    return {
        item.name[: -len(".sql")]: item.read_text(encoding="utf-8")
        for item in folder.iterdir()
        if item.name.endswith(".sql")
    }


def oracle_queries() -> dict[str, str]:
    """``{query name: DuckDB SQL}`` with embedded statements expanded."""
    raw = _raw()

    def expand(text: str, depth: int = 0) -> str:
        for name, body in raw.items():
            token = "{" + name + "}"
            if token in text:
                text = text.replace(token, "(" + expand(body, depth + 1) + ")")
        return text

    return {name: expand(body) for name, body in raw.items()}
