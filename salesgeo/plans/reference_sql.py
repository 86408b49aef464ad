"""Reference SQL for the batch reports, written for DuckDB over the same tables.

Each query has its own ``sql/<name>.sql`` file.  Its first line may name the
shared definitions it reads (``-- with: a, b``), in dependency order; they are
prepended as common table expressions.  The definitions resolve addresses with
an as-of join (greatest start at or below the key, then an end check), an
independent formulation of the bucketed range join the Spark plans use, so
the two can check each other.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def _read(name: str) -> tuple[list[str], str]:
    text = (SQL_DIR / f"{name}.sql").read_text()
    first, _, rest = text.partition("\n")
    if first.startswith("-- with:"):
        deps = [d.strip() for d in first[len("-- with:"):].split(",") if d.strip()]
        return deps, rest
    return [], text


def compose(deps: list[str], body: str) -> str:
    """``body`` preceded by the shared definitions ``deps`` as common table expressions."""
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_read(d)[1].rstrip()}\n)" for d in deps)
    return f"WITH {ctes}\n{body}"


def reference_sql(name: str) -> str:
    """The complete SQL text of query ``name``."""
    deps, body = _read(name)
    return compose(deps, body)


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
