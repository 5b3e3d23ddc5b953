"""Plain-SQL statements of what the jobs compute, used to test them.

Each ``sql/<name>.sql`` file is one SELECT over the six source tables (as
tables or views under their own names) or over other statements, listed on a
first line ``-- uses: a, b``. :func:`reference_sql` inlines those as a
``WITH`` chain, giving one self-contained query that an independent SQL
engine (DuckDB in the tests) can run over the same Parquet files.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
_USES = re.compile(r"^--\s*uses:\s*(.*)$", re.MULTILINE)


def _text(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def _uses(name: str) -> list[str]:
    m = _USES.search(_text(name))
    return [u.strip() for u in m.group(1).split(",") if u.strip()] if m else []


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def reference_sql(name: str) -> str:
    """The self-contained SQL of ``name`` with its building blocks inlined."""
    order: list[str] = []

    def visit(n: str) -> None:
        for dep in _uses(n):
            visit(dep)
        if n not in order:
            order.append(n)

    visit(name)
    blocks = [f"{n} AS (\n{_text(n).strip()}\n)" for n in order[:-1]]
    body = _text(name).strip()
    if not blocks:
        return body
    # A statement with its own WITH clause continues the inlined chain.
    code = "\n".join(line for line in body.splitlines() if not line.lstrip().startswith("--"))
    if code.lstrip().upper().startswith("WITH "):
        return "WITH " + ",\n".join(blocks) + ",\n" + code.lstrip()[5:]
    return "WITH " + ",\n".join(blocks) + "\n" + body
