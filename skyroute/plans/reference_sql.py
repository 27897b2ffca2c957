"""Reference SQL for DuckDB that states what several jobs return.

Each ``sql/<name>.sql`` file is one query over the raw tables registered as
views under their own names. ``sql/cleaned_tables.sql`` holds the cleaning,
joining and distance rules as common table expressions that the query files
build on; ``reference_sql`` prepends it to each query.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")
_PRELUDE = "cleaned_tables"


def _read(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def reference_sql() -> dict[str, str]:
    """Query name to complete DuckDB SQL text."""
    prelude = _read(_PRELUDE).rstrip().rstrip(",")
    out = {}
    for path in sorted(_SQL_DIR.glob("*.sql")):
        name = path.stem
        if name == _PRELUDE:
            continue
        body = path.read_text(encoding="utf-8").strip().rstrip(";")
        if body.upper().startswith("WITH "):
            out[name] = f"{prelude},\n{body[5:]}"
        else:
            out[name] = f"{prelude}\n{body}"
    return out
