"""Reference SQL of the ready-made queries, for checking them with another engine.

Each ``sql/<name>.sql`` is the final SELECT of one query of
:mod:`pathcredit.plans.catalog`; it runs after the shared common table
expressions of ``sql/study_ctes.sql`` (the study stages with default
settings), over views named after the input tables.  A file may start with
its own ``WITH`` list that redefines input tables (for example the logs of
one business line) followed by a ``-- study --`` line; the study stages then
read those definitions.  The SQL is written for DuckDB.
"""

from __future__ import annotations

from pathlib import Path

_DIR = Path(__file__).with_name("sql")
_PRELUDE = "study_ctes"
_SPLIT = "-- study --"


def reference_sql(name: str) -> str | None:
    """The complete statement for query ``name``, or ``None`` when it has none."""
    path = _DIR / f"{name}.sql"
    if name == _PRELUDE or not path.exists():
        return None
    prelude = (_DIR / f"{_PRELUDE}.sql").read_text()
    body = path.read_text()
    if _SPLIT in body:
        inputs, final = body.split(_SPLIT, 1)
        return inputs.rstrip() + ",\n" + prelude.replace("WITH hier AS", "hier AS", 1) + "\n" + final.lstrip()
    return prelude + "\n" + body


def reference_names() -> list[str]:
    return sorted(p.stem for p in _DIR.glob("*.sql") if p.stem != _PRELUDE)
