"""Reference SQL for the reports, as plain SQL over the tables by name.

Each ``sql/<report>.sql`` states what the report of the same name returns,
written for a single-node SQL engine over views named ``game_logs``,
``game_logs_copy``, ``log_stage``, ``pit_snapshots`` and ``snopit_snapshots``.
They are deliberately naive (window over whole keys, range joins) so that
they do not share the Spark jobs' algorithms; the test-suite compares the two.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def load(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
