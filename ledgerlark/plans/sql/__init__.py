"""DuckDB statements that state what some jobs return, over views named after the tables.

They are an independent second implementation used by the tests; each file is
named for the job whose result it computes.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def statement(name: str) -> str:
    return (HERE / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in HERE.glob("*.sql"))
