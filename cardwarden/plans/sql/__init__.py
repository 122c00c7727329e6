"""SQL restating the jobs whose result has a closed form over the input tables.

Each ``<job>.sql`` restates what the job of that name in ``cardwarden.plans.jobs`` returns
with its default parameters (the last run day), written for DuckDB over the six input
tables registered as views under their own names. The tests compare each job with its
statement; the jobs themselves never run this SQL.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def statement(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text(encoding="utf-8")


def statements() -> dict[str, str]:
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(_HERE.glob("*.sql"))}
