"""Expected SQL for the jobs of this package, one ``sql/<query>.sql`` file per job.

Each file states what its job returns in plain SQL over the input tables
registered as views under their own names; tests run it on DuckDB and
compare the job's result with it.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def names() -> list:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def expected_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()
