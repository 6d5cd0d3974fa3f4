"""Reference SQL (DuckDB dialect) stating what each query returns, written the slow,
obvious way with correlated subqueries so it shares no logic with the Spark plans.
Each file is named after the query whose result it states; tests compare the two.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def load(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()
