"""SQL (DuckDB dialect) stating what each experiment job and the ingest profile return.

Each ``<name>.sql`` file is one query over the raw tables.  Tests run them in
DuckDB and compare the results with those of the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """DuckDB SQL for query ``name``."""
    return (HERE / f"{name}.sql").read_text()


def reference_names() -> list[str]:
    return sorted(p.stem for p in HERE.glob("*.sql"))
