"""DuckDB SQL stating what some queries return, over views named after the tables.

Each statement lives in ``sql/<query name>.sql`` beside this module; the
tests run it on the same Parquet tables and compare it with the Spark query.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def oracle_statements() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
