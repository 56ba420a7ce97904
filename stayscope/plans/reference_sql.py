"""Reference SQL (DuckDB dialect) stating what each listing report returns.

Each ``<name>.sql`` file beside this module is one query over views named
after the landed tables. Queries may use the shared definitions of
``listing_layers.sql`` (staged listings, listing-months, revenue, lookups and
the fact) by name. Tests run these through DuckDB and compare the Spark jobs
with them.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def available() -> list[str]:
    return sorted(p.stem for p in HERE.glob("*.sql") if p.stem != "listing_layers")


def reference_sql(name: str) -> str:
    body = (HERE / f"{name}.sql").read_text()
    layers = (HERE / "listing_layers.sql").read_text()
    return f"WITH {layers}\nSELECT * FROM (\n{body}\n)"
