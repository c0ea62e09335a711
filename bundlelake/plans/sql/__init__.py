"""Reference SQL (DuckDB dialect) stating what some queries return.

Each ``<query>.sql`` file computes the same rows as the Spark query of that
name, written independently over the raw input tables registered as views.
The test suite runs both and compares the results.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir()
                  if p.name.endswith(".sql"))


def text(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
