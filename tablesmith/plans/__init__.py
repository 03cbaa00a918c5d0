"""End-to-end jobs built from the operators.

Some jobs have a reference SQL statement beside their module (``*.sql``) that
states the same result for DuckDB over tables registered as views under their
names; tests compare the Spark job with it.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The text of ``<name>.sql`` in this package."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
