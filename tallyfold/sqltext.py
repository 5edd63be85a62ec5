"""Load the reference DuckDB queries that define the expected report results."""

from __future__ import annotations

from importlib import resources


def load_reference_sql(package: str, name: str) -> str:
    """Return the contents of ``tallyfold/<package>/sql/<name>.sql``."""
    return (resources.files(f"tallyfold.{package}") / "sql" / f"{name}.sql").read_text(
        "utf-8"
    )
