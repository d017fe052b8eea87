"""Reference SQL for the jobs, as DuckDB runs it over the source tables by name.

Each file states what one job returns; tests run it next to the job and compare
the rows. Tables are referred to by their source names (``flight``, ``airport``...).
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """The reference SQL text stored as ``<name>.sql`` beside this module."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
