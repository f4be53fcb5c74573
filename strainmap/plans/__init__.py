"""Runnable jobs: each takes a session and the folder holding the input tables.

Queries whose result can be stated in plain SQL ship that statement as a
``<query>.sql`` file beside their code.  The statements read the input tables
by name and serve as an independent check of the Spark plans.
"""

from __future__ import annotations

from importlib import resources


def query_sql(name: str) -> str:
    """The plain-SQL statement of what query ``name`` returns."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def query_sql_names() -> list[str]:
    """Names of queries that have a plain-SQL statement."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))
