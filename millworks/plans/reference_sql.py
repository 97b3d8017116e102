"""DuckDB reference SQL for reports whose result can be stated exactly.

Each ``<query>.sql`` file beside the plan modules computes the same table as the Spark report over
views named after the raw extracts. Tests compare both.
"""
from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files("millworks.plans.sql").iterdir() if p.name.endswith(".sql"))


def sql(name: str) -> str:
    return resources.files("millworks.plans.sql").joinpath(f"{name}.sql").read_text()


def all_sql() -> dict[str, str]:
    return {n: sql(n) for n in names()}
