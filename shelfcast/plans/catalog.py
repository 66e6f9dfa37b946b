"""Registry of jobs by name, with reference SQL for those that produce exact results."""

import re
from collections.abc import Callable
from importlib.resources import files
from types import ModuleType

from pyspark.sql import DataFrame

from shelfcast.plans import (
    audits,
    baskets,
    builds,
    corrections,
    demand,
    forecasts,
    increments,
    loads,
    lookups,
    maintenance,
    pricing,
    promotions,
    revenue,
    streams,
    training,
)

MODULES = [
    loads,
    builds,
    increments,
    corrections,
    audits,
    revenue,
    promotions,
    demand,
    training,
    forecasts,
    pricing,
    baskets,
    streams,
]

_SQL = files("shelfcast.plans") / "sql"


def _collect_exports(modules: list[ModuleType]) -> dict[str, Callable[..., DataFrame]]:
    return {
        name: getattr(module, name) for module in modules for name in module.__all__
    }


# Jobs process whole tables. Tools require extra arguments, such as a series key or table name.
JOBS = _collect_exports(MODULES)
TOOLS = _collect_exports([lookups, maintenance])


def has_sql(name: str) -> bool:
    """Return whether the job has reference SQL. Jobs based on models or sketches do not."""
    return (_SQL / f"{name}.sql").is_file()


def equivalent_sql(name: str) -> str:
    """Return the job's equivalent DuckDB query, which reads views named after the input tables.

    Each ``${other}`` placeholder is expanded recursively to the query in ``other.sql``.
    """
    template = (_SQL / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{equivalent_sql(match[1])})", template
    )
