"""DuckDB statements stating what the queries return, for testing the Spark plans.

Each ``sql/<name>.sql`` file is one statement over the tables registered as
views (``trip_records``, ``payment_codes``, ``rate_codes``). Statements may use
the shared relations ``enriched_trips``, ``checked_trips``, ``valid_trips``
and ``daily_trips``, and other statements by name (for example
``hourly_demand``); ``statement(name)`` prefixes the definitions they need as
common table expressions, so every statement is self-contained.
"""

from importlib import resources

import re

# Shared relations and the relations each one reads, in dependency order.
_SHARED = {
    "enriched_trips": (),
    "checked_trips": ("enriched_trips",),
    "valid_trips": ("checked_trips",),
    "rejected_trips": ("checked_trips",),
    "daily_trips": ("valid_trips",),
    "hourly_demand": ("valid_trips",),
    "driver_performance": ("valid_trips",),
    "busiest_pickup_zones": ("valid_trips",),
    "duration_distribution_exact": ("valid_trips",),
    "demand_forecast_features": ("valid_trips",),
}


def _text(name: str) -> str:
    return resources.files("ridestack.operators").joinpath("sql", f"{name}.sql").read_text()


def _body(name: str) -> str:
    lines = [ln for ln in _text(name).splitlines() if not ln.lstrip().startswith("--")]
    return "\n".join(lines).strip().rstrip(";")


def available() -> list[str]:
    """Names of all statements."""
    folder = resources.files("ridestack.operators").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def _referenced(body: str) -> set[str]:
    return {n for n in _SHARED if re.search(rf"\b{n}\b", body)}


def statement(name: str) -> str:
    """The self-contained DuckDB statement for ``name``."""
    body = _body(name)
    needed: set[str] = set()
    todo = list(_referenced(body) - {name})
    while todo:
        n = todo.pop()
        if n not in needed:
            needed.add(n)
            todo.extend(_SHARED[n])
    ordered = [n for n in _SHARED if n in needed]
    if not ordered:
        return body
    ctes = ",\n".join(f"{n} AS (\n{_body(n)}\n)" for n in ordered)
    if body[:4].upper() == "WITH":
        return f"WITH {ctes},\n{body[4:].lstrip()}"
    return f"WITH {ctes}\n{body}"
