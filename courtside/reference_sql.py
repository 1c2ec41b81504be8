"""Reference SQL texts kept beside the plans they describe.

Each ``<query>.sql`` file states in plain DuckDB SQL what a job returns, over
the league tables registered as views under their own names.  The tests run
them next to the Spark jobs and compare the results.
"""

from __future__ import annotations

from importlib import resources

_PACKAGES = ("courtside.plans", "courtside.operators")


def available() -> dict[str, str]:
    """Every reference SQL text by query name."""
    found: dict[str, str] = {}
    for package in _PACKAGES:
        for entry in resources.files(package).iterdir():
            if entry.name.endswith(".sql"):
                found[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return found


def load(name: str) -> str:
    return available()[name]
