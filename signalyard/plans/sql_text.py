"""DuckDB SQL that states what some queries return, kept beside the plans as
``<query>.sql`` files and used by the tests to check the Spark results.

Each file runs over the input tables registered as views under their own
names.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name to SQL text, for every ``.sql`` file in this package."""
    out = {}
    for entry in resources.files("signalyard.plans").iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
