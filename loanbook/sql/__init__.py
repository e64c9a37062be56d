"""Reference SQL of the queries, for checking the Spark jobs against DuckDB.

Each ``<query>.sql`` states in plain SQL what the query of that name returns,
over the tables registered as views under their own names. Tests run both
and compare.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name -> SQL text, for every ``.sql`` file in this folder."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
