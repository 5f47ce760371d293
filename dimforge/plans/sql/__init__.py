"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each ``.sql`` file here is named after the job it describes and reads the
input tables as views named after them.  Tests run the SQL in DuckDB and
compare its rows with the Spark job's.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Job name -> SQL text, for every ``.sql`` file in this package."""
    out = {}
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text()
    return dict(sorted(out.items()))
