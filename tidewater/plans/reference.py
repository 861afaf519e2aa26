"""Reference SQL: for the analyses whose result plain SQL can state exactly, a DuckDB
statement over the input tables (registered as views under their names) that must give the
same rows. They serve as independent checks of the Spark jobs."""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Analysis name -> SQL text, from the ``sql`` folder beside the analyses."""
    folder = resources.files("tidewater.plans") / "sql"
    return {f.name[:-4]: f.read_text() for f in folder.iterdir() if f.name.endswith(".sql")}
