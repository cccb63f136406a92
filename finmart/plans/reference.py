"""Reference SQL of the jobs that SQL can state, kept beside the jobs as ``<job>.sql`` files.

Each file is DuckDB SQL over the input tables registered as views under their own names. The test
suite runs it and compares the result with the Spark job of the same name.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """``{job name: SQL}`` for every ``.sql`` file next to the jobs."""
    return {p.stem: p.read_text() for p in sorted(HERE.glob("*.sql"))}
