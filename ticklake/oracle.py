"""Oracle SQL for the jobs: independent statements of what they return.

Each ``ticklake/operators/sql/<job>.sql`` file states one job's result in plain SQL over
the feed's tables (registered as views under their names), with the job's default
parameters filled in. Files starting with ``_`` are shared fragments. The SQL is written
for DuckDB and serves as a test oracle: it is run on small inputs only.
"""

from __future__ import annotations

from pathlib import Path
from ticklake.functions.ids import parse_cursor
from ticklake.operators.retention import epoch_ms

SQL_DIR = Path(__file__).parent / "operators" / "sql"


def _read(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text().strip()
