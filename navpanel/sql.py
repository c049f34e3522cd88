"""Reference SQL (DuckDB dialect) stating what each report returns.

Each report's statement is its own ``<report>.sql`` file beside the module that
computes it.  The statements run over the input tables registered as views under
their own names.  They were written independently of the DataFrame jobs, often
in another shape (token rows and windows where the jobs use per-filing arrays),
so the tests comparing the two check the jobs' logic rather than repeat it.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGE = Path(__file__).resolve().parent


def reference_sql() -> dict[str, str]:
    """Reference SQL by report name, read from the package's ``.sql`` files."""
    return {path.stem: path.read_text() for path in sorted(_PACKAGE.rglob("*.sql"))}
