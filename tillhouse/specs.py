"""Reference SQL, in DuckDB's dialect, that defines the expected results of the exact queries.

Each statement is stored in the ``sql`` folder next to its query and favours clear correctness over speed. The
tests compare the two results. A statement may use the six snapshot tables and the CTEs in ``common.sql``.
"""

from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def prepend_common_ctes(statement: str) -> str:
    """Prepend the CTEs from ``common.sql`` to the statement."""
    return f"{(_PACKAGE_DIR / 'common.sql').read_text(encoding='utf-8')}SELECT * FROM (\n{statement})"


def load_statements() -> dict[str, str]:
    """Return self-contained SQL statements keyed by query name."""
    files = sorted(_PACKAGE_DIR.glob("*/sql/*.sql"))
    return {
        file.stem: prepend_common_ctes(file.read_text(encoding="utf-8"))
        for file in files
    }
