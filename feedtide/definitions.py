"""Reference definitions of the queries in plain DuckDB SQL.

Each query with an exact result has a ``<query name>.sql`` file next to its code. The statements
favour clear correctness over speed, and the tests validate the Spark results against them.
"""

from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_COMMON_TABLES_PATH = _PACKAGE_DIR / "common_tables.sql"


def with_common_tables(query: str) -> str:
    """Build a complete statement by prepending the CTEs in ``common_tables.sql`` to ``query``."""
    return f"{_COMMON_TABLES_PATH.read_text(encoding='utf-8')}SELECT * FROM (\n{query})"


def load_sql_definitions() -> dict[str, str]:
    """Load all reference SQL statements, keyed by query name."""
    return {
        path.stem: with_common_tables(path.read_text(encoding="utf-8"))
        for path in sorted(_PACKAGE_DIR.rglob("*.sql"))
        if path != _COMMON_TABLES_PATH
    }
