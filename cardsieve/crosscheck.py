"""Reference SQL for cross-checking query results on a second engine (DuckDB).

Each statement is in the `sql` folder next to its query's code and expects the tables to be
registered as views of the same name; `${name}` expands to another statement as a subquery.
The statements favour clarity over performance and are not installed with the package.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def load_crosscheck_statements(root: Path = _PACKAGE_DIR) -> dict[str, str]:
    """Load the SQL in the subpackages of `root`, keyed by query name and prefixed with the shared views."""
    shared_views = (_PACKAGE_DIR / "sql" / "shared_views.sql").read_text(
        encoding="utf-8"
    )
    return {
        path.stem: f"{shared_views}SELECT * FROM {_load_subquery(path)}"
        for path in sorted(root.glob("*/sql/*.sql"))
    }


def _load_subquery(path: Path) -> str:
    def resolve_reference(match: re.Match) -> str:
        return _load_subquery(next(_PACKAGE_DIR.glob(f"*/sql/{match[1]}.sql")))

    return (
        "(\n"
        + re.sub(r"\$\{(\w+)\}", resolve_reference, path.read_text(encoding="utf-8"))
        + ")"
    )
