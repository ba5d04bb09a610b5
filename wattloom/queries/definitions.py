"""Plain DuckDB SQL that states what a query returns, with no regard for scale. The tests compare the two.

Each statement is a ``.sql`` file beside its query. In it, ``{name}`` stands for another statement as a
subquery, and ``{name over rows}`` for that statement with ``rows`` in place of ``meter_readings``.
"""

import re
from pathlib import Path

SQL_FILES = {file.stem: file for file in Path(__file__).parent.glob("*/*.sql")}
SUBQUERY_PATTERN = re.compile(r"\{([a-z_]+)(?: over ([a-z_]+))?\}")


def load_sql_definition(name: str) -> str:
    """The self-contained SQL statement of that name."""

    def subquery(match: re.Match) -> str:
        inner = f"({load_sql_definition(match[1])})"
        return (
            f"(WITH meter_readings AS (SELECT * FROM {match[2]}) SELECT * FROM {inner})"
            if match[2]
            else inner
        )

    return SUBQUERY_PATTERN.sub(subquery, SQL_FILES[name].read_text(encoding="utf-8"))
