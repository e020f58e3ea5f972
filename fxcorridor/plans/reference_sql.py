"""Reference SQL (DuckDB dialect) stating what each report returns.

Each ``<name>.sql`` file in ``sql/`` is one SELECT over the tables registered
as views under their own names. A line ``-- include: <fragment>`` is replaced
by ``sql/<fragment>.fragment.sql``, which holds shared CTEs such as the
kept-lines definition; ``-- include: <fragment> from <cte>`` makes the fragment
read the CTE ``<cte>`` in place of the ``payments`` table. The tests run each
query against its SQL.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# Jobs whose final result is by definition another report's result: a
# streaming job ends with the table its batch counterpart computes at once,
# and a backfill over every day stores the daily report itself.
SAME_AS = {
    "streaming_daily_weighted_rate": "daily_weighted_rate",
    "streaming_daily_weighted_rate_deduplicated": "daily_weighted_rate_deduplicated",
    "streaming_latest_state": "payment_latest_state",
    "daily_report_backfill": "daily_weighted_rate",
}
_INCLUDE = re.compile(r"^-- include: (\w+)(?: from (\w+))?\s*$", re.MULTILINE)


def _fragment(name: str, source: str | None = None) -> str:
    text = (SQL_DIR / f"{name}.fragment.sql").read_text().strip()
    if source:
        text = text.replace("FROM payments p", f"FROM {source} p")
    return text


def reference_sql(name: str) -> str:
    """The reference SQL of report ``name`` with its fragments expanded."""
    name = SAME_AS.get(name, name)
    text = (SQL_DIR / f"{name}.sql").read_text()
    return _INCLUDE.sub(lambda m: _fragment(m.group(1), m.group(2)), text)


def reference_sql_names() -> list[str]:
    files = {p.stem for p in SQL_DIR.glob("*.sql") if not p.name.endswith(".fragment.sql")}
    return sorted(files | set(SAME_AS))


def all_reference_sql() -> dict[str, str]:
    return {name: reference_sql(name) for name in reference_sql_names()}
