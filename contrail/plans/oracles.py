"""Reference SQL (DuckDB dialect) stating what some jobs return, over the raw tables.

Each ``.sql`` file in ``contrail/plans/sql`` is named for the job it describes;
the tests compare the Spark job with it.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Job name -> SQL text, for every reference query shipped with the library.

    Files starting with ``_`` are shared fragments (a ``WITH`` list).  A query
    whose first line is ``-- with: <fragment>`` continues that fragment: its
    text is appended to the fragment's.
    """
    if not SQL_DIR.is_dir():
        return {}
    out = {}
    for p in sorted(SQL_DIR.glob("*.sql")):
        if p.stem.startswith("_"):
            continue
        text = p.read_text()
        first = text.splitlines()[0] if text else ""
        if first.startswith("-- with: "):
            fragment = (SQL_DIR / f"{first[len('-- with: '):].strip()}.sql").read_text()
            text = fragment + "\n" + text
        out[p.stem] = text
    return out
