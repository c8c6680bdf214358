"""Reference SQL (DuckDB dialect) that states what some jobs return, used to test them.

Each ``<job>.sql`` file beside the jobs holds one statement over the stored
tables, registered as views under their names.  Statements may start with
``-- uses: <name>`` lines naming shared common-table-expression files
(``_<name>.cte.sql``), which are prepended inside one WITH clause.
"""

from __future__ import annotations

import os

HERE = os.path.dirname(__file__)


def _load(name: str) -> str:
    with open(os.path.join(HERE, name), encoding="utf-8") as fh:
        return fh.read().strip()


def compose(body: str) -> str:
    """Expand ``-- uses:`` lines into a WITH clause of shared CTEs placed before the body's own."""
    uses = []
    lines = []
    for line in body.splitlines():
        if line.startswith("-- uses:"):
            uses += [u.strip() for u in line[len("-- uses:"):].split(",") if u.strip()]
        else:
            lines.append(line)
    text = "\n".join(lines).strip()
    if not uses:
        return text
    ctes = ",\n".join(_load(f"_{u}.cte.sql") for u in uses)
    if text.upper().startswith("WITH "):
        return "WITH " + ctes + ",\n" + text[5:]
    return "WITH " + ctes + "\n" + text


def reference_sql() -> dict[str, str]:
    """Job name -> composed SQL for every ``<job>.sql`` file."""
    out = {}
    for name in sorted(os.listdir(HERE)):
        if name.endswith(".sql") and not name.startswith("_"):
            out[name[:-4]] = compose(_load(name))
    return out
