"""Reference SQL (DuckDB dialect) stating what each job returns.

Each ``<job>.sql`` beside the job's code holds common table expressions, a
``-- final`` marker and the final SELECT. ``current_state.sql`` supplies the
shared expressions (as-of date, current versions, expansions); a
``-- uses: a b`` line pulls in the expressions of other files. The SQL is
written with range joins and correlated subqueries, so it shares no
technique with the Spark plans it checks. Tables are read as views named
after the extracts.
"""

from __future__ import annotations

import os
import re

_HERE = os.path.dirname(__file__)


def _read(name: str) -> str:
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def _split(text: str) -> tuple[list[str], str, str]:
    uses: list[str] = []
    m = re.search(r"^-- uses:(.*)$", text, re.M)
    if m:
        uses = m.group(1).split()
    if "-- final" in text:
        ctes, final = text.split("-- final", 1)
    else:
        ctes, final = "", text
    ctes = "\n".join(line for line in ctes.splitlines() if not line.startswith("--")).strip()
    return uses, ctes, final.strip()


def available() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(_HERE)
                  if f.endswith(".sql") and f != "current_state.sql")


def reference_sql(name: str) -> str:
    """Complete DuckDB query for job ``name``."""
    parts = [_read("current_state").split("\n", 3)[3].strip()]
    seen: set[str] = set()

    def add(n: str, own: bool) -> str:
        uses, ctes, final = _split(_read(n))
        for u in uses:
            if u not in seen:
                seen.add(u)
                add(u, False)
        if ctes:
            parts.append(ctes)
        return final

    final = add(name, True)
    return "WITH " + ",\n".join(p.rstrip().rstrip(",") for p in parts) + "\n" + final
