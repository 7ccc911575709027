"""Plain-SQL statements of what some queries return, for checking the Spark
jobs against an independent engine.

Each ``<query>.sql`` file beside the code of its query is written for DuckDB
over the input tables registered as views under their own names.  ``{name}``
in a statement stands for the text of ``name.sql``.
"""

from __future__ import annotations

import re
from pathlib import Path

_ROOT = Path(__file__).parent


def oracle_queries() -> dict[str, str]:
    """Query name -> SQL text, for every ``.sql`` file in the package."""
    texts = {p.stem: p.read_text() for p in sorted(_ROOT.rglob("*.sql"))}

    def whole(name: str) -> str:
        return re.sub(r"\{(\w+)\}", lambda m: whole(m[1]), texts[name])

    return {name: whole(name) for name in texts}
