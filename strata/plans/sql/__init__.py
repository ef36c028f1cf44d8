"""Reference SQL for the jobs, one statement per file.

Each file states in plain SQL (DuckDB dialect, over views named like the
input tables) what one job returns. The test suite runs the statement and
the Spark job over the same tables and compares their rows. A statement may
embed another one by writing its file name in braces, such as
``{worker_clean_rows}``.
"""

from __future__ import annotations

import re
from functools import cache
from importlib import resources

_INCLUDE = re.compile(r"\{([a-z][a-z_0-9]*)\}")


@cache
def reference_sql(name: str) -> str:
    """The statement stored as ``<name>.sql``, with its includes expanded."""
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text()
    body = "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))
    return _INCLUDE.sub(lambda m: reference_sql(m.group(1)), body).strip().rstrip(";")


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
