"""Reference SQL of the jobs whose result plain SQL can state.

Each file in ``sql/`` is named after the job it checks and reads the source
tables as views of the same names (DuckDB dialect).  Tests run both and
compare; jobs whose meaning needs geometry or state have no file here and
are tested against brute-force or round-trip checks instead.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def oracle_queries() -> dict[str, str]:
    out = {}
    for name in sorted(os.listdir(SQL_DIR)):
        if name.endswith(".sql"):
            with open(os.path.join(SQL_DIR, name)) as fh:
                out[name[:-4]] = fh.read()
    return out
