"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``<query>.sql`` file beside the job modules computes the same rows as the
job of that name from the raw tables, registered as views under their table
names.  The test suite runs both and compares them.
"""

from __future__ import annotations

import os

HERE = os.path.dirname(os.path.abspath(__file__))

# Jobs that return the same rows as another job's SQL: the partitioned
# write reads back exactly the cleaned offers.
SAME_ROWS = {"offers_partitioned_write": "clean_offers"}


def reference_sql() -> dict[str, str]:
    """Query name to SQL text, for every ``.sql`` file in this package."""
    out = {}
    for name in sorted(os.listdir(HERE)):
        if name.endswith(".sql"):
            with open(os.path.join(HERE, name), encoding="utf-8") as fh:
                out[name[:-4]] = fh.read()
    for job, source in SAME_ROWS.items():
        out[job] = out[source]
    return out
