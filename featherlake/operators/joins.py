"""Joins against small tables.

A join keyed only on ``feature_name`` (against the catalog, a TTL table or a list of
requested names) must never be planned as a sort-merge join: all rows of one feature would
meet in one task. Derived small tables carry no size statistics for the planner, so their
size is counted here, and they are broadcast only when the count is under the limit;
beyond it the join is left to the planner as usual.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Small-side tables up to this many rows are broadcast.
BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows (counting stops
    one row past the limit); otherwise ``df`` unchanged."""
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
