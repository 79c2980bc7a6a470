"""Keys with too many rows for one task, cut into ordered parts.

A window over a key's rows in order runs in one task per key. Where one key holds a large share
of the table, its rows are dealt by range over (key, order) instead, so a part may end at any
row, and each part takes the state that the parts before it hand on: the newest value, a count,
a running sum. Such a state is one row per key and part, however many rows the key has.

Used as: find ``hot_keys``, number the rows' parts with ``in_parts``, run windows over (key,
``PART``), aggregate the parts of hot keys to one row each and read the ``earlier`` or ``later``
ones through a second window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

# A key with more rows than this is cut into parts.
HOT_ROWS = 1_000_000
# Lists of hot keys up to this length are broadcast; longer ones are joined with a shuffle.
MAX_BROADCAST_HOT = 100_000
PART = "_part"


def hot_keys(rows: DataFrame, keys: Sequence[str], hot_rows: int | None = HOT_ROWS) -> DataFrame | None:
    """The keys with more than ``hot_rows`` rows, or None where there are none (or with
    ``hot_rows=None``, which skips the search). Keys holding NULL are never among them.

    The rows are counted in two phases, and the list cannot exceed rows / ``hot_rows`` entries.
    It comes ready for broadcast when short, else checkpointed for a shuffle join."""
    if hot_rows is None:
        return None
    counts = (rows.select(*keys).dropna().groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
              .where(F.col("_n") > hot_rows).select(*keys))
    head = counts.limit(MAX_BROADCAST_HOT + 1).collect()
    if not head:
        return None
    if len(head) <= MAX_BROADCAST_HOT:
        return F.broadcast(rows.sparkSession.createDataFrame(head, counts.schema))
    return counts.checkpoint()


def in_parts(rows: DataFrame, keys: Sequence[str], order: Sequence[str], hot: DataFrame | None) -> DataFrame:
    """``rows`` with ``PART``: 0 for ordinary keys, and for hot ones the number of the part that
    holds the row, rising in the order of ``order``.

    Rows equal in ``keys`` and ``order`` share a part, so ``order`` should end in a column that
    tells them apart. The parts are stored, because the cuts come from a sample and must be the
    same for everyone who reads them, also after a lost executor."""
    if hot is None:
        return rows.withColumn(PART, F.lit(0))
    keys = list(keys)
    ordinary = rows.join(hot, keys, "left_anti").withColumn(PART, F.lit(0))
    cut = rows.join(hot, keys, "left_semi").repartitionByRange(*keys, *order)
    return ordinary.unionByName(cut.withColumn(PART, F.spark_partition_id() + 1).checkpoint())


def earlier(keys: Sequence[str]) -> WindowSpec:
    """Over one row per key and part: the parts before this one."""
    return Window.partitionBy(*keys).orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)


def later(keys: Sequence[str]) -> WindowSpec:
    """Over one row per key and part: the parts after this one."""
    return Window.partitionBy(*keys).orderBy(PART).rowsBetween(1, Window.unboundedFollowing)
