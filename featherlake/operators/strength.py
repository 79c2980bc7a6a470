"""How well a single feature tells two groups apart.

The measure is the share of all pairs, one row of each group, in which the first group's value is the
larger one; equal values count half. It is found without forming pairs: rows are reduced to counts
per distinct value, and a running count tells how many rows of the other group lie below each value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featherlake.operators.parts import HOT_ROWS, PART, earlier, hot_keys, in_parts


def group_separation(rows: DataFrame, hot_rows: int | None = HOT_ROWS) -> DataFrame:
    """``feature_name, rows_with_value, first_rows, strength`` for ``rows`` of ``feature_name``, a number
    ``value`` and the boolean ``first``, which tells the groups apart.

    Rows without a value are not counted. ``strength`` is NULL where a group is empty, does not change
    with the scale of the values, and becomes 1 minus itself with the groups swapped. Features with
    more than ``hot_rows`` distinct values have their running counts cut into parts.
    """
    key = ["feature_name"]
    counts = rows.where(F.col("value").isNotNull()).groupBy(*key, "value").agg(
        F.count(F.when(F.col("first"), 1)).alias("_a"), F.count(F.when(~F.col("first"), 1)).alias("_b"))
    hot = hot_keys(counts, key, hot_rows)
    counts = in_parts(counts, key, ["value"], hot)
    below = Window.partitionBy(*key, PART).orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    ranked = counts.withColumn("_below", F.coalesce(F.sum("_b").over(below), F.lit(0)))
    if hot is not None:
        sums = counts.where(F.col(PART) > 0).groupBy(*key, PART).agg(F.sum("_b").alias("_b"))
        handed = sums.select(*key, PART, F.sum("_b").over(earlier(key)).alias("_handed"))
        ranked = ranked.join(handed, [*key, PART], "left").withColumn(
            "_below", F.col("_below") + F.coalesce("_handed", F.lit(0)))
    won = F.col("_a").cast("double") * (F.col("_below") + F.col("_b") / 2)
    return ranked.groupBy(*key).agg(
        F.sum(F.col("_a") + F.col("_b")).alias("rows_with_value"), F.sum("_a").alias("first_rows"),
        F.try_divide(F.sum(won), F.sum("_a").cast("double") * F.sum("_b")).alias("strength"))
