"""Validity intervals: each unchanged value once, with the time span in which it held.

The history holds a row for every run, though most values stay the same from run to run. Here
neighbouring times with equal values are merged: rows are reduced to one per time, compared with
the time before, and only those that change the value remain, each ending where the next begins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featherlake.operators import history as hist
from featherlake.operators.parts import HOT_ROWS, PART, earlier, hot_keys, in_parts, later

KEYS = list(hist.KEYS)


def validity_intervals(history: DataFrame, hot_rows: int | None = HOT_ROWS) -> DataFrame:
    """``entity_id, feature_name, valid_from, valid_to, value, updates`` of every interval.

    ``valid_to`` is the start of the next interval, exclusive, and NULL for the last one;
    ``updates`` counts the distinct times that were merged. NULL is a value and equals NULL. At
    any time t the interval holding t has the value of the newest row stamped at or before t.
    Rows without an entity, a feature or a timestamp are ignored.

    Keys with more than ``hot_rows`` rows are cut into parts. A part takes the last value and the
    number of times from the parts before it, and the next change from those after it.
    """
    rows = hist.keyed(history).where(F.col("feature_name").isNotNull())
    at_time = hist.newest_values(rows, (*KEYS, "timestamp")).select(
        *KEYS, "timestamp", F.struct(F.col("value").alias("text")).alias("_value"))
    hot = hot_keys(rows, KEYS, hot_rows)
    times = in_parts(at_time, KEYS, ["timestamp"], hot)

    in_order = Window.partitionBy(*KEYS, PART).orderBy("timestamp")
    whole = Window.partitionBy(*KEYS, PART)
    seen = times.select(*KEYS, PART, "timestamp", "_value", F.lag("_value").over(in_order).alias("_before"),
                        F.row_number().over(in_order).cast("long").alias("_place"),
                        F.count(F.lit(1)).over(whole).alias("_times"))
    if hot is not None:
        ends = times.where(F.col(PART) > 0).groupBy(*KEYS, PART).agg(
            F.max_by("_value", "timestamp").alias("_last"), F.count(F.lit(1)).alias("_n"))
        handed = ends.select(
            *KEYS, PART, F.last("_last").over(earlier(KEYS)).alias("_handed"),
            F.sum("_n").over(earlier(KEYS)).alias("_offset"),
            F.sum("_n").over(Window.partitionBy(*KEYS)).alias("_all"))
        seen = seen.join(handed, [*KEYS, PART], "left").select(
            *KEYS, PART, "timestamp", "_value", F.coalesce("_before", "_handed").alias("_before"),
            (F.col("_place") + F.coalesce("_offset", F.lit(0))).alias("_place"),
            F.coalesce("_all", "_times").alias("_times"))
    starts = seen.where(F.col("_before").isNull() | ~F.col("_before.text").eqNullSafe(F.col("_value.text")))

    start = F.struct("timestamp", "_place")
    ended = starts.withColumn("_next", F.lead(start).over(in_order))
    if hot is not None:
        first = starts.where(F.col(PART) > 0).groupBy(*KEYS, PART).agg(F.min(start).alias("_first"))
        # a part in which nothing changes has no start of its own, but still looks ahead
        first = ends.select(*KEYS, PART).join(first, [*KEYS, PART], "left").select(
            *KEYS, PART, F.first("_first", ignorenulls=True).over(later(KEYS)).alias("_ahead"))
        ended = ended.join(first, [*KEYS, PART], "left").withColumn("_next", F.coalesce("_next", "_ahead"))
    return ended.select(*KEYS, F.col("timestamp").alias("valid_from"), F.col("_next.timestamp").alias("valid_to"),
                        F.col("_value.text").alias("value"),
                        (F.coalesce("_next._place", F.col("_times") + 1) - F.col("_place")).alias("updates"))
