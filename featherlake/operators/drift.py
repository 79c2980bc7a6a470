"""Drift: how far a feature's distribution has moved between two periods.

Numbers are compared by the largest gap between the two cumulative distributions, texts by half
the sum of the differences in share. Both need only the number of rows per distinct value, so the
history is reduced to such counts first and the running sums are taken over those.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featherlake.functions import times
from featherlake.operators import history as hist
from featherlake.operators.joins import broadcast_if_small
from featherlake.operators.parts import HOT_ROWS, PART, earlier, hot_keys, in_parts

Period = tuple[str | dt.date, str | dt.date]


def drift_report(history: DataFrame, baseline: Period, current: Period,
                 hot_rows: int | None = HOT_ROWS) -> DataFrame:
    """One row per feature with rows in either period (first and last partition day, inclusive).

    ``baseline_rows`` and ``current_rows`` count rows once each, whatever number of copies is
    stored; the null shares are NULL for a period without rows; ``drift`` lies between 0 and 1, is
    the same with the periods swapped, and is NULL where a period has no value to compare. Features
    with more than ``hot_rows`` distinct values have their running sums cut into parts.
    """
    kinds = hist.value_types(history)
    in_baseline, in_current = (F.col("date").between(times.day_literal(a), times.day_literal(b))
                               for a, b in (baseline, current))

    def own(of_kind) -> Column:
        value = F.lit(None)
        for name, kind in kinds.items():
            if of_kind(kind):
                value = F.when(F.col("feature_name") == name, F.col(name)).otherwise(value)
        return value

    rows = (history.where((in_baseline | in_current) & F.col("feature_name").isin(*kinds))
            .select("seq", "feature_name", in_baseline.cast("long").alias("_b"), in_current.cast("long").alias("_c"),
                    own(lambda k: isinstance(k, T.NumericType)).cast("double").alias("_x"),
                    own(lambda k: isinstance(k, T.StringType)).alias("_text"))
            .dropDuplicates(["seq"]))
    # read by the totals, the running sums and the text shares
    counts = rows.groupBy("feature_name", "_x", "_text").agg(F.sum("_b").alias("_b"), F.sum("_c").alias("_c")).checkpoint()

    filled = F.col("_x").isNotNull() | F.col("_text").isNotNull()
    totals = counts.groupBy("feature_name").agg(
        F.sum("_b").alias("baseline_rows"), F.sum("_c").alias("current_rows"),
        F.coalesce(F.sum(F.when(filled, F.col("_b"))), F.lit(0)).alias("_filled_b"),
        F.coalesce(F.sum(F.when(filled, F.col("_c"))), F.lit(0)).alias("_filled_c"))
    small = broadcast_if_small(totals)

    def gap(b: Column, c: Column) -> Column:
        return F.abs(F.try_divide(b, F.col("_filled_b")) - F.try_divide(c, F.col("_filled_c")))

    numbers = counts.where(F.col("_x").isNotNull())
    hot = hot_keys(numbers, ["feature_name"], hot_rows)
    numbers = in_parts(numbers, ["feature_name"], ["_x"], hot)
    up_to = Window.partitionBy("feature_name", PART).orderBy("_x").rowsBetween(Window.unboundedPreceding, 0)
    running = numbers.select("feature_name", PART, *[F.sum(c).over(up_to).alias(c) for c in ("_b", "_c")])
    if hot is not None:
        sums = numbers.where(F.col(PART) > 0).groupBy("feature_name", PART).agg(
            F.sum("_b").alias("_b"), F.sum("_c").alias("_c"))
        before = sums.select("feature_name", PART, *[
            F.sum(c).over(earlier(["feature_name"])).alias(f"_before{c}") for c in ("_b", "_c")])
        running = running.join(F.broadcast(before), ["feature_name", PART], "left").select(  # a row per part
            "feature_name", *[(F.col(c) + F.coalesce(f"_before{c}", F.lit(0))).alias(c) for c in ("_b", "_c")])
    of_numbers = running.join(small, "feature_name").groupBy("feature_name").agg(
        F.max(gap(F.col("_b"), F.col("_c"))).alias("drift"))
    of_texts = counts.where(F.col("_text").isNotNull()).join(small, "feature_name").groupBy("feature_name").agg(
        (F.sum(gap(F.col("_b"), F.col("_c"))) / 2).alias("drift"))
    return totals.join(of_numbers.unionByName(of_texts), "feature_name", "left").select(
        "feature_name", "baseline_rows", "current_rows",
        F.try_divide(F.col("baseline_rows") - F.col("_filled_b"), "baseline_rows").alias("baseline_null_share"),
        F.try_divide(F.col("current_rows") - F.col("_filled_c"), "current_rows").alias("current_null_share"),
        "drift")
