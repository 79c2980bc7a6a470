"""Aggregates over the days before each request: how often a value was written, its mean and range.

A window from ``at - n * 24 hours`` to ``at`` consists of the end of one calendar day, ``n - 1`` whole
days, and the beginning of another. Whole days are aggregated once per entity; the two ends are
running aggregates within one entity and day. So no request is ever paired with the rows of its
window, and the work does not grow with the window's length or with the number of rows inside it.

An entity's rows are spread over tasks by day, and days with more than ``hot_rows`` rows are cut into
parts (see ``featherlake.operators.parts``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featherlake.operators.parts import HOT_ROWS, PART, earlier, hot_keys, in_parts, later

KEYS = ["entity_id", "_day"]
MEASURES = {"count": F.sum, "sum": F.sum, "min": F.min, "max": F.max}
# What the rows of one day are, in the order in which they stand at one instant: the whole days
# before, the start of a window, a value, the end of a window.
DAYS_BEFORE, START, VALUE, END = range(4)


def _of_value(measure: str) -> Column:
    """What a single value adds to a measure; NULL for rows without a value."""
    return F.when(F.col("_x").isNotNull(), F.lit(1.0)) if measure == "count" else F.col("_x")


def _both(measure: str, a: Column, b: Column) -> Column:
    """A measure over two sets of rows, either of which may be empty (NULL)."""
    if measure in ("min", "max"):
        return F.least(a, b) if measure == "min" else F.greatest(a, b)
    return F.coalesce(a + b, a, b)


def trailing_aggregates(requests: DataFrame, rows: DataFrame, at: str, value: Column, days: Sequence[int],
                        hot_rows: int | None = HOT_ROWS) -> DataFrame:
    """``requests`` with a struct ``last_<n>d`` of ``count, sum, min, max`` for every n of ``days``.

    ``requests`` needs ``entity_id`` and the timestamp column ``at``; rows are kept as they are. A
    window holds the non-NULL values stamped from ``at`` minus n times 24 hours to ``at``, both ends
    included. ``rows`` needs ``entity_id``, ``timestamp`` and ``seq``; copies of a row (equal in these and
    the value) count once, and rows without an entity or timestamp never. Where a window is empty, or
    the request has no entity or time, ``count`` is 0 and the rest NULL.
    """
    day = lambda t: F.date_diff(F.to_date(t), F.lit("1970-01-01").cast("date"))
    measured = [(n, m) for n in days for m in MEASURES]
    values = (rows.select("entity_id", "timestamp", "seq", value.cast("double").alias("_x")).dropna()
              .distinct().withColumn("_day", day(F.col("timestamp"))))
    asked = requests.select("entity_id", F.col(at).alias("_at")).dropna().distinct()

    # whole days: one row per entity and day, looked back on from every day on which a window ends
    per_day = values.groupBy(*KEYS).agg(*[f(_of_value(m)).alias(m) for m, f in MEASURES.items()])
    ends = asked.select("entity_id", day(F.col("_at")).alias("_day")).distinct().withColumn("_ends", F.lit(True))
    look_back = lambda n: Window.partitionBy("entity_id").orderBy("_day").rangeBetween(1 - n, -1)
    before = per_day.unionByName(ends, allowMissingColumns=True).select(
        *KEYS, "_ends", *[(MEASURES[m](m).over(look_back(n)) if n > 1 else F.lit(None).cast("double")).alias(f"_{n}_{m}")
                          for n, m in measured]).where("_ends").drop("_ends")

    midnight = F.timestamp_add("DAY", F.col("_day"), F.lit("1970-01-01").cast("timestamp_ntz"))
    starts = asked.select("*", F.explode(F.array(*[F.lit(n) for n in days])).alias("_n")).withColumn(
        "_t", F.timestamp_add("DAY", -F.col("_n"), F.col("_at")))
    line = values.select(*KEYS, F.col("timestamp").alias("_t"), F.lit(VALUE).alias("_kind"), "_x", "seq")
    for more in (before.select("*", midnight.alias("_t"), F.lit(DAYS_BEFORE).alias("_kind")),
                 starts.select("*", day(F.col("_t")).alias("_day"), F.lit(START).alias("_kind")),
                 asked.select("*", F.col("_at").alias("_t"), day(F.col("_at")).alias("_day"), F.lit(END).alias("_kind"))):
        line = line.unionByName(more, allowMissingColumns=True)
    hot = hot_keys(line, KEYS, hot_rows)
    line = in_parts(line, KEYS, ["_t", "_kind", "seq", "_at", "_n"], hot)

    def so_far(n: int, measure: str) -> Column:
        return F.coalesce(F.col(f"_{n}_{measure}"), _of_value(measure))

    in_order = Window.partitionBy(*KEYS, PART)
    up_to = in_order.orderBy("_t", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    from_on = in_order.orderBy(F.desc("_t"), F.desc("_kind")).rowsBetween(Window.unboundedPreceding, 0)
    found = line.select(*KEYS, PART, "_kind", "_at", "_n",
                        *[MEASURES[m](so_far(n, m)).over(up_to).alias(f"_to_{n}_{m}") for n, m in measured],
                        *[f(_of_value(m)).over(from_on).alias(f"_from_{m}") for m, f in MEASURES.items()]
                        ).where(F.col("_kind").isin(START, END))
    if hot is not None:
        totals = line.where(F.col(PART) > 0).groupBy(*KEYS, PART).agg(
            *[MEASURES[m](so_far(n, m)).alias(f"_to_{n}_{m}") for n, m in measured],
            *[f(_of_value(m)).alias(f"_from_{m}") for m, f in MEASURES.items()])
        handed = totals.select(
            *KEYS, PART, *[MEASURES[m](f"_to_{n}_{m}").over(earlier(KEYS)).alias(f"_h_to_{n}_{m}") for n, m in measured],
            *[f(f"_from_{m}").over(later(KEYS)).alias(f"_h_from_{m}") for m, f in MEASURES.items()])
        names = [(m, f"_to_{n}_{m}") for n, m in measured] + [(m, f"_from_{m}") for m in MEASURES]
        found = found.join(handed, [*KEYS, PART], "left").withColumns(
            {c: _both(m, F.col(c), F.col(f"_h{c}")) for m, c in names})

    end = F.col("_kind") == END
    windows = found.groupBy("entity_id", "_at").agg(*[F.struct(*[
        MEASURES[m](F.when(end, F.col(f"_to_{n}_{m}")).when(F.col("_n") == n, F.col(f"_from_{m}"))).alias(m)
        for m in MEASURES]).alias(f"last_{n}d") for n in days]).withColumnRenamed("_at", at)
    joined = requests.join(windows, ["entity_id", at], "left")
    return joined.select(*requests.columns, *[F.struct(
        F.coalesce(F.col(f"last_{n}d.count"), F.lit(0)).cast("long").alias("count"),
        *[F.col(f"last_{n}d.{m}").alias(m) for m in ("sum", "min", "max")]).alias(f"last_{n}d") for n in days])
