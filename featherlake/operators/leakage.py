"""Leakage: training values that were stored only after the request they are joined to.

A point-in-time join goes by a row's stamp, but a row may reach the store days after its stamp. Serving
would then have answered with an older value than training sees. Here every history row enters the
order of time when it was stamped, and again on the day it was stored if that came later; running
maxima over both kinds of entry give each request the newest stamped row and the newest stored one.

Rows are partitioned by entity; busy entities are cut into parts (see ``featherlake.operators.parts``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featherlake.functions import times
from featherlake.operators import history as hist
from featherlake.operators.parts import HOT_ROWS, PART, earlier, hot_keys, in_parts

KEYS = ["entity_id"]


def late_values(requests: DataFrame, history: DataFrame, at: str, hot_rows: int | None = HOT_ROWS) -> DataFrame:
    """One row per request and feature whose newest row stamped by ``at`` was stored after that day.

    ``requests`` needs ``entity_id`` and the timestamp column ``at``; its columns are kept. Added are
    ``feature_name``, ``training_value`` (as text), its ``stamped_at`` and ``stored_on``, and
    ``served_value``: the newest value stored in time, NULL if there is none. Newest means latest
    timestamp, then larger ``seq``; NULL is a value. Rows without an entity, timestamp or value column are
    ignored, and rows without a ``date`` were never stored in time.
    """
    features = hist.value_columns(history)
    rows = hist.keyed(history).where(F.col("feature_name").isin(*features))
    stored = times.midnight("date")
    in_time = F.coalesce(F.col("date") <= F.to_date("timestamp"), F.lit(False))
    entry = lambda t, stamped, served: F.struct(t.alias("_t"), stamped.alias("_stamped"), served.alias("_served"))
    entries = F.array_compact(F.array(entry(F.col("timestamp"), F.lit(True), in_time),
                                      F.when(~in_time & F.col("date").isNotNull(), entry(stored, F.lit(False), F.lit(True)))))
    line = rows.select("entity_id", F.col("feature_name").alias("_f"),
                       F.struct("timestamp", "seq", "date", hist.own_value_text(rows).alias("value")).alias("_row"),
                       F.inline(entries)).withColumns({"_asked": F.lit(0), "_id": F.col("_row.seq")})
    asked = requests.where(F.col("entity_id").isNotNull() & F.col(at).isNotNull()).select(
        "entity_id", F.col(at).alias("_t"), F.lit(1).alias("_asked"), F.struct(*requests.columns).alias("_request"),
        F.xxhash64(*requests.columns).alias("_id"))
    line = line.unionByName(asked, allowMissingColumns=True)
    hot = hot_keys(line, KEYS, hot_rows)
    line = in_parts(line, KEYS, ["_t", "_asked", "_id", "_f"], hot)

    def newest(feature: str, entered: str) -> Column:
        return F.max(F.when((F.col("_f") == feature) & F.col(entered), F.col("_row")))

    found = {f"{entered}_{i}": (feature, entered) for i, feature in enumerate(features) for entered in ("_stamped", "_served")}
    up_to = Window.partitionBy(*KEYS, PART).orderBy("_t", "_asked").rowsBetween(Window.unboundedPreceding, 0)
    answered = line.select(*KEYS, PART, "_request", *[newest(*which).over(up_to).alias(c) for c, which in found.items()]
                           ).where(F.col("_request").isNotNull())
    if hot is not None:
        of_part = line.where(F.col(PART) > 0).groupBy(*KEYS, PART).agg(*[newest(*w).alias(c) for c, w in found.items()])
        handed = of_part.select(*KEYS, PART, *[F.max(c).over(earlier(KEYS)).alias(f"_h{c}") for c in found])
        answered = answered.join(handed, [*KEYS, PART], "left").withColumns(
            {c: F.greatest(c, f"_h{c}") for c in found})
    each = F.array(*[F.struct(F.lit(f).alias("feature_name"), F.col(f"_stamped_{i}").alias("_stamped"),
                              F.col(f"_served_{i}").alias("_served")) for i, f in enumerate(features)])
    late = F.col("_stamped").isNotNull() & ~F.coalesce(F.col("_stamped.date") <= F.to_date(f"_request.{at}"), F.lit(False))
    return answered.select("_request", F.inline(each)).where(late).select(
        "_request.*", "feature_name", F.col("_stamped.value").alias("training_value"),
        F.col("_served.value").alias("served_value"), F.col("_stamped.timestamp").alias("stamped_at"),
        F.col("_stamped.date").alias("stored_on"))
