"""Point-in-time (as-of) join of requests against the long feature history.

For every request row (entity, feature, cutoff) find the newest history row of that entity
and feature with ``timestamp <= cutoff`` (equal times match). Spark has no as-of join
operator, and a range join would pair every request with every older row. Instead requests
and history are unioned, partitioned by (entity, feature), and one window ordered by
(time, history-before-request, seq, value) carries the newest history row forward to each
request: ``last(match, ignorenulls)`` over the rows up to the request. That is one shuffle
of history and requests, and no request is ever paired with more than one history row.
A request for several features at once (``asof_features``) stays one row: the window is
partitioned by entity and carries one row per feature.

Busy entities are cut into parts (see ``featherlake.operators.parts``): where one entity has more
than ``hot_rows`` history and request rows, its rows are dealt by range in the window's own order,
so a cut may fall anywhere, even within one instant. A request that finds no history row in its
own part takes the newest one that earlier parts hand on. Requests without an entity or feature
match nothing and are spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featherlake.operators.history import keyed, order_key
from featherlake.operators.parts import HOT_ROWS, PART, earlier, hot_keys, in_parts

ANY_FEATURE = None
SPREAD = 4096  # tasks that requests without a key are dealt to, at most


def asof_join(requests: DataFrame, history: DataFrame, cutoff: str,
              payload: Mapping[str, Column], features: Sequence[str] | None = None,
              hot_rows: int | None = HOT_ROWS) -> DataFrame:
    """Attach ``match`` to every row of ``requests``.

    ``requests`` needs ``entity_id``, ``feature_name`` and the ``cutoff`` column; all its
    columns are kept and rows are never dropped or multiplied. ``match`` is NULL when no
    history row qualifies, else a struct of the newest row's ``timestamp``, ``seq`` and the
    ``payload`` columns (evaluated over history). History rows with NULL entity_id or
    timestamp are ignored. ``features``, when given, names the only features ``history``
    holds, so no other value column is read. ``hot_rows=None`` skips the search for hot
    entities (and its pass over the entity columns) when none are expected.
    """
    return _carry_forward(requests, history, cutoff, ["entity_id", "feature_name"],
                          {"match": ANY_FEATURE}, payload, features, hot_rows)


def asof_features(requests: DataFrame, history: DataFrame, cutoff: str,
                  payload: Mapping[str, Column], features: Sequence[str],
                  hot_rows: int | None = HOT_ROWS) -> DataFrame:
    """Attach one match per feature, as ``asof_join`` describes it, in a column named after the
    feature. ``requests`` needs ``entity_id`` and ``cutoff``, and no column named like a feature.
    """
    return _carry_forward(requests, history.where(F.col("feature_name").isin(*features)), cutoff,
                          ["entity_id"], {f: f for f in features}, payload, features, hot_rows)


def _carry_forward(requests: DataFrame, history: DataFrame, cutoff: str, keys: list[str],
                   matches: Mapping[str, str | None], payload: Mapping[str, Column],
                   features: Sequence[str] | None, hot_rows: int | None) -> DataFrame:
    """Requests with, per entry of ``matches`` (column name -> feature), the newest history row
    of that feature among the rows that share ``keys``."""
    hist = keyed(history).where(F.col("feature_name").isNotNull())
    match = F.struct(F.col("timestamp").alias("timestamp"), F.col("seq").alias("seq"),
                     *[c.alias(n) for n, c in payload.items()])
    hot = hot_keys(hist.select(*keys).unionByName(requests.select(*keys)), keys, hot_rows)

    h = hist.select(*keys, F.col("feature_name").alias("_f"), F.col("timestamp").alias("_t"),
                    F.lit(0).alias("_side"), order_key(hist, features).alias("_o"), match.alias("_m"))
    r = requests.select(*keys, F.lit(None).cast("string").alias("_f"), F.col(cutoff).alias("_t"),
                        F.lit(1).alias("_side"), F.lit(None).cast(h.schema["_o"].dataType).alias("_o"),
                        F.lit(None).cast(h.schema["_m"].dataType).alias("_m"),
                        F.struct(*requests.columns).alias("_r"))
    both = h.withColumn("_r", F.lit(None).cast(r.schema["_r"].dataType)).unionByName(r)
    request = F.xxhash64(*[F.col("_r")[f.name] for f in requests.schema.fields
                           if "map" not in f.dataType.simpleString()])
    if hot is not None:  # requests at one instant may lie in different parts
        both = in_parts(both.withColumn("_id", request), keys, ["_t", "_side", "_o", "_id"], hot)
    else:
        both = in_parts(both, keys, [], None)

    def of_feature(feature: str | None, value: Column) -> Column:
        return value if feature is ANY_FEATURE else F.when(F.col("_f") == F.lit(feature), value)

    hits = {name: f"_hit{i}" for i, name in enumerate(matches)}
    no_key = reduce(or_, [F.col(k).isNull() for k in keys])
    spread = F.when(no_key, F.pmod(request, F.lit(SPREAD)))
    up_to_request = Window.partitionBy(*keys, PART, spread).orderBy("_t", "_side", "_o").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    answered = both.select(
        *keys, PART, "_side", "_r",
        *[F.last(of_feature(f, F.col("_m")), ignorenulls=True).over(up_to_request).alias(hits[name])
          for name, f in matches.items()],
    ).where(F.col("_side") == 1)
    if hot is None:
        return answered.select("_r.*", *[F.col(hit).alias(name) for name, hit in hits.items()])

    # busy keys only: the newest history row of each part, and of all parts before it
    newest = (both.where(F.col(PART) > 0).groupBy(*keys, PART)
              .agg(*[F.max(of_feature(f, F.when(F.col("_side") == 0, F.struct("_o", "_m")))).alias(hits[name])
                     for name, f in matches.items()]))
    before = newest.select(*keys, PART, *[
        F.last(F.col(hit), ignorenulls=True).over(earlier(keys)).getField("_m").alias(f"_before{hit}")
        for hit in hits.values()])
    joined = answered.join(before, [*keys, PART], "left")
    return joined.select("_r.*", *[F.coalesce(hit, f"_before{hit}").alias(name) for name, hit in hits.items()])
