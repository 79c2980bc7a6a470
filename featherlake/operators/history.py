"""Operators over the long offline history.

A history row belongs to the feature named in ``feature_name``; its value sits in the column
of that name. "Newest" always means: latest ``timestamp``, then larger ``seq``, then larger
value of the feature's own column (NULL lowest). A NULL value in the newest row is a real
value: it is returned as NULL and hides older values.

Newest-row selection is an aggregation of ``max(struct(order..., payload))`` per key. Spark
computes it in two phases, so every map task first reduces its rows to one per key before
anything is shuffled: a hot entity costs one row per task, not all its rows in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featherlake.functions.values import as_text
from featherlake.sources.schemas import HISTORY_META

KEYS = ("entity_id", "feature_name")


def value_columns(df: DataFrame, features: Sequence[str] | None = None) -> list[str]:
    """Names of the per-feature value columns of a long history frame; with ``features``,
    only those (so plans read no other value column)."""
    cols = [f.name for f in df.schema.fields if f.name not in HISTORY_META]
    return cols if features is None else [c for c in cols if c in set(features)]


def value_types(df: DataFrame, features: Sequence[str] | None = None) -> dict[str, T.DataType]:
    keep = set(value_columns(df, features))
    return {f.name: f.dataType for f in df.schema.fields if f.name in keep}


def own_values(df: DataFrame, features: Sequence[str] | None = None) -> Column:
    """Struct of the value columns with every column but the row's own feature blanked, so
    comparing two rows of one feature compares just their own values (NULL lowest)."""
    fn = F.col("feature_name")
    cols = value_columns(df, features)
    if not cols:
        return F.struct(F.lit(None).cast("int").alias("_none"))
    return F.struct(*[F.when(fn == F.lit(c), F.col(c)).alias(c) for c in cols])


def own_value_text(df: DataFrame, features: Sequence[str] | None = None) -> Column:
    """The row's own value as online text; NULL when the value is NULL or the feature has no
    value column."""
    fn = F.col("feature_name")
    types = value_types(df, features)
    expr = None
    for c, t in types.items():
        expr = (F.when(fn == F.lit(c), as_text(c, t)) if expr is None
                else expr.when(fn == F.lit(c), as_text(c, t)))
    return expr if expr is not None else F.lit(None).cast("string")


def own_value_is_null(df: DataFrame, features: Sequence[str] | None = None) -> Column:
    """True when the row's own value is NULL or feature_name names no value column."""
    fn = F.col("feature_name")
    cond = F.lit(True)
    for c in reversed(value_columns(df, features)):
        cond = F.when(fn == F.lit(c), F.col(c).isNull()).otherwise(cond)
    return cond


def keyed(df: DataFrame) -> DataFrame:
    """Rows usable for lookups: non-NULL entity_id and timestamp."""
    return df.where(F.col("entity_id").isNotNull() & F.col("timestamp").isNotNull())


def order_key(df: DataFrame, features: Sequence[str] | None = None) -> Column:
    """Sort key of "newest": timestamp, then seq, then the row's own value."""
    return F.struct(F.col("timestamp").alias("t"), F.col("seq").alias("s"),
                    own_values(df, features).alias("v"))


def newest(df: DataFrame, keys: Sequence[str] = KEYS,
           payload: Mapping[str, Column] | Sequence[str] = (),
           features: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys`` holding the newest row's ``payload`` (names or name -> Column)
    plus its ``timestamp`` and ``seq``. ``df`` must already be filtered (cutoff, NULL keys);
    ``features`` names the only features it can hold, so no other value column is read."""
    if not isinstance(payload, Mapping):
        payload = {p: F.col(p) for p in payload}
    packed = F.struct(order_key(df, features).alias("o"),
                      F.struct(*[c.alias(n) for n, c in payload.items()]).alias("p"))
    best = df.groupBy(*keys).agg(F.max(packed).alias("_best"))
    return best.select(*keys, *[F.col("_best.p").getField(n).alias(n) for n in payload],
                       F.col("_best.o.t").alias("timestamp"), F.col("_best.o.s").alias("seq"))


def newest_values(df: DataFrame, keys: Sequence[str] = KEYS, features: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys`` with the newest row's own ``value`` as online text, its ``timestamp`` and
    ``seq``; ``df`` and ``features`` as for ``newest``. Only the rows found are turned into text.
    ``keys`` may leave out ``feature_name`` where ``features`` names a single one.

    Rows are sorted by key to find the newest, so only their own values go into the sort, in one column
    for each type. Keys with a day or time hardly repeat within a file; their rows are dealt out by key
    first and sorted once, in parts whose size does not depend on that of the files. So are the rows of
    several features, of which a file can hold tens of millions; Spark cuts the part of a busy key, and
    each task passes on one row per key."""
    fn = F.col("feature_name")
    own: dict[T.DataType, Column] = {}
    for c, t in value_types(df, features).items():
        own[t] = own[t].when(fn == F.lit(c), F.col(c)) if t in own else F.when(fn == F.lit(c), F.col(c))
    order = [c for c in ("timestamp", "seq") if c not in keys]
    slim = df.select(*keys, *order, *[v.alias(f"_v{i}") for i, v in enumerate(own.values())])
    if {"date", "timestamp"} & set(keys):
        slim = slim.repartition(*keys)
    elif "feature_name" in keys:
        # by a hash that the planner cannot tell from other columns: it would take rows dealt out by the
        # keys themselves as grouped, and could not cut a part
        slim = slim.withColumn("_part", F.hash(*keys)).hint("rebalance", "_part").drop("_part")
    best = slim.groupBy(*keys).agg(F.max(F.struct(*[c for c in slim.columns if c not in keys])).alias("_best"))
    # a row has one own value, so all texts but one are NULL
    texts = [as_text(F.col(f"_best._v{i}"), t) for i, t in enumerate(own)]
    value = F.coalesce(*texts, F.lit(None).cast("string")).alias("value")
    return best.select(*keys, value, *[f"_best.{c}" for c in order])
